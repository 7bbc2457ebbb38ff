"""Segmentation of noisy per-second surface probabilities into stable stretches of road."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    last,
    length,
    lit,
    timestamp_micros,
)

from treadline.functions.clock import MICROS_PER_SECOND, time_bucket
from treadline.functions.labels import decode
from treadline.operators.timeline import (
    SLICE_SECONDS,
    TRIP_GAP_SECONDS,
    has_key,
    number_trips,
    assign_overlapping_slices,
)
from treadline.parallel import chunk_by_size, ship_library
from treadline.schema import ROAD_SURFACES

_MAX_BATCH_ROWS = 100_000
_SLICE_MICROS = SLICE_SECONDS * MICROS_PER_SECOND
_UNSETTLED = -1
# Per-timestamp aggregate: offset from the slice start in microseconds, reading count and summed probabilities.
_INSTANT_DTYPE = np.dtype(
    [("time", np.int64), ("readings", np.int64), ("sums", float, (len(ROAD_SURFACES),))]
)
_FRAGMENT_COLUMN_TYPES = {
    "vehicle_id": "string",
    **dict.fromkeys(("settled", "start_ts", "end_ts", "seconds"), "long"),
    **dict.fromkeys(ROAD_SURFACES, "double"),
}


def segment_trips_by_surface(
    probabilities: DataFrame, smoothing: int = 7, settling: int = 10
) -> DataFrame:
    """Segment trips into single-surface stretches, given readings with one probability column per surface.

    Probabilities are smoothed with a moving average of `smoothing` seconds on each side. The surface changes only when
    another one ranks highest for the next `settling` seconds, so shorter fluctuations merge into the previous stretch.
    A trip that never settles becomes one stretch of its most likely surface. Stretches cover each trip without overlap.
    `seconds` counts distinct timestamps, and `confidence` is the mean unsmoothed probability of the stretch's surface.
    """
    fragments = _build_surface_fragments(probabilities, smoothing, settling)
    trips = number_trips(probabilities).select("vehicle_id", "slot", "trip_no")
    trip_window = Window.partitionBy("vehicle_id", "trip_no").orderBy("start_ts")
    cumulative_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_settled = last("settled", ignorenulls=True).over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = array(*map(F.sum, ROAD_SURFACES))
    surface = coalesce(
        F.max("settled"), array_position(totals, array_max(totals)) - 1
    ).cast("int")
    return (
        fragments.withColumn("slot", time_bucket("start_ts", TRIP_GAP_SECONDS))
        .join(trips, ["vehicle_id", "slot"])
        .withColumn("changes", col("settled") != prev_settled)
        .withColumn("stretch_no", count_if("changes").over(cumulative_window) + 1)
        .groupBy("vehicle_id", "trip_no", "stretch_no")
        .agg(
            decode("road_surface", surface).alias("road_surface"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("seconds").alias("seconds"),
            (get(totals, surface) / F.sum("seconds")).alias("confidence"),
        )
    )


def _build_surface_fragments(
    probabilities: DataFrame, smoothing: int, settling: int
) -> DataFrame:
    """Reduce each slice to fragments, split at the slice start, trip starts and changes of `settled` surface.

    Readings are pre-aggregated by timestamp and packed by slice before a single shuffle.
    """
    ship_library(probabilities.sparkSession.sparkContext)
    offset = (col("micros") - col("slice") * _SLICE_MICROS).alias("time")
    return (
        assign_overlapping_slices(
            probabilities.filter(has_key()),
            look_back=smoothing,
            look_ahead=smoothing + settling,
        )
        .select(
            "vehicle_id",
            "slice",
            offset,
            *(coalesce(name, lit(0.0)).alias(name) for name in ROAD_SURFACES),
        )
        .mapInArrow(_pack_slices, "vehicle_id string, slice long, instants binary")
        .repartition("vehicle_id", "slice")
        .groupBy("vehicle_id", "slice")
        .agg(
            collect_list("instants").alias("parts"),
            F.sum(length("instants")).alias("bytes"),
        )
        .mapInArrow(
            partial(_iter_fragment_batches, smoothing, settling),
            ", ".join(map(" ".join, _FRAGMENT_COLUMN_TYPES.items())),
        )
        .withColumns({name: timestamp_micros(name) for name in ("start_ts", "end_ts")})
    )


def _pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, chunk_by_size(batches, len, _MAX_BATCH_ROWS)):
        instants = np.empty(len(batch), _INSTANT_DTYPE)
        instants["time"], instants["readings"] = batch["time"].to_numpy(), 1
        instants["sums"] = np.column_stack(
            [batch[surface].to_numpy() for surface in ROAD_SURFACES]
        )
        vehicles = batch["vehicle_id"].dictionary_encode().indices.to_numpy()
        slices = batch["slice"].to_numpy()
        order = np.lexsort((instants["time"], slices, vehicles))
        is_start = _changes(vehicles[order]) | _changes(slices[order])
        instants = instants.take(order)
        is_new = is_start | _changes(instants["time"])
        instants = _merge_instants(instants, is_new)
        offsets = (
            np.append(np.flatnonzero(is_start[is_new]), len(instants)).astype(np.int32)
            * _INSTANT_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(instants.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield batch.select(["vehicle_id", "slice"]).take(order[is_start]).append_column(
            "instants", packed
        )


def _iter_fragment_batches(
    smoothing: int, settling: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["bytes"].to_pylist()
        for indices in chunk_by_size(
            range(len(batch)),
            sizes.__getitem__,
            _MAX_BATCH_ROWS * _INSTANT_DTYPE.itemsize,
        ):
            yield _build_fragment_batch(
                batch.slice(indices[0], len(indices)), smoothing, settling
            )


def _build_fragment_batch(
    slices: pa.RecordBatch, smoothing: int, settling: int
) -> pa.RecordBatch:
    instants = np.frombuffer(
        b"".join(slices["parts"].flatten().to_pylist()), _INSTANT_DTYPE
    )
    slice_idx = np.repeat(
        np.arange(len(slices)), slices["bytes"].to_numpy() // _INSTANT_DTYPE.itemsize
    )
    # Place all slices on one time axis, padded so that no window spans two slices.
    times = (
        slice_idx * (_SLICE_MICROS + 3 * (smoothing + settling) * MICROS_PER_SECOND)
        + instants["time"]
    )
    order = times.argsort(kind="stable")
    is_new = _changes(times[order])
    instants = _merge_instants(instants.take(order), is_new)
    times = times[order][is_new]
    slice_idx = slice_idx[is_new]
    probabilities = instants["sums"] / instants["readings"][:, None]
    settled = _detect_settled_surfaces(times, probabilities, smoothing, settling)

    in_slice = np.flatnonzero(
        (instants["time"] >= 0) & (instants["time"] < _SLICE_MICROS)
    )
    slice_idx = slice_idx[in_slice]
    probabilities = probabilities.take(in_slice, axis=0)
    settled = settled[in_slice]
    micros = (
        slices["slice"].to_numpy()[slice_idx] * _SLICE_MICROS
        + instants["time"][in_slice]
    )
    is_boundary = _changes(slice_idx) | (
        np.diff(micros, prepend=micros[:1]) > TRIP_GAP_SECONDS * MICROS_PER_SECOND
    )
    settled = settled[
        np.maximum.accumulate(
            np.arange(len(in_slice)) * (is_boundary | (settled != _UNSETTLED))
        )
    ]
    starts = np.flatnonzero(is_boundary | _changes(settled))
    seconds = np.diff(starts, append=len(in_slice))
    surface = pa.array(settled[starts], mask=settled[starts] == _UNSETTLED)
    columns = (
        slices["vehicle_id"].take(slice_idx[starts]),
        surface,
        micros[starts],
        micros[starts + seconds - 1],
        seconds,
    )
    return pa.record_batch(
        [*columns, *np.add.reduceat(probabilities, starts).T],
        list(_FRAGMENT_COLUMN_TYPES),
    )


def _detect_settled_surfaces(
    times: np.ndarray, probabilities: np.ndarray, smoothing: int, settling: int
) -> np.ndarray:
    """Return each timestamp's top smoothed surface if it holds for the next `settling` seconds, else `_UNSETTLED`."""
    starts = np.searchsorted(times, times - smoothing * MICROS_PER_SECOND)
    widths = (
        np.searchsorted(times, times + smoothing * MICROS_PER_SECOND, "right") - starts
    )
    # Sum each window directly, widest first. Differencing a cumulative sum would let rounding errors break ties.
    order = np.argsort(-widths, kind="stable")
    starts = starts[order]
    window_sums = np.zeros_like(probabilities)
    for offset, num_windows in enumerate(len(times) - np.bincount(widths).cumsum()):
        window_sums[:num_windows] += probabilities.take(
            starts[:num_windows] + offset, axis=0
        )
    top_surfaces = np.empty_like(order)
    top_surfaces[order] = window_sums.argmax(axis=1)
    ends = np.searchsorted(times, times + settling * MICROS_PER_SECOND, "right")
    runs = _changes(top_surfaces).cumsum()
    is_settled = (runs[ends - 1] == runs) & (
        ends - np.arange(len(times)) > settling // 2
    )
    return np.where(is_settled, top_surfaces, _UNSETTLED)


def _merge_instants(instants: np.ndarray, is_new: np.ndarray) -> np.ndarray:
    """Merge consecutive duplicates by summing counts and probabilities. `is_new` marks the first of each group."""
    merged = instants.take(np.flatnonzero(is_new))
    duplicates = np.flatnonzero(~is_new)
    for name in ("readings", "sums"):
        np.add.at(
            merged[name],
            duplicates - np.arange(len(duplicates)) - 1,
            instants[name][duplicates],
        )
    return merged


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    return np.diff(values, prepend=values[:1] - 1) != 0
