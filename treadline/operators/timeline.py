"""Time-series operations that avoid sorting all of a vehicle's readings in a single task.

Each vehicle's timeline is partitioned into one-hour slices, and windows run per slice. Slice boundaries are handled in
one of two ways: readings near a boundary are replicated to the adjacent slice (`assign_overlapping_slices`), or each
slice is pre-aggregated and the few partial results are merged (`merge_runs`, `number_trips`).
"""

import heapq
from collections.abc import Callable, Sequence
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from treadline.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from treadline.operators.joins import semi_join
from treadline.schema import READING_KEY

SLICE_SECONDS = 3600
TRIP_GAP_SECONDS = 300

# Sentinel for null timestamps, lower than the slice number of any real timestamp.
_NULL_TS_SLICE = -(2**32)

# Every range is evaluated for every scanned row, and a few dozen ranges take several times as long as the scan itself.
_MAX_TIME_RANGES = 8
_SLICE_HASH_BUCKETS = 2**22


def has_key() -> Column:
    """Return a predicate that is true when both `vehicle_id` and `ts` are non-null."""
    return col("vehicle_id").isNotNull() & col("ts").isNotNull()


def slice_number() -> Column:
    """Return a reading's slice number. Null timestamps map to a dedicated slice that sorts first."""
    return coalesce(time_bucket("ts", SLICE_SECONDS), lit(_NULL_TS_SLICE))


def get_vehicle_slices(readings: DataFrame) -> DataFrame:
    """Return the distinct `vehicle_id`, `slice` and `date` combinations in the readings."""
    return readings.select(
        "vehicle_id", slice_number().alias("slice"), utc_date("ts").alias("date")
    ).distinct()


def get_slices_for_dates(df: DataFrame) -> DataFrame:
    """Return every `slice` of each distinct `date` in the DataFrame."""
    first_slice = unix_date("date") * (SECONDS_PER_DAY // SLICE_SECONDS)
    max_offset = SECONDS_PER_DAY // SLICE_SECONDS - 1
    return (
        df.select("date")
        .distinct()
        .select(explode(sequence(first_slice, first_slice + max_offset)).alias("slice"))
    )


def time_range_filter(slices: DataFrame) -> Column:
    """Build a predicate that covers the slices with a few `ts` ranges, merging those with the smallest gaps.

    Unlike a filter on a derived date, it is pushed down to the Parquet scan. The number of hours collected to the
    driver is bounded by the calendar span of the data.
    """
    hours = sorted(
        slice_no for (slice_no,) in slices.select("slice").distinct().collect()
    )
    non_null_hours = [slice_no for slice_no in hours if slice_no != _NULL_TS_SLICE]
    gaps = [(end, start) for end, start in pairwise(non_null_hours) if start > end + 1]
    largest_gaps = sorted(
        heapq.nlargest(_MAX_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [
        *non_null_hours[:1],
        *(bound for gap in largest_gaps for bound in gap),
        *non_null_hours[-1:],
    ]
    ranges = [
        f"ts >= timestamp_seconds({first * SLICE_SECONDS}) AND ts < timestamp_seconds({(last + 1) * SLICE_SECONDS})"
        for first, last in batched(bounds, 2)
    ]
    return expr(
        " OR ".join(
            [*ranges, "ts IS NULL" if len(non_null_hours) < len(hours) else "false"]
        )
    )


def get_slice_buckets(slices: DataFrame) -> DataFrame:
    """Return the slices' distinct hash buckets. The result size is bounded regardless of the number of slices."""
    return slices.select(_slice_bucket(col("slice")).alias("wanted_lane")).distinct()


def split_by_slice_buckets(
    readings: DataFrame, buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those that match the hash buckets and those that do not, without a shuffle.

    Hash collisions can cause false positives, but there are no false negatives.
    """
    buckets = broadcast(buckets)
    join_condition = _slice_bucket(slice_number()) == col("wanted_lane")
    return readings.join(buckets, join_condition, "left_semi"), readings.join(
        buckets, join_condition, "left_anti"
    )


def _slice_bucket(slice_no: Column) -> Column:
    return pmod(xxhash64("vehicle_id", slice_no), lit(_SLICE_HASH_BUCKETS))


def filter_to_slices(readings: DataFrame, slices: DataFrame) -> DataFrame:
    """Filter readings to the given slices. Spark avoids a shuffle if `slices` is materialised and small."""
    return semi_join(
        readings.withColumn("slice", slice_number()), slices, ["vehicle_id", "slice"]
    ).drop("slice")


def aggregate_by_timestamp(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per vehicle and timestamp. Duplicate keys are combined map-side, before the shuffle."""
    return readings.filter(has_key()).groupBy(*READING_KEY).agg(*aggregates)


def assign_overlapping_slices(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add `slice`, replicating rows so each slice includes `look_back` seconds before it and `look_ahead` after it.

    Filter on `in_own_slice` after applying the window to drop the replicated rows.
    """
    target_slices = sequence(
        time_bucket("ts", SLICE_SECONDS, -look_ahead),
        time_bucket("ts", SLICE_SECONDS, look_back),
    )
    return df.select(
        "*", unix_micros("ts").alias("micros"), explode(target_slices).alias("slice")
    )


def slice_window() -> WindowSpec:
    """Return a time-ordered per-slice window for `assign_overlapping_slices` output. Range frames use microseconds."""
    return Window.partitionBy("vehicle_id", "slice").orderBy("micros")


def in_own_slice() -> Column:
    """Return a predicate that is false for the copies added by `assign_overlapping_slices`."""
    return col("slice") == slice_number()


def _number_runs(
    intervals: DataFrame, partition_cols: Sequence[str], max_gap: int, run_col: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start_ts")
    same_run = (
        micros_between(lag("end_ts").over(window), "start_ts")
        <= max_gap * MICROS_PER_SECOND
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return intervals.withColumn(run_col, when(same_run, 0).otherwise(1)).withColumn(
        run_col, F.sum(run_col).over(cumulative_window)
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: dict[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge intervals that share a key and are at most `max_gap` seconds apart into runs.

    Intervals have `start_ts` and `end_ts` and must not overlap. `measures` maps additional columns to aggregates that
    can be reapplied to partial results, such as `F.sum`. Runs are computed per slice first. Only a slice's first and
    last runs can cross its boundaries, so only those are merged in a single task per key.
    """

    def merge_intervals(df: DataFrame) -> DataFrame:
        return (
            _number_runs(df, [*keys, "slice"], max_gap, "run")
            .groupBy(*keys, "slice", "run")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                *(agg_func(name).alias(name) for name, agg_func in measures.items()),
            )
        )

    local_runs = merge_intervals(
        intervals.withColumn("slice", time_bucket("start_ts", SLICE_SECONDS))
    )
    # An interval from an earlier slice may extend far into this one, so the cross-slice merge always includes run 1.
    is_interior = (col("run") > 1) & (
        time_bucket("end_ts", SLICE_SECONDS, max_gap) == col("slice")
    )
    return merge_intervals(
        local_runs.withColumn("slice", when(is_interior, col("slice")))
    ).drop("slice", "run")


def number_trips(
    readings: DataFrame, *aggregates: Column, max_gap: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Aggregate readings per vehicle and `slot` of `max_gap` seconds, and assign each slot a 1-based `trip_no`.

    A gap of more than `max_gap` seconds ends a trip. Such a gap cannot occur within a slot, so individual readings are
    never sorted, and a vehicle has at most 288 five-minute slots a day regardless of how many readings it sends.
    """
    slots = (
        readings.filter(has_key())
        .groupBy("vehicle_id", time_bucket("ts", max_gap).alias("slot"))
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggregates)
    )
    return _number_runs(slots, ["vehicle_id"], max_gap, "trip_no")
