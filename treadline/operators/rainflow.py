"""Rainflow counting using the four-point rule (Amzallag et al., 1994), parallelised over each vehicle's time series.

The rule yields the same cycles regardless of extraction order. Each hour is therefore reduced independently, and only
its residue (the few turning points not in a closed cycle) is passed on to be reduced over a longer period.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from treadline.functions.clock import time_bucket
from treadline.operators.timeline import SLICE_SECONDS
from treadline.sources.workspace import materialize

_PERIOD_SECONDS = (SLICE_SECONDS, 256 * SLICE_SECONDS, None)
_REDUCED_SCHEMA = "vehicle_id string, micros long, value double, cycle_range double"

Batches = Iterator[pa.RecordBatch]


def rainflow_histogram(
    points: DataFrame, bin_width: float, exponent: float, decimals: int = 4
) -> DataFrame:
    """Count the closed cycles of `value` by range. The input must be unique on `vehicle_id` and `ts`.

    Returns `cycles`, `max_range` and `damage` per vehicle and `range_from` bin. Ranges are rounded before binning;
    `damage` is the sum of the unrounded ranges, each raised to `exponent`.
    """
    cycle_range = col("cycle_range")
    in_residue = cycle_range.isNull()
    histograms = []
    for period_seconds in _PERIOD_SECONDS:
        period = time_bucket("ts", period_seconds) if period_seconds else lit(0)
        reduced = materialize(
            _extract_turning_points(points, period)
            .mapInArrow(_make_rainflow_reducer(), _REDUCED_SCHEMA)
            .withColumn("damage", cycle_range**exponent)
            .withColumn("cycle_range", F.round(cycle_range, decimals))
            .groupBy(
                "vehicle_id",
                when(in_residue, timestamp_micros("micros")).alias("ts"),
                when(in_residue, col("value")).alias("value"),
                (cycle_range - cycle_range % bin_width).alias("range_from"),
            )
            .agg(
                count("*").alias("cycles"),
                F.max(cycle_range).alias("max_range"),
                F.sum("damage").alias("damage"),
            )
        )
        histograms.append(reduced.where(col("ts").isNull()))
        points = reduced.where(col("ts").isNotNull())
    return (
        reduce(DataFrame.unionByName, histograms)
        .groupBy("vehicle_id", "range_from")
        .agg(
            F.sum("cycles").alias("cycles"),
            F.max("max_range").alias("max_range"),
            F.sum("damage").alias("damage"),
        )
    )


def _extract_turning_points(points: DataFrame, period: Column) -> DataFrame:
    """Return each period's endpoints, peaks and valleys, contiguous and in time order within a partition."""
    window = Window.partitionBy("vehicle_id", "period").orderBy("ts")
    value = col("value")
    prev_value = col("before")
    next_value = col("after")
    return (
        points.withColumn("period", period)
        .withColumn("before", lag(value).over(window))
        .where(~value.eqNullSafe(prev_value))
        .withColumn("after", lead(value).over(window))
        .where(coalesce((prev_value < value) != (value < next_value), lit(True)))
        .select(
            "vehicle_id",
            unix_micros("ts").alias("micros"),
            value,
            prev_value.isNull().alias("starts"),
        )
    )


def _make_rainflow_reducer() -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function, nested so it is pickled by value and executors do not need this package.

    The function yields one point per closed cycle with its `cycle_range`, and the residue points with a null range.
    """

    def extract_cycles(
        values: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cycle range (or NaN) and a residue mask. Each pass extracts as many cycles as it can."""
        ranges = np.full(len(values), np.nan)
        is_residue = np.ones(len(values), bool)
        active = np.arange(len(values))
        while len(active) > 3:
            series = values[active]
            a = series[:-3]
            b = series[1:-2]
            c = series[2:-1]
            d = series[3:]
            enclosed = (np.minimum(a, d) <= np.minimum(b, c)) & (
                np.maximum(b, c) <= np.maximum(a, d)
            )
            matches = np.flatnonzero(
                enclosed & (periods[active[:-3]] == periods[active[3:]])
            )
            # Adjacent cycles share a point, so take every other match in a consecutive run.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
            )
            matches = matches[(matches - run_starts) % 2 == 0]
            ranges[active[matches + 1]] = np.abs(b - c)[matches]
            is_residue[active[matches + 1]] = is_residue[active[matches + 2]] = False
            active = active[
                is_residue[active] & np.isin(periods[active], periods[active[matches]])
            ]
        return ranges, is_residue

    def to_output_batch(points: pa.RecordBatch, ranges: np.ndarray) -> pa.RecordBatch:
        return points.drop_columns("starts").append_column(
            "cycle_range", pa.array(ranges, from_pandas=True)
        )

    def reduce_periods(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            points = pa.concat_batches([*carryover, batch])
            periods = np.cumsum(np.asarray(points["starts"]))
            ranges, is_residue = extract_cycles(np.asarray(points["value"]), periods)
            is_carryover = is_residue & (periods == periods[-1])
            carryover = [points.filter(is_carryover)]
            yield to_output_batch(points, ranges).filter(
                (is_residue & ~is_carryover) | ~np.isnan(ranges)
            )
        for points in carryover:
            yield to_output_batch(points, np.full(len(points), np.nan))

    return reduce_periods
