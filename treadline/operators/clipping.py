"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    least,
    lit,
    pandas_udf,
)

from treadline.sources.workspace import materialize

CLIP_SIGMAS = 3.0
MAX_ITERATIONS = 10
# An array of this many (value, count) pairs takes 4 MB.
LARGE_GROUP_ROWS = 250_000

# Prevents floating-point error from clipping values in a constant group.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Sigma-clip each group and return its `readings`, `kept`, `rounds`, `baseline_mean` and `baseline_std`.

    Keys and values must be non-null. Each iteration drops values more than three sample standard deviations from the
    mean of the remaining values; `rounds` counts the iterations that dropped at least one.

    Small groups are shuffled once and clipped as arrays. Large groups are first pre-aggregated into value counts,
    which makes them small enough if the logger rounds its values. Groups that are still too large are never collected
    into one task; they use one distributed aggregation per iteration instead.
    """

    def find_large_groups(values_df: DataFrame) -> DataFrame:
        return materialize(
            values_df.groupBy(*keys)
            .count()
            .where(col("count") > large_group_rows)
            .select(*keys)
        )

    values_df = df.select(
        *keys, col(value_col).alias("value"), lit(1).cast("long").alias("count")
    )
    large_df = find_large_groups(values_df)
    if large_df.isEmpty():
        return _clip_as_arrays(values_df, keys)
    counts_df = materialize(
        values_df.join(large_df, keys, "left_semi").groupBy(*keys, "value").count()
    )
    oversized_df = find_large_groups(counts_df)
    small_df = values_df.join(large_df, keys, "left_anti").unionByName(
        counts_df.join(oversized_df, keys, "left_anti")
    )
    clipped_df = _clip_as_arrays(small_df, keys)
    if oversized_df.isEmpty():
        return clipped_df
    return clipped_df.unionByName(
        _clip_iteratively(
            materialize(values_df.join(oversized_df, keys, "left_semi")), keys
        )
    )


def _clip_as_arrays(values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group into a bounded-size array and clip each batch of arrays in a vectorised pandas UDF."""

    @pandas_udf("kept long, rounds int, baseline_mean double, baseline_std double")
    def clip_batch(arrays: pd.Series) -> pd.DataFrame:
        values, counts = np.concatenate(arrays.to_list()).reshape(-1, 2).T
        group_ids = np.repeat(np.arange(len(arrays)), arrays.map(len) // 2)
        rounds = np.zeros(len(arrays), int)
        for iteration in range(MAX_ITERATIONS + 1):
            sizes = np.bincount(group_ids, counts)
            mean = np.bincount(group_ids, counts * values) / sizes
            deviations = np.abs(values - mean[group_ids])
            stddev = np.sqrt(
                np.bincount(group_ids, counts * deviations**2)
                / np.where(sizes > 1, sizes - 1, np.nan)
            )
            is_outlier = deviations > CLIP_SIGMAS * stddev[group_ids] + _TOLERANCE
            if iteration == MAX_ITERATIONS or not is_outlier.any():
                break
            rounds[group_ids[is_outlier]] = iteration + 1
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            group_ids = group_ids[~is_outlier]
        return pd.DataFrame(
            dict(
                kept=sizes.astype(int),
                rounds=rounds,
                baseline_mean=mean,
                baseline_std=stddev,
            )
        )

    pairs = flatten(collect_list(array("value", "count")))
    groups_df = values_df.groupBy(*keys).agg(
        F.sum("count").alias("readings"), pairs.alias("pairs")
    )
    return groups_df.withColumn("clipped", clip_batch("pairs")).select(
        *keys, "readings", "clipped.*"
    )


def _clip_iteratively(values_df: DataFrame, keys: list[str]) -> DataFrame:
    """Clip with one aggregation per iteration. Retained values form an interval, so state is one row per group."""
    agg_exprs = (
        count("*").alias("kept"),
        avg("value").alias("baseline_mean"),
        F.stddev("value").alias("baseline_std"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    max_deviation = coalesce(
        col("baseline_std") * CLIP_SIGMAS + _TOLERANCE, lit(float("inf"))
    )
    low = col("baseline_mean") - max_deviation
    high = col("baseline_mean") + max_deviation
    has_outliers = (col("least") < low) | (col("greatest") > high)
    bounds = greatest(low, "least").alias("low"), least(high, "greatest").alias("high")

    state_df = materialize(
        values_df.groupBy(*keys).agg(
            *agg_exprs, count("*").alias("readings"), lit(0).alias("rounds")
        )
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        unconverged_df = state_df.where(has_outliers)
        if unconverged_df.isEmpty():
            break
        updated_df = (
            values_df.join(unconverged_df.select(*keys, "readings", *bounds), keys)
            .where(col("value").between(col("low"), col("high")))
            .groupBy(*keys, "readings")
            .agg(*agg_exprs, lit(iteration).alias("rounds"))
        )
        state_df = materialize(state_df.where(~has_outliers).unionByName(updated_df))
    return state_df.select(
        *keys, "readings", "kept", "rounds", "baseline_mean", "baseline_std"
    )
