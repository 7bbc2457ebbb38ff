"""Column standardisation and standardised vehicle usage profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from treadline.functions.stats import varies
from treadline.schema import SIGNALS
from treadline.sources.workspace import materialize


def z_scores(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return expressions that scale each column to mean 0 and population variance 1. Constant columns become 0.

    The statistics are collected eagerly as a single row, so applying them needs no join.
    """
    statistics = df.agg(
        *(struct(avg(name), stddev_pop(name), varies(name)) for name in columns)
    ).first()
    return [
        (col(name) - mean) / stddev if has_variance and stddev else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, statistics)
    ]


def usage_profiles(readings: DataFrame) -> DataFrame:
    """Return a `point` vector per vehicle holding its seven signal means, standardised across the fleet.

    Vehicles with a null id, or with a sensor that never reported, are dropped.
    """
    means = materialize(
        readings.groupBy("vehicle_id")
        .agg(*(avg(name).alias(name) for name in SIGNALS))
        .dropna()
    )
    return means.select("vehicle_id", array(*z_scores(means, SIGNALS)).alias("point"))
