"""Approximate reports using mergeable sketches: a single scan, with a shuffle size independent of the reading count.

Reports with only a few groups merge sketches in two stages, so that no single task has to read the sketch of every
input partition.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from treadline.functions.clock import utc_date
from treadline.functions.events import STRAIN_EVENTS, explode_events, is_any_event
from treadline.functions.labels import is_known_label
from treadline.operators.timeline import has_key
from treadline.schema import SIGNALS
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import read_telemetry

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.04%, with 99% confidence.
_KLL_SIZE = 8_192
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Assign a merge bucket by partition ID. Any assignment gives a valid merged sketch, so task retries are safe."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def estimate_active_vehicles(readings: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per known surface for each UTC date and the seven-day window ending on that date."""
    daily_df = (
        readings.filter(has_key() & is_known_label("road_surface")).groupBy(
            utc_date("ts").alias("date"), "road_surface"
        )
        # Hash the IDs because the sketch ignores empty strings, which are valid vehicle IDs here.
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64("vehicle_id"), _HLL_BITS).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_df.withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("date", "age").alias("date"), "road_surface")
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "vehicles_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles_week"),
        )
        .filter(col("readings").isNotNull())
    )


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of vehicles on each road surface, per day and per trailing week."""
    return estimate_active_vehicles(read_telemetry(spark, data_dir))


def estimate_signal_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of each signal per known surface and style. Each estimate is an observed value."""
    keys = ["road_surface", "driving_style"]
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch_df = (
        readings.filter(
            is_known_label("road_surface") & is_known_label("driving_style")
        )
        .select("*", _merge_bucket())
        .groupBy(*keys, "lane")
        .agg(
            *(
                kll_sketch_agg_double(col(signal).cast("double"), _KLL_SIZE).alias(
                    signal
                )
                for signal in SIGNALS
            )
        )
        .unpivot(keys, list(SIGNALS), "signal_name", "sketch")
        .groupBy(*keys, "signal_name")
        .agg(kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    )
    value_count = kll_sketch_get_n_double("sketch")
    quantiles = (
        kll_sketch_get_quantile_double("sketch", lit(p)).alias(name)
        for name, p in probabilities.items()
    )
    return sketch_df.filter(value_count > 0).select(
        *keys, "signal_name", value_count.alias("value_count"), *quantiles
    )


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper percentiles of each signal, as a basis for choosing event thresholds."""
    return estimate_signal_quantiles(read_telemetry(spark, data_dir))


def estimate_heavy_hitters(
    readings: DataFrame, thresholds: Thresholds = Thresholds(), support: float = 0.002
) -> DataFrame:
    """Return, per strain event type, all vehicles whose share of events exceeds `support` and none below half of it.

    The frequent-items sketch has a maximum error of 3.5 * total events / counter slots, and is sized to keep this under
    `support / 4` of all events. Filtering at `0.75 * support` therefore leaves a margin on both sides.
    """
    max_items = math.ceil(16 / support)
    top_k = math.ceil(2 / support)
    sketch_df = (
        readings.filter(
            col("vehicle_id").isNotNull() & is_any_event(STRAIN_EVENTS, thresholds)
        )
        .select("vehicle_id", explode_events(STRAIN_EVENTS, thresholds))
        .select("*", _merge_bucket())
        .groupBy("event_type", "lane")
        .agg(
            count("*").alias("events"),
            expr(f"approx_top_k_accumulate(vehicle_id, {max_items})").alias("sketch"),
        )
        .groupBy("event_type")
        .agg(
            F.sum("events").alias("total_events"),
            expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        )
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates_df = sketch_df.select(
        "event_type", top_items.alias("vehicle_id", "estimated_events"), "total_events"
    )
    return estimates_df.filter(
        col("estimated_events") >= col("total_events") * (0.75 * support)
    )


def approx_frequent_event_vehicles(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report vehicles with a notable share of the fleet's hard braking, harsh acceleration or high vibration events."""
    return estimate_heavy_hitters(read_telemetry(spark, data_dir), settings.thresholds)
