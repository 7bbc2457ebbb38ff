"""Vibration (suspension load) reports: statistics by surface, peak windows, peer outliers and fatigue cycles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    get,
    lit,
    stddev,
    struct,
    when,
)

from treadline.functions.clock import MICROS_PER_SECOND
from treadline.functions.labels import encode, is_known_label
from treadline.operators.clipping import sigma_clip
from treadline.operators.quantiles import exact_quantiles
from treadline.operators.rainflow import rainflow_histogram
from treadline.operators.timeline import (
    in_own_slice,
    aggregate_by_timestamp,
    slice_window,
    assign_overlapping_slices,
)
from treadline.schema import ROAD_SURFACES
from treadline.sources.tables import read_telemetry
from treadline.sources.workspace import materialize

# Differences smaller than this are treated as rounding error.
_EPSILON = 1e-9
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_TO_SIGMA = 1.4826


def vibration_statistics(readings: DataFrame) -> DataFrame:
    """Compute the rounded mean, sample stddev and peak of vibration per road surface, ordered by descending mean."""
    agg_funcs = {"mean_vib": avg, "std_vib": stddev, "peak_vib": F.max}
    agg_exprs = (
        F.round(agg_func("vibration_g"), 4).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    return (
        readings.groupBy("road_surface")
        .agg(*agg_exprs)
        .orderBy(desc_nulls_last("mean_vib"), "road_surface")
    )


def vibration_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vibration statistics for each road surface."""
    return vibration_statistics(read_telemetry(spark, data_dir))


VIBRATION_BY_SURFACE_SQL = """
SELECT road_surface, round(avg(vibration_g), 4) AS mean_vib, round(stddev_samp(vibration_g), 4) AS std_vib,
       round(max(vibration_g), 4) AS peak_vib
FROM telemetry GROUP BY ALL
"""


def roughest_windows(
    readings: DataFrame, window_seconds: int = 60, min_readings: int = 30
) -> DataFrame:
    """Return each vehicle's sliding window with the highest mean vibration, breaking ties by earliest end time."""
    per_timestamp_df = aggregate_by_timestamp(
        readings.filter(col("vibration_g").isNotNull()),
        count("*").alias("n"),
        F.sum("vibration_g").alias("total"),
        F.max("vibration_g").alias("peak"),
    )
    trailing_window = slice_window().rangeBetween(
        1 - window_seconds * MICROS_PER_SECOND, 0
    )
    agg_funcs = {"n": F.sum, "total": F.sum, "peak": F.max}
    windows_df = (
        assign_overlapping_slices(per_timestamp_df, look_back=window_seconds)
        .withColumns(
            {
                name: agg_func(name).over(trailing_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter(in_own_slice() & (col("n") >= min_readings))
        .withColumn("mean", col("total") / col("n"))
    )

    def filter_candidates(df: DataFrame, *partition_cols: str) -> DataFrame:
        """Keep windows that could be the earliest maximum: within `_EPSILON` of it and above all earlier means."""
        by_time = Window.partitionBy(*partition_cols).orderBy("micros")
        return df.withColumns(
            {
                "best": F.max("mean").over(
                    by_time.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "best_before": F.max("mean").over(
                    by_time.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        ).filter(
            (col("mean") >= col("best") - _EPSILON)
            & (col("best_before").isNull() | (col("mean") > col("best_before")))
        )

    aliases = {
        "ts": "window_end",
        "n": "readings",
        "mean": "mean_vibration",
        "peak": "max_vibration",
    }
    earliest = F.min(
        struct(*(col(column).alias(name) for column, name in aliases.items()))
    ).alias("earliest")
    candidates_df = filter_candidates(
        filter_candidates(windows_df, "vehicle_id", "slice"), "vehicle_id"
    )
    return (
        candidates_df.groupBy("vehicle_id")
        .agg(earliest)
        .select("vehicle_id", "earliest.*")
    )


def roughest_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's peak sustained suspension load: the 60-second window with the highest mean vibration."""
    return roughest_windows(read_telemetry(spark, data_dir))


ROUGHEST_MINUTE_SQL = """
SELECT DISTINCT ON (vehicle_id) * FROM (
    SELECT * FROM (
        SELECT vehicle_id, ts AS window_end, count(*) OVER w AS readings, avg(vibration_g) OVER w AS mean_vibration,
               max(vibration_g) OVER w AS max_vibration
        FROM telemetry WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND vibration_g IS NOT NULL
        WINDOW w AS (PARTITION BY vehicle_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING))
    WHERE readings >= 30 QUALIFY mean_vibration >= max(mean_vibration) OVER (PARTITION BY vehicle_id) - 1e-9)
ORDER BY vehicle_id, window_end
"""


def _filter_valid_vibration_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        col("vehicle_id").isNotNull()
        & col("vibration_g").isNotNull()
        & is_known_label("road_surface")
    )


def score_peer_outliers(
    readings: DataFrame, min_readings: int = 30, z_threshold: float = 3.5
) -> DataFrame:
    """Compute a robust z-score of each vehicle's mean vibration per surface, using the peer median and MAD."""
    means_df = materialize(
        _filter_valid_vibration_readings(readings)
        .groupBy("vehicle_id", "road_surface")
        .agg(avg("vibration_g").alias("mean_vibration"), count("*").alias("n"))
        .filter(col("n") >= min_readings)
        .drop("n")
    )

    def with_median(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        medians_df = exact_quantiles(
            df.withColumn("x", value), ["road_surface"], "x", {output_col: 0.5}
        )
        # Safe to collect: there is at most one row per known surface.
        median_by_surface = dict(
            medians_df.select("road_surface", output_col).collect()
        )
        median_by_code = lit(
            [median_by_surface.get(surface) for surface in ROAD_SURFACES]
        ).cast("array<double>")
        return df.withColumn(output_col, get(median_by_code, encode("road_surface")))

    deviation = col("mean_vibration") - col("peer_median")
    stats_df = with_median(
        with_median(means_df, "peer_median", col("mean_vibration")),
        "peer_mad",
        F.abs(deviation),
    )
    score = when(
        col("peer_mad") >= _EPSILON, deviation / (col("peer_mad") * _MAD_TO_SIGMA)
    )
    return stats_df.withColumns(
        {"score": score, "is_outlier": coalesce(score > z_threshold, lit(False))}
    )


def peer_vibration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles with much higher vibration than their peers on the same surface, which suggests worn suspension."""
    return score_peer_outliers(read_telemetry(spark, data_dir))


PEER_VIBRATION_OUTLIERS_SQL = f"""
WITH means AS (
    SELECT vehicle_id, road_surface, avg(vibration_g) AS mean_vibration FROM telemetry
    WHERE vehicle_id IS NOT NULL AND road_surface IN {ROAD_SURFACES} GROUP BY ALL HAVING count(vibration_g) >= 30
), centred AS (
    SELECT *, median(mean_vibration) OVER (PARTITION BY road_surface) AS peer_median FROM means
)
SELECT *, CASE WHEN peer_mad >= 1e-9 THEN (mean_vibration - peer_median) / (1.4826 * peer_mad) END AS score,
       coalesce(score > 3.5, false) AS is_outlier
FROM (SELECT *, median(abs(mean_vibration - peer_median)) OVER (PARTITION BY road_surface) AS peer_mad FROM centred)
"""


def vibration_baseline_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baseline vibration per vehicle and surface, using sigma clipping to exclude potholes and sensor spikes."""
    readings = _filter_valid_vibration_readings(read_telemetry(spark, data_dir))
    return sigma_clip(readings, ["vehicle_id", "road_surface"], "vibration_g")


def load_spectrum(
    readings: DataFrame, bin_width: float = 0.25, exponent: float = 5.0
) -> DataFrame:
    """Compute closed vibration cycles and damage per vehicle and range bin, using the maximum value per timestamp."""
    non_null_df = readings.filter(col("vibration_g").isNotNull())
    return rainflow_histogram(
        aggregate_by_timestamp(non_null_df, F.max("vibration_g").alias("value")),
        bin_width,
        exponent,
    )


def vibration_rainflow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's load spectrum for fatigue analysis: closed vibration cycles in 0.25 g bins."""
    return load_spectrum(read_telemetry(spark, data_dir)).drop("damage")


def fatigue_damage(readings: DataFrame, exponent: float = 5.0) -> DataFrame:
    """Compute each vehicle's fatigue damage in equivalent 1 g cycles, using the Palmgren-Miner rule.

    A cycle's damage is its range to the power of `exponent`; 5 is customary for steel. Vehicles without a closed
    cycle are omitted.
    """
    agg_exprs = F.sum("cycles").alias("cycles"), F.max("max_range").alias("max_range")
    per_vehicle = load_spectrum(readings, exponent=exponent).groupBy("vehicle_id")
    return per_vehicle.agg(*agg_exprs, F.sum("damage").alias("equivalent_cycles"))


def vibration_fatigue_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative fatigue per vehicle. Unlike the suspension index, it is dominated by a few large impacts."""
    return fatigue_damage(read_telemetry(spark, data_dir))
