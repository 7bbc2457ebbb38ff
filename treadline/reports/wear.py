"""Component wear reports: scores, rankings and percentiles by vehicle and archetype, and trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    desc,
    desc_nulls_last,
    lag,
    row_number,
)

from treadline.functions.clock import utc_date
from treadline.functions.wear import segment_wear_indices
from treadline.operators.quantiles import exact_quantiles
from treadline.operators.timeline import has_key
from treadline.operators.wear import (
    VEHICLE_WEAR_SQL,
    WEAR_OF_SQL,
    WEAR_TOTALS,
    vehicle_wear,
    wear_from_totals,
    wear_totals,
)
from treadline.schema import SEGMENT_KEY, WEAR_INDICES
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import (
    read_stored_features,
    read_stored_targets,
    read_telemetry,
)
from treadline.sources.workspace import materialize


def vehicle_wear_scores(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report each vehicle's suspension, brake and engine index over all its readings, without using a model."""
    return vehicle_wear(read_telemetry(spark, data_dir), settings.thresholds)


def segment_wear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three wear indices per stored segment, to compare a vehicle's wear across surfaces and styles."""
    return read_stored_features(spark, data_dir).select(
        *SEGMENT_KEY, *segment_wear_indices()
    )


SEGMENT_WEAR_SQL = """
SELECT vehicle_id, archetype, road_surface, driving_style,
       CASE WHEN NOT isnan(COLUMNS('_idx')) THEN least(greatest(COLUMNS('_idx'), 0), 10) END
FROM (SELECT *, 2 * mean_vibration + 5 * high_vib_rate
                    + 1.5 * secs_over_100 / if(total_seconds < 1, 1, total_seconds) AS suspension_wear_idx,
             1.5 * mean_brake + 8 * hard_brake_rate AS brake_wear_idx,
             mean_rpm / 1000 + mean_throttle / 20 AS engine_stress_idx
      FROM stored_features)
"""


def top_vehicles_by_wear(
    targets: DataFrame, index_col: str = "suspension_wear_idx", top_n: int = 10
) -> DataFrame:
    """Return the top vehicles by unrounded index, breaking ties by lowest ID, with indices rounded for display."""
    display_cols = (
        F.round(name, 3).alias(name.removesuffix("_idx")) for name in WEAR_INDICES
    )
    top_df = targets.orderBy(desc_nulls_last(index_col), "vehicle_id").limit(top_n)
    return top_df.select(
        "vehicle_id", "predicted_archetype", "predicted_surface", *display_cols
    )


def top_suspension_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten vehicles with the highest suspension wear, to prioritize inspections."""
    return top_vehicles_by_wear(read_stored_targets(spark, data_dir))


def top_brake_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten vehicles with the highest brake wear, to prioritize inspections."""
    return top_vehicles_by_wear(read_stored_targets(spark, data_dir), "brake_wear_idx")


_TOP_WEAR_SQL = """
SELECT vehicle_id, predicted_archetype, predicted_surface, round(suspension_wear_idx, 3) AS suspension_wear,
       round(brake_wear_idx, 3) AS brake_wear, round(engine_stress_idx, 3) AS engine_stress
FROM stored_targets ORDER BY {index} DESC NULLS LAST, vehicle_id LIMIT 10
"""
TOP_SUSPENSION_WEAR_SQL = _TOP_WEAR_SQL.format(index="suspension_wear_idx")
TOP_BRAKE_WEAR_SQL = _TOP_WEAR_SQL.format(index="brake_wear_idx")


def mean_wear_by_prediction(scored_df: DataFrame) -> DataFrame:
    """Compute the mean suspension and brake index per predicted archetype, rounded half to even."""
    mean_exprs = (
        bround(avg(name), 3).alias(name)
        for name in ("suspension_wear_idx", "brake_wear_idx")
    )
    predicted_df = scored_df.filter(col("predicted_archetype").isNotNull())
    return (
        predicted_df.groupBy("predicted_archetype")
        .agg(*mean_exprs)
        .orderBy("predicted_archetype")
    )


def wear_by_predicted_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean suspension and brake wear for each predicted archetype."""
    return mean_wear_by_prediction(read_stored_targets(spark, data_dir))


WEAR_BY_PREDICTED_ARCHETYPE_SQL = """
SELECT predicted_archetype, round_even(avg(suspension_wear_idx), 3) AS suspension_wear_idx,
       round_even(avg(brake_wear_idx), 3) AS brake_wear_idx
FROM stored_targets WHERE predicted_archetype IS NOT NULL GROUP BY ALL
"""


def _unpivot_wear_indices(scored_df: DataFrame) -> DataFrame:
    long_df = scored_df.unpivot(
        ["predicted_archetype", "vehicle_id"],
        list(WEAR_INDICES),
        "index_name",
        "index_value",
    )
    return long_df.filter(col("index_value").isNotNull())


def most_worn_per_archetype(targets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top vehicles per predicted archetype and index. Spark limits groups to `top_n` before the shuffle."""
    by_wear = Window.partitionBy("predicted_archetype", "index_name").orderBy(
        desc("index_value"), "vehicle_id"
    )
    return (
        _unpivot_wear_indices(targets)
        .withColumn("wear_rank", row_number().over(by_wear))
        .filter(col("wear_rank") <= top_n)
        .select(
            "predicted_archetype",
            "index_name",
            "wear_rank",
            "vehicle_id",
            "index_value",
        )
    )


def top_wear_per_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten vehicles per predicted archetype for each of the suspension, brake and engine indices."""
    return most_worn_per_archetype(read_stored_targets(spark, data_dir))


TOP_WEAR_PER_ARCHETYPE_SQL = f"""
SELECT predicted_archetype, index_name,
       row_number() OVER (PARTITION BY predicted_archetype, index_name ORDER BY index_value DESC, vehicle_id)::INT
       AS wear_rank, vehicle_id, index_value
FROM stored_targets UNPIVOT (index_value FOR index_name IN {WEAR_INDICES}) QUALIFY wear_rank <= 10
"""


def wear_percentiles(
    readings: DataFrame, targets: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute exact percentiles of current wear per stored archetype prediction, grouping missing ones under null."""
    predictions_df = targets.select("vehicle_id", "predicted_archetype")
    scored_df = materialize(
        vehicle_wear(readings, thresholds).join(predictions_df, "vehicle_id", "left")
    )
    keys = ["predicted_archetype", "index_name"]
    probabilities = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    return exact_quantiles(
        _unpivot_wear_indices(scored_df), keys, "index_value", probabilities
    ).withColumnRenamed("n", "vehicles")


def wear_percentile_targets(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report p50, p90 and p95 vehicle wear per archetype, used as component design targets."""
    return wear_percentiles(
        read_telemetry(spark, data_dir),
        read_stored_targets(spark, data_dir),
        settings.thresholds,
    )


WEAR_PERCENTILE_TARGETS_SQL = f"""
SELECT predicted_archetype, index_name, count(*) AS vehicles,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95
FROM (SELECT w.*, predicted_archetype FROM ({VEHICLE_WEAR_SQL}) w LEFT JOIN stored_targets USING (vehicle_id))
     UNPIVOT (x FOR index_name IN {WEAR_INDICES})
GROUP BY ALL
"""


def cumulative_wear(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute cumulative wear indices per vehicle and active day. The window runs on daily totals, not raw readings."""
    by_date = Window.partitionBy("vehicle_id").orderBy("date")
    daily_df = (
        readings.filter(has_key())
        .groupBy("vehicle_id", utc_date("ts").alias("date"))
        .agg(*wear_totals(thresholds))
    )
    return (
        daily_df.withColumn("seconds", col("total_seconds"))
        .withColumns({name: F.sum(name).over(by_date) for name in WEAR_TOTALS})
        .select(
            "vehicle_id",
            "date",
            "seconds",
            col("total_seconds").alias("seconds_to_date"),
            *wear_from_totals(),
        )
        .withColumn(
            "suspension_change",
            col("suspension_wear_idx") - lag("suspension_wear_idx").over(by_date),
        )
    )


def daily_wear_trend(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the daily trend of each vehicle's cumulative wear indices."""
    return cumulative_wear(read_telemetry(spark, data_dir), settings.thresholds)


_READINGS_TO_DATE_SQL = """(
    SELECT t.*, date, seconds
    FROM (SELECT vehicle_id, ts::DATE AS date, count(*) AS seconds FROM telemetry GROUP BY ALL) d
    JOIN telemetry t ON t.vehicle_id = d.vehicle_id AND t.ts::DATE <= d.date)"""

DAILY_WEAR_TREND_SQL = f"""
SELECT * RENAME (total_seconds AS seconds_to_date),
       suspension_wear_idx - lag(suspension_wear_idx) OVER (PARTITION BY vehicle_id ORDER BY date) AS suspension_change
FROM ({WEAR_OF_SQL.format(keys="vehicle_id, date, seconds", readings=_READINGS_TO_DATE_SQL)})
"""
