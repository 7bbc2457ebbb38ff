"""Write date-partitioned telemetry for SQL users and build a week-over-week report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_from_unix_date,
    first,
    lit,
    unix_date,
    when,
)

from treadline.functions.clock import utc_date
from treadline.functions.events import STRAIN_EVENTS, is_any_event
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import read_telemetry, write_parquet
from treadline.sources.workspace import resolve_output_dir

_WEEK_DAYS = 7


def weekly_report(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute activity and the strain event rate per week (starting Monday) and archetype for readings with a `date`.

    A vehicle is returning if it was active in the previous week under any archetype. Readings are pre-aggregated to
    one row per vehicle, week and archetype before the shuffle, with active weekdays encoded as a bitmask.
    """
    weekday = F.weekday("date")
    has_vehicle_id = col("vehicle_id").isNotNull()
    vehicle_weeks = (
        readings.filter(col("date").isNotNull())
        .groupBy(
            (unix_date("date") - weekday).alias("monday"), "archetype", "vehicle_id"
        )
        .agg(
            count("*").alias("readings"),
            count_if(is_any_event(STRAIN_EVENTS, thresholds)).alias("events"),
            bit_count(bit_or(call_function("shiftleft", lit(1), weekday))).alias(
                "days"
            ),
        )
    )
    previous_week = Window.orderBy("monday").rangeBetween(-_WEEK_DAYS, -_WEEK_DAYS)
    weekly_stats = (
        vehicle_weeks.withColumn(
            "returning", count("*").over(previous_week.partitionBy("vehicle_id")) > 0
        )
        .groupBy("monday", "archetype")
        .agg(
            F.sum("readings").alias("readings"),
            count("vehicle_id").alias("vehicles"),
            F.sum(when(has_vehicle_id, col("days")).otherwise(0)).alias("vehicle_days"),
            count_if(has_vehicle_id & col("returning")).alias("returning_vehicles"),
            (F.sum("events") / F.sum("readings")).alias("event_rate"),
        )
    )
    rate_change = col("event_rate") - first("event_rate").over(
        previous_week.partitionBy("archetype")
    )
    week_start = date_from_unix_date("monday").alias("week_start")
    return weekly_stats.select(
        week_start, *weekly_stats.columns[1:], rate_change.alias("event_rate_change")
    )


def weekly_fleet_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write date-partitioned readings, register the `telemetry` temp view, and write `weekly_report` by archetype."""
    job_dir = resolve_output_dir(spark, output_dir, "weekly-report")
    readings = read_telemetry(spark, data_dir).withColumn("date", utc_date("ts"))
    stored = write_parquet(
        readings.hint("rebalance", "date"), f"{job_dir}/readings", "date"
    )
    stored.createOrReplaceTempView("telemetry")
    return write_parquet(
        weekly_report(stored, settings.thresholds), f"{job_dir}/weekly_report"
    )


WEEKLY_REPORT_SQL = """
WITH dated AS (
    SELECT *, ts::DATE AS date, date_trunc('week', date)::DATE AS week_start FROM telemetry WHERE ts IS NOT NULL
),
earlier AS (SELECT DISTINCT vehicle_id, week_start + 7 AS week_start, true AS drove_before FROM dated),
weeks AS (
    SELECT week_start, archetype, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
           count(DISTINCT (vehicle_id, date)) FILTER (vehicle_id IS NOT NULL) AS vehicle_days,
           count(DISTINCT vehicle_id) FILTER (drove_before) AS returning_vehicles,
           count(*) FILTER (braking_force > 3 OR acceleration > 2.5 OR vibration_g > 2) / count(*) AS event_rate
    FROM dated LEFT JOIN earlier USING (vehicle_id, week_start) GROUP BY ALL
)
SELECT w.*, w.event_rate - p.event_rate AS event_rate_change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.archetype IS NOT DISTINCT FROM w.archetype
"""
