"""Event-time windowed streams: surface and style summaries, braking alerts, trips and aggressive manoeuvres.

Each result is appended once, when on-time messages can no longer change it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    session_window,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from treadline.functions.clock import time_bucket
from treadline.functions.events import EVENT_SIGNAL, is_event
from treadline.operators.timeline import TRIP_GAP_SECONDS
from treadline.reports.driving import NUMBERED_TRIPS_OF_SQL
from treadline.schema import READING_KEY
from treadline.settings import Settings
from treadline.sources.tables import read_feed
from treadline.streaming.feed import (
    ON_TIME_MESSAGES_SQL,
    on_time_messages,
    replay_feed_and_flush,
)
from treadline.streaming.runtime import StreamJob, create_replay_job


def _distinct_messages(job: StreamJob, *columns: str) -> DataFrame:
    """Deduplicate messages. Unlike `dropDuplicates`, an aggregation collapses duplicates before the shuffle."""
    return (
        on_time_messages(job)
        .groupBy("message_id", *READING_KEY, *columns)
        .count()
        .drop("count")
    )


def _event_times(job: StreamJob, event_type: str) -> DataFrame:
    """Return the maximum signal value for each vehicle and timestamp at which the event occurs."""
    signal = EVENT_SIGNAL[event_type]
    events_df = on_time_messages(job, is_event(event_type, job.thresholds))
    return events_df.groupBy(*READING_KEY).agg(F.max(signal).alias(signal))


def start_surface_style_windows(
    job: StreamJob, length: str = "5 minutes"
) -> list[StreamingQuery]:
    """Append reading and vehicle counts and signal means per window, surface and style to `surface_style_windows`.

    Pre-aggregating by vehicle gives an exact distinct count without storing a set of IDs in a single state row.
    """
    signal_by_alias = {
        "avg_speed": "speed_kmh",
        "avg_vibration": "vibration_g",
        "avg_rpm": "engine_rpm",
    }
    group_cols = ("road_surface", "driving_style")
    summary_df = (
        _distinct_messages(job, *group_cols, *signal_by_alias.values())
        .groupBy(window("ts", length), *group_cols, "vehicle_id")
        .agg(
            count("*").alias("readings"),
            *(
                F.sum(signal).alias(f"{signal}_sum")
                for signal in signal_by_alias.values()
            ),
            *(
                count(signal).alias(f"{signal}_n")
                for signal in signal_by_alias.values()
            ),
        )
        .groupBy("window", *group_cols)
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("vehicles"),
            *(
                try_divide(F.sum(f"{signal}_sum"), F.sum(f"{signal}_n")).alias(name)
                for name, signal in signal_by_alias.items()
            ),
        )
        .select(
            col("window.start").alias("window_start"),
            *group_cols,
            "readings",
            "vehicles",
            *signal_by_alias,
        )
    )
    return [job.append(summary_df, "surface_style_windows")]


def stream_surface_style_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Return a summary by road surface and driving style for each five-minute tumbling window."""
    job = create_replay_job(spark, output_dir, "surface-style-windows")
    replay_feed_and_flush(
        job, start_surface_style_windows, read_feed(spark, data_dir), batches
    )
    return spark.read.parquet(job.path("surface_style_windows"))


SURFACE_STYLE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, road_surface, driving_style, count(*) AS readings,
       count(DISTINCT vehicle_id) AS vehicles, avg(speed_kmh) AS avg_speed, avg(vibration_g) AS avg_vibration,
       avg(engine_rpm) AS avg_rpm
FROM {ON_TIME_MESSAGES_SQL} GROUP BY ALL
"""


def start_brake_alerts(job: StreamJob, least_seconds: int = 5) -> list[StreamingQuery]:
    """Append to `alerts` each vehicle's 60s windows (30s slide) with at least `least_seconds` hard-brake timestamps."""
    alerts_df = (
        _event_times(job, "hard_brake")
        .groupBy("vehicle_id", window("ts", "60 seconds", "30 seconds"))
        .agg(
            count("*").alias("hard_brake_seconds"),
            F.max("braking_force").alias("max_brake"),
        )
        .filter(col("hard_brake_seconds") >= least_seconds)
        .select(
            "vehicle_id",
            col("window.start").alias("window_start"),
            "hard_brake_seconds",
            "max_brake",
        )
    )
    return [job.append(alerts_df, "alerts")]


def stream_hard_brake_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return alerts for vehicles with at least five seconds of hard braking in a one-minute window."""
    job = create_replay_job(spark, output_dir, "alerts", settings.thresholds)
    replay_feed_and_flush(job, start_brake_alerts, read_feed(spark, data_dir), batches)
    return spark.read.parquet(job.path("alerts"))


HARD_BRAKE_ALERTS_SQL = f"""
SELECT vehicle_id, time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(back) AS window_start,
       count(DISTINCT ts) AS hard_brake_seconds, max(braking_force) AS max_brake
FROM {ON_TIME_MESSAGES_SQL}, unnest([0, 30]) steps(back) WHERE braking_force > 3
GROUP BY ALL HAVING hard_brake_seconds >= 5
"""


def start_trip_detection(
    job: StreamJob, max_gap: int = TRIP_GAP_SECONDS
) -> list[StreamingQuery]:
    """Append a session summary to `trips` once a vehicle has had no readings for more than `max_gap` seconds."""
    trips_df = (
        _distinct_messages(job, "braking_force", "speed_kmh", "vibration_g")
        .groupBy("vehicle_id", session_window("ts", f"{max_gap} seconds"))
        .agg(
            F.min("ts").alias("trip_start"),
            F.max("ts").alias("trip_end"),
            count("*").alias("readings"),
            count_if(is_event("hard_brake", job.thresholds)).alias("hard_brake_events"),
            avg("speed_kmh").alias("mean_speed"),
            F.max("vibration_g").alias("max_vibration"),
        )
    )
    return [job.append(trips_df.drop("session_window"), "trips")]


def stream_trip_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return one summary per trip, emitted when its session window closes."""
    job = create_replay_job(spark, output_dir, "trips", settings.thresholds)
    replay_feed_and_flush(
        job, start_trip_detection, read_feed(spark, data_dir), batches
    )
    return spark.read.parquet(job.path("trips"))


TRIP_SESSIONS_SQL = f"""
SELECT vehicle_id, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS readings,
       count(*) FILTER (braking_force > 3) AS hard_brake_events, avg(speed_kmh) AS mean_speed,
       max(vibration_g) AS max_vibration
FROM ({NUMBERED_TRIPS_OF_SQL.format(readings=ON_TIME_MESSAGES_SQL)}) GROUP BY vehicle_id, trip_no
"""


def start_manoeuvre_detection(
    job: StreamJob, seconds: int = 10
) -> list[StreamingQuery]:
    """Join harsh accelerations to hard brakes at most `seconds` later and append the pairs to `manoeuvres`.

    The join key includes a time bucket of that length, which limits comparisons to nearby events and reduces skew by
    spreading a high-volume vehicle across tasks.
    """
    candidate_buckets = array(
        time_bucket("ts", seconds), time_bucket("ts", seconds) + 1
    )
    accelerations_df = _event_times(job, "harsh_accel").select(
        "vehicle_id",
        col("ts").alias("accel_ts"),
        "acceleration",
        explode(candidate_buckets).alias("slot"),
    )
    brakes_df = _event_times(job, "hard_brake").select(
        col("vehicle_id").alias("braking_vehicle"),
        col("ts").alias("brake_ts"),
        "braking_force",
    )
    join_conditions = [
        col("vehicle_id") == col("braking_vehicle"),
        col("slot") == time_bucket("brake_ts", seconds),
        expr(
            f"brake_ts > accel_ts AND brake_ts <= accel_ts + INTERVAL {seconds} SECONDS"
        ),
    ]
    output_cols = (
        "vehicle_id",
        "accel_ts",
        "brake_ts",
        "acceleration",
        "braking_force",
    )
    return [
        job.append(
            accelerations_df.join(brakes_df, join_conditions).select(*output_cols),
            "manoeuvres",
        )
    ]


def stream_accel_then_brake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return aggressive manoeuvres: harsh acceleration followed by hard braking within ten seconds."""
    job = create_replay_job(spark, output_dir, "manoeuvres", settings.thresholds)
    replay_feed_and_flush(
        job, start_manoeuvre_detection, read_feed(spark, data_dir), batches
    )
    return spark.read.parquet(job.path("manoeuvres"))


ACCEL_THEN_BRAKE_SQL = f"""
SELECT a.vehicle_id, a.ts AS accel_ts, b.ts AS brake_ts, max(a.acceleration) AS acceleration,
       max(b.braking_force) AS braking_force
FROM {ON_TIME_MESSAGES_SQL} a JOIN {ON_TIME_MESSAGES_SQL} b
  ON a.vehicle_id = b.vehicle_id AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 10 SECOND
WHERE a.acceleration > 2.5 AND b.braking_force > 3 GROUP BY ALL
"""
