"""Driving reports: jerk, trip features, event episodes, hard-braking context and road surface transitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from treadline.functions.clock import MICROS_PER_SECOND
from treadline.functions.events import (
    EVENT_SIGNAL,
    STRAIN_EVENTS,
    explode_events,
    is_any_event,
    is_event,
)
from treadline.functions.labels import decode, encode, is_known_label
from treadline.operators.features import (
    EVENT_FEATURES_OF_SQL,
    VEHICLE_FEATURES_SQL,
    event_features,
    segment_features,
)
from treadline.operators.jerk import with_jerk
from treadline.operators.timeline import (
    TRIP_GAP_SECONDS,
    has_key,
    in_own_slice,
    merge_runs,
    number_trips,
    aggregate_by_timestamp,
    slice_number,
    slice_window,
    assign_overlapping_slices,
)
from treadline.schema import READING_KEY, ROAD_SURFACES, SEGMENT_KEY, SEGMENT_FEATURES
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import read_telemetry


def flag_readings(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each reading with its jerk and a flag per strain event (1, 0, or null if the signal is null)."""
    flags = (
        is_event(event, thresholds).cast("int").alias(event) for event in STRAIN_EVENTS
    )
    flagged = readings.select(*READING_KEY, "acceleration", "braking_force", *flags)
    # Vibration is the last tie-breaker and is only output as a flag, so sorting by the flag is equivalent.
    readings_with_jerk = with_jerk(
        flagged, tie_breakers=("braking_force", "high_vibration")
    )
    return readings_with_jerk.select(
        *READING_KEY, "acceleration", "jerk", *STRAIN_EVENTS
    )


def jerk_and_event_flags(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the feature table's per-second inputs: jerk, hard braking, harsh acceleration and high vibration."""
    return flag_readings(read_telemetry(spark, data_dir), settings.thresholds)


JERK_AND_EVENT_FLAGS_SQL = """
SELECT vehicle_id, ts, acceleration,
       acceleration - lag(acceleration) OVER (PARTITION BY vehicle_id ORDER BY ts NULLS FIRST,
           acceleration NULLS FIRST, braking_force NULLS FIRST, vibration_g NULLS FIRST) AS jerk,
       (braking_force > 3)::INT AS hard_brake, (acceleration > 2.5)::INT AS harsh_accel,
       (vibration_g > 2)::INT AS high_vibration
FROM telemetry
"""


def segment_trip_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute driving features per vehicle, road surface and driving style without writing a table."""
    return segment_features(read_telemetry(spark, data_dir), settings.thresholds)


SEGMENT_TRIP_FEATURES_SQL = f"SELECT {', '.join((*SEGMENT_KEY, *SEGMENT_FEATURES))} FROM ({VEHICLE_FEATURES_SQL})"


def vehicle_event_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report hard-braking, harsh-acceleration and high-vibration frequency per vehicle, in one pass with no sort."""
    return event_features(read_telemetry(spark, data_dir), settings.thresholds)


VEHICLE_EVENT_FEATURES_SQL = EVENT_FEATURES_OF_SQL.format(readings="telemetry")


def trip_features(
    readings: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_gap: int = TRIP_GAP_SECONDS,
) -> DataFrame:
    """Aggregate speed, vibration and event counts per trip. A gap of more than `max_gap` seconds ends a trip."""
    event_by_count_column = {"secs_idle": "idle"} | {
        f"{event}_events": event for event in STRAIN_EVENTS
    }
    partial_aggs = number_trips(
        readings,
        count("*").alias("readings"),
        F.max("speed_kmh").alias("max_speed"),
        *(
            F.sum(signal).alias(f"{signal}_sum")
            for signal in ("speed_kmh", "vibration_g")
        ),
        *(
            count(signal).alias(f"{signal}_n")
            for signal in ("speed_kmh", "vibration_g")
        ),
        *(
            count_if(is_event(event, thresholds)).alias(name)
            for name, event in event_by_count_column.items()
        ),
        max_gap=max_gap,
    )
    return partial_aggs.groupBy("vehicle_id", "trip_no").agg(
        F.min("start_ts").alias("trip_start"),
        F.max("end_ts").alias("trip_end"),
        F.sum("readings").alias("readings"),
        try_divide(F.sum("speed_kmh_sum"), F.sum("speed_kmh_n")).alias("mean_speed"),
        F.max("max_speed").alias("max_speed"),
        try_divide(F.sum("vibration_g_sum"), F.sum("vibration_g_n")).alias(
            "mean_vibration"
        ),
        *(F.sum(name).alias(name) for name in event_by_count_column),
    )


def per_trip_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report one row of features per trip, with trips numbered per vehicle."""
    return trip_features(read_telemetry(spark, data_dir), settings.thresholds)


# SQL template that adds a trip number to the rows of the `{readings}` relation, dropping rows with null keys.
NUMBERED_TRIPS_OF_SQL = """
SELECT *, sum(starts::INT) OVER (PARTITION BY vehicle_id ORDER BY ts)::BIGINT AS trip_no
FROM (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY vehicle_id ORDER BY ts) + INTERVAL 300 SECOND, true) AS starts
      FROM {readings} WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL)
"""

PER_TRIP_FEATURES_SQL = f"""
SELECT vehicle_id, trip_no, min(ts) AS trip_start, max(ts) AS trip_end, count(*) AS readings,
       avg(speed_kmh) AS mean_speed, max(speed_kmh) AS max_speed, avg(vibration_g) AS mean_vibration,
       count(*) FILTER (speed_kmh < 5) AS secs_idle, count(*) FILTER (braking_force > 3) AS hard_brake_events,
       count(*) FILTER (acceleration > 2.5) AS harsh_accel_events,
       count(*) FILTER (vibration_g > 2) AS high_vibration_events
FROM ({NUMBERED_TRIPS_OF_SQL.format(readings="telemetry")}) GROUP BY ALL
"""


def event_episodes(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Sessionize events at most one second apart into episodes per vehicle and event type, with peak signal values."""
    event_types = tuple(EVENT_SIGNAL)
    point_events = (
        readings.filter(has_key() & is_any_event(event_types, thresholds))
        .select(
            "vehicle_id",
            col("ts").alias("start_ts"),
            explode_events(event_types, thresholds),
        )
        .groupBy("vehicle_id", "event_type", "start_ts")
        .agg(F.max("signal_value").alias("peak"))
        .withColumns({"end_ts": col("start_ts"), "seconds": lit(1)})
    )
    return merge_runs(
        point_events,
        ["vehicle_id", "event_type"],
        max_gap=1,
        measures={"seconds": F.sum, "peak": F.max},
    )


def drive_event_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report episodes of hard braking, harsh acceleration, high vibration, speeding and idling."""
    return event_episodes(read_telemetry(spark, data_dir), settings.thresholds)


DRIVE_EVENT_EPISODES_SQL = """
WITH moments AS (
    SELECT vehicle_id, event_type, ts, max(x) AS x
    FROM (SELECT vehicle_id, ts, if(braking_force > 3, braking_force, NULL) AS hard_brake,
                 if(acceleration > 2.5, acceleration, NULL) AS harsh_accel,
                 if(vibration_g > 2, vibration_g, NULL) AS high_vibration,
                 if(speed_kmh > 100, speed_kmh, NULL) AS high_speed, if(speed_kmh < 5, speed_kmh, NULL) AS idle
          FROM telemetry WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL)
         UNPIVOT (x FOR event_type IN (hard_brake, harsh_accel, high_vibration, high_speed, idle))
    GROUP BY ALL
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY vehicle_id, event_type ORDER BY ts) + INTERVAL 1 SECOND AS starts
    FROM moments
)
SELECT vehicle_id, event_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS seconds, max(x) AS peak
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id, event_type ORDER BY ts) AS run FROM marked)
GROUP BY vehicle_id, event_type, run
"""


def braking_in_context(
    readings: DataFrame, thresholds: Thresholds = Thresholds(), window_seconds: int = 5
) -> DataFrame:
    """Return each hard-braking event with the mean speed before and after it and the last harsh acceleration time.

    The lookback for harsh acceleration is unbounded, so each slice is joined to the latest one from all earlier slices.
    """
    is_hard_brake = is_event("hard_brake", thresholds)
    harsh_ts = when(is_event("harsh_accel", thresholds), col("ts"))
    window = slice_window()

    def mean_speed(start_micros: int, end_micros: int) -> Column:
        frame = window.rangeBetween(start_micros, end_micros)
        return try_divide(F.sum("speed_sum").over(frame), F.sum("speed_n").over(frame))

    per_timestamp = aggregate_by_timestamp(
        readings,
        F.max("braking_force").alias("braking_force"),
        F.max(harsh_ts).alias("harsh_ts"),
        F.sum("speed_kmh").alias("speed_sum"),
        count("speed_kmh").alias("speed_n"),
    )
    hard_brakes = (
        assign_overlapping_slices(
            per_timestamp, look_back=window_seconds, look_ahead=window_seconds
        )
        .select(
            *READING_KEY,
            "slice",
            "braking_force",
            mean_speed(-window_seconds * MICROS_PER_SECOND, -1).alias("speed_before"),
            mean_speed(1, window_seconds * MICROS_PER_SECOND).alias("speed_after"),
            F.max("harsh_ts")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("harsh_in_slice"),
        )
        .filter(is_hard_brake & in_own_slice())
    )
    prior_slices_window = (
        Window.partitionBy("vehicle_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    harsh_accel_history = (
        readings.filter(
            has_key() & is_any_event(("hard_brake", "harsh_accel"), thresholds)
        )
        .groupBy("vehicle_id", slice_number().alias("slice"))
        .agg(F.max(harsh_ts).alias("harsh_ts"))
        .select(
            "vehicle_id",
            "slice",
            F.max("harsh_ts").over(prior_slices_window).alias("harsh_earlier"),
        )
    )
    last_harsh_ts = coalesce("harsh_in_slice", "harsh_earlier").alias(
        "last_harsh_accel_ts"
    )
    return hard_brakes.join(
        harsh_accel_history, ["vehicle_id", "slice"], "left"
    ).select(
        *READING_KEY, "braking_force", "speed_before", "speed_after", last_harsh_ts
    )


def hard_brake_context(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report surrounding speed and prior harsh acceleration per hard brake, for coaching and incident review."""
    return braking_in_context(read_telemetry(spark, data_dir), settings.thresholds)


HARD_BRAKE_CONTEXT_SQL = """
SELECT *,
    (SELECT avg(speed_kmh) FROM telemetry t
     WHERE t.vehicle_id = b.vehicle_id AND t.ts < b.ts AND t.ts >= b.ts - INTERVAL 5 SECOND) AS speed_before,
    (SELECT avg(speed_kmh) FROM telemetry t
     WHERE t.vehicle_id = b.vehicle_id AND t.ts > b.ts AND t.ts <= b.ts + INTERVAL 5 SECOND) AS speed_after,
    (SELECT max(t.ts) FROM telemetry t
     WHERE t.vehicle_id = b.vehicle_id AND t.ts < b.ts AND acceleration > 2.5) AS last_harsh_accel_ts
FROM (SELECT vehicle_id, ts, max(braking_force) AS braking_force FROM telemetry
      WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND braking_force > 3 GROUP BY ALL) b
"""


def count_surface_transitions(
    readings: DataFrame, max_gap: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Count transitions between known surfaces within trips. Timestamp ties keep the alphabetically first surface."""
    per_timestamp = aggregate_by_timestamp(
        readings.filter(is_known_label("road_surface")),
        F.min(encode("road_surface")).alias("to_code"),
    )
    transitions = (
        assign_overlapping_slices(per_timestamp, look_back=max_gap)
        .withColumn("from_code", lag("to_code").over(slice_window()))
        .withColumn("pause", col("micros") - lag("micros").over(slice_window()))
        .filter(in_own_slice() & (col("pause") <= max_gap * MICROS_PER_SECOND))
    )
    transition_counts = transitions.groupBy("from_code", "to_code").agg(
        count("*").alias("transitions"), count_distinct("vehicle_id").alias("vehicles")
    )
    return transition_counts.select(
        decode("road_surface", col("from_code")).alias("from_surface"),
        decode("road_surface", col("to_code")).alias("to_surface"),
        "transitions",
        "vehicles",
        (
            col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_code"))
        ).alias("probability"),
    )


def surface_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Markov transition probabilities between the road surfaces of consecutive readings."""
    return count_surface_transitions(read_telemetry(spark, data_dir))


SURFACE_TRANSITIONS_SQL = f"""
SELECT from_surface, to_surface, count(*) AS transitions, count(DISTINCT vehicle_id) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY from_surface) AS probability
FROM (SELECT vehicle_id, lag(surface) OVER w AS from_surface, surface AS to_surface
      FROM (SELECT vehicle_id, ts, min(road_surface) AS surface FROM telemetry
            WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL AND road_surface IN {ROAD_SURFACES} GROUP BY ALL)
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts) QUALIFY ts <= lag(ts) OVER w + INTERVAL 300 SECOND)
GROUP BY 1, 2
"""
