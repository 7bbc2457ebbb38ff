"""Per-vehicle streams that accept arbitrarily late data: event rates, wear indices, and events enriched with wear.

State never expires, so it is stored in date-partitioned Parquet tables to avoid unbounded state store growth. Each
micro-batch reads only the affected hours and vehicles, and appends only the changed rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from treadline.functions.clock import utc_date
from treadline.functions.events import (
    STRAIN_EVENTS,
    event_rates,
    explode_events,
    is_any_event,
)
from treadline.operators.features import EVENT_FEATURES_OF_SQL, event_features
from treadline.operators.joins import salted_left_join
from treadline.operators.messages import ARRIVAL_ORDER, latest_per_key
from treadline.operators.timeline import (
    time_range_filter,
    has_key,
    slice_number,
    get_vehicle_slices,
    filter_to_slices,
)
from treadline.operators.wear import (
    WEAR_OF_SQL,
    WEAR_SIGNALS,
    WEAR_TOTALS,
    wear_from_totals,
    wear_totals,
)
from treadline.schema import EVENT_COUNTS, READING_KEY
from treadline.settings import Settings
from treadline.sources.partitions import get_partition_values
from treadline.sources.tables import read_feed, read_stored_targets
from treadline.sources.workspace import materialized
from treadline.streaming.feed import messages, replay_feed
from treadline.streaming.runtime import StreamJob, create_replay_job

# Maps each event type to the wear index of the affected component.
WEAR_INDEX_BY_EVENT = {
    "hard_brake": "brake_wear_idx",
    "harsh_accel": "engine_stress_idx",
    "high_vibration": "suspension_wear_idx",
}
_EVENT_SIGNALS = ("braking_force", "acceleration", "vibration_g")


def _messages_with_arrival_date(job: StreamJob) -> DataFrame:
    return messages(job).select(
        "message_id",
        *READING_KEY,
        *_EVENT_SIGNALS,
        utc_date("received_at").alias("date")
    )


def start_event_counting(job: StreamJob) -> list[StreamingQuery]:
    """Upsert per-vehicle event counts and rates into `event_features`, counting each message exactly once."""
    message_log = job.log("counted_messages")
    features_table = job.vehicle_table("event_features")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if features_table.has_applied(batch_id):
            return
        with materialized(message_log.unseen(batch_id, batch_df)) as new_df:
            message_log.append(batch_id, new_df.select("message_id", "date"))
            counts_df = event_features(new_df, job.thresholds)
            if features_table.last_batch() is not None:
                counts_df = counts_df.unionByName(features_table.rows_of(new_df))
            sum_exprs = (
                F.sum(name).alias(name) for name in (*EVENT_COUNTS, "total_seconds")
            )
            features_table.revise(
                batch_id,
                counts_df.groupBy("vehicle_id")
                .agg(*sum_exprs)
                .select("*", *event_rates()),
            )

    return [
        job.each_batch(
            _messages_with_arrival_date(job).filter(col("vehicle_id").isNotNull()),
            "event_features",
            process_batch,
        )
    ]


def stream_event_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return each vehicle's running counts and rates of hard braking, harsh acceleration and high vibration."""
    job = create_replay_job(spark, output_dir, "event-features", settings.thresholds)
    replay_feed(job, start_event_counting, read_feed(spark, data_dir), batches)
    return job.vehicle_table("event_features").rows()


LIVE_EVENT_FEATURES_SQL = EVENT_FEATURES_OF_SQL.format(
    readings="(SELECT DISTINCT * FROM telemetry_feed WHERE vehicle_id IS NOT NULL)"
)


def start_wear_tracking(job: StreamJob) -> list[StreamingQuery]:
    """Upsert per-vehicle wear indices into `wear`, using the latest message per vehicle and timestamp.

    Each micro-batch recomputes the totals of the affected vehicle-hours, so corrections do not accumulate rounding
    error, and then sums the hourly totals for each affected vehicle.
    """
    version_log = job.log("reading_versions")
    wear_table = job.vehicle_table("wear")
    hourly_table = job.vehicle_table("hourly_totals", "slice")
    readings_df = (
        messages(job)
        .filter(has_key())
        .select(
            *READING_KEY, *ARRIVAL_ORDER, *WEAR_SIGNALS, utc_date("ts").alias("date")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not wear_table.has_applied(batch_id):
            version_log.append(batch_id, batch_df)
            with materialized(get_vehicle_slices(batch_df)) as slices_df:
                recompute_wear(slices_df, batch_id)

    def recompute_wear(slices_df: DataFrame, batch_id: int) -> None:
        versions_df = (
            version_log.read(
                readings_df.schema, get_partition_values(slices_df, "date")
            )
            .filter(time_range_filter(slices_df))
            .drop("batch")
        )
        latest_df = latest_per_key(filter_to_slices(versions_df, slices_df)).withColumn(
            "slice", slice_number()
        )
        hourly_table.revise(
            batch_id,
            latest_df.groupBy(*hourly_table.key).agg(*wear_totals(job.thresholds)),
        )
        totals_df = (
            hourly_table.rows_of(slices_df)
            .groupBy("vehicle_id")
            .agg(*(F.sum(name).alias(name) for name in WEAR_TOTALS))
        )
        wear_table.revise(
            batch_id,
            totals_df.select("vehicle_id", "total_seconds", *wear_from_totals()),
        )

    return [job.each_batch(readings_df, "wear", process_batch)]


def stream_wear_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return each vehicle's current wear indices from the feed, with corrections replacing the original readings."""
    job = create_replay_job(spark, output_dir, "wear", settings.thresholds)
    replay_feed(job, start_wear_tracking, read_feed(spark, data_dir), batches)
    return job.vehicle_table("wear").rows()


LIVE_WEAR_SQL = WEAR_OF_SQL.format(
    keys="vehicle_id",
    readings="""(SELECT DISTINCT ON (vehicle_id, ts) * FROM telemetry_feed WHERE ts IS NOT NULL
                 ORDER BY received_at DESC, message_id DESC)""",
)


def start_event_enrichment(job: StreamJob, targets: DataFrame) -> list[StreamingQuery]:
    """Append strain events to `events`, enriched with the stored archetype and the affected component's wear index."""
    event_log = job.log("events")
    wear_exprs = (
        when(col("event_type") == event, col(wear_col))
        for event, wear_col in WEAR_INDEX_BY_EVENT.items()
    )
    stored_wear = coalesce(*wear_exprs).alias("stored_wear")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = event_log.unseen(batch_id, batch_df)
        events_df = new_df.select(
            "message_id",
            *READING_KEY,
            "date",
            explode_events(STRAIN_EVENTS, job.thresholds)
        )
        enriched_df = salted_left_join(events_df, targets, "vehicle_id", "message_id")
        event_log.append(
            batch_id,
            enriched_df.select(*events_df.columns, "predicted_archetype", stored_wear),
        )

    return [
        job.each_batch(
            _messages_with_arrival_date(job).filter(
                is_any_event(STRAIN_EVENTS, job.thresholds)
            ),
            "events",
            process_batch,
        )
    ]


def stream_event_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Return driving events enriched with component wear, so that events on worn parts can be prioritized."""
    job = create_replay_job(spark, output_dir, "event-enrichment", settings.thresholds)
    start_queries = partial(
        start_event_enrichment, targets=read_stored_targets(spark, data_dir)
    )
    replay_feed(job, start_queries, read_feed(spark, data_dir), batches)
    return job.log("events").rows(
        "message_id long, event_type string, vehicle_id string, ts timestamp, signal_value double,"
        " predicted_archetype string, stored_wear double"
    )


ENRICHED_EVENTS_SQL = """
WITH joined AS (SELECT DISTINCT * FROM telemetry_feed LEFT JOIN stored_targets USING (vehicle_id))
SELECT message_id, 'hard_brake' AS event_type, vehicle_id, ts, braking_force AS signal_value, predicted_archetype,
       brake_wear_idx AS stored_wear FROM joined WHERE braking_force > 3
UNION ALL SELECT message_id, 'harsh_accel', vehicle_id, ts, acceleration, predicted_archetype, engine_stress_idx
FROM joined WHERE acceleration > 2.5
UNION ALL SELECT message_id, 'high_vibration', vehicle_id, ts, vibration_g, predicted_archetype, suspension_wear_idx
FROM joined WHERE vibration_g > 2
"""
