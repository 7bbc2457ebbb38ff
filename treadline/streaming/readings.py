"""Streaming jobs that output readings: CSV ingestion, feed deduplication, jerk and road surface prediction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from treadline.functions.clock import utc_date
from treadline.models.classifier import Classifier
from treadline.models.specs import ROAD_SURFACE
from treadline.operators.jerk import with_jerk_per_instant
from treadline.operators.messages import ARRIVAL_ORDER, earliest_per_key
from treadline.schema import (
    DATED_TELEMETRY,
    FEED,
    READING_COLUMNS,
    READING_KEY,
    UPLOAD_LINES,
)
from treadline.settings import Settings
from treadline.sources import csv_files
from treadline.sources.tables import (
    read_feed,
    read_parquet,
    read_telemetry,
    read_uploads,
)
from treadline.sources.workspace import materialized
from treadline.streaming.feed import (
    ON_TIME_MESSAGES_SQL,
    is_on_time,
    messages,
    on_time_messages,
    replay_feed,
    replay_feed_and_flush,
)
from treadline.streaming.runtime import StreamJob, create_replay_job, replay_remaining


def start_csv_ingest(job: StreamJob, archived: bool = False) -> list[StreamingQuery]:
    """Append each landed CSV file exactly once to `readings`, partitioned by date, with its path as `file_id`.

    Listing millions of small uploads is slow. With `archived`, the job instead reads uploads bundled into Parquet
    files of numbered lines, which already have a `file_id`.
    """
    reader = job.reader()
    if archived:
        lines = csv_files.drop_header_lines(
            reader.schema(UPLOAD_LINES).parquet(job.landing)
        )
    else:
        lines = csv_files.read_data_lines(reader, job.landing)
    readings = csv_files.parse_readings(
        lines.withColumn("file_id", col("file_id").cast("string")), "file_id"
    )
    return [job.append(readings, "readings", "date")]


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Ingest the uploads as whole files in arbitrary order and return a per-date summary of the resulting table."""
    job = create_replay_job(spark, output_dir, "csv-ingest")
    lines = read_uploads(spark, data_dir)
    batch_index = pmod(xxhash64("file_id"), lit(batches))
    start_fn = partial(start_csv_ingest, archived=True)
    key = ["file_id", "line_no"]
    replay_remaining(
        job,
        start_fn,
        lines,
        key,
        lambda pending: [pending.filter(batch_index == i) for i in range(batches)],
    )
    readings = read_parquet(
        spark,
        job.path("readings"),
        StructType(list(DATED_TELEMETRY)).add("file_id", "string"),
    )
    return readings.groupBy("date").agg(
        count("*").alias("readings"),
        count_distinct("file_id").alias("files"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_if(least(*map(isnotnull, READING_COLUMNS))).alias("complete_readings"),
        avg("speed_kmh").alias("mean_speed"),
    )


INGESTED_DAYS_SQL = f"""
SELECT ts::DATE AS date, count(*) AS readings, count(DISTINCT file_id) AS files, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER ({" AND ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)}) AS complete_readings,
       avg(speed_kmh) AS mean_speed
FROM ({csv_files.PARSED_LINES_SQL}) WHERE line_no <> 1 GROUP BY ALL
"""


def start_deduplication(job: StreamJob) -> list[StreamingQuery]:
    """Append the first on-time message per vehicle and `ts` to `readings`, and late or null-key ones to `set_aside`."""
    deduplicated = earliest_per_key(on_time_messages(job)).withColumn(
        "date", utc_date("ts")
    )
    return [
        job.append(deduplicated, "readings", "date"),
        job.append(messages(job).filter(~is_on_time()), "set_aside"),
    ]


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Deduplicate the at-least-once feed to exactly one reading per vehicle and timestamp."""
    job = create_replay_job(spark, output_dir, "deduplication")
    replay_feed_and_flush(job, start_deduplication, read_feed(spark, data_dir), batches)
    return read_parquet(spark, job.path("readings"), FEED).select(*FEED.names)


FIRST_MESSAGES_SQL = f"""
SELECT DISTINCT ON (vehicle_id, ts) * FROM {ON_TIME_MESSAGES_SQL} ORDER BY received_at, message_id
"""


def start_jerk(job: StreamJob) -> list[StreamingQuery]:
    """Append each on-time reading's jerk to the `jerk` table.

    Readings are buffered until the watermark passes them, so micro-batches follow event-time order. The only history
    a batch needs is each vehicle's latest reading, which is stored in the `last_readings` table.
    """
    jerk_log = job.log("jerk")
    last_readings = job.vehicle_table("last_readings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch commits its state, so it must be evaluated exactly once and in full.
        with materialized(batch_df) as readings:
            if not last_readings.has_applied(batch_id) and not readings.isEmpty():
                write_batch(readings, batch_id)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        previous = (
            readings.limit(0)
            if last_readings.last_batch() is None
            else last_readings.rows_of(readings)
        )
        previous = previous.withColumn("published", lit(True))
        jerk_df = with_jerk_per_instant(
            readings.unionByName(previous, allowMissingColumns=True)
        )
        jerk_log.append(
            batch_id,
            jerk_df.filter(isnull("published"))
            .drop("published")
            .withColumn("date", utc_date("ts")),
        )
        latest_aggs = F.max("ts").alias("ts"), max_by("acceleration", "ts").alias(
            "acceleration"
        )
        last_readings.revise(batch_id, readings.groupBy("vehicle_id").agg(*latest_aggs))

    deduplicated = earliest_per_key(
        on_time_messages(job).select(*READING_KEY, *ARRIVAL_ORDER, "acceleration")
    ).drop(*ARRIVAL_ORDER)
    return [job.each_batch(deduplicated, "jerk", process_batch)]


def stream_jerk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Compute jerk on the streamed feed in event-time order rather than arrival order."""
    job = create_replay_job(spark, output_dir, "jerk")
    replay_feed_and_flush(job, start_jerk, read_feed(spark, data_dir), batches)
    return job.log("jerk").rows(
        "vehicle_id string, ts timestamp, acceleration double, jerk double"
    )


LIVE_JERK_SQL = f"""
SELECT vehicle_id, ts, acceleration, acceleration - lag(acceleration) OVER (PARTITION BY vehicle_id ORDER BY ts) AS jerk
FROM ({FIRST_MESSAGES_SQL})
"""


def start_surface_scoring(job: StreamJob, model: Classifier) -> list[StreamingQuery]:
    """Append each message's predicted road surface to `surfaces`, partitioned by arrival date."""
    surface_log = job.log("surfaces")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.predict(surface_log.unseen(batch_id, batch_df))
        surface_log.append(
            batch_id,
            scored.select(
                "message_id", *READING_KEY, "road_surface", "predicted_surface", "date"
            ),
        )

    input_cols = (
        "message_id",
        *READING_KEY,
        "road_surface",
        *ROAD_SURFACE.inputs,
        utc_date("received_at").alias("date"),
    )
    return [
        job.each_batch(messages(job).select(*input_cols), "surfaces", process_batch)
    ]


def stream_surface_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Train the road surface model on all labelled telemetry, then score every message in the feed."""
    job = create_replay_job(spark, output_dir, "surface-scoring")
    models_dir = job.path("models")
    # A resumed stream reuses the model that it started with.
    if not Classifier.is_saved(spark, models_dir, ROAD_SURFACE):
        Classifier.fit(ROAD_SURFACE, read_telemetry(spark, data_dir), settings).save(
            spark, models_dir
        )
    start_fn = partial(
        start_surface_scoring,
        model=Classifier.load(spark, models_dir, ROAD_SURFACE, in_bulk=True),
    )
    replay_feed(job, start_fn, read_feed(spark, data_dir), batches)
    schema_ddl = "message_id long, vehicle_id string, ts timestamp, road_surface string, predicted_surface string"
    return job.log("surfaces").rows(schema_ddl)
