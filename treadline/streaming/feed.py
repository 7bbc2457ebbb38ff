"""Read the gateway feed as a stream of Parquet files.

Jobs that process in event-time order accept messages up to ten minutes late and then emit results. To flush the last
results without waiting for more vehicle data, a gateway may send a heartbeat: a row with a null `message_id`, an empty
`vehicle_id` and the gateway's current time as `ts` and `received_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros, when

from treadline.errors import ClosedReplayError
from treadline.functions.clock import MICROS_PER_SECOND, micros_between
from treadline.operators.messages import split_by_arrival
from treadline.schema import FEED
from treadline.streaming.runtime import (
    QueryStarter,
    StreamJob,
    read_delivered_rows,
    replay_remaining,
)

ON_TIME_SECONDS = 600


def _read_landing_stream(job: StreamJob) -> DataFrame:
    return job.reader().schema(FEED).parquet(job.landing)


def messages(job: StreamJob) -> DataFrame:
    """Stream all delivered messages, including late ones but excluding heartbeats."""
    return _read_landing_stream(job).filter(col("message_id").isNotNull())


def is_on_time() -> Column:
    """Return a never-null predicate for messages that have a `vehicle_id` and arrived within ten minutes after `ts`."""
    within_limit = micros_between("ts", "received_at").between(
        0, ON_TIME_SECONDS * MICROS_PER_SECOND
    )
    return col("vehicle_id").isNotNull() & coalesce(within_limit, lit(False))


def on_time_messages(job: StreamJob, condition: Column | None = None) -> DataFrame:
    """Stream on-time messages matching `condition`, with a watermark on `ts`. They must land in `received_at` order.

    Lateness is evaluated per message and the watermark delay is one second longer, so the watermark only evicts state
    and never drops rows. This makes results independent of micro-batch boundaries.
    """
    predicate = (
        col("message_id").isNotNull()
        if condition is None
        else col("message_id").isNotNull() & condition
    )
    watermarked = (
        _read_landing_stream(job)
        .filter(is_on_time())
        .withWatermark("ts", f"{ON_TIME_SECONDS + 1} seconds")
    )
    # Referencing `ts` blocks pushdown below the watermark, so heartbeats and filtered-out messages still advance it.
    return watermarked.filter(when(predicate, col("ts")).isNotNull())


def build_final_heartbeat(recorded_feed: DataFrame) -> DataFrame:
    """Build a heartbeat one hour after the last message to close every window opened by the recorded feed."""
    heartbeat_ts = F.max("received_at") + expr("INTERVAL 1 HOUR")
    heartbeat = recorded_feed.agg(
        heartbeat_ts.alias("received_at"),
        heartbeat_ts.alias("ts"),
        lit("").alias("vehicle_id"),
    )
    return recorded_feed.limit(0).unionByName(heartbeat, allowMissingColumns=True)


def replay_feed(
    job: StreamJob, start_fn: QueryStarter, recorded_feed: DataFrame, num_batches: int
) -> None:
    """Replay the undelivered part of a recorded feed through a job that reads `messages`, batched by arrival time."""
    replay_remaining(
        job,
        start_fn,
        recorded_feed,
        ["message_id"],
        lambda pending: split_by_arrival(pending, num_batches),
    )


def replay_feed_and_flush(
    job: StreamJob, start_fn: QueryStarter, recorded_feed: DataFrame, num_batches: int
) -> None:
    """Like `replay_feed`, but for a job that reads `on_time_messages`. A final heartbeat flushes all results.

    Emitted results cannot be retracted, so a later replay rejects new messages received before that heartbeat.
    """

    def split_into_batches(pending: DataFrame) -> list[DataFrame]:
        (max_received_at,) = (
            read_delivered_rows(job, recorded_feed)
            .agg(F.max(unix_micros("received_at")))
            .first()
        )
        if (
            max_received_at is not None
            and not pending.filter(
                unix_micros("received_at") < max_received_at
            ).isEmpty()
        ):
            raise ClosedReplayError(
                f"The feed has new messages for a time whose results in {job.output_dir} are final."
                " Replay it into a new folder, or run the job as a live stream."
            )
        *earlier_batches, last_batch = split_by_arrival(pending, num_batches)
        return [
            *earlier_batches,
            last_batch.unionByName(build_final_heartbeat(pending)),
        ]

    replay_remaining(job, start_fn, recorded_feed, ["message_id"], split_into_batches)


ON_TIME_MESSAGES_SQL = """(
    SELECT DISTINCT * FROM telemetry_feed
    WHERE vehicle_id IS NOT NULL AND received_at BETWEEN ts AND ts + INTERVAL 600 SECOND)"""
