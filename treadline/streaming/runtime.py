"""Shared streaming runtime: job directories, exactly-once sinks, and replay of recorded data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from treadline.session import session_defaults
from treadline.settings import Thresholds
from treadline.sources import files
from treadline.sources.batch_log import BatchLog
from treadline.sources.revised_table import MergeOnReadTable
from treadline.sources.workspace import resolve_output_dir

# By default, Spark silently skips files modified more than a week before the newest file.
_LANDING_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "3650d"}

_STATE_DEFAULTS = {
    # Keep state off-heap and checkpoint only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally to mitigate skew, since the shuffle sends all of a vehicle's readings to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Input and output paths, event thresholds and trigger settings for a streaming job.

    If `every` is set (e.g. "30 seconds"), the job keeps running at that trigger interval. Otherwise, it processes the
    available data and stops. Both modes resume from the checkpoints under `output_dir` and process any backlog in
    micro-batches of `batch_bytes`.
    """

    spark: SparkSession
    landing: str
    output_dir: str
    thresholds: Thresholds = Thresholds()
    every: str | None = None
    batch_bytes: int | None = 8 << 30

    def reader(self) -> DataStreamReader:
        """Return a stream reader for the landing directory that reads files in modification time order."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        return self.spark.readStream.options(**_LANDING_OPTIONS, **rate_limit_options)

    def path(self, table: str) -> str:
        """Return the path of a table under the job's output directory."""
        return f"{self.output_dir}/{table}"

    def vehicle_table(self, table: str, *extra_key_cols: str) -> MergeOnReadTable:
        """Return a merge-on-read table keyed by `vehicle_id` and any extra key columns."""
        return MergeOnReadTable(
            self.spark, self.path(table), ("vehicle_id", *extra_key_cols)
        )

    def log(self, table: str) -> BatchLog:
        """Return the append-only batch log for a table."""
        return BatchLog(self.spark, self.path(table))

    def append(self, df: DataFrame, table: str, *partition_cols: str) -> StreamingQuery:
        """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
        writer = (
            df.writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", self.path(table))
        )
        return self._start(writer, table)

    def each_batch(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. `process_batch` must be idempotent, as the last batch may be retried."""
        return self._start(df.writeStream.foreachBatch(process_batch), name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        cores = self.spark.sparkContext.defaultParallelism
        with session_defaults(
            self.spark, {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": cores}
        ):
            return (
                writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .trigger(**trigger)
                .start()
            )


QueryStarter = Callable[[StreamJob], list[StreamingQuery]]


def create_replay_job(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    thresholds: Thresholds = Thresholds(),
) -> StreamJob:
    """Create a job for `replay`, with its landing directory inside its output directory.

    Files within a delivery are unordered, so each delivery is processed as a single micro-batch.
    """
    job_dir = resolve_output_dir(spark, output_dir, name)
    return StreamJob(spark, f"{job_dir}/landing", job_dir, thresholds, batch_bytes=None)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while active_queries := [
            query for query in queries if not query.awaitTermination(0.01)
        ]:
            active_queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()


def _list_delivered_folders(job: StreamJob) -> list[str]:
    folders = (f"{job.landing}/delivery-{index:05d}" for index in count())
    return list(takewhile(partial(files.is_complete, job.spark), folders))


def read_delivered_rows(job: StreamJob, source_df: DataFrame) -> DataFrame:
    """Read all rows that previous replays of `source_df` wrote to the landing directory."""
    folders = _list_delivered_folders(job)
    return (
        job.spark.read.schema(source_df.schema).parquet(*folders)
        if folders
        else source_df.limit(0)
    )


def replay(
    job: StreamJob, start_queries: QueryStarter, deliveries: Sequence[DataFrame]
) -> None:
    """Write each delivery to a new Parquet landing folder and run the job until idle after each write.

    The job stops and resumes between deliveries. If there are none, it only processes the existing backlog.
    """

    def run_until_idle(is_last: bool) -> None:
        # Results finalized by a delivery are emitted in the next one's batch, so only the last needs a no-data batch.
        with session_defaults(
            job.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": is_last}
        ):
            queries = start_queries(job)
        await_all(queries)

    num_delivered = len(_list_delivered_folders(job))
    for index, delivery_df in enumerate(deliveries):
        if index:
            run_until_idle(is_last=False)
        delivery_df.write.parquet(
            f"{job.landing}/delivery-{num_delivered + index:05d}", mode="overwrite"
        )
    run_until_idle(is_last=True)


def replay_remaining(
    job: StreamJob,
    start_queries: QueryStarter,
    source_df: DataFrame,
    key_cols: list[str],
    split_deliveries: Callable[[DataFrame], list[DataFrame]],
) -> None:
    """Replay only the undelivered rows of `source_df`, so that reruns are incremental."""
    new_df = source_df.join(
        read_delivered_rows(job, source_df).select(*key_cols), key_cols, "left_anti"
    ).select(*source_df.columns)
    replay(
        job,
        start_queries,
        (
            []
            if _list_delivered_folders(job) and new_df.isEmpty()
            else split_deliveries(new_df)
        ),
    )
