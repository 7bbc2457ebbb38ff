"""Incremental refresh of the feature table from batches of new and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from treadline.functions.clock import utc_date
from treadline.operators.features import (
    FEATURES_OF_SQL,
    features_from_summaries,
    slice_summaries,
)
from treadline.operators.messages import split_by_arrival
from treadline.operators.timeline import (
    time_range_filter,
    get_slice_buckets,
    split_by_slice_buckets,
    get_vehicle_slices,
    filter_to_slices,
)
from treadline.schema import DATED_TELEMETRY
from treadline.settings import Settings, Thresholds
from treadline.sources.batch_log import BatchLog
from treadline.sources.partitions import in_partitions, get_partition_values
from treadline.sources.revised_table import MergeOnReadTable
from treadline.sources.tables import read_feed, read_telemetry
from treadline.sources.workspace import materialized, resolve_output_dir

# Batch ID reserved for the initial load of historical readings.
_HISTORY_BATCH_ID = -1


class FeatureRefresher:
    """Maintains the feature table over a fixed history of readings plus all messages applied since.

    Summaries per vehicle and hour are stored alongside the features. A batch recomputes only the affected hours
    and rebuilds its vehicles' rows from the summaries, which avoids re-sorting any vehicle's history.
    It appends the changed rows and reads only the historical dates or row groups that overlap those hours.
    """

    def __init__(
        self, history: DataFrame, output_dir: str, thresholds: Thresholds = Thresholds()
    ):
        spark = history.sparkSession
        self.history = (
            history
            if "date" in history.columns
            else history.withColumn("date", utc_date("ts"))
        )
        self.thresholds = thresholds
        self.messages = BatchLog(spark, f"{output_dir}/applied_messages")
        self.summaries = MergeOnReadTable(
            spark, f"{output_dir}/slice_summaries", ("vehicle_id", "slice")
        )
        self.features = MergeOnReadTable(spark, f"{output_dir}/vehicle_features")

    def seed(self) -> None:
        """Initialize the feature table from the history, unless it is already seeded."""
        if not self.features.has_applied(_HISTORY_BATCH_ID):
            self.summaries.revise(
                _HISTORY_BATCH_ID, slice_summaries(self.history, self.thresholds)
            )
            self.features.revise(
                _HISTORY_BATCH_ID,
                features_from_summaries(self.summaries.rows()).drop("readings"),
            )

    def apply(self, batch_id: int, messages: DataFrame) -> None:
        """Add one reading per message not seen in an earlier batch. Batch IDs start at 0; a replay is a no-op."""
        if not self.features.has_applied(batch_id):
            self.messages.append(
                batch_id,
                self.messages.unseen(
                    batch_id, messages.withColumn("date", utc_date("ts"))
                ),
            )
            self._refresh(batch_id, messages)

    def catch_up(self, feed: DataFrame, batches: int) -> None:
        """Complete any interrupted batch, then apply all unprocessed messages from the feed."""
        last_logged_id = self.messages.last_batch()
        if not self.features.has_applied(last_logged_id):
            self._refresh(
                last_logged_id,
                self.messages.read(DATED_TELEMETRY).filter(
                    col("batch") == last_logged_id
                ),
            )
        unprocessed = feed.join(
            self.messages.rows("message_id long"), "message_id", "left_anti"
        )
        if not unprocessed.isEmpty():
            for batch_id, messages in enumerate(
                split_by_arrival(unprocessed, batches), self.features.last_batch() + 1
            ):
                self.apply(batch_id, messages)

    def readings_in(self, slices: DataFrame, batch_id: int) -> DataFrame:
        """Return the readings in the given materialized slices, from the history and all batches through `batch_id`."""
        dates = get_partition_values(slices, "date")
        logged = (
            self.messages.read(DATED_TELEMETRY, dates)
            .filter(col("batch") <= batch_id)
            .drop("batch")
        )
        historical = self.history.filter(in_partitions("date", dates)).select(
            *logged.columns
        )
        candidates, _ = split_by_slice_buckets(
            historical.unionByName(logged).filter(time_range_filter(slices)),
            get_slice_buckets(slices),
        )
        return filter_to_slices(candidates, slices)

    def _refresh(self, batch_id: int, messages: DataFrame) -> None:
        with materialized(get_vehicle_slices(messages)) as slices, materialized(
            self.readings_in(slices, batch_id)
        ) as readings:
            self.summaries.revise(batch_id, slice_summaries(readings, self.thresholds))
            self.features.revise(
                batch_id,
                features_from_summaries(self.summaries.rows_of(slices)).drop(
                    "readings"
                ),
            )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    batches: int = 2,
) -> DataFrame:
    """Build the feature table from the telemetry, apply the feed in batches, and return the result.

    A rerun with the same output directory applies only the messages added to the feed since the last run.
    """
    job_dir = resolve_output_dir(spark, output_dir, "feature-refresh")
    refresher = FeatureRefresher(
        read_telemetry(spark, data_dir), job_dir, settings.thresholds
    )
    refresher.seed()
    refresher.catch_up(read_feed(spark, data_dir), batches)
    return refresher.features.rows()


REFRESHED_FEATURES_SQL = FEATURES_OF_SQL.format(
    readings="(FROM telemetry UNION ALL BY NAME SELECT DISTINCT * FROM telemetry_feed)"
)
