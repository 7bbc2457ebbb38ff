"""Append-only Parquet tables written in batches. Appending a batch again overwrites it, so replays are idempotent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StructType

from treadline.sources.partitions import overwrite_partitions, read_partitions


class BatchLog:
    """A table partitioned by `date` and then by batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write the rows under the given batch ID."""
        batch_df = df.hint("rebalance", "date").withColumn("batch", lit(batch_id))
        overwrite_partitions(batch_df, self.path, "date", "batch")

    def read(
        self, schema: StructType, dates: list[date | None] | None = None
    ) -> DataFrame:
        """Read the columns in `schema` plus `batch` from the given date partitions, or from all by default."""
        read_schema = StructType(list(schema)).add("batch", LongType())
        return read_partitions(self.spark, self.path, read_schema, "date", dates)

    def rows(self, schema_ddl: str) -> DataFrame:
        """Read all rows using a DDL schema string, without the `batch` column."""
        return self.read(StructType.fromDDL(schema_ddl)).drop("batch")

    def last_batch(self) -> int:
        """Return the highest batch ID that has rows, or -1 if the table is empty."""
        return (
            self.read(StructType().add("date", "date"))
            .agg(coalesce(F.max("batch"), lit(-1)))
            .first()[0]
        )

    def unseen(self, batch_id: int, messages: DataFrame) -> DataFrame:
        """Deduplicate messages and drop those whose ID was stored by an earlier batch.

        Duplicates share the same date, so only the incoming messages' date partitions are scanned, however late they
        arrive. IDs roughly follow arrival order, so the ID range filter also skips most files in those partitions.
        """
        id_ranges = (
            messages.groupBy("date")
            .agg(F.min("message_id"), F.max("message_id"))
            .collect()
        )
        if not id_ranges:
            return messages
        dates, min_ids, max_ids = zip(*id_ranges)
        stored_df = self.read(messages.select("message_id", "date").schema, list(dates))
        seen_df = stored_df.filter(
            (col("batch") < batch_id)
            & col("message_id").between(min(min_ids), max(max_ids))
        )
        return messages.distinct().join(seen_df, "message_id", "left_anti")
