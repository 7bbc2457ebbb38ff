"""Partitioned Parquet tables with idempotent updates, so a retry after a crash neither loses nor duplicates rows.

The tables are plain Parquet directories that work with any reader. Each supports one writer at a time.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from treadline.session import session_defaults
from treadline.sources import files
from treadline.sources.partitions import (
    overwrite_partitions,
    get_partition_values,
    read_partitions,
)
from treadline.sources.workspace import ScratchDir, materialized

# Each publish task sorts its rows by partition, which takes about ten times their Parquet size.
_STAGED_SPLIT_BYTES = 32 * 2**20


class MergeTable:
    """A table that merges each named change exactly once, rewriting only the affected partitions.

    Merged partitions are fully written to a staging directory before any existing partition is overwritten. A change
    interrupted before that point is recomputed; one interrupted after it is recovered from the staging directory.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str):
        self.spark = spark
        self.path = path
        self.partition = partition
        self._journal = f"{path}/_changes"

    def exists(self) -> bool:
        """Return whether the table has been created or fully seeded."""
        return self._note("schema") is not None

    def read(self, partitions: list[Any] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column. The table must exist."""
        return read_partitions(
            self.spark, self.path, self._schema(), self.partition, partitions
        )

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        if not self.exists():
            self._write_note(
                "schema", self.placed(template_df).schema.toNullable().jsonValue()
            )

    def seed(self, rows: DataFrame, is_gathered: bool = False) -> None:
        """Load initial rows unless the table exists. Set `is_gathered` to skip rebalancing pre-partitioned rows."""
        if not self.exists():
            partitioned = (
                self.placed(rows)
                if is_gathered
                else self.placed(rows).hint("rebalance", self.partition)
            )
            overwrite_partitions(partitioned, self.path, self.partition)
            self.create(rows)

    def has_applied(self, change: str) -> bool:
        """Finish publishing any interrupted change, then return whether `change` has been applied."""
        pending = self._note("pending")
        if pending and not self._note(f"applied/{pending['change']}"):
            self._publish(**pending)
        return self._note(f"applied/{change}") is not None

    def merge(
        self,
        change: str,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Materialize `updates` once and overwrite the affected partitions with `merge_fn(existing, updates)`."""
        if self.has_applied(change):
            return
        self.create(updates)
        with materialized(self.placed(updates)) as rows:
            self.rewrite(
                change,
                get_partition_values(rows, self.partition),
                lambda existing: merge_fn(existing, rows),
            )

    def rewrite(
        self,
        change: str,
        partitions: list[Any],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite partitions of an existing table with `transform_fn(existing)`, which must leave none empty."""
        if self.has_applied(change) or not partitions:
            return
        staging = ScratchDir(self.spark, self._journal)
        updated = self.gathered(transform_fn(self.read(partitions)))
        updated.write.option("parquet.block.size", _STAGED_SPLIT_BYTES).parquet(
            staging.path
        )
        self._write_note("pending", {"change": change, "staged": staging.path})
        self._publish(change, staging.path)
        staging.discard()

    def placed(self, rows: DataFrame) -> DataFrame:
        """Return the rows with their partition column. The base class assumes that they already have it."""
        return rows

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition updated rows for staging. This is a no-op in the base class to avoid shuffling unchanged rows."""
        return rows

    def _publish(self, change: str, staged: str) -> None:
        with session_defaults(
            self.spark, {"spark.sql.files.maxPartitionBytes": _STAGED_SPLIT_BYTES}
        ):
            overwrite_partitions(
                self.spark.read.schema(self._schema()).parquet(staged),
                self.path,
                self.partition,
            )
        self._write_note(f"applied/{change}", {"change": change})

    def _schema(self) -> StructType:
        return StructType.fromJson(self._note("schema"))

    def _note(self, name: str) -> dict | None:
        return files.read_metadata(self.spark, f"{self._journal}/{name}.json")

    def _write_note(self, name: str, metadata: dict) -> None:
        files.write_note(self.spark, f"{self._journal}/{name}.json", metadata)


class VehicleTable(MergeTable):
    """A `MergeTable` of per-vehicle totals or features, partitioned by a hash of the vehicle id.

    With more `buckets`, a small change reads and rewrites less data. The bucket count defaults to the cluster's core
    count. It is fixed on first use and stored in the table metadata.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path, "bucket")
        if self._note("layout") is None:
            self._write_note(
                "layout", {"buckets": buckets or spark.sparkContext.defaultParallelism}
            )
        self._bucket = pmod(
            xxhash64("vehicle_id"), lit(self._note("layout")["buckets"])
        ).cast("int")

    def rows(self) -> DataFrame:
        """Read the table without the partition column."""
        return self.read().drop("bucket")

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the `bucket` partition column."""
        return rows.withColumn("bucket", self._bucket)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by bucket to avoid small files, since joins on vehicle spread every bucket across all tasks."""
        return rows.hint("rebalance", "bucket")
