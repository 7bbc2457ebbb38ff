"""Per-vehicle merge-on-read tables for frequent small upserts, where each batch appends only the rows it changes."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from treadline.operators.joins import semi_join, anti_join
from treadline.sources import files
from treadline.sources.partitions import in_partitions

MAX_PARTS = 8

_MAX_LISTED_VEHICLES = 1_000


class MergeOnReadTable:
    """A table of Parquet directories (parts), oldest first, where a key's rows supersede all its rows in older parts.

    Above `most_parts` parts, the newest are compacted into one. An older part is included only once the newer ones
    together reach its size. Two manifests, written alternately, list the active parts, so batches commit atomically
    even after a crash. Directory names are reused to bound disk usage. The table supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: tuple[str, ...] = ("vehicle_id",),
        most_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.most_parts = most_parts

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or None if the table does not exist yet."""
        return self._state().get("batch")

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def rows(self) -> DataFrame:
        """Read the current snapshot. The table must exist."""
        return self._in_force(self._read(self._state()["parts"]))

    def rows_of(self, vehicles: DataFrame) -> DataFrame:
        """Read current rows for the vehicles in a materialized DataFrame, pruning row groups if there are few ids."""
        parts = self._read(self._state()["parts"])
        ids = [
            vehicle_id
            for (vehicle_id,) in vehicles.select("vehicle_id")
            .distinct()
            .head(_MAX_LISTED_VEHICLES + 1)
        ]
        if len(ids) > _MAX_LISTED_VEHICLES:
            return semi_join(self._in_force(parts), vehicles, ["vehicle_id"])
        vehicle_filter = in_partitions("vehicle_id", ids)
        return self._in_force([part.filter(vehicle_filter) for part in parts])

    def revise(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert the rows, replacing all existing rows with the same keys. Skip batches that are already applied."""
        if self.has_applied(batch_id):
            return
        state = self._state()
        parts = state.get("parts", [])
        parts = [*parts, self._write(rows, parts)]
        if len(parts) > self.most_parts:
            sizes = [part["bytes"] for part in parts]
            compact_from = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(parts) - 2,
            )
            parts = [
                *parts[:compact_from],
                self._write(self._in_force(self._read(parts[compact_from:])), parts),
            ]
        version = state.get("serial", 0) + 1
        manifest = {
            "serial": version,
            "batch": batch_id,
            "parts": parts,
            "schema": rows.schema.toNullable().jsonValue(),
        }
        files.write_note(self.spark, f"{self.path}/_state-{version % 2}.json", manifest)

    def _state(self) -> dict:
        manifests = (
            files.read_metadata(self.spark, f"{self.path}/_state-{slot}.json")
            for slot in (0, 1)
        )
        return max(
            filter(None, manifests), key=lambda manifest: manifest["serial"], default={}
        )

    def _write(self, rows: DataFrame, active_parts: list[dict]) -> dict:
        used_names = {part["name"] for part in active_parts}
        name = next(
            name
            for number in itertools.count()
            if (name := f"part-{number}") not in used_names
        )
        sorted_rows = rows.hint("rebalance", "vehicle_id").sortWithinPartitions(
            *self.key
        )
        sorted_rows.write.parquet(f"{self.path}/{name}", mode="overwrite")
        return {
            "name": name,
            "bytes": files.total_bytes(self.spark, f"{self.path}/{name}"),
        }

    def _read(self, parts: list[dict]) -> list[DataFrame]:
        reader = self.spark.read.schema(StructType.fromJson(self._state()["schema"]))
        return [reader.parquet(f"{self.path}/{part['name']}") for part in parts]

    def _in_force(self, parts: list[DataFrame]) -> DataFrame:
        """Return the latest rows per key. The base part is by far the largest, so it is filtered but never sorted."""
        base, *deltas = parts
        if not deltas:
            return base
        updates = reduce(
            DataFrame.unionByName,
            (part.withColumn("age", lit(-i)) for i, part in enumerate(deltas)),
        )
        is_latest = col("age") == F.min("age").over(Window.partitionBy(*self.key))
        latest = (
            updates.withColumn("is_latest", is_latest)
            .filter("is_latest")
            .select(*base.columns)
        )
        return anti_join(base, updates, self.key).unionByName(
            latest if deltas[1:] else deltas[0]
        )
