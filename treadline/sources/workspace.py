"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results live there rather than on executors, so a job survives the loss of any executor.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from treadline.sources.files import resolve
from treadline.sources.tables import write_parquet

OUTPUT_SETTING = "spark.treadline.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If none is set, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="treadline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, or else a unique path for the job under `spark.treadline.output.dir`.

    That setting defaults to the warehouse, so checkpoint cleanup never deletes models or results. A local-mode
    session that has no custom warehouse either uses a temporary directory.
    """
    if output_dir:
        return output_dir
    parent = spark.conf.get(OUTPUT_SETTING, None)
    if not parent:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        use_temp_dir = spark.sparkContext.master.partition("[")[
            0
        ] == "local" and warehouse.endswith("/spark-warehouse")
        parent = (
            tempfile.mkdtemp(prefix="treadline-")
            if use_temp_dir
            else f"{warehouse}/treadline-outputs"
        )
    return f"{parent.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


class ScratchDir:
    """A temporary directory with a unique random name, so it contains only files written by this process."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = resolve(spark, self.path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._location)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared directory.

    Unlike a checkpoint, the table has a known size. Spark broadcasts it in a join only if that size is within
    `spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise.
    """
    scratch = ScratchDir(frame.sparkSession, get_shared_dir(frame.sparkSession))
    stored = write_parquet(frame, scratch.path)
    scratch.discard_at_exit()
    return stored


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the context exits so that long-running jobs do not leak files."""
    scratch = ScratchDir(frame.sparkSession, get_shared_dir(frame.sparkSession))
    try:
        yield write_parquet(frame, scratch.path)
    finally:
        scratch.discard()
