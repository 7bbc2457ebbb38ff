"""SparkSession helpers for the CLI and local development. The library itself runs on any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row group statistics, which enables data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than building a wide plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from `spark-submit` unless set in `options`."""
    return (
        SparkSession.builder.appName("treadline")
        .config(map={**_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_conf, **(options or {})})


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: dict[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Streaming queries started in the block retain them."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
