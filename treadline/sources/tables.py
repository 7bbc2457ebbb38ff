"""Parquet table I/O. A data directory holds each input table as a file or directory named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct
from pyspark.sql.types import StructType

from treadline import schema
from treadline.errors import MissingInputError
from treadline.functions.clock import utc_date
from treadline.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def _require_table(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise MissingInputError(f"The table {path} does not exist.")


def read_parquet(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    _require_table(spark, path)
    return spark.read.schema(declared).parquet(path)


def write_parquet(frame: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    frame.write.parquet(path, mode="overwrite", partitionBy=partitions or None)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(*frame.columns) if partitions else stored


def create_literal_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    literals = array(
        *(struct(*map(lit, row)).cast(f"struct<{schema_ddl}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        inline(literals.cast(f"array<struct<{schema_ddl}>>"))
    )


def read_telemetry_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet from any writer as dated readings. The time column may be `ts` or, as in CSV headers, `timestamp`.

    An existing `date` column is preserved so that filters on it can prune partitions. It must be in UTC.
    """
    _require_table(spark, path)
    readings = spark.read.parquet(path).withColumnRenamed("timestamp", "ts")
    if dict(readings.dtypes)["ts"] == "timestamp_ntz":
        readings = readings.withColumn("ts", concat(col("ts").cast("string"), lit("Z")))
    if "date" not in readings.columns:
        readings = readings.withColumn("date", utc_date(col("ts").cast("timestamp")))
    return readings.select(
        *(col(field.name).cast(field.dataType) for field in schema.DATED_TELEMETRY)
    )


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated telemetry, with one reading per vehicle per second."""
    return read_parquet(spark, table_path(data_dir, "telemetry"), schema.TELEMETRY)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded gateway messages, which have at-least-once delivery."""
    return read_parquet(spark, table_path(data_dir, "telemetry_feed"), schema.FEED)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of uploaded CSV files, with one row per line."""
    return read_parquet(
        spark, table_path(data_dir, "telemetry_csv"), schema.UPLOAD_LINES
    )


def read_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table from a previous period."""
    return read_parquet(spark, table_path(data_dir, "stored_features"), schema.FEATURES)


def read_stored_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the durability table from previous runs, with predicted labels and wear per vehicle."""
    return read_parquet(spark, table_path(data_dir, "stored_targets"), schema.TARGETS)


def read_threshold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named sets of event thresholds. A null threshold means that the default applies."""
    return read_parquet(
        spark, table_path(data_dir, "threshold_sets"), schema.THRESHOLD_SETS
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the tables present in a data directory as temporary views under their warehouse names."""
    views = {
        "telemetry": ("telemetry", read_telemetry_parquet),
        "vehicle_features": (
            "stored_features",
            partial(read_parquet, declared=schema.FEATURES),
        ),
        "durability_targets": (
            "stored_targets",
            partial(read_parquet, declared=schema.TARGETS),
        ),
    }
    for view, (table, read_fn) in views.items():
        if files.exists(spark, table_path(data_dir, table)):
            read_fn(spark, table_path(data_dir, table)).createOrReplaceTempView(view)
