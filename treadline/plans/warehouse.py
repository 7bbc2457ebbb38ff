"""Create and load the three catalog tables, enforcing the key and foreign key constraints that Spark does not."""

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.types import StructField

from treadline.operators.skew import CROWDED_ROWS, crowded_filter
from treadline.parallel import map_concurrently
from treadline.schema import (
    FEATURES,
    LABELS,
    MAX_LENGTH,
    READING_KEY,
    SIGNALS,
    TARGETS,
    TELEMETRY,
)
from treadline.sources import files
from treadline.sources.tables import (
    read_stored_features,
    read_stored_targets,
    read_telemetry,
    write_parquet,
)
from treadline.sources.workspace import materialize, resolve_output_dir

TABLES = {
    "telemetry": TELEMETRY,
    "vehicle_features": FEATURES,
    "durability_targets": TARGETS,
}

_SALT_BUCKETS = 10_007


def _column_ddl(field: StructField) -> str:
    sql_type = (
        f"VARCHAR({MAX_LENGTH[field.name]})"
        if field.name in MAX_LENGTH
        else field.dataType.simpleString()
    )
    return f"{field.name} {sql_type}"


def create_tables(spark: SparkSession, database: str, warehouse_dir: str) -> None:
    """Create the database and its tables under `warehouse_dir` if they do not exist."""
    location = files.qualify_path(spark, warehouse_dir)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, location]
    )
    for name, schema in TABLES.items():
        columns = ", ".join(map(_column_ddl, schema))
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns}) USING parquet LOCATION ?"
        spark.sql(statement, [f"{database}.{name}", f"{location}/{name}"])


def _validate_rows(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add `outcome` from row-level checks for null keys and maximum string length."""
    too_long = reduce(
        or_,
        (length(name) > MAX_LENGTH[name] for name in df.columns if name in MAX_LENGTH),
    )
    null_key = reduce(or_, map(isnull, key_columns))
    return df.withColumn(
        "outcome",
        when(null_key, "null_key").when(too_long, "too_long").otherwise("loaded"),
    )


def validate_telemetry(
    readings: DataFrame, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Add `outcome`. The maximum valid reading per key is loaded, so deduplication is deterministic.

    Skewed slices are deduplicated within salt buckets first and then across them, so no task has to sort all the rows
    of a hot key. Rows that are already rejected stay partitioned by their salt.
    """
    is_loaded = col("outcome") == "loaded"
    sort_order = [desc(name) for name in (*LABELS, *SIGNALS)]

    def mark_duplicates(df: DataFrame, salt: Column) -> DataFrame:
        is_duplicate = (
            row_number().over(
                Window.partitionBy(*READING_KEY, "outcome", salt).orderBy(*sort_order)
            )
            > 1
        )
        return df.withColumn(
            "outcome",
            when(is_loaded & is_duplicate, "duplicate_key").otherwise(col("outcome")),
        )

    # The salt (`heat`) comes from a row's position in its input split, which is stable across scan retries.
    validated = _validate_rows(readings, *READING_KEY).withColumn(
        "heat", monotonically_increasing_id() % _SALT_BUCKETS
    )
    is_skewed = crowded_filter(readings, crowded_rows)
    if is_skewed is not None:
        validated = validated.filter(~is_skewed).unionByName(
            mark_duplicates(validated.filter(is_skewed), col("heat"))
        )
    return mark_duplicates(validated, when(~is_loaded, col("heat"))).drop("heat")


def validate_targets(targets: DataFrame, validated_features: DataFrame) -> DataFrame:
    """Add `outcome`; a target is an `orphan` if none of its vehicle's feature rows is loaded."""
    is_loaded = col("outcome") == "loaded"
    parent_counts = (
        validated_features.filter(is_loaded)
        .groupBy("vehicle_id")
        .agg(count("*").alias("parents"))
    )
    return (
        _validate_rows(targets, "vehicle_id")
        .join(parent_counts, "vehicle_id", "left")
        .withColumn(
            "outcome",
            when(is_loaded & isnull("parents"), "orphan").otherwise(col("outcome")),
        )
        .drop("parents")
    )


def load_tables(
    readings: DataFrame,
    features: DataFrame,
    targets: DataFrame,
    database: str,
    output_dir: str,
) -> DataFrame:
    """Overwrite the tables with the valid rows, and write rejected rows with their outcome to `quarantine`.

    Returns the `row_count` per `table_name` and `outcome`, computed from the written data.
    """
    spark = readings.sparkSession
    create_tables(spark, database, output_dir)
    validated_features = _validate_rows(features, "vehicle_id")
    validated = {
        "telemetry": materialize(validate_telemetry(readings)),
        "vehicle_features": validated_features,
        "durability_targets": validate_targets(targets, validated_features),
    }

    def load_table(name: str) -> DataFrame:
        is_loaded = col("outcome") == "loaded"
        table = f"{database}.{name}"
        validated[name].filter(is_loaded).select(*TABLES[name].names).write.insertInto(
            table, overwrite=True
        )
        rejected = write_parquet(
            validated[name].filter(~is_loaded), f"{output_dir}/quarantine/{name}"
        )
        outcomes = rejected.select("outcome").unionByName(
            spark.table(table).select(lit("loaded").alias("outcome"))
        )
        return outcomes.withColumn("table_name", lit(name))

    outcomes = reduce(
        DataFrame.unionByName, map_concurrently(spark, load_table, TABLES)
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))


def create_and_load_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and load the warehouse, counting input rows by outcome. Defaults to one database per output directory."""
    warehouse_dir = resolve_output_dir(spark, output_dir, "warehouse")
    inputs = (
        read(spark, data_dir)
        for read in (read_telemetry, read_stored_features, read_stored_targets)
    )
    return load_tables(
        *inputs,
        database or f"fleet_{hashlib.sha256(warehouse_dir.encode()).hexdigest()[:12]}",
        warehouse_dir,
    )


LOAD_OUTCOMES_SQL = """
WITH readings AS (
    SELECT vehicle_id, ts, CASE WHEN vehicle_id IS NULL OR ts IS NULL THEN 'null_key'
        WHEN length(vehicle_id) > 10 OR length(archetype) > 30 OR length(road_surface) > 20
          OR length(driving_style) > 20 THEN 'too_long' END AS fault FROM telemetry
), features AS (
    SELECT vehicle_id, CASE WHEN vehicle_id IS NULL THEN 'null_key'
        WHEN length(vehicle_id) > 10 OR length(archetype) > 30 OR length(road_surface) > 20
          OR length(driving_style) > 20 THEN 'too_long' ELSE 'loaded' END AS outcome FROM stored_features
)
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT 'telemetry' AS table_name, coalesce(fault,
        if(row_number() OVER (PARTITION BY vehicle_id, ts, fault) > 1, 'duplicate_key', 'loaded')) AS outcome
    FROM readings
    UNION ALL SELECT 'vehicle_features', outcome FROM features
    UNION ALL SELECT 'durability_targets', CASE WHEN vehicle_id IS NULL THEN 'null_key'
        WHEN length(vehicle_id) > 10 OR length(predicted_archetype) > 30 OR length(predicted_surface) > 20
          OR length(predicted_style) > 20 THEN 'too_long'
        WHEN vehicle_id NOT IN (SELECT vehicle_id FROM features WHERE outcome = 'loaded') THEN 'orphan'
        ELSE 'loaded' END FROM stored_targets)
GROUP BY ALL
"""
