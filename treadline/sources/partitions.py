"""Read and overwrite individual partitions of a Parquet table."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from treadline.sources import files

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_partition_values(rows: DataFrame, partition_col: str) -> list[Any]:
    """Collect the distinct partition values. The result size is bounded by the number of dates or buckets."""
    return [value for (value,) in rows.select(partition_col).distinct().collect()]


def in_partitions(partition_col: str, values: list[Any]) -> Column:
    """Build a filter that matches the given partition values, which may include null."""
    in_values = col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return in_values | col(partition_col).isNull() if None in values else in_values


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_col: str,
    values: Iterable[Any] | None = None,
) -> DataFrame:
    """Read some or all date or bucket partitions without listing files in the rest. A missing table reads as empty."""
    dir_names = files.list_names(spark, path)
    if values is None:
        read_paths = (
            [path]
            if any(name.startswith(f"{partition_col}=") for name in dir_names)
            else []
        )
    else:
        requested_names = {
            f"{partition_col}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        read_paths = [f"{path}/{name}" for name in dir_names if name in requested_names]
    if not read_paths:
        return (
            spark.range(0)
            .limit(0)
            .select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        )
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*read_paths)
        .select(*schema.names)
    )


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions present in `rows`."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=columns
    )
