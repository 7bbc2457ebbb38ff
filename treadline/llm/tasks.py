"""Helpers for running Arrow code inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from treadline.llm.arrays import BATCH_BYTES, split_long_text, iter_batch_slices
from treadline.parallel import ship_library

Batches = Iterator[pa.RecordBatch]
Arrays = Iterator[pa.Array]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already configured.

    An executor and its Python workers each buffer a few batches, which for text would otherwise be 64 MB each.
    DataFrames are evaluated lazily, so the setting must stay in place after this call.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def _with_memory_release(results: Iterable) -> Iterator:
    """Yield `results`, then release unused Arrow memory so reused workers do not retain their peak allocation."""
    yield from results
    pa.default_memory_pool().release_unused()


def utf8(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def valid_utf8(column: str) -> Column:
    """Like `utf8`, but replace invalid sequences with U+FFFD, for code that decodes characters."""
    return coalesce(make_valid_utf8(column).cast("binary"), lit(b""))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply a function from this library with `mapInArrow`, handling session setup and memory release."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_release(func(batches)), schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Arrays:
    """Yield each batch's first column in small chunks, for counts that do not depend on a word's source row."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch[0]):
            yield from split_long_text(batch[0][row_slice])


def add_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[Arrays], Arrays],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
    row_bytes: int = 0,
) -> DataFrame:
    """Add the columns in `schema_ddl`, which `func` computes as one struct array per small batch of `source`.

    Only `source` is serialized to Python, and Spark can still prune columns that are unused downstream.
    """
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch, batch_bytes, row_bytes)
        )
        yield from _with_memory_release(func(chunks))

    result = compute(source)
    return df.withColumns({name: result[name] for name in schema.names})
