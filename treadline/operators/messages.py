"""Deduplication and batching of gateway messages, which may include duplicates and corrections."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from treadline.schema import READING_KEY

ARRIVAL_ORDER = ("received_at", "message_id")


def _deduplicate_by_key(
    df: DataFrame, agg_func: Callable[[Column], Column], order_cols: tuple[str, ...]
) -> DataFrame:
    """Keep one row per key. Unlike a window, an aggregate drops duplicates before the shuffle and supports streams."""
    other_cols = [
        name for name in df.columns if name not in (*READING_KEY, *order_cols)
    ]
    deduplicated_df = df.groupBy(*READING_KEY).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("picked")
    )
    return deduplicated_df.select(*READING_KEY, "picked.*").select(*df.columns)


def earliest_per_key(messages: DataFrame) -> DataFrame:
    """Return the first message received for each vehicle and timestamp, breaking ties by lowest message id."""
    return _deduplicate_by_key(messages, F.min, ARRIVAL_ORDER)


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the last message received for each vehicle and timestamp, breaking ties by highest message id."""
    return _deduplicate_by_key(messages, F.max, ARRIVAL_ORDER)


def max_row_per_key(readings: DataFrame) -> DataFrame:
    """Return the maximum row for each vehicle and timestamp, comparing column by column with nulls lowest."""
    return _deduplicate_by_key(readings, F.max, ())


def split_by_arrival(messages: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split messages deterministically into batches covering equal-length `received_at` intervals."""
    received_at = col("received_at")
    min_us, max_us = messages.agg(
        *(coalesce(agg(unix_micros(received_at)), lit(0)) for agg in (F.min, F.max))
    ).first()
    bounds = [
        timestamp_micros(lit(min_us + (max_us + 1 - min_us) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        messages.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]
