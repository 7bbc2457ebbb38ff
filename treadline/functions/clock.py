"""Exact timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(
    ts: Column | str, bucket_seconds: int, shift_seconds: int = 0
) -> Column:
    """Return the index of the epoch-aligned bucket of width `bucket_seconds` containing `ts` plus `shift_seconds`."""
    micros = unix_micros(ts)
    return floor_div(
        micros + shift_seconds * MICROS_PER_SECOND if shift_seconds else micros,
        bucket_seconds * MICROS_PER_SECOND,
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the number of microseconds from `start_ts` to `end_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def count_distinct_seconds(ts: Column) -> Column:
    """Count the distinct whole seconds in a group. All timestamps must fall within the same minute."""
    second = pmod(time_bucket(ts, 1), lit(60)).cast("int")
    seconds_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), second))
    return coalesce(bit_count(seconds_mask), lit(0))
