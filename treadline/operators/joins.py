"""Null-safe semi and anti joins, and a salted lookup join for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_SALT_BUCKETS = 256


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with a null-safe key match in `right_df`."""
    return _null_safe_join(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` with no null-safe key match in `right_df`."""
    return _null_safe_join(left_df, right_df, keys, "left_anti")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left join a lookup table with one row per key, salting on `salt_col` to spread skewed keys across tasks.

    Lookup rows are replicated only to the salt buckets that use them, so non-skewed keys add no overhead.
    """
    salted_df = df.withColumn("lane", pmod(xxhash64(salt_col), lit(_SALT_BUCKETS)))
    salted_lookup_df = (
        salted_df.select(join_key, "lane").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "lane"], "left").drop("lane")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(
        *(col(key).alias(f"wanted_{key}") for key in keys)
    ).distinct()
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"wanted_{key}")) for key in keys], how
    )
