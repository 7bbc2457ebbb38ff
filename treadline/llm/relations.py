"""Skew-resistant joins and helpers for materializing intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from treadline.session import session_defaults
from treadline.sources.workspace import materialize

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 500

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and free its shuffle files without waiting for garbage collection."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def document_key(id_column: str, text: str) -> Column:
    """Build a non-null join key for per-document results that distinguishes texts sharing an id.

    The fields are nullable to match a materialized key's schema, since a cast would cause an extra shuffle.
    """
    digest = when(col(text).isNotNull(), xxhash64(text))
    return struct(col(id_column).alias("id"), digest.alias("digest"))


def to_keyed_rows(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return each `document` key with the original columns nested in a `row` struct to avoid name collisions."""
    return documents.select(
        document_key(id_column, text).alias("document"), struct("*").alias("row")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys by a hash of the `salt_by` column.

    Only the top `MAX_HOT_KEYS` keys are broadcast. Any key outside that limit has less than 0.01% of the rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
    )
    top_keys = key_counts.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    salts_per_key = least(ceil(col("_rows") / ROWS_PER_SALT), lit(num_partitions)).cast(
        "int"
    )
    hot_keys = broadcast(top_keys.select(*keys, salts_per_key.alias("_salts")))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_salts).cast("int"))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


class KeyedDocuments:
    """Extract texts and join per-text results back to documents, avoiding skew from heavily duplicated rows.

    Skew detection reads only the ids, so tables without hot ids avoid an extra shuffle of the texts.
    """

    def __init__(self, documents: DataFrame, id_column: str, text: str):
        self._documents = documents
        self._names = (id_column, text)
        id_counts = documents.groupBy(id_column).agg(count("*").alias("_rows"))
        self._has_hot_id = not id_counts.filter(col("_rows") > ROWS_PER_SALT).isEmpty()

    def texts(self, copies: int) -> DataFrame:
        """Return the ids and texts, capping identical rows at `copies` if there is a hot id.

        The caller's result must be the same for `copies` identical rows as for any greater number.
        """
        texts = self._documents.select(*self._names)
        if not self._has_hot_id:
            return texts
        copy_counts = texts.groupBy(*self._names).agg(
            least(count("*"), lit(copies)).alias("_copies")
        )
        return store(
            copy_counts.withColumn(
                "_copies", explode(sequence(lit(1), "_copies"))
            ).drop("_copies")
        )

    def join(self, results: DataFrame, how: str) -> DataFrame:
        """Join the output of `to_keyed_rows` to `results`, salting hot keys by source partition id."""
        rows = to_keyed_rows(self._documents, *self._names)
        if not self._has_hot_id:
            return rows.join(results, "document", how)
        with_partition_id = rows.withColumn("origin", spark_partition_id())
        return salted_join(
            with_partition_id, results, ["document"], "origin", how
        ).drop("origin")
