"""Score texts with count-based models of any size, without shuffling the texts.

A model's score is a sum over a text's keys, such as its words. A bounded table of the most frequent keys is
broadcast, which resolves nearly all lookups map-side. Only the remaining rare keys are joined to the full model.
"""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from treadline.llm.arrays import merge_counts, make_struct_array
from treadline.llm.relations import store
from treadline.llm.tasks import Arrays, Batches, add_columns, map_batches, utf8

MAX_FREQUENT_KEYS = 1_000_000

# Maps a small batch of texts to per-column sums over frequent keys and a list of rare keys for each text.
LocalScorer = Callable[[pa.Array], tuple[dict[str, np.ndarray], pa.ListArray]]


class CountModel(Protocol):
    """Model interface required by `score_texts`."""

    columns: tuple[str, ...]
    key_type: str

    def local_scorer(self, frequent_keys: int) -> LocalScorer:
        """Return a broadcastable scoring function that covers at most `frequent_keys` keys."""

    def price(self, occurrences: DataFrame) -> DataFrame:
        """Add the model's score columns to rows of text id (`number`) and `key`, including unseen keys."""


def count_keys(
    documents: DataFrame,
    text: str,
    count_fn: Callable[[Batches], Iterator[pa.Table]],
    key_type: str,
) -> DataFrame:
    """Sum the counts from `count_fn` by `key` over all texts and materialize them, pre-aggregating in each task."""

    def count_partition(batches: Batches) -> Batches:
        for table in merge_counts(count_fn(batches)):
            yield from table.to_batches(1 << 16)

    counts = map_batches(
        documents.select(utf8(text).alias("bytes")),
        count_partition,
        f"key {key_type}, count long",
    )
    return store(counts.groupBy("key").agg(F.sum("count").alias("count")))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, using a histogram threshold to avoid a global sort."""
    bins = counts.groupBy(floor(16 * log2("count"))).agg(
        F.max("count").alias("top"), count("*").alias("keys")
    )
    total_keys = 0
    for max_count, num_keys in sorted(
        bins.select("top", "keys").collect(), reverse=True
    ):
        if (total_keys := total_keys + num_keys) > limit:
            return counts.filter(col("count") > max_count)
    return counts


def score_texts(
    documents: DataFrame,
    models: list[CountModel],
    keep: list[str],
    text: str = "text",
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return one row per document with the `keep` and model columns. `frequent_keys` affects only performance."""
    scorers = documents.sparkSession.sparkContext.broadcast(
        [model.local_scorer(frequent_keys) for model in models]
    )

    def score_batches(batches: Arrays) -> Arrays:
        for texts in batches:
            fields = {}
            for i, scorer in enumerate(scorers.value):
                partial_sums, rare_keys = scorer(texts)
                fields |= {
                    name: values.astype(np.float64)
                    for name, values in partial_sums.items()
                }
                fields[f"rare_{i}"] = rare_keys
            yield make_struct_array(**fields)

    schema = ", ".join(
        column
        for i, model in enumerate(models)
        for column in (
            *(f"{name} double" for name in model.columns),
            f"rare_{i} array<{model.key_type}>",
        )
    )
    texts = documents.select(struct(*keep).alias("row"), utf8(text).alias("bytes"))
    partial_scores = add_columns(texts, col("bytes"), score_batches, schema).drop(
        "bytes"
    )
    scored = partial_scores = store(
        partial_scores.withColumn("number", monotonically_increasing_id())
    )

    row = col("row")
    for i, model in enumerate(models):
        rare_scores = model.price(
            partial_scores.select("number", explode(f"rare_{i}").alias("key"))
        )
        rare_totals = rare_scores.groupBy("number").agg(
            *(F.sum(name).alias(f"rest_{name}") for name in model.columns)
        )
        scored = scored.join(store(rare_totals), "number", "left")
        for name in model.columns:
            row = row.withField(name, col(name) + coalesce(f"rest_{name}", lit(0)))
    return scored.select(row.alias("row")).select("row.*")
