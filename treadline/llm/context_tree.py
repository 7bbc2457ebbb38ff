"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each of the 255 possible decisions has a context tree over the
preceding bytes, whose nodes hold Krichevsky-Trofimov (KT) estimates. A node's weighted probability is the average of
its KT estimate and the product of its children's weighted probabilities, which mixes all depths. These probabilities
depend only on counts, not on observation order, so the corpus is aggregated into n-gram counts (a byte plus its
context), from which each n-gram's code length is computed.

Contexts that share their last two bytes form a subtree. Trees for different bits are independent, so each task
computes a subtree's weights for only two bits. Only the top two levels (65,535 nodes regardless of corpus size) are
collected and broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, shiftright

from treadline.llm.arrays import (
    BATCH_BYTES,
    count_values,
    flatten_strings,
    make_list_array,
    find_run_starts,
    iter_batch_slices,
    split_at_keys,
    segment_sums,
    align_batches_to_keys,
)
from treadline.llm.characters import lower_ascii
from treadline.llm.hash_table import HashTable, sliding_uint64_words
from treadline.llm.relations import salted_join, store
from treadline.llm.scoring import LocalScorer, count_keys, most_frequent
from treadline.llm.tasks import Batches, map_batches

DEPTH = 4

# Marks the end of a text and pads the context before its start. This byte never occurs in valid UTF-8.
BOUNDARY_BYTE = 0xFF

_SUBTREE_DEPTH = 2
_BITS_PER_TASK = 2
_HALF_LOG_GAMMA_TABLE = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 4096))]
)


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """Compute lgamma(n / 2) for integers, using a lookup table for small values and Stirling's series otherwise."""
    result = _HALF_LOG_GAMMA_TABLE.take(n, mode="clip")
    is_large = n >= len(_HALF_LOG_GAMMA_TABLE)
    value = n[is_large] / 2
    result[is_large] = (
        (value - 0.5) * np.log(value)
        - value
        + math.log(2 * math.pi) / 2
        + 1 / (12 * value)
    )
    return result


class _Nodes(NamedTuple):
    """Nodes at one tree level: decision counts, weighted log probabilities and each KT estimate's mixture weight."""

    ones: np.ndarray
    total: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def weigh(
        cls, ones: np.ndarray, total: np.ndarray, log_children: np.ndarray | None = None
    ) -> "_Nodes":
        log_beta = (
            _log_gamma_half(2 * ones + 1)
            + _log_gamma_half(2 * (total - ones) + 1)
            - _log_gamma_half(2 * total + 2)
        )
        log_kt = log_beta - math.log(math.pi)
        if log_children is None:
            return cls(ones, total, log_kt, np.ones_like(log_kt))
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(ones, total, log_sum - math.log(2), np.exp(log_kt - log_sum))

    @property
    def own_part(self) -> np.ndarray:
        """The weighted contribution of the node's KT estimate to P(bit = 1)."""
        return self.own_share * (self.ones + 0.5) / (self.total + 1)


def _iter_ngram_blocks(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of packed n-grams with per-text offsets. An n-gram's last byte is the most significant."""
    data, byte_offsets = flatten_strings(texts)
    words = sliding_uint64_words(
        np.insert(lower_ascii(data), np.repeat(byte_offsets, depth + 1), BOUNDARY_BYTE)
    ).view("<i8")
    offsets = byte_offsets + np.arange(len(byte_offsets))
    for block_start in range(0, offsets[-1], BATCH_BYTES):
        block_offsets = np.clip(offsets - block_start, 0, BATCH_BYTES)
        starts = np.arange(block_offsets[-1]) + np.repeat(
            block_start + 1 + depth * np.arange(len(texts)), np.diff(block_offsets)
        )
        yield words[starts] & (1 << 8 * depth + 8) - 1, block_offsets


def _count_ngrams(depth: int, batches: Batches) -> Iterator[pa.Table]:
    for batch in batches:
        for rows in iter_batch_slices(batch["bytes"], row_bytes=1):
            yield from (
                count_values(pa.array(ngrams))
                for ngrams, _ in _iter_ngram_blocks(batch["bytes"][rows], depth)
            )


def _compute_subtree_weights(
    batch: pa.RecordBatch, depth: int, bit: int
) -> tuple[np.ndarray, _Nodes, np.ndarray, np.ndarray]:
    """Return the subtree keys and roots for one bit position, plus each n-gram's root index and P(bit = 1) there.

    A node key consists of the decision (a leading 1 followed by the byte's preceding bits) and then the context.
    """
    ngrams = batch["key"].to_numpy()
    counts = batch["count"].to_numpy()
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (1 << 8 * depth) - 1
    keys, node_indices = np.unique(
        (symbols | 256) >> 8 - bit << 8 * depth | contexts, return_inverse=True
    )
    leaf_counts = (
        np.bincount(node_indices, weights).astype(np.int64)
        for weights in (counts * (symbols >> 7 - bit & 1), counts)
    )
    nodes = _Nodes.weigh(*leaf_counts)
    prob_one = nodes.own_part[node_indices]
    for _ in range(depth - _SUBTREE_DEPTH):
        starts = find_run_starts(keys >> 8)
        node_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(keys))
        )[node_indices]
        keys, nodes = keys[starts] >> 8, _Nodes.weigh(
            *(np.add.reduceat(values, starts) for values in nodes[:3])
        )
        prob_one = (
            nodes.own_part[node_indices]
            + (1 - nodes.own_share)[node_indices] * prob_one
        )
    return keys, nodes, node_indices, prob_one


def _partition_by_subtree(counts: DataFrame, depth: int) -> DataFrame:
    subtree = shiftright("key", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        (1 << 8 * _SUBTREE_DEPTH) - 1
    )
    first_bits = explode(lit(list(range(0, 8, _BITS_PER_TASK))))
    exploded_df = counts.select(
        "*", first_bits.alias("first_bit"), subtree.alias("subtree")
    )
    return exploded_df.repartition("first_bit", "subtree").sortWithinPartitions(
        "first_bit", "subtree"
    )


def _iter_subtree_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, range]]:
    """Yield `_partition_by_subtree` output in batches of complete subtrees, with the bit positions to process."""
    for batch in split_at_keys(
        align_batches_to_keys(batches, "first_bit", "subtree"), "first_bit"
    ):
        first_bit = batch["first_bit"][0].as_py()
        yield batch, range(first_bit, first_bit + _BITS_PER_TASK)


def _compute_top_level_weights(
    counts: DataFrame, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contribution of depths 0 and 1 to P(bit = 1) and the subtree's weight, by decision and last byte."""

    def aggregate_roots(batches: Batches) -> Batches:
        for batch, bits in _iter_subtree_batches(batches):
            for bit in bits:
                keys, roots, _, _ = _compute_subtree_weights(batch, depth, bit)
                starts = find_run_starts(keys >> 8)
                totals = (np.add.reduceat(values, starts) for values in roots[:3])
                yield pa.record_batch(
                    [keys[starts] >> 8, *totals], ["node", "ones", "total", "children"]
                )

    partial_df = map_batches(
        _partition_by_subtree(counts, depth),
        aggregate_roots,
        "node long, ones long, total long, children double",
    )
    node_keys, *totals = (
        column.to_numpy()
        for column in partial_df.groupBy("node")
        .sum(*partial_df.columns[1:])
        .toArrow()
        .columns
    )
    tables = [np.zeros((256, 256), values.dtype) for values in totals]
    for table, values in zip(tables, totals):
        table.put(node_keys, values)
    level_one = _Nodes.weigh(*tables)
    root = _Nodes.weigh(
        *(values.sum(axis=1, keepdims=True) for values in level_one[:3])
    )
    child_weight = 1 - root.own_share
    return (root.own_part + child_weight * level_one.own_part).ravel(), (
        child_weight * (1 - level_one.own_share)
    ).ravel()


def _score_batch(
    table: HashTable, depth: int, texts: pa.Array
) -> tuple[dict[str, np.ndarray], pa.ListArray]:
    code_bits, rare_ngrams, rare_offsets = 0, [], 0
    for ngrams, offsets in _iter_ngram_blocks(texts, depth):
        lengths, misses = table.get((ngrams.view(np.uint64),))
        code_bits = code_bits + segment_sums(lengths, offsets)
        rare_offsets = rare_offsets + np.searchsorted(misses, offsets)
        rare_ngrams.append(ngrams[misses])
    return {
        "code_bits": code_bits,
        "n_bytes": np.diff(flatten_strings(texts)[1]),
    }, make_list_array(np.concatenate(rare_ngrams), rare_offsets)


@dataclass(frozen=True)
class ContextTreeModel:
    """Context-tree model backed by the counts of all n-grams in the training texts, with ASCII letters lowercased.

    Scoring adds `n_bytes` and `code_bits`, the code length of the text and its end marker. It does not update the
    model, so each text is scored independently. Null or empty text consists of only the end marker.
    """

    counts: DataFrame
    depth: int
    top: Broadcast

    columns = ("code_bits", "n_bytes")
    key_type = "long"

    @classmethod
    def fit(
        cls, documents: DataFrame, text_col: str = "text", depth: int = DEPTH
    ) -> "ContextTreeModel":
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError("Contexts must be 2 to 6 bytes long.")
        counts = count_keys(
            documents, text_col, partial(_count_ngrams, depth), cls.key_type
        )
        return cls(
            counts,
            depth,
            documents.sparkSession.sparkContext.broadcast(
                _compute_top_level_weights(counts, depth)
            ),
        )

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Compute `code_bits` for the n-grams in `key`, which must be distinct but may be unseen in training."""
        depth, top_weights = self.depth, self.top

        def compute_partial_lengths(batches: Batches) -> Batches:
            top_contribution, subtree_weight = top_weights.value
            for batch, bits in _iter_subtree_batches(batches):
                query_indices = np.flatnonzero(batch["count"].to_numpy() == 0)
                query_keys = batch["key"].to_numpy()[query_indices]
                probability = np.ones(len(query_indices))
                for bit in bits:
                    keys, _, root_indices, prob_one = _compute_subtree_weights(
                        batch, depth, bit
                    )
                    parent_keys = keys[root_indices[query_indices]] >> 8
                    prob_one = (
                        top_contribution[parent_keys]
                        + subtree_weight[parent_keys] * prob_one[query_indices]
                    )
                    probability *= np.where(
                        query_keys >> 8 * depth + 7 - bit & 1, prob_one, 1 - prob_one
                    )
                yield pa.record_batch(
                    {"key": query_keys, "code_bits": -np.log2(probability)}
                )

        combined_df = self.counts.unionByName(
            ngrams.select("key", lit(0).cast("long").alias("count"))
        )
        partial_df = map_batches(
            _partition_by_subtree(combined_df, depth),
            compute_partial_lengths,
            "key long, code_bits double",
        )
        return partial_df.groupBy("key").agg(F.sum("code_bits").alias("code_bits"))

    def local_scorer(self, max_keys: int) -> LocalScorer:
        ngrams = most_frequent(self.counts, max_keys)
        frequent = (
            self.code_lengths(ngrams)
            .join(ngrams, "key")
            .toArrow()
            .sort_by([("count", "descending")])
        )
        table = HashTable(
            (frequent["key"].to_numpy().view(np.uint64),),
            frequent["code_bits"].to_numpy(),
        )
        return partial(_score_batch, table, self.depth)

    def price(self, occurrences: DataFrame) -> DataFrame:
        lengths = store(self.code_lengths(occurrences.select("key").distinct()))
        return salted_join(occurrences, lengths, ["key"], "number").withColumn(
            "n_bytes", lit(0)
        )
