"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated first. If the 64 bits are split into `radius + 1` bands, two fingerprints within that
Hamming distance match on at least one band, so bucketing by band misses no pairs. Oversized buckets are split with
new bands until all fit the size limit. Each task reduces its edges to a spanning forest before emitting them.
"""

import itertools
import random
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from treadline.llm.arrays import (
    split_long_text,
    find_run_starts,
    make_struct_array,
    align_batches_to_keys,
)
from treadline.llm.bit_slices import unpack_bits, find_close_pairs
from treadline.llm.components import find_connected_components
from treadline.llm.relations import document_key, to_keyed_rows, salted_join, store
from treadline.llm.tasks import Arrays, Batches, add_columns, map_batches, utf8

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BUCKET_ROWS = 2048


def _count_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, for each bit, the number of shingle hashes that have it set minus the number that do not."""
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    return 2 * unpack_bits(hashes).sum(axis=0, dtype=np.int32) - len(hashes)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    votes = np.zeros((len(texts), 64), np.int64)
    counts = [0] * len(texts)
    tails = [[] for _ in texts]
    for chunk in split_long_text(texts):
        for row, text in enumerate(chunk.to_pylist()):
            new_words = text.lower().split()
            words = tails[row] + new_words
            votes[row] += _count_bit_votes(words, shingle_words)
            counts[row], tails[row] = (
                counts[row] + len(new_words),
                words[max(0, len(words) - shingle_words + 1) :],
            )
    for row, count in enumerate(counts):
        if 0 < count < shingle_words:
            votes[row] = _count_bit_votes(tails[row], count)
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def add_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the 64-bit `fingerprint`: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    def fingerprint_batches(batches: Arrays) -> Arrays:
        return (
            make_struct_array(fingerprint=_compute_fingerprints(texts, shingle_words))
            for texts in batches
        )

    return add_columns(documents, utf8(text), fingerprint_batches, "fingerprint long")


def _make_band_masks(radius: int, seed: int) -> list[int]:
    """Randomly partition the 64 bits into `radius + 1` signed bitmasks."""
    values = [1 << bit for bit in range(63)] + [-1 << 63]
    random.Random(seed).shuffle(values)
    return [sum(values[start :: radius + 1]) for start in range(radius + 1)]


def _assign_bounded_buckets(
    nodes: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign nodes to (`mask`, `bits`) buckets of at most `bucket_rows` rows. Pairs within `radius` share a bucket."""
    bucket_key, bounded_dfs = ["mask", "bits"], []
    rows = nodes.select("node", lit(0).cast("long").alias("mask"))
    for iteration in itertools.count():
        masks = array(
            *(
                col("mask").bitwiseOR(bits)
                for bits in _make_band_masks(radius, iteration)
            )
        )
        rows = rows.select("node", explode(array_distinct(masks)).alias("mask"))
        rows = rows.withColumn("bits", col("node.fingerprint").bitwiseAND(col("mask")))
        oversized = store(
            rows.groupBy(*bucket_key).count().filter(col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, rows)
        joined = store(salted_join(rows, oversized, bucket_key, "node", "left"))
        bounded_dfs.append(joined.filter(col("count").isNull()).drop("count"))
        rows = joined.filter(col("count").isNotNull()).select("node", "mask").distinct()


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair, updating `roots` in place to the smallest index in each component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def _find_spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        for batch in align_batches_to_keys(batches, "mask", "bits"):
            nodes = batch["node"]
            roots = np.arange(len(batch))
            starts = find_run_starts(batch["mask"].to_numpy(), batch["bits"].to_numpy())
            for left, right in find_close_pairs(
                nodes.field("fingerprint").to_numpy(), starts, radius
            ):
                _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
            )

    schema = StructType(
        [
            StructField(name, buckets.schema["node"].dataType)
            for name in ("node", "root")
        ]
    )
    partitioned = buckets.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits", "node"
    )
    return map_batches(partitioned, find_edges, schema)


def add_component_ids(
    fingerprints: DataFrame,
    id_column: str = "doc_id",
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add `component_id`, the smallest id in each connected component, to a materialized id and `fingerprint` table.

    Fingerprints are connected if they differ in at most `radius` bits. `component_id` is null only if every id in
    the component is null.
    """
    if not 0 <= radius < 64 or bucket_rows < 2 ** (radius + 1):
        raise ValueError(
            "The radius must lie between 0 and 63, and buckets must take 2 ** (radius + 1) rows."
        )
    min_id = F.min(id_column)
    node = struct(min_id.isNull().alias("nameless"), min_id.alias("id"), "fingerprint")
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(node.alias("node")).select("node")
    )
    roots = find_connected_components(
        _find_spanning_edges(
            _assign_bounded_buckets(nodes, radius, bucket_rows), radius
        )
    )
    component_id = coalesce("root", "node")["id"].alias("component_id")
    components = nodes.join(roots, "node", "left").select(
        "node.fingerprint", component_id
    )
    return salted_join(fingerprints, components, ["fingerprint"], id_column).select(
        id_column, "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`. Texts without words form a single group."""
    fingerprints = store(
        add_fingerprints(documents, text, shingle_words).select(
            id_column, "fingerprint"
        )
    )
    return add_component_ids(fingerprints, id_column, radius)


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the smallest id (nulls last), with ties broken by text hash."""
    sort_key = struct(col("document.id").isNull().alias("nameless"), "document").alias(
        "order"
    )
    texts = documents.select(
        document_key(id_column, text).alias("document"), col(text).alias("text")
    )
    fingerprints = store(
        add_fingerprints(texts, "text", shingle_words).select(sort_key, "fingerprint")
    )
    groups = add_component_ids(fingerprints, "order", radius)
    duplicate_keys = store(
        groups.filter(col("order") != col("component_id"))
        .select("order.document")
        .distinct()
    )
    rows = to_keyed_rows(documents, id_column, text).dropDuplicates(["document"])
    return rows.join(duplicate_keys, "document", "left_anti").select("row.*")
