"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at the positions where a mask is 1. The masks guarantee that every overlap within the
substitution limit leaves at least one seed intact. Training seeds are prefiltered with a size-bounded broadcast Bloom
filter so that only likely hits are shuffled, then joined to the benchmark seeds and verified by comparing contexts.

A boilerplate phrase can start a third of all benchmark items, and each of its hits would join to all of them. Such hot
seeds are instead extended on both sides into every possible full overlap. An extended seed joins to at most one row.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from treadline.llm.arrays import (
    decode_code_points,
    make_list_array,
    split_long_text,
    iter_batch_slices,
)
from treadline.llm.characters import folding
from treadline.llm.hash_table import GOLDEN_RATIO_64
from treadline.llm.relations import KeyedDocuments, document_key, salted_join, store
from treadline.llm.rolling import rolling_hashes
from treadline.llm.tasks import Batches, map_batches, valid_utf8

HOT_SEED_CONTEXTS = 128

_BATCH_BYTES = 1 << 18
_BLOCK_WORDS = 1 << 16

# 64 bits per seed, clamped to 2-32 MB. An overfull filter gives more false positives but never false negatives.
_BLOOM_BITS_PER_SEED = 64
_LEAST_FILTER_WIDTH, _MOST_FILTER_WIDTH = 24, 28
_BLOOM_PROBES = 2


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria: texts overlap if `window` aligned words differ in at most `substitutions` positions.

    Benchmark items too short for this rule must match in full. Items with fewer than `shortest_item` words are
    ignored, because such short phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 7
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {start + i for i in offsets}
            for offsets in self.kept
            for start in range(self.window - offsets[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {substituted}."
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("No mask fits into the shortest item.")

    @property
    def kept(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in its window."""
        return self.window - min(map(len, self.masks))

    def extensions(self, mask_id: int) -> list[tuple[int, tuple[int, ...]]]:
        """List all extensions of a mask's seed to a full overlap, as (matching words, context positions to add)."""
        seed = {self.lead + offset for offset in self.kept[mask_id]}
        min_matches = self.window - self.substitutions
        spans = {
            length: length for length in range(self.shortest_item, min_matches)
        } | {min_matches: self.window}
        extensions = set()
        for (matches, span), start in itertools.product(
            spans.items(), range(self.lead + 1)
        ):
            if matches == min_matches or start + span > max(seed):
                free = [
                    position
                    for position in range(start, start + span)
                    if position not in seed
                ]
                extensions |= {
                    (matches, added)
                    for added in itertools.combinations(
                        free, max(len(free) - span + matches, 0)
                    )
                }
        return sorted(extensions)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offset of each text within it."""
    hash_chunks, offsets = [], 0
    for chunk in split_long_text(texts, _BATCH_BYTES):
        code_points, text_offsets = decode_code_points(chunk)
        folded = np.insert(folding(keep_digits=True).take(code_points), text_offsets, 0)
        word_bounds = np.flatnonzero(np.diff(folded > 0)) + 1
        hashes = rolling_hashes(folded, word_bounds[::2], word_bounds[1::2])
        hash_chunks.append(hashes ^ hashes >> np.uint64(32))
        offsets = offsets + np.searchsorted(
            word_bounds[::2], text_offsets + np.arange(len(text_offsets))
        )
    return np.concatenate(hash_chunks), offsets


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    index_bits = len(bloom).bit_length() + 2
    candidates = np.arange(len(seeds))
    for probe in range(1, _BLOOM_PROBES + 1):
        bits = seeds >> 64 - probe * index_bits & (1 << index_bits) - 1
        hits = np.flatnonzero(bloom.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1)
        seeds, candidates = seeds[hits], candidates[hits]
    return candidates


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    target_width = (seeds.count() * _BLOOM_BITS_PER_SEED).bit_length()
    width = min(max(target_width, _LEAST_FILTER_WIDTH), _MOST_FILTER_WIDTH)
    probes = (
        shiftright("seed", 64 - probe * width) for probe in range(1, _BLOOM_PROBES + 1)
    )
    bits = seeds.select(
        explode(array(*(probe.bitwiseAND((1 << width) - 1) for probe in probes))).alias(
            "bit"
        )
    )
    set_bits = bit_or(expr("shiftleft(1L, CAST(bit % 64 AS INT))"))
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6).alias("word"))
        .agg(set_bits.alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << width - 6, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _iter_seed_batches(
    keys: pa.Array, texts: pa.Array, overlap: OverlapConfig, bloom: np.ndarray | None
) -> Batches:
    words, offsets = _hash_words(texts)
    padded = np.pad(words, (0, overlap.window))
    context_offsets = np.arange(-overlap.lead, overlap.window)
    for start, (mask_id, mask_offsets) in itertools.product(
        range(0, len(words), _BLOCK_WORDS), enumerate(overlap.kept)
    ):
        seeds = np.full(min(_BLOCK_WORDS, len(words) - start), mask_id + 1, np.uint64)
        for offset in mask_offsets:
            seeds += padded[start + offset : start + offset + len(seeds)]
            seeds *= GOLDEN_RATIO_64
        seeds = seeds.view(np.int64)
        hits = start + (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(seeds, bloom)
        )
        rows = np.searchsorted(offsets, hits, "right") - 1
        in_bounds = hits + mask_offsets[-1] < offsets[rows + 1]
        hits, rows = hits[in_bounds], rows[in_bounds]
        if len(hits):
            positions = hits[:, None] + context_offsets
            out_of_bounds = (positions < offsets[rows, None]) | (
                positions >= offsets[rows + 1, None]
            )
            context = pa.array(
                padded[positions].astype(np.int32).ravel(), mask=out_of_bounds.ravel()
            )
            yield pa.record_batch(
                {
                    "key": keys.take(rows),
                    "seed": seeds[hits - start],
                    "mask": np.full(len(hits), mask_id, np.int32),
                    "position": hits - offsets[rows],
                    "n_words": np.diff(offsets)[rows],
                    "context": make_list_array(
                        context, len(context_offsets) * np.arange(len(hits) + 1)
                    ),
                }
            )


def _extract_seeds(
    df: DataFrame,
    key: Column,
    text_column: str,
    overlap: OverlapConfig,
    bloom: Broadcast | None = None,
) -> DataFrame:
    def extract_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_batch_slices(batch["bytes"], _BATCH_BYTES):
                yield from _iter_seed_batches(
                    *batch[rows].columns, overlap, bloom and bloom.value
                )

    texts = df.select(key.alias("key"), valid_utf8(text_column).alias("bytes"))
    seed_fields = StructType.fromDDL(
        "seed long, mask int, position long, n_words long, context array<int>"
    )
    return map_batches(
        texts, extract_partition, StructType([texts.schema["key"], *seed_fields])
    )


def _extend_seeds(
    seeds: DataFrame, overlap: OverlapConfig, bloom: Broadcast | None = None
) -> DataFrame:
    """Emit one row per full-overlap extension of each `seed`. `equal` is the number of words that a match covers."""
    width = overlap.lead + overlap.window
    extensions = list(map(overlap.extensions, range(len(overlap.masks))))

    def extend_batch(batch: pa.RecordBatch, mask_id: int) -> Batches:
        context = batch["context"].flatten()
        base_seeds = batch["seed"].to_numpy().view(np.uint64)
        words = context.fill_null(0).to_numpy().view(np.uint32).reshape(-1, width)
        is_word = context.is_valid().to_numpy(False).reshape(-1, width)
        passthrough = batch.drop_columns(["seed", "context"])
        for extension_id, (num_matches, positions) in enumerate(extensions[mask_id]):
            rows = np.flatnonzero(is_word[:, list(positions)].all(axis=1))
            extended = (base_seeds[rows] + np.uint64(extension_id)) * GOLDEN_RATIO_64
            for position in positions:
                extended = (extended + words[rows, position]) * GOLDEN_RATIO_64
            extended = extended.view(np.int64)
            hits = (
                np.arange(len(rows))
                if bloom is None
                else _probe_bloom_filter(extended, bloom.value)
            )
            candidates = passthrough.take(rows[hits]).append_column(
                "seed", pa.array(extended[hits])
            )
            yield candidates.append_column(
                "equal", pa.array(np.full(len(hits), num_matches))
            )

    def extend_partition(batches: Batches) -> Batches:
        for batch in batches:
            for mask_id in range(len(extensions)):
                yield from filter(
                    len,
                    extend_batch(
                        batch.filter(batch["mask"].to_numpy() == mask_id), mask_id
                    ),
                )

    extension_fields = StructType.fromDDL("seed long, equal long")
    return map_batches(
        seeds,
        extend_partition,
        StructType([*seeds.drop("seed", "context").schema, *extension_fields]),
    )


def _compare_contexts(
    hits: DataFrame, benchmark_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Verify hits by counting the matching words in each window around the seed."""
    positions = range(overlap.lead + overlap.window)
    matches = [
        when(col("context")[i] == col("expected")[i], 1).otherwise(0) for i in positions
    ]
    match_counts = (
        sum(matches[start : start + overlap.window])
        for start in range(overlap.lead + 1)
    )
    expected = benchmark_seeds.select(
        "seed", col("context").alias("expected"), "needed", "item_id"
    )
    return salted_join(hits, expected, ["seed"], "document").filter(
        array_max(array(*match_counts)) >= col("needed")
    )


def _match_extensions(
    hits: DataFrame, benchmark_seeds: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Verify the same hits as `_compare_contexts`, scaling with the sum of the input sizes instead of their product."""
    extensions = _extend_seeds(benchmark_seeds, overlap).filter(
        col("equal") == col("needed")
    )
    extensions = store(
        extensions.groupBy("seed").agg(F.min("item_id").alias("item_id"))
    )
    bloom = hits.sparkSession.sparkContext.broadcast(_build_bloom_filter(extensions))
    return salted_join(
        store(_extend_seeds(hits, overlap, bloom).drop("mask", "equal")),
        extensions,
        ["seed"],
        "document",
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
    hot_seed_contexts: int = HOT_SEED_CONTEXTS,
) -> DataFrame:
    """Return verified hits with the `document` key, the seed's word `position` and a matching `item_id`.

    `benchmark` must have `item_id` and `text` columns. If items share a passage, the smallest id is always reported.
    A seed is hot if it has more than `hot_seed_contexts` distinct benchmark contexts. This only affects performance.
    """
    min_matches = least("n_words", lit(overlap.window - overlap.substitutions)).alias(
        "needed"
    )
    benchmark_seeds = _extract_seeds(benchmark, col("item_id"), "text", overlap).filter(
        col("n_words") >= overlap.shortest_item
    )
    benchmark_seeds = store(
        benchmark_seeds.groupBy("seed", "mask", "context", min_matches).agg(
            F.min("key").alias("item_id")
        )
    )
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    hits = _extract_seeds(
        documents, document_key(id_column, text_column), text_column, overlap, bloom
    )
    hits = store(hits.drop("n_words").withColumnRenamed("key", "document"))

    columns = ["document", "position", "item_id"]
    hot_keys = (
        benchmark_seeds.groupBy("seed")
        .count()
        .filter(col("count") > hot_seed_contexts)
        .select("seed")
    )
    if hot_keys.isEmpty():
        return _compare_contexts(hits, benchmark_seeds, overlap).select(columns)
    hot_keys = store(hot_keys)
    regular_seeds, hot_seeds = (
        store(salted_join(benchmark_seeds, hot_keys, ["seed"], "context", how))
        for how in ("left_anti", "left_semi")
    )
    hot_matches = _match_extensions(
        salted_join(hits, hot_keys, ["seed"], "document", "left_semi"),
        hot_seeds,
        overlap,
    )
    return (
        _compare_contexts(hits, regular_seeds, overlap)
        .select(columns)
        .unionByName(hot_matches.select(columns))
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Add a `contaminated` flag and, where set, the smallest matching `item_id` and first hit position `first_word`.

    Words are case-insensitive runs of letters and digits. Null and empty texts are never flagged, and an empty
    benchmark flags nothing.
    """
    keyed = KeyedDocuments(documents, id_column, text_column)
    hits = find_overlaps(
        keyed.texts(copies=1), benchmark, id_column, text_column, overlap
    )
    contaminated = store(
        hits.groupBy("document").agg(
            F.min("item_id").alias("item_id"), F.min("position").alias("first")
        )
    )
    row = col("row").withField("contaminated", col("first").isNotNull())
    row = row.withField("item_id", col("item_id")).withField("first_word", col("first"))
    return keyed.join(contaminated, "left").select(row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag and return the rest unchanged."""
    keyed = KeyedDocuments(documents, id_column, text_column)
    hits = find_overlaps(
        keyed.texts(copies=1), benchmark, id_column, text_column, overlap
    )
    return keyed.join(store(hits.select("document").distinct()), "left_anti").select(
        "row.*"
    )
