"""Token counting with a two-tier map-side lookup.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Counts for frequent
pre-tokens come from a broadcast hash table. Lookup misses are encoded and cached locally by each worker.
Neither tier affects the result, and pre-token occurrences are never shuffled.
"""

import json
import math
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from treadline.llm import pretokens
from treadline.llm.arrays import (
    merge_counts,
    count_values,
    split_long_text,
    make_struct_array,
    segment_sums,
)
from treadline.llm.hash_table import SHORT_STRING_BYTES, HashTable, pack_string_keys
from treadline.llm.tasks import (
    Arrays,
    Batches,
    add_columns,
    map_batches,
    iter_text_chunks,
    valid_utf8,
)
from treadline.llm.vocabulary import read_file

TABLE_ENTRIES = 1 << 16
CACHE_ENTRIES = 1 << 18

_MAX_CACHED_BYTES = 64
_SUMMARIES_PER_MERGE = 32
_SUMMARY_SCHEMA = "keys array<binary>, counts array<long>"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


class Encoder:
    """A byte-level BPE tokenizer from a `tokenizers` file. Each worker loads it once and keeps its own cache."""

    def __init__(self, tokenizer_file: str | None = None):
        self._definition = read_file(tokenizer_file, "byte_bpe_50k.json").decode()
        self._classes = pretokens.character_classes()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["model"].get("dropout")
            )
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
            and not any(re.search(r"\S\s", token["content"]) for token in added_tokens)
        )
        if not is_supported:
            raise ValueError(
                "Counting needs a byte-level tokenizer that splits unchanged texts by the usual pattern."
            )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_tokens = "|".join(map(re.escape, longest_first))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the flattened pre-tokens, per-text offsets into them, and per-text special token counts."""
        segment_offsets = np.arange(len(texts) + 1)
        if self._added_tokens:
            segments = pc.split_pattern_regex(texts, self._added_tokens)
            texts = segments.flatten()
            segment_offsets = segments.offsets.to_numpy()
        words, offsets = pretokens.split(texts, self._classes)
        return words, offsets[segment_offsets], np.diff(segment_offsets) - 1

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        cached = self._cached_length
        uncached = cached.__wrapped__
        counts = (
            (cached if len(word) <= _MAX_CACHED_BYTES else uncached)(word)
            for word in words.to_numpy(False)
        )
        return np.fromiter(counts, np.int64, len(words))

    @cached_property
    def _cached_length(self):
        tokenize = Tokenizer.from_str(self._definition).model.tokenize
        return lru_cache(CACHE_ENTRIES)(
            lambda word: len(
                tokenize(word.decode("latin-1").translate(_BYTE_TO_CODE_POINT))
            )
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_cached_length"
        }


def _summarise_counts(tables: Iterable[pa.Table], max_entries: int) -> pa.RecordBatch:
    """Reduce count tables to a single row holding up to `max_entries` of the most frequent keys and their counts."""
    top = pa.table(
        {"key": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for counts in merge_counts(tables):
        merged = pa.concat_tables(merge_counts([top, counts]))
        top = (
            merged.take(pc.top_k_unstable(merged["count"], max_entries))
            if len(merged)
            else top
        )
    columns = [
        pa.ListArray.from_arrays([0, len(top)], column.combine_chunks())
        for column in top.columns
    ]
    return pa.record_batch(columns, ["keys", "counts"])


def _merge(summaries: Iterable[pa.RecordBatch], max_entries: int) -> pa.RecordBatch:
    counts = (
        pa.table({"key": batch["keys"].flatten(), "count": batch["counts"].flatten()})
        for batch in summaries
    )
    return _summarise_counts(counts, max_entries)


def build_token_count_lookup(
    documents: DataFrame,
    encoder: Encoder,
    text_column: str = "text",
    max_entries: int = TABLE_ENTRIES,
) -> HashTable:
    """Build a token count lookup for up to `max_entries` frequent short pre-tokens, at about 30 bytes per entry.

    Each task aggregates its partition into one row of at most `max_entries` counts. These rows are then combined by
    tree aggregation with a maximum fan-in of 32.
    """
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def summarise_partition(batches: Batches) -> Batches:
        counts = (
            count_values(encoder_bc.value.split(chunk)[0])
            for chunk in iter_text_chunks(batches)
        )
        is_short = pc.binary_length(pc.field("key")) <= SHORT_STRING_BYTES
        yield _summarise_counts(
            (table.filter(is_short) for table in counts), max_entries
        )

    def merge_summaries(batches: Batches) -> Batches:
        yield _merge(batches, max_entries)

    texts = documents.select(valid_utf8(text_column).alias("text"))
    summaries = map_batches(texts, summarise_partition, _SUMMARY_SCHEMA)
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > _SUMMARIES_PER_MERGE:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries = map_batches(
            summaries.repartition(num_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    words = _merge(summaries.toArrow().to_batches(), max_entries)["keys"].flatten()
    return HashTable(pack_string_keys(words), encoder.lengths(words).astype(np.uint8))


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    text_column: str = "text",
    lookup: HashTable | None = None,
) -> DataFrame:
    """Add `n_tokens`: the `tokenizers` library's token count for each full text, without inserting special tokens.

    A special token in the text counts as one token. Null or empty texts have zero tokens, and invalid UTF-8 is read as
    U+FFFD. To skip a pass over the data, supply a `lookup` from `build_token_count_lookup` for the same tokenizer.
    """
    encoder = Encoder(tokenizer_file)
    lookup = (
        build_token_count_lookup(documents, encoder, text_column)
        if lookup is None
        else lookup
    )
    encoder_and_lookup_bc = documents.sparkSession.sparkContext.broadcast(
        (encoder, lookup)
    )

    def count_chunk(texts: pa.Array) -> np.ndarray:
        worker_encoder, worker_lookup = encoder_and_lookup_bc.value
        words, offsets, special_token_counts = worker_encoder.split(texts)
        words = words.dictionary_encode()
        lengths, misses = worker_lookup.get(pack_string_keys(words.dictionary))
        lengths = lengths.astype(np.int64)
        lengths[misses] = worker_encoder.lengths(words.dictionary.take(misses))
        return special_token_counts + segment_sums(
            lengths.take(words.indices.to_numpy()), offsets
        )

    def process_batches(batches: Arrays) -> Arrays:
        return (
            make_struct_array(n_tokens=sum(map(count_chunk, split_long_text(texts))))
            for texts in batches
        )

    return add_columns(
        documents, valid_utf8(text_column), process_batches, "n_tokens long"
    )
