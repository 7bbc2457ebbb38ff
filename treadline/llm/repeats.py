"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of exactly `length` bytes. Suffix arrays over arbitrary shards would miss windows that repeat
across shards, so the text is partitioned by content:

1. A window's anchor (minimizer) is the minimum hash of its half-length substrings. Identical windows have the same
   anchor, as do most adjacent windows. Consecutive windows with the same anchor form a fragment.
2. A fragment with a unique anchor cannot contain a repeat and is filtered out before any text is shuffled. Identical
   fragments are counted and deduplicated, so a passage costs the same in a third of the corpus as in two documents.
3. Fragments are sharded by anchor. Each shard's suffixes are ordered by external induced sorting, and adjacent
   suffixes with a common prefix of `length` bytes identify the repeated windows.
4. If an anchor's distinct fragments exceed the shard size, these steps are rerun on just those fragments, using
   whole windows as anchors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from treadline.llm.arrays import (
    flatten_strings,
    unflatten_strings,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_starts,
    iter_batch_slices,
)
from treadline.llm.induced_sort import iter_suffixes_descending
from treadline.llm.relations import KeyedDocuments, document_key, salted_join, store
from treadline.llm.rolling import rolling_hashes
from treadline.llm.spill import SpillableArray, SpillStorage
from treadline.llm.tasks import Batches, map_batches, utf8

REPEAT_BYTES = 200
SHARD_BYTES = 4 << 20

_BLOCK_BYTES = 1 << 18
_FRAGMENT_KEY = ["anchor", "digest"]

# A shard's text uses 0 as its end sentinel and 1 after each fragment, so byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE, _ALPHABET = 1, 2, 258


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_repeated_anchor(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each anchor occurs more than once in `hashes`, prefiltering on 16 bits to reduce sorting."""
    is_candidate = np.zeros(1 << 16, bool)
    is_candidate[anchors.view("<u2")[2::4]] = True
    candidates = np.sort(hashes[is_candidate.take(hashes.view("<u2")[2::4])])
    return (
        candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors) > 1
    )


def _split_into_fragments(
    keys: pa.Array, texts: pa.Array, length: int, anchor_bytes: int
) -> Batches:
    data, offsets = flatten_strings(texts)
    for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
        hashes = rolling_hashes(block, slice(-anchor_bytes), slice(anchor_bytes, None))
        anchors = _sliding_minima(hashes, length - anchor_bytes + 1)
        bounds = offsets - block_start
        splits = np.unique(
            np.clip(
                np.r_[find_run_starts(anchors), bounds, bounds - length + 1],
                0,
                len(anchors),
            )
        )
        rows = np.searchsorted(bounds, splits[:-1], "right") - 1
        # Skip windows that cross document boundaries. Split periodic text, whose anchor is constant, into fragments.
        counts = np.where(
            splits[:-1] + length <= bounds[rows + 1], -(-np.diff(splits) // length), 0
        )
        starts = np.repeat(splits[:-1], counts) + length * concat_ranges(
            np.zeros_like(counts), counts
        )
        windows = np.minimum(np.repeat(splits[1:], counts) - starts, length)
        rows = np.repeat(rows, counts)
        slices = map(slice, starts.tolist(), (starts + windows + length - 1).tolist())
        digests = np.fromiter(
            map(xxh3_64_intdigest, map(block.tobytes().__getitem__, slices)), np.uint64
        )
        yield pa.record_batch(
            {
                "document": keys.take(rows),
                "anchor": anchors[starts].view(np.int64),
                "digest": digests.view(np.int64),
                "start": (starts - bounds[rows]).astype(np.int32),
                "windows": windows.astype(np.int32),
                # Periodic text can repeat within a single fragment.
                "repeated": _is_repeated_anchor(anchors[starts], hashes),
            }
        )


def _find_candidate_fragments(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of fragments whose anchor is not unique."""

    def extract_fragments(batches: Batches) -> Batches:
        for batch in batches:
            chunks = (
                batch[rows] for rows in iter_batch_slices(batch["bytes"], _BLOCK_BYTES)
            )
            if parts := [
                part
                for chunk in chunks
                for part in _split_into_fragments(*chunk.columns, length, anchor_bytes)
            ]:
                fragments = pa.concat_batches(parts)
                anchor_ids = fragments["anchor"].dictionary_encode().indices.to_numpy()
                is_repeated = pc.or_(
                    fragments["repeated"], np.bincount(anchor_ids)[anchor_ids] > 1
                )
                is_first = pa.array(
                    np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0
                )
                fragments = fragments.drop_columns("repeated").append_column(
                    "repeated", is_repeated
                )
                yield fragments.append_column("witness", is_first)

    fields = StructType.fromDDL(
        "anchor long, digest long, start int, windows int, repeated boolean, witness boolean"
    )
    fragments = map_batches(
        texts, extract_fragments, StructType([texts.schema["document"], *fields])
    )
    # One fragment per anchor and batch gets salt 0 to detect repeats across batches.
    # The rest are already known to share an anchor, so they can be salted to avoid skew.
    salt = when(col("witness"), 0).otherwise(F.hash("document", "start"))
    salted = fragments.withColumn("salt", salt).drop("witness")
    is_shared = col("repeated") | (
        count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    return (
        salted.withColumn("repeated", is_shared)
        .filter("repeated")
        .drop("repeated", "salt")
    )


def _fetch_fragment_bytes(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Fetch each fragment's `bytes` from one of the documents that contain it."""

    def extract_bytes(batches: Batches) -> Batches:
        for batch in batches:
            (data, offsets), requests = (
                flatten_strings(batch["bytes"]),
                batch["requests"].flatten(),
            )
            rows = pc.list_parent_indices(batch["requests"]).to_numpy()
            starts = offsets[rows] + requests.field("start").to_numpy()
            sizes = requests.field("size").to_numpy()
            for chunk in slice_by_size(lengths_to_offsets(sizes), _BLOCK_BYTES):
                columns = {
                    name: requests.field(name)[chunk]
                    for name in (*_FRAGMENT_KEY, "is_copied", "is_crowded")
                }
                values = unflatten_strings(
                    data[concat_ranges(starts[chunk], sizes[chunk])],
                    lengths_to_offsets(sizes[chunk]),
                )
                yield pa.record_batch({**columns, "bytes": values})

    request = struct(*_FRAGMENT_KEY, "is_copied", "is_crowded", "start", "size")
    requests_by_doc = fragments.groupBy("document").agg(
        collect_list(request).alias("requests")
    )
    schema = (
        "anchor long, digest long, is_copied boolean, is_crowded boolean, bytes binary"
    )
    return map_batches(
        texts.join(requests_by_doc, "document"), extract_bytes, schema
    ).dropDuplicates(_FRAGMENT_KEY)


def find_repeats_in_shard(
    fragments: Batches, length: int, storage: SpillStorage
) -> Batches:
    """Yield runs of windows that repeat within the shard, omitting fragments already known to be duplicates."""
    metadata = SpillableArray(storage.array_bytes)

    def iter_symbols() -> Iterator[np.ndarray]:
        position = 0
        for batch in fragments:
            data, offsets = flatten_strings(batch["bytes"])
            starts = position + offsets[:-1] + np.arange(len(batch))
            metadata.append(
                np.column_stack(
                    [starts, *(batch[name] for name in (*_FRAGMENT_KEY, "is_copied"))]
                )
            )
            position += len(data) + len(batch)
            yield np.insert(
                data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
            )
        metadata.append(np.array([[position, 0, 0, 1]]))
        yield np.zeros(1, np.uint16)

    text = storage.collect(iter_symbols())
    is_repeated = storage.zeros(len(text), np.bool_)
    previous = 0
    for block in iter_suffixes_descending(text, _ALPHABET, length, storage):
        positions = np.append(previous, block[:, 0])
        matches = np.flatnonzero(block[:, 1] == length)
        is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
        previous = positions[-1]

    starts, anchors, digests, is_duplicate = metadata.finish().T
    for chunk in slice_by_size(starts, _BLOCK_BYTES):
        # Only consider suffixes that start a full window; the others cross into the next fragment.
        counts = np.where(
            is_duplicate[chunk],
            0,
            np.diff(starts[chunk.start : chunk.stop + 1]) - length,
        )
        windows = concat_ranges(starts[chunk], counts)
        windows = windows[is_repeated[windows]]
        run_starts = find_run_starts(windows - np.arange(len(windows)))
        rows = (
            chunk.start
            + np.searchsorted(starts[chunk], windows[run_starts], "right")
            - 1
        )
        offsets, sizes = windows[run_starts] - starts[rows], np.diff(
            run_starts, append=len(windows)
        )
        yield pa.record_batch(
            {
                "anchor": anchors[rows],
                "digest": digests[rows],
                "offset": offsets,
                "run": sizes,
            }
        )


def _find_repeated_runs(
    texts: DataFrame,
    length: int,
    anchor_bytes: int,
    shard_bytes: int,
    storage: SpillStorage,
) -> DataFrame:
    """Find disjoint runs of repeated windows in (`document`, `bytes`) rows, as a `start` and window count (`run`)."""
    candidates = store(_find_candidate_fragments(texts, length, anchor_bytes))
    deduplicated = candidates.groupBy(*_FRAGMENT_KEY).agg(
        (count("*") > 1).alias("is_copied"),
        (F.max("windows") + length - 1).alias("size"),
        F.min(struct("document", "start")).alias("source"),
    )
    deduplicated = store(
        deduplicated.select(*_FRAGMENT_KEY, "is_copied", "size", "source.*")
    )
    is_oversized = ((F.sum("size") > shard_bytes) & lit(anchor_bytes < length)).alias(
        "is_crowded"
    )
    anchors = deduplicated.groupBy("anchor").agg(
        bool_and("is_copied").alias("is_settled"), is_oversized
    )
    # Skip anchors whose fragments are all duplicates, since suffix sorting would find no further repeats.
    pending = store(
        salted_join(
            deduplicated, anchors.filter("NOT is_settled"), ["anchor"], "digest"
        )
    )
    total_bytes, has_oversized = pending.agg(
        F.sum(when(~col("is_crowded"), col("size"))), bool_or("is_crowded")
    ).first()

    full_run = lit(0).alias("offset"), (col("size") - length + 1).alias("run")
    runs = deduplicated.filter("is_copied").select(*_FRAGMENT_KEY, *full_run)
    fragments = store(_fetch_fragment_bytes(texts, pending))
    if total_bytes:
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(total_bytes / shard_bytes),
            min(parallelism, math.ceil(total_bytes / _BLOCK_BYTES)),
        )
        shard_id = pmod(xxhash64("anchor"), lit(num_shards)).cast("int")
        shards = fragments.filter("NOT is_crowded").repartitionById(
            num_shards, shard_id
        )
        schema = "anchor long, digest long, offset long, run long"
        runs = runs.unionByName(
            map_batches(
                shards,
                lambda batches: find_repeats_in_shard(batches, length, storage),
                schema,
            )
        )
    if has_oversized:
        oversized = fragments.filter("is_crowded").select(
            struct(*_FRAGMENT_KEY, "is_copied").alias("document"), "bytes"
        )
        oversized_runs = _find_repeated_runs(
            oversized.repartition("document"), length, length, shard_bytes, storage
        )
        oversized_runs = oversized_runs.select(
            "document.*", col("start").alias("offset"), "run"
        )
        runs = runs.unionByName(
            oversized_runs.filter("NOT is_copied").drop("is_copied")
        )
    matches = salted_join(
        candidates.drop("windows"), store(runs), _FRAGMENT_KEY, "document"
    )
    return matches.select(
        "document", (col("start") + col("offset")).alias("start"), "run"
    )


def _merge_ranges(runs: Column) -> Column:
    """Merge adjacent or overlapping byte ranges. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run["start"] > get(runs, i - 1)["end"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == size(runs) - 1) | (run["end"] < get(runs, i + 1)["start"]),
    )
    return zip_with(
        first_runs, last_runs, lambda first, last: struct(first["start"], last["end"])
    )


def _remove_spans_batch(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    def strip_spans(text: bytes, row_spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(text)]
        parts = (text[start:end] for start, end in zip(starts, ends))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    rows = ((text.as_py(), row_spans.as_py()) for text, row_spans in zip(texts, spans))
    return pa.array(
        (
            strip_spans(text, row_spans) if row_spans else text
            for text, row_spans in rows
        ),
        pa.binary(),
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Remove byte spans from a text. With `whole_characters`, also drop any partial UTF-8 characters left behind."""
    remove_udf = arrow_udf(
        lambda texts, ranges: _remove_spans_batch(texts, ranges, whole_characters),
        "binary",
    )
    return coalesce(remove_udf(when(size(spans) > 0, text), spans), text)


def add_repeated_spans(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    length: int = REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    storage: SpillStorage = SpillStorage(),
) -> DataFrame:
    """Add `repeated_spans`: the maximal UTF-8 byte ranges covered by windows that occur more than once.

    Every occurrence is marked, including the first, and occurrences may overlap within a text. Duplicate rows count
    as repeats. Null texts and texts shorter than `length` have no spans. Fragments are assumed to be identical if
    their anchors and 64-bit digests match.
    """
    if length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    keyed = KeyedDocuments(documents, id_column, text)
    texts = keyed.texts(copies=2).select(
        document_key(id_column, text).alias("document"), utf8(text).alias("bytes")
    )
    runs = _find_repeated_runs(texts, length, length // 2, shard_bytes, storage)
    byte_range = struct("start", (col("start") + col("run") + length - 1).alias("end"))
    spans = runs.groupBy("document").agg(
        sort_array(collect_set(byte_range)).alias("runs")
    )
    spans = spans.select(
        "document",
        _merge_ranges(col("runs"))
        .cast("array<struct<start: int, end: int>>")
        .alias("spans"),
    )
    joined = keyed.join(store(spans), "left")
    row = col("row").withField("repeated_spans", coalesce("spans", array()))
    return joined.select(row.alias("row")).select("row.*")


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    length: int = REPEAT_BYTES,
) -> DataFrame:
    """Apply `add_repeated_spans` and remove the spans from each text, including any partially covered characters."""
    cleaned_text = remove_spans(
        col(text).cast("binary"), col("repeated_spans"), whole_characters=True
    )
    return add_repeated_spans(documents, id_column, text, length).withColumn(
        text, cleaned_text.cast("string")
    )
