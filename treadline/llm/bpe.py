"""Byte-level BPE encoding and decoding using one in-process DuckDB database per partition.

No shuffle is required. Each task splits a few megabytes of text into words and applies BPE merges to the uncached
words with one recursive query. Decoding likewise aggregates each distinct run of token ids only once.
"""

import heapq
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from treadline.llm import pretokens
from treadline.llm.arrays import (
    flatten_strings,
    unflatten_strings,
    make_list_array,
    split_long_text,
    iter_batch_slices,
    make_struct_array,
)
from treadline.llm.tasks import Arrays, add_columns, valid_utf8
from treadline.llm.vocabulary import read_ranks

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use a heap instead.
LONG_WORD_BYTES = 256

_BATCH_BYTES = 2 << 20
_QUERY_ROWS = 1 << 17
_WORD_CACHE_BYTES = 32 << 20

# Each row is a token at a byte position, linked to the next token. Each iteration finds the leftmost lowest-rank pair
# in every word, drops its left row, replaces its right row with the merged token and updates the preceding row's link.
# A word with no mergeable pair has converged: its rows are marked final and excluded from the next iteration.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, position, token, next_position, next_token, final) AS (
    SELECT word, position, token, position + 1, next_token, false FROM word_bytes
    UNION ALL
    SELECT word,
           CASE WHEN t.position = best.next_position THEN best.position ELSE t.position END,
           CASE WHEN t.position = best.next_position THEN best.rank ELSE t.token END,
           t.next_position,
           CASE WHEN t.next_position = best.position THEN best.rank ELSE t.next_token END,
           best.rank IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word,
               min(rank) AS rank,
               (min(shifted_rank + position) & 4294967295)::INTEGER AS position,
               (min(shifted_rank + next_position) & 4294967295)::INTEGER AS next_position
        FROM tokens JOIN merges ON left_token = token AND right_token = next_token
        WHERE NOT final
        GROUP BY word
    ) best USING (word)
    WHERE NOT t.final AND t.position IS DISTINCT FROM best.position
)
SELECT position, token FROM tokens WHERE final ORDER BY position
"""

DECODE_RUNS_SQL = """
SELECT unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM run_tokens JOIN vocabulary USING (token)
GROUP BY run
ORDER BY run
"""


class Tables(NamedTuple):
    """BPE lookup tables: the vocabulary (`token`, `bytes`) and all token pairs that concatenate to another token."""

    vocabulary: pa.Table
    merges: pa.Table

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Tables":
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(list(ranks), pa.binary()),
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["left_token", "right_token", "rank"],
            ),
        )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_strings(ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets)


def _concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = flatten_strings(parts)
    return unflatten_strings(data, offsets[group_offsets])


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """Encode a word in O(n log n) using a heap, with the same merge rule as `BPE_MERGE_SQL`."""
    size = len(word)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], pos, pos + 2)
        for pos in range(size - 1)
        if (pair := word[pos : pos + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for left, right in ((prev_starts[start], end), (start, ends[end])):
                if left >= 0 and right <= size and word[left:right] in ranks:
                    heapq.heappush(heap, (ranks[word[left:right]], left, right))
    return np.array(
        [ranks[word[pos : ends[pos]]] for pos in range(size) if ends[pos]], "<u4"
    ).tobytes()


class _Codec:
    """DuckDB-backed BPE codec for one partition. Token ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tables: Tables):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(tables.vocabulary).project(
            "token, hex(bytes) AS hex"
        ).create("vocabulary")
        self._database.from_arrow(tables.merges).project(
            "*, rank::BIGINT << 32 AS shifted_rank"
        ).create("merges")
        ids = tables.vocabulary["token"].to_numpy()
        token_bytes = tables.vocabulary["bytes"].combine_chunks()
        self._ranks = dict(zip(token_bytes.to_pylist(), ids.tolist()))
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        data, offsets = flatten_strings(token_bytes)
        self._first_bytes = np.full(ids.max() + 2, -1, np.int16)
        self._first_bytes[ids] = data[offsets[:-1]]
        # Seed the word cache with the vocabulary, since words that are already tokens skip merging.
        self._known_words = token_bytes
        self._known_ids = _pack_token_ids(ids, np.arange(len(ids) + 1))

    def __enter__(self) -> "_Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def encode(self, texts: pa.Array, char_classes: np.ndarray) -> pa.Array:
        parts = []
        for chunk in split_long_text(texts, _BATCH_BYTES):
            words, row_offsets = pretokens.split(chunk, char_classes)
            words = words.dictionary_encode()
            parts.append(
                _concat_parts(
                    self._ids_of(words.dictionary).take(words.indices), row_offsets
                )
            )
        return (
            parts[0]
            if len(parts) == 1
            else _concat_parts(pa.concat_arrays(parts), np.array([0, len(parts)]))
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        data, row_offsets = flatten_strings(packed)
        ids = data.view("<u4")
        row_offsets = row_offsets // 4
        first_bytes = self._first_bytes.take(ids, mode="clip")
        if (first_bytes < 0).any():
            raise ValueError(f"The vocabulary has no token {ids[first_bytes < 0][0]}.")
        # Runs that start at whitespace are mostly words, so they deduplicate well.
        is_run_start = np.append(first_bytes <= ord(" "), True)
        is_run_start[row_offsets] = is_run_start[::_QUERY_ROWS] = True
        run_offsets = np.flatnonzero(is_run_start)
        runs = _pack_token_ids(ids, run_offsets).dictionary_encode()
        decoded = [
            self._spell(runs.dictionary[rows])
            for rows in iter_batch_slices(runs.dictionary, 4 * _QUERY_ROWS)
        ]
        return _concat_parts(
            pa.concat_arrays(decoded or [runs.dictionary]).take(runs.indices),
            run_offsets.searchsorted(row_offsets),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > _WORD_CACHE_BYTES:
            vocab_size = len(self._ranks)
            self._known_words, self._known_ids = (
                self._known_words[:vocab_size],
                self._known_ids[:vocab_size],
            )
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()

        is_long = np.diff(flatten_strings(words)[1]) > LONG_WORD_BYTES
        short_misses = np.flatnonzero((cache_indices < 0) & ~is_long)
        long_misses = np.flatnonzero((cache_indices < 0) & is_long)
        short_words = words.take(short_misses)
        long_words = words.take(long_misses)
        new_ids = [
            self._contract(short_words[rows])
            for rows in iter_batch_slices(short_words, _QUERY_ROWS)
        ]
        new_ids.append(
            pa.array(
                [_encode_long_word(word.as_py(), self._ranks) for word in long_words],
                pa.binary(),
            )
        )

        cache_indices[np.r_[short_misses, long_misses]] = len(
            self._known_words
        ) + np.arange(len(short_misses) + len(long_misses))
        self._known_words = pa.concat_arrays(
            [self._known_words, short_words, long_words]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(words)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        self._register(
            "word_bytes", "word", offsets, token=tokens, next_token=next_tokens
        )
        result = self._database.sql(BPE_MERGE_SQL).fetchnumpy()
        return _pack_token_ids(
            result["token"], np.searchsorted(result["position"], offsets)
        )

    def _spell(self, runs: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(runs)
        self._register("run_tokens", "run", offsets // 4, token=data.view("<i4"))
        return (
            self._database.sql(DECODE_RUNS_SQL)
            .to_arrow_table()["bytes"]
            .combine_chunks()
        )

    def _register(
        self,
        table_name: str,
        group_col: str,
        offsets: np.ndarray,
        **columns: np.ndarray,
    ) -> None:
        group_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        positions = np.arange(len(group_ids), dtype=np.int32)
        self._database.register(
            table_name,
            pa.table({group_col: group_ids, "position": positions, **columns}),
        )


def encode(
    documents: DataFrame,
    ranks_file: str | None = None,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding `n_tokens` and `ids`. With `round_trip`, also add `decoded` bytes in the same pass.

    `ids` is an array or, with `packed`, little-endian unsigned 32-bit integers as expected by training data loaders.
    Special tokens are treated as plain text. Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD.
    """
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        (Tables.of(read_ranks(ranks_file)), pretokens.character_classes())
    )

    def encode_partition(batches: Arrays) -> Arrays:
        tables, char_classes = broadcast_tables.value
        with _Codec(tables) as codec:
            for texts in batches:
                ids = codec.encode(texts, char_classes)
                data, offsets = flatten_strings(ids)
                yield make_struct_array(
                    n_tokens=np.diff(offsets) // 4,
                    ids=(
                        ids
                        if packed
                        else make_list_array(data.view("<i4"), offsets // 4)
                    ),
                    **({"decoded": codec.decode(ids)} if round_trip else {}),
                )

    output_schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
        + ", decoded binary" * round_trip
    )
    return add_columns(
        documents, valid_utf8(text_col), encode_partition, output_schema, _BATCH_BYTES
    )


def decode(
    df: DataFrame, ranks_file: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode token id arrays into a binary `decoded` column. Null arrays yield empty bytes; unknown ids raise."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        Tables.of(read_ranks(ranks_file))
    )

    def decode_partition(batches: Arrays) -> Arrays:
        with _Codec(broadcast_tables.value) as codec:
            for sequences in batches:
                offsets = sequences.offsets.to_numpy().astype(np.int64)
                values = sequences.flatten().fill_null(-1).to_numpy()
                yield make_struct_array(
                    decoded=codec.decode(_pack_token_ids(values, offsets - offsets[0]))
                )

    token_ids = coalesce(col(ids_col), array()).cast("array<int>")
    return add_columns(df, token_ids, decode_partition, "decoded binary")
