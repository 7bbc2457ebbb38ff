"""Test suffix arrays against a naive suffix sort, and repeated spans against brute-force sliding window counts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_column,
    make_documents_df,
    prose,
)
from treadline.llm import queries, repeats, spill
from treadline.llm.induced_sort import iter_suffixes_descending
from treadline.llm.spill import PriorityQueue, SpillStorage


def brute_force_spans(
    texts: list[str | None], length: int = 200
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[pos : pos + length]
        for text in encoded_texts
        for pos in range(len(text) - length + 1)
    )
    spans = []
    for text in encoded_texts:
        is_repeated = np.zeros(len(text) + 2, bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                is_repeated[pos + 1 : pos + 1 + length] = True
        spans.append(
            list(
                map(tuple, np.flatnonzero(np.diff(is_repeated)).reshape(-1, 2).tolist())
            )
        )
    return spans


def assert_suffixes_sorted(symbols: list[int], max_lcp: int, storage: SpillStorage):
    text = bytes([*symbols, 0])
    order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp_lengths = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in zip(order, order[1:])
    ]
    actual = np.concatenate(
        list(
            iter_suffixes_descending(
                np.frombuffer(text, np.uint8), 256, max_lcp, storage
            )
        )
    )
    assert actual.tolist() == list(map(list, zip(order, [0, *lcp_lengths])))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=25), st.integers(1, 6)),
        max_size=4,
    ),
    st.integers(1, 40),
    st.sampled_from([SpillStorage(0, 3), SpillStorage(256, 16), SpillStorage()]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(repeated_parts, max_lcp, storage):
    assert_suffixes_sorted(
        [symbol for part, count in repeated_parts for symbol in part * count],
        max_lcp,
        storage,
    )


def test_suffix_sort_spills_when_shard_exceeds_memory_budget(monkeypatch):
    spill_calls, open_file = [], spill._scratch_file
    monkeypatch.setattr(
        spill, "_scratch_file", lambda: spill_calls.append(1) or open_file()
    )
    assert_suffixes_sorted(
        list((prose(800, 1) * 2 + prose(1000, 2)).encode()),
        200,
        SpillStorage(array_bytes=1024, block_rows=128),
    )
    assert len(spill_calls) > 100


def test_priority_queue_is_stable_across_spills():
    rng = np.random.default_rng(1)
    queue = PriorityQueue(SpillStorage(128, 8), 2, np.int32)
    expected = []
    for batch_index in range(400):
        rows = np.column_stack(
            [np.sort(rng.integers(0, 30, 10)), 10 * batch_index + np.arange(10)]
        ).astype(np.int32)
        queue.push(rows)
        expected = sorted(expected + rows.tolist())
        front = queue.front(3).tolist()
        queue.drop(len(front))
        assert front and front == expected[: len(front)]
        expected = expected[len(front) :]
    assert np.concatenate(list(queue.drain())).tolist() == expected


def make_texts_with_repeats() -> list[str | None]:
    passage = prose(70, 1)
    ascii_text = prose(400, 2).encode("ascii", "ignore").decode()
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed % 40, seed)}|{passage}|{prose(seed % 50, -seed - 500)}"
            for seed in range(10, 70)
        ),
        *(
            f"{sep}{ascii_text[:199]}{sep}{ascii_text[300:500]}{sep}{ascii_text[600:801]}{sep}"
            for sep in "#%"
        ),
        ascii_text[1000:1150],
        ascii_text[1150:1300],
        ascii_text[1000:1300],
        "a" * 200,
        "b" * 201,
        "xy" * 3000,
        prose(50, 3) * 2,
        prose(45_000, 4) + passage[:333],
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 3000, "storage": SpillStorage(4096, 256)}, {"length": 7}],
)
def test_spans_match_brute_force(spark, options):
    texts = make_texts_with_repeats()[: -1 if options else None]
    actual = collect_column(
        repeats.add_repeated_spans(make_documents_df(spark, texts), **options),
        "repeated_spans",
    )
    assert [list(map(tuple, spans)) for spans in actual] == brute_force_spans(
        texts, options.get("length", 200)
    )


def test_skewed_anchor_preserves_full_spans(spark):
    passage = prose(40, 1).encode("ascii", "ignore").decode()[:203]
    texts = [f"{number:02d}{passage}{number:02d}" for number in (*range(30), 0)]
    actual = collect_column(
        repeats.add_repeated_spans(make_documents_df(spark, texts), shard_bytes=1000),
        "repeated_spans",
    )
    assert [list(map(tuple, spans)) for spans in actual] == brute_force_spans(texts)


def test_removal_preserves_character_boundaries_and_edge_case_rows(spark):
    passage = "q" + prose(40, 1)
    duplicate_text = prose(40, 2)
    rows = [
        (1, f"one {passage}é end"),
        (1, f"two_{passage}è!"),
        (None, duplicate_text),
        (None, duplicate_text),
        (2, None),
        (3, "short"),
    ]
    df = spark.createDataFrame(rows, TEXT_SCHEMA).withColumns(
        {name: lit(name) for name in ("document", "row", "spans")}
    )
    deduped_df = repeats.remove_repeats(df.withColumn("repeated_spans", lit(1)))
    assert deduped_df.columns == [*df.columns, "repeated_spans"]
    expected = [
        (1, "one  end"),
        (1, "two_!"),
        (None, ""),
        (None, ""),
        (2, None),
        (3, "short"),
    ]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        repeats.remove_repeats(spark.createDataFrame([], TEXT_SCHEMA)).collect() == []
    )


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir):
    texts = collect_column(queries.read_table(spark, tiny_dir, "documents"), "text")
    rows = sorted(queries.repeated_passages(spark, tiny_dir).collect())
    for text, spans, row in zip(texts, brute_force_spans(texts), rows, strict=True):
        deduped = bytearray(text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        original_size = len(text.encode())
        assert row[1:] == (
            original_size,
            original_size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
