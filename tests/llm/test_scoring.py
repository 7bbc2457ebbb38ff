"""Test count-based scores against reference models: a context tree updated bit by bit and a naive unigram count."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, shiftleft

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_column,
    make_documents_df,
    prose,
)
from treadline.llm import queries
from treadline.llm.context_tree import ContextTreeModel
from treadline.llm.scoring import score_texts
from treadline.llm.unigram import UnigramModel


class ReferenceContextTree:
    """Textbook context tree weighting. Nodes store bit counts and the KT, child and weighted log probabilities."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def code_bits(self, text: str | None, learn: bool = False) -> float:
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        ngrams = (
            data[pos : pos + self.depth + 1] for pos in range(len(data) - self.depth)
        )
        ngram_counts = (
            ((ngram, 1) for ngram in ngrams) if learn else Counter(ngrams).items()
        )
        return -sum(
            count * self.step(ngram, bit, learn)
            for ngram, count in ngram_counts
            for bit in range(8)
        ) / math.log(2)

    def step(self, ngram: bytes, bit: int, learn: bool) -> float:
        bit_value = ngram[-1] >> 7 - bit & 1
        log_delta = 0.0
        for context_start in range(self.depth + 1):
            key = bit, ngram[-1] >> 8 - bit, ngram[context_start:-1]
            counts, log_kt, log_children, log_weighted = self.nodes[key]
            log_kt = log_kt + math.log((counts[bit_value] + 0.5) / (sum(counts) + 1))
            log_children = log_children + log_delta
            new_log_weighted = (
                np.logaddexp(log_kt, log_children) - math.log(2)
                if context_start
                else log_kt
            )
            log_delta = new_log_weighted - log_weighted
            if learn:
                self.nodes[key] = (
                    (counts[0] + 1 - bit_value, counts[1] + bit_value),
                    log_kt,
                    log_children,
                    new_log_weighted,
                )
        return log_delta


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_text = [
        np.array([counts[token] for token in tokens(text)]) for text in texts
    ]
    return [
        (
            len(freqs),
            (freqs > 0).sum(),
            pytest.approx(np.log10((freqs + 0.1) / smoothed_total).sum()),
        )
        for freqs in freqs_by_text
    ]


@pytest.mark.parametrize("depth, frequent_keys", [(4, 1_000_000), (2, 20), (6, 300)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, frequent_keys
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        prose(150, 1),
        "Ab " * 2200,
        "a-word-of-over-fifteen-bytes " * 3,
    ]
    texts = [*train_texts, prose(30, 2), "ab unseen", "ab " * 400_000 + "rare end"]
    tree = ReferenceContextTree(depth)
    for text in train_texts:
        tree.code_bits(text, learn=True)

    models = [
        UnigramModel.fit(make_documents_df(spark, train_texts)),
        ContextTreeModel.fit(make_documents_df(spark, train_texts), depth=depth),
    ]
    rows = sorted(
        score_texts(
            make_documents_df(spark, texts),
            models,
            ["doc_id"],
            frequent_keys=frequent_keys,
        ).collect()
    )
    assert [row[1:4] for row in rows] == expected_unigram_scores(train_texts, texts)
    assert [row.code_bits for row in rows] == pytest.approx(
        list(map(tree.code_bits, texts)), rel=1e-7
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_next_byte_probabilities_sum_to_one(spark):
    model = ContextTreeModel.fit(make_documents_df(spark, ["abcde abcdf abcde"]))
    ngrams_df = spark.range(256).select(
        (shiftleft("id", 32) + int.from_bytes(b"abcd", "little")).alias("key")
    )
    assert sum(
        2**-row.code_bits for row in model.code_lengths(ngrams_df).collect()
    ) == pytest.approx(1)


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_df = spark.createDataFrame([], TEXT_SCHEMA)
    models = [UnigramModel.fit(empty_df), ContextTreeModel.fit(empty_df)]
    df = spark.createDataFrame([(None, "ab")] * 2, TEXT_SCHEMA).withColumns(
        {"number": lit("x"), "n_tokens": lit("y")}
    )
    scored_df = score_texts(df, models, ["doc_id", "number", "n_tokens"])
    assert (
        list(map(tuple, scored_df.collect()))
        == [(None, "x", 2, 0, pytest.approx(0), pytest.approx(24), 2)] * 2
    )
    assert score_texts(empty_df, models, ["doc_id"]).collect() == []


def test_language_model_scores_query_on_sample_data(spark, tiny_dir):
    texts = collect_column(queries.read_table(spark, tiny_dir, "documents"), "text")
    rows = sorted(queries.language_model_scores(spark, tiny_dir).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row.doc_id) % 10 == 0 for row in rows
    ]
    train_texts = [text for text, row in zip(texts, rows) if not row.held_out]
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in rows
    ] == expected_unigram_scores(train_texts, texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 3
