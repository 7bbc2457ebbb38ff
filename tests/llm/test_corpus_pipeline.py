"""Test that each pipeline stage applies its transformation and preserves clean documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import collect_column, prose
from treadline.llm import bpe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, benchmark_text=None) -> str:
    rows = [
        (doc_id, text, "en" if text else None, None, len(text) if text else None)
        for doc_id, text in texts
    ]
    conflicting_columns = (
        "row",
        "others",
        "document",
        "score",
        "repeated_spans",
        "ids",
        "a.b",
    )
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_produce_expected_output_in_sequence(spark, tmp_path):
    clean_text, long_text, passage, benchmark_text, prefix, suffix = map(
        prose, (90, 3000, 60, 15, 70, 80), range(6)
    )
    texts = [
        clean_text,
        None,
        "1 2 3",
        long_text,
        long_text + " more",
        f"{prefix}.{passage}",
        f"{passage}!{suffix}",
        f"so {benchmark_text} on",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*enumerate(texts), (0, clean_text), (8, passage)],
        benchmark_text,
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [0, 0, 3, 4, 5, 6, 7, 8],
        [0, 3, 5, 6, 7, 8],
        [0, 3, 5, 6, 7],
        [0, 3, 5, 6],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert (
            docs.dtypes == input_docs.dtypes
            and collect_column(docs, "doc_id") == expected_ids
        )
    expected_texts = [clean_text, long_text, f"{prefix}.", f"!{suffix}"]
    assert collect_column(docs, "text") == expected_texts and collect_column(
        docs, "n_chars"
    ) == list(map(len, expected_texts))
    assert set(collect_column(docs, "repeated_spans")) == {"repeated_spans"}
    decoded = collect_column(
        bpe.decode(corpus_pipeline.tokenize(spark, docs, data_dir)), "decoded"
    )
    assert decoded == [text.encode() for text in expected_texts]


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, number):
    duplicate_text = prose(60, 1)
    unspaced_text = prose(30_000, 2).replace(" ", "")
    texts = [
        (None, None),
        (None, prose(40, 3)),
        (1, ""),
        (2, duplicate_text),
        (2, duplicate_text),
        (2, "tie"),
        (3, unspaced_text),
    ]
    data_dir = write_tables(
        spark, tmp_path, [*texts, (4, prose(200_000, 4))], duplicate_text
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [None, 2, 2, 2, 3, 4],
        [None, 1, 2, 2, 3, 4],
        [None, None, 1, 2, 3, 4],
        [None, None, 1, 2, 3, 4],
        [None, None, 1, 2, 2, 2, 3, 4],
    ]
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        expected_ids_by_stage[number]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_pipeline_retains_most_sample_documents(spark, tiny_dir):
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    assert 160 < len(rows) < 200 and all(
        row.round_trips and row.n_tokens == len(row.ids) for row in rows
    )
