"""Test language identification on held-out texts."""

import random

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    get_executed_plan,
)
from treadline.llm import queries
from treadline.llm.language import LanguageIdentifier

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la de co mi ta ción ñe",
    "pt": "la de co mi ta ção lhe",
    "it": "la de co mi ta zio gli",
    "de": "en er st un ge sch ß",
    "nl": "en er st un ge ij oo",
    "xx": "жи ша ко ты",
}


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


def make_training_df(spark, languages=SYLLABLES):
    rows = [
        (generate_text(language, 20, seed), language)
        for language in languages
        for seed in range(60)
    ]
    return spark.createDataFrame(
        [*rows, (None, "zz"), ("123", "zz"), ("unlabelled", None)], LABELLED_SCHEMA
    )


def test_distinguishes_related_languages_using_full_text(spark):
    identifier = LanguageIdentifier.fit(make_training_df(spark), max_examples=240)
    assert (
        identifier.families == [["de", "nl"], ["es", "it", "pt"], ["xx"]]
        and len(identifier.weights) == 3 + 1 + 3
    )
    refitted = LanguageIdentifier.fit(
        make_training_df(spark).repartition(7), max_examples=240
    )
    assert np.array_equal(identifier.weights, refitted.weights)

    labels = [language for language in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(language, 15, 1000 + seed) for seed, language in enumerate(labels)
    ]
    predictions_df = identifier.predict(
        make_documents_df(
            spark,
            [
                *texts,
                generate_text("de", 50_000, 1) + " " + generate_text("pt", 150_000, 1),
            ],
        )
    )
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert collect_column(predictions_df, "lang_pred") == [*labels, "pt"]


def test_handles_edge_case_rows(spark):
    identifier = LanguageIdentifier.fit(make_training_df(spark, ["de", "es"]))
    df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": lit("old"), "row": lit(1)}
    )
    for text, row in zip(
        EDGE_CASE_TEXTS,
        sorted(identifier.predict(df).collect(), key=lambda row: row.doc_id),
    ):
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= row.score <= 1
    texts = [
        None,
        "12 !",
        generate_text("de", 9, 99),
        generate_text("de", 9, 99),
        "日本語",
    ]
    identified_df = identifier.keep_identified(
        make_documents_df(spark, texts).withColumn("score", lit("old"))
    )
    assert sorted(identified_df.collect()) == [
        (2, texts[2], "old"),
        (3, texts[2], "old"),
    ]


def test_handles_single_language_and_empty_training_sets(spark):
    df = make_documents_df(spark, ["word", "1"])
    monolingual_model = LanguageIdentifier.fit(make_training_df(spark, ["it"]))
    empty_model = LanguageIdentifier.fit(make_training_df(spark).limit(0))
    assert [row[2:] for row in monolingual_model.predict(df).collect()] == [
        ("it", 1),
        ("und", 0),
    ]
    assert collect_column(empty_model.predict(df), "lang_pred") == ["und", "und"]
    assert (
        collect_column(empty_model.keep_identified(df), "text") == ["word"]
        and monolingual_model.predict(df.limit(0)).collect() == []
    )


def test_held_out_accuracy(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents")
    rows = (
        queries.document_languages(spark, small_dir)
        .join(documents, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        200 < len(rows) < 300
        and np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    )
