"""Queries that run each operator on a directory of tables, hashing large outputs so that runs can be compared."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from treadline.llm import bpe, decontamination, repeats, sharding, simhash, token_counts
from treadline.llm.context_tree import ContextTreeModel
from treadline.llm.language import LanguageIdentifier
from treadline.llm.scoring import score_texts
from treadline.llm.tasks import utf8
from treadline.llm.unigram import UnigramModel
from treadline.llm.vector_search import VectorIndex
from treadline.sources.tables import table_path
from treadline.sources.workspace import resolve_output_dir

CONTEXT_TOKENS = 512
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `conversations` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings, NUM_NEIGHBOURS).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        _read_texts(spark, data_dir), ranks_file, packed=True, round_trip=True
    )
    digests = (
        sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return token_counts.count_tokens(
        _read_texts(spark, data_dir), tokenizer_file
    ).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts, and return a manifest of the written rows."""
    documents = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        documents, resolve_output_dir(spark, output_dir, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        sharding.row_size("text").alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item, and report the matching item and position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        _read_texts(spark, data_dir), benchmark
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    held_out = _in_fold(2, 4)
    identifier = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identifier.predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context tree and a unigram baseline, with a 10% holdout."""
    documents = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 10)
    baseline = UnigramModel.fit(documents.filter(~held_out))
    tree = ContextTreeModel.fit(documents.filter(~held_out))
    return score_texts(documents, [baseline, tree], keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * col("code_bits")).alias("score"),
        (col("code_bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of at least 200 bytes, and hash the remaining text."""
    spans = col("repeated_spans")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.add_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(repeats.remove_spans(utf8("text"), spans), 256).alias("kept_sha256"),
    )
