"""From raw documents to token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from treadline.llm import bpe, decontamination, repeats, simhash
from treadline.llm.language import LanguageIdentifier
from treadline.llm.queries import read_table
from treadline.llm.relations import store
from treadline.llm.tasks import valid_utf8
from treadline.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled documents."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with the smallest id. Blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes, and drop documents left blank as a result.

    `n_chars` is recomputed for shortened texts. All other rows, including those with null text, are unchanged.
    """
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    is_shortened = size("repeated_spans") > 0
    n_chars = when(is_shortened, length("text")).otherwise(col("others.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    filtered_df = deduped_df.filter(~is_shortened | col("text").rlike(r"\S"))
    return filtered_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps an item in the `benchmark` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and whether they decode back to the original text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), round_trip=True
    )
    round_trips = (col("decoded") == valid_utf8("text")).alias("round_trips")
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "ids", round_trips)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
