"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "two words",
    "it's we'RE they'll've 'd ''s x't'm 'l",
    "tabs\tand  double  spaces  and wide ones\x0b\x0c\x1c\x85 ",
    "Ärger ÉTÉ ß İstanbul ǅ",
    "日本語のテキスト、句読点。 한국어 ๑๒๓ ½",
    "emoji 👩‍👩‍👧 and combining é́ \U0001e5d0\U000323b0",
    "nul \x00 byte and 12345678901234567890",
    "<|endoftext|>before <|endoftext|> after<|endoftext|><|endoftext|",
    "!!! ??? ###",
]


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
