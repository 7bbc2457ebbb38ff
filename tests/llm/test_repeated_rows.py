"""Test skew from duplicate rows (same id and text): the row is evaluated once and the result applies to all copies."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import TEXT_SCHEMA, prose
from treadline.llm import decontamination, repeats
from treadline.llm.relations import KeyedDocuments, document_key
from treadline.session import session_defaults

NUM_DUPLICATES = 6000
COPIED, SINGLE = prose(50, 1), prose(50, 2)


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(
        [(None, COPIED)] * NUM_DUPLICATES + [(None, SINGLE), (1, None)], TEXT_SCHEMA
    )


@pytest.mark.usefixtures("uncoalesced")
def test_join_spreads_duplicates_across_partitions(spark, documents):
    keyed_docs = KeyedDocuments(documents, "doc_id", "text")
    keys_df = keyed_docs.texts(copies=1).select(
        document_key("doc_id", "text").alias("document")
    )
    assert keys_df.count() == 3
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        partition_sizes = Counter(
            keyed_docs.join(keys_df, "left").select(spark_partition_id()).collect()
        )
    assert (
        partition_sizes.total() == NUM_DUPLICATES + 2
        and max(partition_sizes.values()) < 0.8 * NUM_DUPLICATES
    )


def test_removes_repeated_text_from_all_duplicates(documents):
    text_counts = Counter(
        row.text for row in repeats.remove_repeats(documents).collect()
    )
    assert text_counts == {"": NUM_DUPLICATES, SINGLE: 1, None: 1}


def test_drops_all_duplicates_of_contaminated_row(spark, documents):
    benchmark = spark.createDataFrame([(1, COPIED)], "item_id long, text string")
    text_counts = Counter(
        row.text
        for row in decontamination.drop_contaminated(documents, benchmark).collect()
    )
    assert text_counts == {SINGLE: 1, None: 1}
