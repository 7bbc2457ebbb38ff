"""Test that sharding produces a seeded permutation of the input rows."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, sequence, transform, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_column,
    make_documents_df,
    get_executed_plan,
)
from treadline.llm import queries, sharding


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    buckets = spark.createDataFrame(
        list(enumerate([1, 2, 3, 4, 17, 1000])), "bucket long, count long"
    )
    steps = sequence(lit(0), col("count") - 1)
    swap_indices = transform(
        steps, lambda step: sharding.swap_index(7, col("bucket"), step)
    )
    for row in (
        sharding.fisher_yates(buckets, 7).withColumn("draws", swap_indices).collect()
    ):
        items = list(range(row["count"]))
        for step, swap_index in enumerate(row.draws):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[pos] for pos in row.places] == list(range(row["count"]))


def test_permutations_are_uniformly_distributed(spark):
    buckets = spark.range(12_000).select(
        col("id").alias("bucket"), lit(4).cast("long").alias("count")
    )
    counts = [
        row["count"]
        for row in sharding.fisher_yates(buckets, 1).groupBy("places").count().collect()
    ]
    assert len(counts) == 24 and 400 < min(counts) and max(counts) < 600


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents = spark.range(3000).select(
        col("id").alias("doc_id"), lit("one text").alias("text")
    )
    shuffled_df = sharding.shuffle_into_shards(documents, 7, bucket_bytes=10)
    assert "Python" not in get_executed_plan(
        shuffled_df
    ) and "Arrow" not in get_executed_plan(shuffled_df)
    rows = sorted(shuffled_df.collect())
    assert_balanced_and_contiguous(rows, 7)
    assert (
        abs(
            np.corrcoef(range(3000), [row.shard * 429 + row.slot for row in rows])[0, 1]
        )
        < 0.1
    )
    assert rows == sorted(
        sharding.shuffle_into_shards(
            documents.repartition(5), 7, bucket_bytes=10
        ).collect()
    )
    assert rows != sorted(
        sharding.shuffle_into_shards(documents, 7, seed=1, bucket_bytes=10).collect()
    )


def test_spreads_duplicates_across_all_shards(spark):
    doc_id = when(col("id") >= 3000, col("id")).alias("doc_id")
    rows = sharding.shuffle_into_shards(
        spark.range(9000).select(doc_id, lit("x").alias("text")), 6
    ).collect()
    assert_balanced_and_contiguous(rows, 6)
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id is None)
    assert (
        len(rows) == 9000
        and duplicates_per_shard.total() == 3000
        and max(duplicates_per_shard.values()) < 600
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    extra_columns = {
        "slot": lit("old"),
        "key": create_map(lit("k"), lit(1)),
        "row": lit(1),
        "a.b": lit(2),
    }
    documents = make_documents_df(spark, texts).withColumns(extra_columns)
    sharded_df = sharding.write_shards(
        documents.union(documents), str(tmp_path / "shards"), 40
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert collect_column(sharded_df, "text") == [
        text for text in texts for _ in range(2)
    ]
    assert sharded_df.select("key", "row", "`a.b`").first() == ({"k": 1}, 1, 2)


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        sharding.write_shards(
            spark.createDataFrame([], TEXT_SCHEMA), str(tmp_path / "shards"), 4
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        sharding.shuffle_into_shards(spark.createDataFrame([], TEXT_SCHEMA), 0)


def test_shuffled_shards_query_on_sample_data(spark, tiny_dir):
    texts = [
        text.encode()
        for text in collect_column(
            queries.read_table(spark, tiny_dir, "documents"), "text"
        )
    ]
    rows = sorted(queries.shuffled_shards(spark, tiny_dir).collect())
    assert_balanced_and_contiguous(rows, 40)
    assert [row[1:4] for row in rows] == [
        (len(text) + 16, zlib.crc32(text), "rows") for text in texts
    ]
