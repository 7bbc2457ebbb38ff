"""Test that SimHash groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_column,
    make_documents_df,
    get_executed_plan,
    prose,
)
from treadline.llm import queries, simhash
from treadline.llm.bit_slices import find_close_pairs
from treadline.llm.components import find_connected_components
from treadline.llm.relations import salted_join


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_close_pairs(
    fingerprints: list[int], radius: int = 3
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]


def make_clustered_fingerprints(
    count: int, seed: int, max_bit_flips: int = 6
) -> list[int]:
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in noise_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(700, radius)
    bucket_starts = np.array([0, 1, 64, 70, 400])
    pair_batches = find_close_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), bucket_starts, radius
    )
    bucket_ids = np.searchsorted(bucket_starts, range(700), "right")
    expected = [
        (left, right)
        for left, right in brute_force_close_pairs(fingerprints, radius)
        if bucket_ids[left] == bucket_ids[right]
    ]
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == expected


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C", "a b c d", prose(200_000, 1)]
    actual = collect_column(
        simhash.add_fingerprints(make_documents_df(spark, texts)), "fingerprint"
    )
    assert actual == [signed(fingerprint(text)) for text in texts]


def test_splitting_oversized_buckets_preserves_components(spark, uncoalesced):
    fingerprints = make_clustered_fingerprints(400, 1)
    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    components_df = simhash.add_component_ids(df, bucket_rows=16)
    assert collect_column(components_df, "component_id") == reference_components(
        len(fingerprints), brute_force_close_pairs(fingerprints)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(100, 1300)),
        (70, 70),
    ]
    expected = {
        (node, root)
        for node, root in enumerate(reference_components(2001, edges))
        if node != root
    }
    assert sorted(
        map(
            tuple,
            find_connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect(),
        )
    ) == sorted(expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") < 5000, 0).otherwise(col("id"))
    )
    lookup_df = (
        spark.range(5500)
        .select(col("id").alias("key"), (col("id") + 1).alias("value"))
        .hint("merge")
    )
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(joined) == 6000 and all(
        row.value == (row.key + 1 if row.key < 5500 else None) for row in joined
    )
    assert len({row.task for row in joined if row.key == 0}) > 1


def test_simhash_groups_query_matches_brute_force(spark, tiny_dir):
    fingerprints = list(
        map(
            fingerprint,
            collect_column(queries.read_table(spark, tiny_dir, "documents"), "text"),
        )
    )
    expected = zip(
        (f"{value:016x}" for value in fingerprints),
        reference_components(len(fingerprints), brute_force_close_pairs(fingerprints)),
    )
    assert [
        row[1:] for row in sorted(queries.simhash_groups(spark, tiny_dir).collect())
    ] == list(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    base_text, other_text, duplicate_text, unique_text = (
        prose(2000, seed) for seed in range(4)
    )
    rows = [
        (5, base_text),
        (3, base_text + " more"),
        (None, base_text),
        (3, other_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, unique_text),
    ]
    df = spark.createDataFrame([*rows, (9, None), (8, " ")], TEXT_SCHEMA)
    df = df.withColumns(
        {name: lit(name) for name in ("document", "row", "fingerprint", "order")}
    )
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [
        (3, base_text + " more"),
        (3, other_text),
        (7, duplicate_text),
        (None, unique_text),
        (8, " "),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_shuffles_texts_once(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = simhash.drop_near_duplicates(
        queries.read_table(session, tiny_dir, "documents")
    )
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(
            spark.createDataFrame([], TEXT_SCHEMA)
        ).collect()
        == []
    )
