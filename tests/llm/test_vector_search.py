"""Test forest-based approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from treadline.llm import queries
from treadline.llm.forest import Forest
from treadline.llm.vector_search import VectorIndex

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(rows, embeddings: np.ndarray, k: int) -> float:
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        assert row.score == pytest.approx(
            embeddings[row.query_id] @ embeddings[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    assert list(neighbours_by_query) == list(range(0, len(embeddings), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == k and neighbours == sorted(set(neighbours))
        ranked_ids = np.argsort(
            -(embeddings * embeddings[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(ranked_ids[ranked_ids != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def test_forest_traversal_visits_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(300, 5))
    forest = Forest.grow(sample, 10.0, trees=3, depth=4, seed=1)
    assert sorted(forest.visit(sample[0])) == list(range(48))
    assert set(np.bincount(forest.leaves_of(sample).ravel())) <= {18, 19}


@pytest.mark.parametrize(
    "options", [{}, {"sample_rows": 16, "trees": 2, "block_values": 6000}]
)
def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, options):
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(40, 16))[
        rng.integers(0, 40, 6000)
    ] + 0.3 * rng.normal(size=(6000, 16))
    embeddings *= rng.uniform(0.5, 2, (6000, 1))
    embeddings[::3] = embeddings[np.linalg.norm(embeddings, axis=1).argmax()]
    df = spark.createDataFrame(enumerate(embeddings.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(df, 10, **options)
    assert (
        recall_at_k(
            index.search(df.filter("vec_id % 20 = 0")).collect(), embeddings, 10
        )
        >= 0.9
    )
    if options:
        assert index.layout.block_counts.max() > 1
    else:
        query_df = df.filter("vec_id % 20 = 0").toDF("id", "vector")
        assert index.visits_for(query_df, 0.95) < len(index.layout.sizes) / 10


def test_search_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 5.0]),
        (1, [1.0]),
        (3, [-2.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        [*valid_vector_rows, *zip(range(20, 200, 20), invalid_vectors)], VECTOR_SCHEMA
    )
    df = df.withColumns(
        {name: lit(name) for name in ("id", "vector", "score", "place")}
    )
    result_df = VectorIndex.build(df, 20).search(df.filter("vec_id % 20 = 0"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -2.0),
    ]
    assert VectorIndex.build(df.limit(0), 20).search(df).collect() == []
    assert VectorIndex.build(df, 20).search(df.limit(0)).collect() == []


def test_nearest_embeddings_query_recall(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    )
    embeddings = np.array([row.embedding for row in rows])
    assert (
        recall_at_k(
            queries.nearest_embeddings(spark, small_dir).collect(), embeddings, 20
        )
        >= 0.9
    )
