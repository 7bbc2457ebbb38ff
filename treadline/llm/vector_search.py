"""Approximate nearest neighbour search by inner product: a forest selects candidates, and Spark reranks them.

The forest is built on a bounded sample, broadcast, and used to index every row. Rows are partitioned into bounded
blocks by their region in the first tree, so each vector is shuffled once regardless of the number of trees. A query is
routed only to blocks containing rows from the leaves it probes, and those rows are scored exactly. Identical vectors
are deduplicated for both indexing and search.

The number of leaves to probe is calibrated against brute-force results for a sample of queries. All queries then probe
as many leaves as the sample needed to reach the target recall.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from treadline.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_at_keys,
    align_batches_to_keys,
)
from treadline.llm.bit_slices import unpack_bits
from treadline.llm.forest import Forest
from treadline.llm.relations import salted_join, store
from treadline.llm.tasks import Batches, map_batches

NUM_TREES = 12
LEAF_ROWS = 64
SAMPLE_ROWS = 32_768
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256

_SAMPLE_VALUES = 1 << 24
_SAMPLE_ROWS_PER_LEAF = 4
_BLOCK_VALUES = 1 << 22
_MAX_REGIONS = 1024
_BATCH_ROWS = 1024

# Each distinct query vector is keyed by a 128-bit hash.
_QUERY_KEY = ["high", "low"]
_HIT_LIST_SCHEMA = "high long, low long, ids array<long>, scores array<double>"

Hits = tuple[np.ndarray, np.ndarray]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    values = col(vector_column)
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        col(id_column).isNotNull()
        & is_finite
        & exists(values, lambda value: value != 0)
    )
    return valid_df.select(
        col(id_column).cast("long").alias("id"), values.alias("vector")
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[start : start + _BATCH_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def _leaves_per_region(forest: Forest) -> int:
    return max(1, forest.width // _MAX_REGIONS)


def _top_k(ids: np.ndarray, scores: np.ndarray, count: int) -> Hits:
    """Return the top `count` hits by descending score, deduplicated by id, with ties broken by smallest id."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]
    return ids[top_indices], scores[top_indices]


def _build_hit_batch(queries: pa.RecordBatch, hits: Iterable[Hits]) -> pa.RecordBatch:
    ids, scores = zip(*hits)
    offsets = lengths_to_offsets([len(hit_ids) for hit_ids in ids])
    columns = {
        "ids": make_list_array(np.concatenate(ids), offsets),
        "scores": make_list_array(np.concatenate(scores), offsets),
    }
    return pa.record_batch({name: queries[name] for name in _QUERY_KEY} | columns)


class _IndexBlock:
    """An in-memory block of indexed vectors and their ids."""

    def __init__(self, rows: pa.RecordBatch, dimensions: int):
        self.matrix = _to_matrix(rows["vector"], dimensions)
        self._ids = rows["ids"].flatten().to_numpy()
        self._counts = rows["ids"].value_lengths().to_numpy()
        self._firsts = lengths_to_offsets(self._counts)

    def shortlist(
        self, rows: np.ndarray, scores: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, id and score for every id in the top `count` rows, including ties."""
        if len(rows) > count:
            top_indices = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
            rows = rows[top_indices]
            scores = scores[top_indices]
        counts = self._counts[rows]
        return (
            rows.repeat(counts),
            self._ids[concat_ranges(self._firsts[rows], counts)],
            scores.repeat(counts),
        )


def _rerank_block(
    dimensions: int, leaf_count: int, count: int, batches: Batches
) -> Batches:
    """Load a block's index rows, which must precede its queries, then stream the queries and score their candidates."""
    chunks = split_at_keys(batches, "is_query")
    index_batches = []
    while (chunk := next(chunks, None)) is not None and not chunk["is_query"][
        0
    ].as_py():
        index_batches.append(chunk)
    if chunk is None or not index_batches:
        return
    rows = pa.concat_batches(index_batches)
    block = _IndexBlock(rows, dimensions)
    leaves = rows["leaves"].flatten().to_numpy()
    rows_by_leaf = pc.list_parent_indices(rows["leaves"]).to_numpy()[np.argsort(leaves)]
    offsets = lengths_to_offsets(np.bincount(leaves, minlength=leaf_count))

    def rerank(query: np.ndarray, probes: np.ndarray) -> Hits:
        candidates = np.unique(
            rows_by_leaf[
                concat_ranges(offsets[probes], offsets[probes + 1] - offsets[probes])
            ]
        )
        scores = np.einsum("ij,j->i", block.matrix[candidates], query)
        return _top_k(*block.shortlist(candidates, scores, count)[1:], count)

    for queries in itertools.chain([chunk], chunks):
        probes_by_query = queries["leaves"].to_numpy(zero_copy_only=False)
        yield _build_hit_batch(
            queries,
            map(rerank, _to_matrix(queries["vector"], dimensions), probes_by_query),
        )


def _merge_blocks(count: int, batches: Batches) -> Batches:
    for batch in align_batches_to_keys(batches, *_QUERY_KEY):
        starts = find_run_starts(*(batch[name].to_numpy() for name in _QUERY_KEY))
        split_points = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())[
            starts[1:]
        ]
        ids, scores = (
            np.split(batch[name].flatten().to_numpy(), split_points)
            for name in ("ids", "scores")
        )
        yield _build_hit_batch(
            batch.take(starts), map(_top_k, ids, scores, itertools.repeat(count))
        )


class _Layout(NamedTuple):
    """Index partitioning metadata: a row count and region bitmap per leaf, and a range of blocks per region."""

    forest: Forest
    sizes: np.ndarray
    regions: np.ndarray
    first_blocks: np.ndarray
    block_counts: np.ndarray

    @classmethod
    def of(cls, forest: Forest, entries: DataFrame, block_rows: int) -> "_Layout":
        """Compute the layout of `entries`. The data collected to the driver is bounded by the number of leaves."""
        region_bit = call_function("shiftleft", lit(1).cast("long"), col("region") % 64)
        members = entries.select(
            explode("leaves").alias("leaf"),
            shiftright("region", 6).alias("word"),
            "region",
        )
        leaf_stats = (
            members.groupBy("leaf", "word")
            .agg(bit_or(region_bit), F.count("*"))
            .toArrow()
        )
        leaves, words, bits, counts = (
            column.to_numpy() for column in leaf_stats.columns
        )
        sizes = np.bincount(leaves, counts, forest.trees * forest.width).astype(
            np.int64
        )
        regions = np.zeros((len(sizes), _MAX_REGIONS // 64), "<i8")
        regions[leaves, words] = bits
        rows = sizes[: forest.width].reshape(-1, _leaves_per_region(forest)).sum(axis=1)
        return cls(
            forest,
            sizes,
            regions,
            lengths_to_offsets(rows)[:-1] // block_rows,
            -(-rows // block_rows),
        )

    def blocks_of(self, leaves: np.ndarray) -> np.ndarray:
        """Return the blocks that may contain rows from `leaves`."""
        region_ids = np.flatnonzero(
            unpack_bits(np.bitwise_or.reduce(self.regions[leaves]))
        )
        return np.unique(
            concat_ranges(self.first_blocks[region_ids], self.block_counts[region_ids])
        )

    def leaves_to_visit(
        self, query: np.ndarray, num_probes: int, count: int
    ) -> np.ndarray:
        """Return the first `num_probes` leaves, adding more until a single tree contributes `count` rows."""
        leaves, rows_per_tree = [], Counter()
        for leaf in self.forest.visit(query):
            leaves.append(leaf)
            rows_per_tree[leaf // self.forest.width] += self.sizes[leaf]
            if len(leaves) >= num_probes and max(rows_per_tree.values()) >= count:
                break
        return np.array(leaves, np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """An index for up to `k` neighbours, storing one row per distinct vector with its smallest `ids` and its `leaves`.

    Rows are excluded if their id is null, or their vector is null, zero or has a null or non-finite component.
    Duplicate rows are dropped, and shorter vectors are zero-padded.
    """

    entries: DataFrame
    layout: _Layout | None
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        trees: int = NUM_TREES,
        leaf_rows: int = LEAF_ROWS,
        sample_rows: int = SAMPLE_ROWS,
        block_values: int = _BLOCK_VALUES,
        seed: int = 42,
    ) -> "VectorIndex":
        """Index every row using a forest built on a sample capped at `sample_rows` vectors and 2^24 values."""
        # Ties are broken by smallest id, so each vector needs only its first k ids, plus one in case of a self-match.
        rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        ranked_df = (
            _select_valid_vectors(vectors, id_column, vector_column)
            .withColumn("place", rank)
            .filter(col("place") <= k + 1)
        )
        distinct_df = store(
            ranked_df.groupBy("vector").agg(sort_array(collect_set("id")).alias("ids"))
        )
        norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
        count, dimensions, max_norm = distinct_df.agg(
            F.count("*"), F.max(size("vector")), F.max(norm)
        ).first()
        if not count:
            return cls(distinct_df, None, k)

        sample_size = max(1, min(count, sample_rows, _SAMPLE_VALUES // dimensions))
        sampled_df = distinct_df.filter(
            pmod(xxhash64(lit(seed), "vector"), lit(count)) < 2 * sample_size + 64
        )
        sample = (
            sampled_df.orderBy(xxhash64("vector"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        depth = (
            max(
                1, min(2 * count // leaf_rows, len(sample) // _SAMPLE_ROWS_PER_LEAF)
            ).bit_length()
            - 1
        )
        forest = Forest.grow(
            _to_matrix(sample, dimensions), max_norm, trees, depth, seed
        )
        forest_bc = vectors.sparkSession.sparkContext.broadcast(forest)

        def assign_leaves(batches: Batches) -> Batches:
            for batch in _split_batches(batches):
                leaves = forest_bc.value.leaves_of(
                    _to_matrix(batch["vector"], dimensions)
                )
                batch = batch.append_column(
                    "leaves",
                    make_list_array(leaves.ravel(), trees * np.arange(len(batch) + 1)),
                )
                yield batch.append_column(
                    "region",
                    pa.array(leaves[:, 0] // _leaves_per_region(forest_bc.value)),
                )

        entries = store(
            map_batches(
                distinct_df,
                assign_leaves,
                f"{distinct_df.schema.toDDL()}, leaves array<int>, region int",
            )
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        block_rows = max(
            1, min(block_values // dimensions, math.ceil(count / parallelism))
        )
        return cls(entries, _Layout.of(forest, entries, block_rows), k)

    def search(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The query's own id is excluded. Scores are double-precision inner products, with ties broken by smallest id.
        """
        if self.layout is None:
            return queries.sparkSession.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        key_columns = (xxhash64(lit(name), "vector").alias(name) for name in _QUERY_KEY)
        keyed_queries = store(
            _select_valid_vectors(queries, id_column, vector_column)
            .distinct()
            .select("*", *key_columns)
        )
        num_probes = self.visits_for(keyed_queries, recall)
        candidates = self._rerank(
            self._route(keyed_queries.drop("id").distinct(), num_probes)
        )
        neighbours = F.slice(
            F.filter(arrays_zip("ids", "scores"), lambda hit: hit["ids"] != col("id")),
            1,
            self.k,
        )
        hits = salted_join(keyed_queries, candidates, _QUERY_KEY, "id").select(
            "id", posexplode(neighbours)
        )
        return hits.select("id", col("pos") + 1, "col.*").toDF(
            "query_id", "rank", "vec_id", "score"
        )

    def visits_for(self, queries: DataFrame, recall: float) -> int:
        """Return the number of leaves to probe to reach `recall` on a sample of up to `CALIBRATION_QUERIES` queries."""
        forest = self.layout.forest
        sample = (
            queries.orderBy(xxhash64("id", "vector"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()["vector"]
            .combine_chunks()
        )
        query_matrix = _to_matrix(sample, forest.dimensions)
        num_probes = 0
        ground_truth = self._brute_force(query_matrix)
        query_indices = ground_truth["trial"].to_numpy()
        neighbour_leaves = (
            pc.list_flatten(ground_truth["leaves"]).to_numpy().reshape(-1, forest.trees)
        )
        is_retrieved = np.zeros(len(query_indices), bool)
        for num_probes, leaves in enumerate(zip(*map(forest.visit, query_matrix)), 1):
            is_retrieved |= (
                neighbour_leaves == np.array(leaves)[query_indices, None]
            ).any(axis=1)
            # Discount one of each query's k + 1 neighbours: it may be a trivial self-match that would inflate recall.
            if (~is_retrieved).sum() <= (1 - recall) * max(
                len(is_retrieved) - len(query_matrix), 0
            ):
                break
        return max(num_probes, forest.trees)

    def _brute_force(self, query_matrix: np.ndarray) -> pa.Table:
        """Return the `leaves` of each query's exact nearest neighbours, with the query index in `trial`."""
        queries_bc = self.entries.sparkSession.sparkContext.broadcast(query_matrix)
        count = self.k + 1

        def score_partition(batches: Batches) -> Batches:
            for batch in batches:
                block = _IndexBlock(batch, queries_bc.value.shape[1])
                for query_index, inner_products in enumerate(
                    queries_bc.value @ block.matrix.T
                ):
                    rows, ids, scores = block.shortlist(
                        np.arange(len(batch)), inner_products, count
                    )
                    columns = {
                        "id": ids,
                        "score": scores,
                        "leaves": batch["leaves"].take(rows),
                    }
                    yield pa.record_batch(
                        {"trial": np.full(len(ids), query_index), **columns}
                    )

        candidates = map_batches(
            self.entries,
            score_partition,
            "trial long, id long, score double, leaves array<int>",
        )
        rank = row_number().over(
            Window.partitionBy("trial").orderBy(desc("score"), "id")
        )
        return (
            candidates.withColumn("place", rank)
            .filter(col("place") <= count)
            .select("trial", "leaves")
            .toArrow()
        )

    def _route(self, distinct_queries: DataFrame, num_probes: int) -> DataFrame:
        """Co-partition index rows and the queries that probe them by `block`, with index rows sorted first."""
        sc = distinct_queries.sparkSession.sparkContext
        layout_bc = sc.broadcast(self.layout)
        count = self.k + 1

        def route_entries(batches: Batches) -> Batches:
            layout = layout_bc.value
            for batch in batches:
                regions = batch["region"].to_numpy()
                blocks = (
                    layout.first_blocks[regions]
                    + batch["draw"].to_numpy() % layout.block_counts[regions]
                )
                yield batch.drop_columns(["region", "draw"]).append_column(
                    "block", pa.array(blocks)
                )

        def route_queries(batches: Batches) -> Batches:
            layout = layout_bc.value
            for batch in batches:
                for i, query in enumerate(
                    _to_matrix(batch["vector"], layout.forest.dimensions)
                ):
                    leaves = layout.leaves_to_visit(query, num_probes, count)
                    query_row = batch[i : i + 1].append_column("leaves", [leaves])
                    blocks = layout.blocks_of(leaves)
                    yield query_row.take(np.zeros_like(blocks)).append_column(
                        "block", pa.array(blocks)
                    )

        hashed_df = self.entries.withColumn("draw", xxhash64("vector"))
        index_df = map_batches(
            hashed_df,
            route_entries,
            f"{self.entries.drop('region').schema.toDDL()}, block long",
        )
        queries = distinct_queries.repartition(sc.defaultParallelism, *_QUERY_KEY)
        probe_df = map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, leaves array<int>, block long",
        )
        union_df = index_df.withColumn("is_query", lit(0)).unionByName(
            probe_df.withColumn("is_query", lit(1)), True
        )
        num_blocks = int((self.layout.first_blocks + self.layout.block_counts).max())
        return union_df.repartitionById(
            num_blocks, col("block").cast("int")
        ).sortWithinPartitions("is_query")

    def _rerank(self, routed_df: DataFrame) -> DataFrame:
        """Return the `ids` and `scores` of the top candidates for each distinct query."""
        rerank = partial(
            _rerank_block,
            self.layout.forest.dimensions,
            len(self.layout.sizes),
            self.k + 1,
        )
        hits_by_query = (
            map_batches(routed_df, rerank, _HIT_LIST_SCHEMA)
            .repartition(*_QUERY_KEY)
            .sortWithinPartitions(*_QUERY_KEY)
        )
        return map_batches(
            hits_by_query, partial(_merge_blocks, self.k + 1), _HIT_LIST_SCHEMA
        )
