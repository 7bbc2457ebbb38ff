"""Nearest neighbour search without a cross join, using a k-d tree (Bentley, 1975) traversed by joins.

The space is partitioned into cells with a bounded number of points. Searching a query point's own cell gives a radius
containing enough neighbours; only the other cells that intersect that radius are then searched.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from treadline.functions.stats import varies
from treadline.operators.joins import salted_left_join
from treadline.sources.workspace import materialize

CELL_POINTS = 1_024

_NEIGHBOUR_SCHEMA = "vehicle_id string, peer_id string, distance double"
_QUERY_BATCH_SIZE = 256
_SEEKERS_PER_TASK = 20_000
_SPLITS_PER_PASS = 4


def nearest_neighbours(
    points_df: DataFrame, dimensions: int, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the exact `k` nearest neighbours of each `vehicle_id` by `point`, excluding the vehicle itself.

    Returns `peer_rank`, `peer_id` and `distance` for each neighbour. Ties are broken by lowest id.
    """
    # Query duplicate points only once. Only the first k + 1 vehicles at a point can be selected as neighbours.
    duplicate_rank = row_number().over(
        Window.partitionBy("point").orderBy("vehicle_id")
    )
    candidates_df = points_df.withColumn("twin_no", duplicate_rank).where(
        col("twin_no") <= k + 1
    )
    indexed_df, levels = _partition_into_cells(
        candidates_df, dimensions, max(cell_points, k + 1)
    )
    queries_df = indexed_df.where(col("twin_no") == 1).drop("twin_no")

    matches_df = _search_cells(
        queries_df.withColumn("radius", lit(float("inf"))), indexed_df, k + 1
    )
    if levels:
        matches_df = materialize(matches_df)
        radius = when(count("*") > k, F.max("distance")).otherwise(float("inf"))
        radii_df = matches_df.groupBy("vehicle_id").agg(radius.alias("radius"))
        probes_df = _find_cells_within_radius(
            queries_df.join(radii_df, "vehicle_id"), levels, dimensions
        )
        matches_df = matches_df.unionByName(
            _search_cells(
                *_salt_skewed_cells(materialize(probes_df), indexed_df), k + 1
            )
        )

    distance_rank = row_number().over(
        Window.partitionBy("vehicle_id").orderBy("distance", "peer_id")
    )
    nearest_df = (
        matches_df.withColumn("place", distance_rank)
        .where(col("place") <= k + 1)
        .groupBy("vehicle_id")
        .agg(sort_array(collect_list(struct("distance", "peer_id"))).alias("nearest"))
    )
    peers = F.slice(
        F.filter("nearest", lambda peer: peer["peer_id"] != col("vehicle_id")), 1, k
    )
    return (
        salted_left_join(
            points_df,
            queries_df.join(nearest_df, "vehicle_id").select("point", "nearest"),
            "point",
            "vehicle_id",
        )
        .select("vehicle_id", posexplode(peers).alias("place", "peer"))
        .select(
            "vehicle_id",
            (col("place") + 1).alias("peer_rank"),
            "peer.peer_id",
            "peer.distance",
        )
    )


def _median_split_value(axis: int) -> Column:
    """Build an aggregate for a split near a cell's median. Both sides are non-empty if points differ on the axis."""
    x = col("point")[axis]
    median = percentile_approx(x, 0.5, 100)
    midpoint = (F.min(x) + F.max(x)) / 2
    threshold = (
        when(median < F.max(x), median)
        .when(midpoint < F.max(x), midpoint)
        .otherwise(F.min(x))
    )
    return struct(
        varies(x).alias("varies"),
        var_pop(x).alias("spread"),
        lit(axis).alias("axis"),
        threshold.alias("cut"),
    )


def _partition_into_cells(
    points_df: DataFrame, dimensions: int, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells until none exceeds `cell_points`; return the points with their cells, and the splits of each pass.

    Each pass bisects a cell along up to four of its highest-variance axes. A cell's id is its path from the root: 0
    for at or below a split threshold, 1 for above.
    """
    candidate_splits = sort_array(
        array(*map(_median_split_value, range(dimensions))), asc=False
    ).alias("proposals")
    num_splits = least(
        ceil(log2(col("size") / cell_points)), lit(_SPLITS_PER_PASS)
    ).cast("int")
    selected_splits = F.slice(
        F.filter("proposals", lambda split: split["varies"]), 1, num_splits
    ).alias("cuts")
    path_bits = transform(
        "cuts",
        lambda split: (get("point", split["axis"]) > split["cut"])
        .cast("int")
        .cast("string"),
    )

    indexed_df = materialize(points_df.withColumn("cell", lit("")))
    levels = []
    while True:
        cells_df = indexed_df.groupBy("cell").agg(
            count("*").alias("size"), candidate_splits
        )
        splits_df = materialize(
            cells_df.where(col("size") > cell_points).select("cell", selected_splits)
        )
        if splits_df.isEmpty():
            return indexed_df, levels
        levels.append(splits_df)
        updated_df = indexed_df.join(splits_df, "cell", "left").withColumn(
            "cell", concat_ws("", "cell", path_bits)
        )
        indexed_df = materialize(updated_df.drop("cuts"))


def _find_cells_within_radius(
    queries_df: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Traverse the tree to find cells whose bounding box intersects each query's radius, excluding its own cell.

    `gaps` holds the per-axis offset between the query point and the current bounding box.
    """
    offset = get("point", "at.axis") - col("at.cut")
    far_gaps = transform(
        "gaps", lambda gap, axis: when(axis == col("at.axis"), offset).otherwise(gap)
    )
    box_distance = sqrt(
        aggregate("far_gaps", lit(0.0), lambda acc, gap: acc + gap * gap)
    )
    near = struct(concat_ws("", "cell", (offset > 0).cast("int")).alias("cell"), "gaps")
    far = struct(
        concat_ws("", "cell", (offset <= 0).cast("int")).alias("cell"),
        col("far_gaps").alias("gaps"),
    )
    crosses_split = col("at").isNotNull() & (box_distance <= col("radius"))
    next_cells = inline(when(crosses_split, array(near, far)).otherwise(array(near)))

    probes_df = queries_df.withColumns(
        {"home": col("cell"), "cell": lit(""), "gaps": lit([0.0] * dimensions)}
    )
    for splits_df in levels:
        probes_df = probes_df.join(splits_df, "cell", "left")
        for split_index in range(min(_SPLITS_PER_PASS, dimensions)):
            at_split_df = probes_df.withColumn(
                "at", get("cuts", split_index)
            ).withColumn("far_gaps", far_gaps)
            probes_df = at_split_df.select(
                "vehicle_id", "point", "radius", "home", "cuts", next_cells
            )
        probes_df = probes_df.drop("cuts")
    return probes_df.where(col("cell") != col("home")).drop("home", "gaps")


def _salt_skewed_cells(
    probes_df: DataFrame, indexed_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries to keep groups small, replicating the cell's points to every salt bucket."""
    buckets_df = probes_df.groupBy("cell").agg(
        ceil(count("*") / _SEEKERS_PER_TASK).alias("lanes")
    )
    queries_df = probes_df.join(buckets_df, "cell").withColumn(
        "lane", pmod(xxhash64("vehicle_id"), "lanes")
    )
    replicated_df = indexed_df.join(buckets_df, "cell").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_key = concat_ws("/", "cell", "lane")
    return queries_df.withColumn("cell", salted_key), replicated_df.withColumn(
        "cell", salted_key
    )


def _search_cells(queries_df: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest points within its `cell` and `radius`, including ties."""

    def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty:
            return pd.DataFrame()
        axes = np.stack(candidates["peer_point"]).T.copy()
        kth = min(k, len(candidates)) - 1
        matches = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
            distances = np.sqrt(
                sum(
                    (x[:, None] - axis) ** 2
                    for x, axis in zip(np.stack(batch["point"]).T, axes)
                )
            )
            max_distances = np.minimum(
                np.partition(distances, kth, axis=1)[:, kth], batch["radius"].to_numpy()
            )
            query_idx, peer_idx = np.nonzero(distances <= max_distances[:, None])
            ids = batch["vehicle_id"].to_numpy()[query_idx]
            peer_ids = candidates["peer_id"].to_numpy()[peer_idx]
            matches.append(
                pd.DataFrame(
                    {
                        "vehicle_id": ids,
                        "peer_id": peer_ids,
                        "distance": distances[query_idx, peer_idx],
                    }
                )
            )
        return pd.concat(matches) if matches else pd.DataFrame()

    peers_df = indexed_df.select("cell", "vehicle_id", "point").toDF(
        "peer_cell", "peer_id", "peer_point"
    )
    return (
        queries_df.groupBy("cell")
        .cogroup(peers_df.groupBy("peer_cell"))
        .applyInPandas(search_cell, _NEIGHBOUR_SCHEMA)
    )
