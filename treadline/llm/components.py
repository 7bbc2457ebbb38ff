"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019), in a polylogarithmic number of steps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from treadline.llm.relations import salted_join, store


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Point each node at its minimum parent's minimum parent, and rewire its other edges to link its ancestors."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("beyond"))
        .withColumnRenamed("node", "parent")
    )
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    joined_df = salted_join(
        edges.distinct().withColumn("lowest", min_parent),
        grandparents,
        ["parent"],
        "node",
        "left",
    )
    is_min_parent = col("parent") == col("lowest")
    endpoints = when(is_min_parent, col("node")).otherwise(col("lowest")), coalesce(
        "beyond", "parent"
    )
    changed = ~is_min_parent | col("beyond").isNotNull()
    return joined_df.select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("parent"),
        changed.alias("moved"),
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Each iteration is checkpointed to shared storage to truncate lineage, so a lost executor costs only one iteration.
    """
    endpoints = edge_list.columns
    not_self_loop = col("node") != col("parent")
    edges = store(
        edge_list.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        ).filter(not_self_loop)
    )
    while True:
        updated_edges = store(_propagate_min_labels(edges))
        edges = updated_edges.filter(not_self_loop).drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")
