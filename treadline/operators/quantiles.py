"""Exact quantiles of groups that are too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from treadline.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's non-null count `n` and the named quantiles, interpolated at position `p * (n - 1)`.

    Spark's `percentile` buffers a whole group in one task. Instead, a sketch with a guaranteed rank error bounds each
    quantile. Values below the lower bound are only counted, and the distinct values within the bounds (at most about
    `6 / accuracy` of the group) are sorted. `df` is scanned twice and must be deterministic.
    """
    values_df = df.select(
        struct(*keys).alias("group"), col(value_col).alias("value")
    ).filter("value IS NOT NULL")
    probs = list(quantiles.values())
    bound_probs = [
        min(max(prob + sign * 2 / accuracy, 0.0), 1.0)
        for prob in probs
        for sign in (-1, 1)
    ]
    bounds_df = materialize(
        values_df.groupBy("group")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", bound_probs, accuracy).alias("edges"),
        )
        .select("*", posexplode(lit(probs)).alias("place", "share"))
        .selectExpr(
            "group",
            "n",
            "share",
            "edges[2 * place] AS low",
            "edges[2 * place + 1] AS high",
        )
    )

    # Collapse values below the bounds into one bucket represented by its max, and those above into one represented
    # by its min, because interpolation may need the nearest value outside the bounds.
    is_below = col("value") < col("low")
    is_above = col("value") > col("high")
    bucket = (
        when(is_below, float("-inf"))
        .when(is_above, float("inf"))
        .otherwise(col("value"))
        .alias("step")
    )
    bucket_value = when(col("step") == float("inf"), F.min("value")).otherwise(
        F.max("value")
    )
    histogram_df = (
        values_df.join(bounds_df, "group")
        .select("group", "n", "share", "value", bucket)
        .groupBy("group", "n", "share", "step")
        .agg(count("*").alias("size"), bucket_value.alias("value"))
        .withColumn(
            "passed",
            F.sum("size").over(Window.partitionBy("group", "share").orderBy("step")),
        )
    )

    quantile_exprs = []
    for name, prob in quantiles.items():
        position = (col("n") - 1) * prob
        lower, upper = (
            F.min(when((col("share") == prob) & (col("passed") > rank), col("value")))
            for rank in (floor(position), ceil(position))
        )
        quantile_exprs.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    return (
        histogram_df.groupBy("group", "n")
        .agg(*quantile_exprs)
        .select("group.*", "n", *quantiles)
    )
