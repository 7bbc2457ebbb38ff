"""Single-pass Pearson correlation for multiple column pairs, using pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    covar_pop,
    get,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from treadline.functions.stats import clip, varies


def pairwise_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the `correlation` and complete-row count `n` for each key and column pair (`a`, `b`).

    The correlation is null if either column is constant. Pairs are unpivoted to long format and partially aggregated
    before the shuffle; in wide format the aggregation would be too large for Spark's code generation.
    """
    columns_by_side = dict(zip("ab", zip(*pairs)))

    def build_case_expr(side: str) -> str:
        branches = " ".join(
            f"WHEN {index} THEN double({name})"
            for index, name in enumerate(columns_by_side[side])
        )
        return f"CASE pair {branches} END"

    exploded_df = df.selectExpr("*", f"explode(sequence(0, {len(pairs) - 1})) AS pair")
    long_df = exploded_df.selectExpr(
        *keys, "pair", f"{build_case_expr('a')} AS x", f"{build_case_expr('b')} AS y"
    )
    complete_df = long_df.selectExpr(
        *keys, "pair", "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y"
    )
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations_df = complete_df.groupBy(*keys, "pair").agg(
        count("x").alias("n"),
        when(varies("x") & varies("y"), clip(coefficient, -1.0, 1.0)).alias(
            "correlation"
        ),
    )
    name_cols = (
        get(lit(list(columns)), "pair").alias(side)
        for side, columns in columns_by_side.items()
    )
    return correlations_df.select(*keys, *name_cols, "n", "correlation")
