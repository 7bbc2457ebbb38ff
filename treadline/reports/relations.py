"""Statistical reports: surface/style association, signal and wear correlations, fuel regression and feature drift."""

import math
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    sqrt,
    stddev,
    try_divide,
    when,
)

from treadline.functions.labels import decode, encode, is_known_label
from treadline.functions.stats import clip, nan_to_null, varies
from treadline.operators.correlation import pairwise_correlations
from treadline.operators.features import VEHICLE_FEATURES_SQL, vehicle_features
from treadline.operators.wear import VEHICLE_WEAR_SQL, wear_from_totals, wear_totals
from treadline.schema import (
    DRIVING_STYLES,
    KNOWN_VALUES,
    MODEL_FEATURES,
    ROAD_SURFACES,
    SIGNALS,
    WEAR_INDICES,
)
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import (
    read_stored_features,
    read_telemetry,
    create_literal_df,
)

_FUEL_INPUTS = {
    "coef_throttle": "throttle_pct",
    "coef_rpm": "engine_rpm",
    "coef_speed": "speed_kmh",
}
# Predictors are collinear within rounding error if the determinant of their correlation matrix is below this value.
_SINGULARITY_TOLERANCE = 1e-12


def build_contingency_table(readings: DataFrame) -> DataFrame:
    """Compute observed and expected reading counts per known surface and style, with chi-square and Cramer's V."""
    labeled_df = readings.filter(
        is_known_label("road_surface") & is_known_label("driving_style")
    )
    observed_df = (
        labeled_df.groupBy("road_surface")
        .agg(
            *(
                count_if(col("driving_style") == style).alias(style)
                for style in DRIVING_STYLES
            )
        )
        .unpivot("road_surface", list(DRIVING_STYLES), "driving_style", "observed")
        # At most twelve rows remain, so a single partition is enough.
        .repartition(1)
    )
    global_window = Window.partitionBy()
    by_surface = Window.partitionBy("road_surface")
    by_style = Window.partitionBy("driving_style")
    observed = col("observed")
    expected = col("expected")
    total = F.sum("observed")
    min_dimension = least(count("*").over(by_surface), count("*").over(by_style))
    return (
        observed_df.withColumn(
            "expected",
            total.over(by_surface) * (total.over(by_style) / total.over(global_window)),
        )
        .filter(expected > 0)
        .withColumn("lift", observed / expected)
        .withColumn(
            "chi_square",
            F.sum((observed - expected) ** 2 / expected).over(global_window),
        )
        .withColumn(
            "cramers_v",
            sqrt(
                try_divide(
                    "chi_square", total.over(global_window) * (min_dimension - 1)
                )
            ),
        )
    )


def surface_style_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the association between road surface and driving style, per combination and overall."""
    return build_contingency_table(read_telemetry(spark, data_dir))


SURFACE_STYLE_ASSOCIATION_SQL = f"""
WITH known AS (
    SELECT * FROM telemetry WHERE road_surface IN {ROAD_SURFACES} AND driving_style IN {DRIVING_STYLES}
), cells AS (
    SELECT road_surface, driving_style, coalesce(observed, 0) AS observed, s * d / n AS expected, n, k
    FROM (SELECT road_surface, count(*) AS s FROM known GROUP BY ALL)
    CROSS JOIN (SELECT driving_style, count(*) AS d FROM known GROUP BY ALL)
    CROSS JOIN (SELECT count(*) AS n, least(count(DISTINCT road_surface), count(DISTINCT driving_style)) AS k
                FROM known)
    NATURAL LEFT JOIN (SELECT road_surface, driving_style, count(*) AS observed FROM known GROUP BY ALL)
)
SELECT road_surface, driving_style, observed, expected, observed / expected AS lift,
       sum((observed - expected) ** 2 / expected) OVER () AS chi_square,
       sqrt(chi_square / nullif(n * (k - 1), 0)) AS cramers_v
FROM cells
"""


def correlate_signals(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each signal pair per known surface, using readings where both are non-null."""
    pairs = list(combinations(sorted(SIGNALS), 2))
    # Encode the grouping key: it is looked up once per pair, and numeric lookups are much cheaper than string lookups.
    encoded_df = readings.filter(is_known_label("road_surface")).withColumn(
        "code", encode("road_surface")
    )
    corr_df = pairwise_correlations(encoded_df, ["code"], pairs).withColumn(
        "code", decode("road_surface", col("code"))
    )
    return corr_df.toDF("road_surface", "signal_a", "signal_b", "pairs", "correlation")


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise signal correlations per road surface to identify redundant signals."""
    return correlate_signals(read_telemetry(spark, data_dir))


SIGNAL_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT road_surface, '{a}' AS signal_a, '{b}' AS signal_b, count({a} + {b}) AS pairs,
       CASE WHEN count(DISTINCT {a} + 0 * {b}) > 1 AND count(DISTINCT {b} + 0 * {a}) > 1 THEN corr({a}, {b}) END
       AS correlation
FROM telemetry WHERE road_surface IN {ROAD_SURFACES} GROUP BY 1"""
    for a, b in combinations(sorted(SIGNALS), 2)
)

_EXPOSURES = {
    value: label
    for label in ("road_surface", "driving_style")
    for value in KNOWN_VALUES[label]
}


def correlate_exposure_with_wear(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Correlate the fraction of time on each surface and in each style with each wear index, across vehicles."""
    exposure_exprs = (
        try_divide(
            count_if(col(label) == value), count_if(is_known_label(label))
        ).alias(value)
        for value, label in _EXPOSURES.items()
    )
    vehicles_df = (
        readings.filter(col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(*exposure_exprs, *wear_totals(thresholds))
        .select(*_EXPOSURES, *wear_from_totals())
    )
    # Add an all-null row so every pair is returned even for empty input. It does not affect the statistics.
    padded_df = vehicles_df.unionByName(
        readings.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    corr_df = pairwise_correlations(
        padded_df, [], list(product(_EXPOSURES, WEAR_INDICES))
    )
    return corr_df.toDF("exposure", "index_name", "vehicles", "correlation")


def wear_exposure_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report how exposure to each road surface and driving style correlates with wear."""
    return correlate_exposure_with_wear(
        read_telemetry(spark, data_dir), settings.thresholds
    )


_EXPOSURE_SHARES_SQL = ", ".join(
    f"avg(({label} = '{value}')::INT) FILTER ({label} IN {KNOWN_VALUES[label]}) AS {value}"
    for value, label in _EXPOSURES.items()
)

WEAR_EXPOSURE_CORRELATIONS_SQL = f"""
WITH fleet AS (
    SELECT * FROM ({VEHICLE_WEAR_SQL})
    NATURAL JOIN (SELECT vehicle_id, {_EXPOSURE_SHARES_SQL} FROM telemetry GROUP BY 1)
)""" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS exposure, '{b}' AS index_name, count(*) AS vehicles,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM fleet WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(_EXPOSURES, WEAR_INDICES)
)


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_fuel_rate(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fuel rate on throttle, rpm and speed per known archetype.

    Means and covariances are aggregated in a single pass, then the three normal equations are solved with Cramer's
    rule. Coefficients and fit metrics are null if there is no unique solution.
    """
    predictors = list(_FUEL_INPUTS.values())
    target = "fuel_rate_lph"
    columns = [*predictors, target]
    moments_df = (
        readings.filter(is_known_label("archetype"))
        .dropna(subset=columns)
        .groupBy("archetype")
        .agg(
            count("*").alias("readings"),
            least(*map(varies, predictors)).alias("inputs_vary"),
            varies(target).alias("fuel_varies"),
            *(avg(name).alias(name) for name in columns),
            *(
                covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations_with_replacement(sorted(columns), 2)
            ),
        )
    )

    def covariance(a: str, b: str) -> Column:
        return col("_".join(sorted((a, b))))

    def determinant(replaced_col: str | None = None) -> Column:
        return _determinant(
            [
                [covariance(a, target if b == replaced_col else b) for b in predictors]
                for a in predictors
            ]
        )

    is_full_rank = col("inputs_vary") & (
        determinant()
        > math.prod(covariance(name, name) for name in predictors)
        * _SINGULARITY_TOLERANCE
    )
    slopes = {
        slope: when(is_full_rank, determinant(name) / determinant())
        for slope, name in _FUEL_INPUTS.items()
    }
    intercept = col(target) - sum(
        col(slope) * col(name) for slope, name in _FUEL_INPUTS.items()
    )
    explained_variance = sum(
        col(slope) * covariance(name, target) for slope, name in _FUEL_INPUTS.items()
    )
    mse = clip(covariance(target, target) - explained_variance, 0.0, math.inf)
    return moments_df.withColumns(slopes).select(
        "archetype",
        "readings",
        intercept.alias("intercept"),
        *slopes,
        sqrt(mse).alias("rmse"),
        when(col("fuel_varies"), 1 - try_divide(mse, covariance(target, target))).alias(
            "r2"
        ),
    )


def fuel_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each archetype's fuel rate as a linear function of throttle, engine speed and road speed."""
    return fit_fuel_rate(read_telemetry(spark, data_dir))


def compare_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each model feature's count, mean and stddev in two tables; `shift` is in pooled standard deviations."""
    dfs_by_side = {"old": old_df, "new": new_df}
    columns = [
        nan_to_null(col(name).cast("double")).alias(name) for name in MODEL_FEATURES
    ]
    # Start with one row per feature name so every feature is returned even if both tables are empty.
    values_df = create_literal_df(
        old_df.sparkSession, [(name,) for name in MODEL_FEATURES], "feature string"
    )
    for side, df in dfs_by_side.items():
        values_df = values_df.unionByName(
            df.unpivot([], columns, "feature", side), allowMissingColumns=True
        )
    stats_df = values_df.groupBy("feature").agg(
        *(count(side).alias(f"{side}_count") for side in dfs_by_side),
        *(avg(side).alias(f"{side}_mean") for side in dfs_by_side),
        *(
            (stddev(side) * varies(side).cast("int")).alias(f"{side}_std")
            for side in dfs_by_side
        ),
    )
    pooled_std = sqrt((col("old_std") ** 2 + col("new_std") ** 2) / 2)
    return stats_df.withColumn(
        "shift", try_divide(col("new_mean") - col("old_mean"), pooled_std)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report drift between current features and the archetype model's training features, to decide when to retrain."""
    current_df = vehicle_features(read_telemetry(spark, data_dir), settings.thresholds)
    return compare_features(read_stored_features(spark, data_dir), current_df)


FEATURE_DRIFT_SQL = f"""
SELECT feature, count(o) AS old_count, count(n) AS new_count, avg(o) AS old_mean, avg(n) AS new_mean,
       stddev_samp(o) AS old_std, stddev_samp(n) AS new_std,
       (new_mean - old_mean) / nullif(sqrt((old_std ** 2 + new_std ** 2) / 2), 0) AS shift
FROM (SELECT feature, o FROM stored_features UNPIVOT (o FOR feature IN {MODEL_FEATURES}) WHERE NOT isnan(o)
      UNION ALL BY NAME SELECT feature, n FROM ({VEHICLE_FEATURES_SQL}) UNPIVOT (n FOR feature IN {MODEL_FEATURES})
      UNION ALL BY NAME SELECT unnest({list(MODEL_FEATURES)}) AS feature)
GROUP BY feature
"""
