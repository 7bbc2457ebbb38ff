"""Vehicle similarity search and clustering, based only on telemetry signals."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, create_map, lit, sqrt

from treadline.models.ensembles import repeatable_layout
from treadline.operators.neighbours import nearest_neighbours
from treadline.operators.scaling import usage_profiles
from treadline.parallel import map_concurrently
from treadline.schema import ARCHETYPES, SIGNALS
from treadline.settings import Settings
from treadline.sources.tables import read_telemetry
from treadline.sources.workspace import checkpoint


def approx_similar_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's five nearest neighbours by usage profile, for like-for-like wear comparisons."""
    return nearest_neighbours(
        usage_profiles(read_telemetry(spark, data_dir)), len(SIGNALS), k=5
    )


def cluster_profiles(
    profiles_df: DataFrame,
    num_clusters: int = len(ARCHETYPES),
    num_runs: int = 4,
    seed: int = Settings.seed,
) -> DataFrame:
    """Return each vehicle's `cluster_id` and `distance` to its centroid, from the lowest-cost k-means run."""
    partitioned_df = repeatable_layout(profiles_df, "vehicle_id")
    points_df = checkpoint(
        partitioned_df.withColumn("features", array_to_vector(col("point")))
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    k = points_df.select("point").distinct().limit(num_clusters).count()
    if k < 2:
        return points_df.select(
            "vehicle_id", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    def fit_kmeans(run_index: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + run_index, initSteps=k, maxIter=100, tol=1e-3
        ).fit(points_df)

    models = map_concurrently(profiles_df.sparkSession, fit_kmeans, range(num_runs))
    # Round the cost so floating-point error does not break ties between runs that found the same clusters.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.8e}")
    )
    clustered_df = best_model.transform(points_df).withColumnRenamed(
        "prediction", "cluster_id"
    )

    axes = range(len(SIGNALS))
    means = (
        clustered_df.groupBy("cluster_id")
        .agg(array(*(avg(col("point")[axis]) for axis in axes)))
        .collect()
    )
    centroid = create_map(*(lit(field) for row in means for field in row))[
        col("cluster_id")
    ]
    distance = sqrt(
        sum((col("point")[axis] - col("centre")[axis]) ** 2 for axis in axes)
    )
    return clustered_df.withColumn("centre", centroid).select(
        "vehicle_id", "cluster_id", distance.alias("distance")
    )


def usage_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Cluster vehicles into four usage groups without labels, to check whether the archetypes are natural clusters."""
    return cluster_profiles(
        usage_profiles(read_telemetry(spark, data_dir)), seed=settings.seed
    )
