"""Training data preparation: imputation, encoding, standardisation, splitting and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from treadline.functions.clock import time_bucket
from treadline.functions.stats import deterministic_uniform
from treadline.models.specs import ARCHETYPE, DRIVING_STYLE, filled
from treadline.operators.scaling import z_scores
from treadline.operators.timeline import SLICE_SECONDS
from treadline.schema import LABELS, READING_KEY, SEGMENT_KEY, SIGNALS
from treadline.session import session_defaults
from treadline.settings import Settings
from treadline.sources.tables import read_stored_features, read_telemetry, write_parquet
from treadline.sources.workspace import materialize, resolve_output_dir


def build_label_index(rows: DataFrame, label: str) -> DataFrame:
    """Assign each distinct non-null value of a column a zero-based `label_code`, in code point order.

    Labels are free text and may have high cardinality, so they are numbered within range partitions and then offset.
    """
    labels_df = rows.select(label).dropna().distinct()
    partitioned_df = materialize(
        labels_df.repartitionByRange(label).withColumn("range", spark_partition_id())
    )
    # This global window is safe: its input has only one row per shuffle partition.
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("offset"))
    )
    code = (
        col("offset")
        + row_number().over(Window.partitionBy("range").orderBy(label))
        - 1
    )
    return materialize(
        partitioned_df.join(offsets_df, "range").select(
            label, code.cast("int").alias("label_code")
        )
    )


def encode_features(features: DataFrame) -> DataFrame:
    """Return each segment's encoded archetype and 19 model features, with missing features filled with 0."""
    encoded_df = features.join(
        build_label_index(features, "archetype"), "archetype", "left"
    )
    return encoded_df.select(
        *SEGMENT_KEY,
        "label_code",
        *(filled(name).alias(name) for name in ARCHETYPE.inputs),
    )


def archetype_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored features as a numeric matrix with an encoded label, ready for any estimator."""
    return encode_features(read_stored_features(spark, data_dir))


ARCHETYPE_MODEL_INPUT_SQL = f"""
SELECT vehicle_id, archetype, road_surface, driving_style,
       if(archetype IS NULL, NULL, dense_rank() OVER (ORDER BY archetype NULLS LAST) - 1)::INT AS label_code,
       {", ".join(f"if(NOT isnan({name}::DOUBLE), {name}, 0)::DOUBLE AS {name}" for name in ARCHETYPE.inputs)}
FROM stored_features
"""


def standardize(
    readings: DataFrame, signals: tuple[str, ...] = DRIVING_STYLE.inputs
) -> DataFrame:
    """Fill missing signals with 0 and return their z-scores over all readings as `z_`-prefixed columns."""
    imputed_df = readings.select(
        *READING_KEY, *(filled(name).alias(name) for name in signals)
    )
    z_score_cols = (
        score.alias(f"z_{name}")
        for name, score in zip(signals, z_scores(imputed_df, signals))
    )
    return imputed_df.select(*READING_KEY, *z_score_cols)


def standardize_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for the driving style model's six input signals."""
    return standardize(read_telemetry(spark, data_dir))


_Z_SCORE_SQL = "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS z_{0}"

STANDARDIZE_SIGNALS_SQL = f"""
SELECT vehicle_id, ts, {", ".join(map(_Z_SCORE_SQL.format, DRIVING_STYLE.inputs))}
FROM (SELECT vehicle_id, ts, {", ".join(f"coalesce({name}, 0) AS {name}" for name in SIGNALS)} FROM telemetry)
"""


def holdout_split_column(settings: Settings = Settings()) -> Column:
    """Assign `train` or `test` based only on the vehicle id, so assignments stay stable as the data grows."""
    return when(
        deterministic_uniform(settings.seed, "vehicle_id") < settings.holdout_share,
        "test",
    ).otherwise("train")


def write_holdout_split(
    readings: DataFrame, path: str, settings: Settings = Settings()
) -> DataFrame:
    """Write readings with a vehicle id to `side=train` and `side=test` in one pass, and return the written data."""
    split_df = readings.filter(col("vehicle_id").isNotNull()).withColumn(
        "side", holdout_split_column(settings)
    )
    # Allow more concurrent writers than output partitions; otherwise each task sorts all its rows by `side`.
    with session_defaults(
        readings.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        return write_parquet(split_df, path, "side")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write an 80/20 train/test split grouped by vehicle, so models can be evaluated on unseen vehicles."""
    path = f"{resolve_output_dir(spark, output_dir, 'holdout')}/holdout"
    split_df = write_holdout_split(read_telemetry(spark, data_dir), path, settings)
    return split_df.groupBy("vehicle_id", "side").agg(F.count("*").alias("readings"))


def take_first_readings(readings: DataFrame, count: int = 50_000) -> DataFrame:
    """Return the first `count` readings ordered by vehicle, time and the remaining columns, with nulls last.

    A plain top-k would send `count` rows from every input split to one task. To avoid this, row counts per vehicle
    and hour determine a cutoff that retains enough readings, and the input is filtered to it before sorting.
    """
    hour = time_bucket("ts", SLICE_SECONDS)
    sort_key = struct(
        isnull("vehicle_id").alias("unnamed"),
        "vehicle_id",
        isnull("hour").alias("untimed"),
        "hour",
    )
    # Any hours with enough readings give a valid cutoff. The first in each of `count` hash buckets gives a tight one.
    first_hours_df = (
        readings.groupBy("vehicle_id", hour.alias("hour"))
        .count()
        .groupBy(pmod(xxhash64("vehicle_id", "hour"), lit(max(count, 1))))
        .agg(F.min(struct(sort_key.alias("place"), "count")).alias("first"))
        .select("first.*")
    )
    cumulative_df = first_hours_df.withColumn(
        "passed", F.sum("count").over(Window.orderBy("place"))
    )
    (cutoff,) = cumulative_df.filter(col("passed") >= count).agg(F.min("place")).first()
    if cutoff is not None:
        vehicle_id = col("vehicle_id")
        is_earlier_vehicle = (
            vehicle_id.isNotNull() if cutoff.unnamed else vehicle_id < cutoff.vehicle_id
        )
        is_within_cutoff = lit(True) if cutoff.untimed else hour <= cutoff.hour
        readings = readings.filter(
            is_earlier_vehicle
            | (vehicle_id.eqNullSafe(cutoff.vehicle_id) & is_within_cutoff)
        )
    return readings.orderBy(
        *map(asc_nulls_last, (*READING_KEY, *LABELS, *SIGNALS))
    ).limit(count)


def training_prefix_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50,000 readings in vehicle order, as a deterministic sample for quick model experiments."""
    return take_first_readings(read_telemetry(spark, data_dir))


TRAINING_PREFIX_SAMPLE_SQL = f"""
SELECT * FROM telemetry ORDER BY {", ".join(f"{name} NULLS LAST" for name in (*READING_KEY, *LABELS, *SIGNALS))}
LIMIT 50000
"""
