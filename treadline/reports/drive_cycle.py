"""Build a short proving-ground drive cycle per archetype from one-minute segments of its recorded telemetry.

Each segment has a load profile: time per speed band and road surface, and the statistics behind the wear indices.
The cycle is built greedily (kernel herding; Chen, Welling and Smola, 2010): each step appends the segment that
brings the cycle's mean profile closest to the archetype's. Each step is a single aggregation over all candidate
segments and returns one row per archetype.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    create_map,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zip_with,
)

from treadline.functions.clock import count_distinct_seconds, time_bucket
from treadline.functions.labels import is_known_label
from treadline.functions.ranges import in_range
from treadline.operators.timeline import has_key
from treadline.operators.wear import (
    WEAR_SIGNALS,
    WEAR_TOTALS,
    statistics_from_totals,
    wear_from_totals,
    wear_totals,
)
from treadline.schema import ARCHETYPES, ROAD_SURFACES, WEAR_INDICES
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import read_telemetry, create_literal_df
from treadline.sources.workspace import materialize

_SPEED_BAND_KMH = 30
_SPEED_BANDS = 5
_TIME_BINS = (*(f"band_{band}" for band in range(_SPEED_BANDS)), *ROAD_SURFACES)
_KEY = ["archetype", "vehicle_id", "minute"]
# A one-minute segment is reproducible only if nearly all its seconds have valid readings.
_MIN_VALID_SECONDS = 50


def _time_bin_conditions() -> list[Column]:
    speed_band = least(floor(col("speed_kmh") / _SPEED_BAND_KMH), lit(_SPEED_BANDS - 1))
    band_conditions = [
        in_range("speed_kmh") & (speed_band == band) for band in range(_SPEED_BANDS)
    ]
    return band_conditions + [
        col("road_surface") == surface for surface in ROAD_SURFACES
    ]


def _aggregate_by_minute(readings: DataFrame, thresholds: Thresholds) -> DataFrame:
    is_valid = reduce(and_, map(in_range, WEAR_SIGNALS))
    return (
        readings.filter(has_key() & is_known_label("archetype"))
        .withColumn("minute", time_bucket("ts", 60))
        .groupBy(*_KEY)
        .agg(
            unix_micros(F.min("ts")).alias("start_micros"),
            unix_micros(F.max("ts")).alias("end_micros"),
            count_distinct_seconds(when(is_valid, col("ts"))).alias("sound_seconds"),
            *wear_totals(thresholds),
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_TIME_BINS, _time_bin_conditions())
            ),
        )
    )


def _profile_columns() -> list[Column]:
    time_fractions = [col(name) / col("total_seconds") for name in _TIME_BINS]
    return [*time_fractions, *statistics_from_totals().values()]


def _select_representative_segments(
    candidates: DataFrame, minutes: int, num_dims: int
) -> DataFrame:
    """Greedily select segments per archetype to minimize the norm of their summed `offset`, numbered by `position`."""
    indexed = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    selected = []
    offset_sums = dict.fromkeys(ARCHETYPES, [0.0] * num_dims)
    for position in range(1, minutes + 1):
        running_sum = create_map(
            *(lit(x) for item in offset_sums.items() for x in item)
        )[col("archetype")]
        residuals = zip_with(
            "offset", running_sum, lambda offset, total: offset + total
        )
        squared_error = aggregate(residuals, lit(0.0), lambda acc, x: acc + x * x)
        remaining = indexed.filter(
            ~col("number").isin([row.number for _, row in selected])
        )
        for _, best in (
            remaining.groupBy("archetype")
            .agg(min_by(struct("*"), struct(squared_error, *_KEY)))
            .collect()
        ):
            offset_sums[best.archetype] = [
                total + offset
                for total, offset in zip(offset_sums[best.archetype], best.offset)
            ]
            selected.append((position, best))
    schema = candidates.drop("offset").schema
    rows = [
        (position, *(row[name] for name in schema.names)) for position, row in selected
    ]
    return create_literal_df(
        candidates.sparkSession, rows, f"position int, {schema.toNullable().toDDL()}"
    )


def build_drive_cycles(
    readings: DataFrame, thresholds: Thresholds = Thresholds(), minutes: int = 12
) -> DataFrame:
    """Select up to `minutes` segments per known archetype, in driving order; a prefix is a reasonable shorter cycle.

    Each row includes the wear indices of the whole cycle (`cycle_`) and of all the archetype's readings (`target_`),
    and `profile_error`: the maximum absolute difference in their fractions of time per speed band or road surface.
    """
    additive_columns = [*WEAR_TOTALS, *_TIME_BINS]
    segments = materialize(_aggregate_by_minute(readings, thresholds))
    is_eligible = col("sound_seconds") >= _MIN_VALID_SECONDS
    profile = _profile_columns()
    indices = wear_from_totals()
    stddevs = array(
        *(stddev_pop(when(is_eligible, feature)) for feature in profile)
    ).alias("spread")
    targets = materialize(
        segments.groupBy("archetype")
        .agg(stddevs, *(F.sum(name).alias(name) for name in additive_columns))
        .withColumns({"target": array(*profile), "wear": struct(*indices)})
        .drop(*additive_columns)
    )
    offsets = (
        when(
            col("spread")[dim] > 1e-9,
            (feature - col("target")[dim]) / col("spread")[dim],
        ).otherwise(0.0)
        for dim, feature in enumerate(profile)
    )
    candidates = (
        segments.filter(is_eligible)
        .join(targets, "archetype")
        .withColumn("offset", array(*offsets))
    )

    cycle_window = Window.partitionBy("archetype")
    errors = (
        F.abs(profile[dim] - col("target")[dim]) for dim in range(len(_TIME_BINS))
    )
    return (
        _select_representative_segments(
            candidates.select(*segments.columns, "offset"), minutes, len(profile)
        )
        .join(targets, "archetype")
        .withColumn("readings", col("total_seconds"))
        .withColumns(
            {name: F.sum(name).over(cycle_window) for name in additive_columns}
        )
        .select(
            "archetype",
            "position",
            "vehicle_id",
            timestamp_micros("start_micros").alias("start_ts"),
            timestamp_micros("end_micros").alias("end_ts"),
            "readings",
            *(
                index.alias(f"cycle_{name}")
                for name, index in zip(WEAR_INDICES, indices)
            ),
            *(col("wear")[name].alias(f"target_{name}") for name in WEAR_INDICES),
            greatest(*errors).alias("profile_error"),
        )
    )


def durability_test_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build a twelve-minute test cycle per archetype that approximates its fleet-wide load profile."""
    return build_drive_cycles(read_telemetry(spark, data_dir), settings.thresholds)
