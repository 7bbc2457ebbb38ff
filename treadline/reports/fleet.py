"""Fleet usage reports: signals, events and fuel by archetype, road surface and driving style."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from treadline.functions.events import is_event
from treadline.functions.ranges import in_range
from treadline.operators.voting import majority
from treadline.schema import KNOWN_VALUES, LABELS, SEGMENT_KEY
from treadline.settings import Settings, Thresholds
from treadline.sources.tables import read_telemetry, read_threshold_sets

_RATE_COLUMN_BY_EVENT = {
    "hard_brake": "hard_brake_rate",
    "harsh_accel": "harsh_accel_rate",
    "high_vibration": "high_vib_rate",
    "high_speed": "high_speed_rate",
}
_SETS_PER_SCAN = 20
_MAX_THRESHOLD_SETS = 10_000


def mean_signals_by_surface_and_style(readings: DataFrame) -> DataFrame:
    """Return the distinct vehicle count and rounded signal means per observed road surface and driving style."""
    return (
        readings.groupBy("road_surface", "driving_style")
        .agg(
            count_distinct("vehicle_id").alias("vehicle_count"),
            F.round(avg("speed_kmh"), 2).alias("avg_speed_kmh"),
            F.round(avg("vibration_g"), 4).alias("avg_vibration_g"),
            F.round(avg("engine_rpm"), 0).alias("avg_rpm"),
            F.round(avg("fuel_rate_lph"), 3).alias("avg_fuel_rate"),
        )
        .orderBy("road_surface", "driving_style")
    )


def surface_style_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean speed, vibration, rpm and fuel rate per road surface and driving style."""
    return mean_signals_by_surface_and_style(read_telemetry(spark, data_dir))


SURFACE_STYLE_SIGNALS_SQL = """
SELECT road_surface, driving_style, count(DISTINCT vehicle_id) AS vehicle_count,
       round(avg(speed_kmh), 2) AS avg_speed_kmh, round(avg(vibration_g), 4) AS avg_vibration_g,
       round(avg(engine_rpm)) AS avg_rpm, round(avg(fuel_rate_lph), 3) AS avg_fuel_rate
FROM telemetry GROUP BY ALL
"""


def rank_hard_braking(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each archetype's hard-braking rate per 1,000 readings, in descending order."""
    total_seconds = count("*")
    hard_brake_count = count_if(is_event("hard_brake", thresholds))
    return (
        readings.groupBy("archetype")
        .agg(
            total_seconds.alias("total_seconds"),
            hard_brake_count.alias("hard_brake_count"),
            F.round(hard_brake_count * 1000 / total_seconds, 2).alias(
                "hard_brake_per_1k_sec"
            ),
        )
        .orderBy(desc("hard_brake_per_1k_sec"), "archetype")
    )


def hard_brake_by_archetype(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report archetypes ranked by hard-braking rate."""
    return rank_hard_braking(read_telemetry(spark, data_dir), settings.thresholds)


HARD_BRAKE_BY_ARCHETYPE_SQL = """
SELECT archetype, count(*) AS total_seconds, count(*) FILTER (braking_force > 3) AS hard_brake_count,
       round(1000 * hard_brake_count / total_seconds, 2) AS hard_brake_per_1k_sec
FROM telemetry GROUP BY archetype
"""


def rates_under_threshold_sets(
    readings: DataFrame, threshold_sets: DataFrame, defaults: Thresholds = Thresholds()
) -> DataFrame:
    """Compute event rates and flagged vehicle counts per archetype for each named threshold set.

    The sets are configuration, so they are inlined as literals in the aggregation to avoid duplicating readings per set.
    """
    rows = threshold_sets.head(_MAX_THRESHOLD_SETS + 1)
    named_sets = []
    if len(rows) > _MAX_THRESHOLD_SETS:
        raise ValueError(
            f"There are over {_MAX_THRESHOLD_SETS} threshold sets, and every {_SETS_PER_SCAN} take a scan."
        )
    for row in rows:
        overrides = {
            name: value
            for name, value in row.asDict().items()
            if name != "set_name" and value is not None
        }
        named_sets.append((row.set_name, replace(defaults, **overrides)))
    if not named_sets:
        return _aggregate_event_rates(readings, [("", defaults)]).limit(0)
    return reduce(
        DataFrame.unionByName,
        (
            _aggregate_event_rates(readings, batch)
            for batch in batched(named_sets, _SETS_PER_SCAN)
        ),
    )


def _aggregate_event_rates(
    readings: DataFrame, named_sets: Iterable[tuple[str, Thresholds]]
) -> DataFrame:
    total_seconds = F.sum("seconds")
    count_exprs = [count("*").alias("seconds")]
    rate_structs = []
    for set_index, (set_name, thresholds) in enumerate(named_sets):
        count_cols = [f"{event}_{set_index}" for event in _RATE_COLUMN_BY_EVENT]
        count_exprs += [
            count_if(is_event(event, thresholds)).alias(name)
            for event, name in zip(_RATE_COLUMN_BY_EVENT, count_cols)
        ]
        rate_structs.append(
            struct(
                lit(set_name).alias("set_name"),
                "archetype",
                total_seconds.alias("total_seconds"),
                *(
                    (F.sum(name) / total_seconds).alias(rate_col)
                    for name, rate_col in zip(
                        count_cols, _RATE_COLUMN_BY_EVENT.values()
                    )
                ),
                count(when(greatest(*count_cols) > 0, col("vehicle_id"))).alias(
                    "vehicles_flagged"
                ),
            )
        )
    per_vehicle = readings.groupBy("archetype", "vehicle_id").agg(*count_exprs)
    return (
        per_vehicle.groupBy("archetype")
        .agg(array(*rate_structs).alias("reports"))
        .select(inline("reports"))
    )


def event_rates_by_threshold_set(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report the sensitivity of each archetype's event rates to alternative thresholds."""
    threshold_sets = read_threshold_sets(spark, data_dir)
    return rates_under_threshold_sets(
        read_telemetry(spark, data_dir), threshold_sets, settings.thresholds
    )


EVENT_RATES_BY_THRESHOLD_SET_SQL = """
SELECT set_name, archetype, count(*) AS total_seconds, count(*) FILTER (b) / count(*) AS hard_brake_rate,
       count(*) FILTER (a) / count(*) AS harsh_accel_rate, count(*) FILTER (v) / count(*) AS high_vib_rate,
       count(*) FILTER (s) / count(*) AS high_speed_rate,
       count(DISTINCT vehicle_id) FILTER (b OR a OR v OR s) AS vehicles_flagged
FROM (SELECT *, braking_force > coalesce(hard_brake_g, 3) AS b, acceleration > coalesce(harsh_accel_ms2, 2.5) AS a,
             vibration_g > coalesce(high_vibration_g, 2) AS v, speed_kmh > coalesce(high_speed_kmh, 100) AS s
      FROM telemetry, threshold_sets)
GROUP BY ALL
"""


def usage_cube(readings: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Aggregate usage over all eight grouping sets of the three labels.

    `rollup_level` is a bitmask of rolled-up labels (archetype=4, surface=2, style=1) that distinguishes subtotals
    from null labels. The cube expands its input eightfold, so readings are pre-aggregated by segment.
    """
    signal_by_mean_column = {"mean_speed": "speed_kmh", "mean_vibration": "vibration_g"}
    segments = readings.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("readings"),
        count_if(is_event("hard_brake", thresholds)).alias("hard_brakes"),
        *(
            F.sum(signal).alias(f"{signal}_sum")
            for signal in signal_by_mean_column.values()
        ),
        *(
            count(signal).alias(f"{signal}_n")
            for signal in signal_by_mean_column.values()
        ),
    )
    cube = segments.cube(*LABELS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("readings").alias("readings"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.sum("hard_brakes").alias("hard_brake_count"),
        *(
            try_divide(F.sum(f"{signal}_sum"), F.sum(f"{signal}_n")).alias(name)
            for name, signal in signal_by_mean_column.items()
        ),
    )
    return cube.select(
        "rollup_level",
        *LABELS,
        "readings",
        "vehicles",
        "hard_brake_count",
        *signal_by_mean_column,
    )


def fleet_usage_cube(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report fleet usage by archetype, surface and style, including all subtotals and the grand total."""
    return usage_cube(read_telemetry(spark, data_dir), settings.thresholds)


FLEET_USAGE_CUBE_SQL = """
SELECT grouping(archetype, road_surface, driving_style)::INT AS rollup_level, archetype, road_surface, driving_style,
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (braking_force > 3) AS hard_brake_count,
       avg(speed_kmh) AS mean_speed, avg(vibration_g) AS mean_vibration
FROM telemetry GROUP BY CUBE (archetype, road_surface, driving_style) HAVING count(*) > 0
"""


def usage_mix(readings: DataFrame) -> DataFrame:
    """Compute each known archetype's share of time per surface and per style, after trimming and lowercasing labels."""
    label_counts = (
        readings.groupBy(*LABELS)
        .count()
        .withColumns({label: lower(trim(label)) for label in LABELS})
    )

    def sum_seconds(label: str, *values: str) -> Column:
        return F.sum(when(col(label).isin(*values), col("count")).otherwise(0))

    share_exprs = [
        try_divide(
            sum_seconds(label, value), sum_seconds(label, *KNOWN_VALUES[label])
        ).alias(f"{value}_share")
        for label in ("road_surface", "driving_style")
        for value in KNOWN_VALUES[label]
    ]
    # Filter on an aggregate: Spark would push an archetype predicate down to the scan and normalize every reading.
    known_count = sum_seconds("archetype", *KNOWN_VALUES["archetype"]).alias("readings")
    return (
        label_counts.groupBy("archetype")
        .agg(known_count, *share_exprs)
        .filter(col("readings") > 0)
    )


def usage_mix_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of road surfaces and driving styles per archetype."""
    return usage_mix(read_telemetry(spark, data_dir))


USAGE_MIX_BY_ARCHETYPE_SQL = f"""
SELECT archetype, count(*) AS readings,
       avg((s = 'highway')::INT) AS highway_share, avg((s = 'offroad')::INT) AS offroad_share,
       avg((s = 'rural')::INT) AS rural_share, avg((s = 'urban')::INT) AS urban_share,
       avg((d = 'aggressive')::INT) AS aggressive_share, avg((d = 'eco')::INT) AS eco_share,
       avg((d = 'moderate')::INT) AS moderate_share
FROM (SELECT archetype, CASE WHEN road_surface IN {KNOWN_VALUES["road_surface"]} THEN road_surface END AS s,
             CASE WHEN driving_style IN {KNOWN_VALUES["driving_style"]} THEN driving_style END AS d
      FROM (SELECT lower(trim(COLUMNS(['archetype', 'road_surface', 'driving_style']), ' ')) FROM telemetry))
WHERE archetype IN {KNOWN_VALUES["archetype"]} GROUP BY ALL
"""


def duty_profile(
    readings: DataFrame, speed_bin_width: int = 10, rpm_bin_width: int = 500
) -> DataFrame:
    """Aggregate time and mean throttle per archetype, speed bin and rpm bin, excluding out-of-range speed and rpm."""

    def floor_to_bin(signal: str, width: int) -> Column:
        return (col(signal) - col(signal) % width).cast("int")

    bins = {
        "speed_from": floor_to_bin("speed_kmh", speed_bin_width),
        "rpm_from": floor_to_bin("engine_rpm", rpm_bin_width),
    }
    histogram = (
        readings.filter(in_range("speed_kmh") & in_range("engine_rpm"))
        .withColumns(bins)
        .groupBy("archetype", *bins)
        .agg(count("*").alias("seconds"), avg("throttle_pct").alias("mean_throttle"))
    )
    time_share = col("seconds") / F.sum("seconds").over(Window.partitionBy("archetype"))
    return histogram.select(
        "archetype", *bins, "seconds", time_share.alias("time_share"), "mean_throttle"
    )


def speed_rpm_load_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time each archetype spends at each powertrain operating point."""
    return duty_profile(read_telemetry(spark, data_dir))


SPEED_RPM_LOAD_HISTOGRAM_SQL = """
SELECT archetype, (floor(speed_kmh / 10) * 10)::INT AS speed_from, (engine_rpm // 500 * 500)::INT AS rpm_from,
       count(*) AS seconds, count(*) / sum(count(*)) OVER (PARTITION BY archetype) AS time_share,
       avg(throttle_pct) AS mean_throttle
FROM telemetry WHERE speed_kmh BETWEEN 0 AND 200 AND engine_rpm BETWEEN 500 AND 7000 GROUP BY 1, 2, 3
"""


def fuel_totals(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Sum distance and fuel per vehicle. Each reading counts as one second, and negative values are clamped to zero."""
    speed, fuel_rate = (
        greatest(name, lit(0.0)) for name in ("speed_kmh", "fuel_rate_lph")
    )
    return (
        readings.dropna(subset=["vehicle_id", "speed_kmh", "fuel_rate_lph"])
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("seconds"),
            (F.sum(speed) / 3600).alias("distance_km"),
            (F.sum(fuel_rate) / 3600).alias("fuel_litres"),
            (
                F.sum(when(is_event("idle", thresholds), fuel_rate).otherwise(0.0))
                / 3600
            ).alias("idle_litres"),
        )
        .withColumn(
            "litres_per_100km", try_divide(col("fuel_litres") * 100, "distance_km")
        )
    )


def fuel_economy(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report total and idle fuel consumption per vehicle."""
    return fuel_totals(read_telemetry(spark, data_dir), settings.thresholds)


FUEL_ECONOMY_SQL = """
SELECT vehicle_id, count(*) AS seconds, sum(greatest(speed_kmh, 0)) / 3600 AS distance_km,
       sum(greatest(fuel_rate_lph, 0)) / 3600 AS fuel_litres,
       coalesce(sum(greatest(fuel_rate_lph, 0)) FILTER (speed_kmh < 5), 0) / 3600 AS idle_litres,
       100 * fuel_litres / nullif(distance_km, 0) AS litres_per_100km
FROM telemetry WHERE vehicle_id IS NOT NULL AND speed_kmh IS NOT NULL AND fuel_rate_lph IS NOT NULL GROUP BY 1
"""


def vehicle_majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's most frequent archetype, surface and style, with the share of matching readings."""
    label_by_share_column = {
        "archetype_share": "archetype",
        "surface_share": "road_surface",
        "style_share": "driving_style",
    }
    return majority(read_telemetry(spark, data_dir), LABELS).select(
        "vehicle_id",
        "readings",
        *LABELS,
        *(
            col(f"{label}_share").alias(name)
            for name, label in label_by_share_column.items()
        ),
    )


VEHICLE_MAJORITY_LABELS_SQL = """
SELECT vehicle_id, count(*) AS readings, first(archetype ORDER BY a DESC, archetype) AS archetype,
       first(road_surface ORDER BY s DESC, road_surface) AS road_surface,
       first(driving_style ORDER BY d DESC, driving_style) AS driving_style,
       max(a) / nullif(count(archetype), 0) AS archetype_share,
       max(s) / nullif(count(road_surface), 0) AS surface_share, max(d) / nullif(count(driving_style), 0) AS style_share
FROM (SELECT *, count(archetype) OVER (PARTITION BY vehicle_id, archetype) AS a,
             count(road_surface) OVER (PARTITION BY vehicle_id, road_surface) AS s,
             count(driving_style) OVER (PARTITION BY vehicle_id, driving_style) AS d
      FROM telemetry WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id
"""
