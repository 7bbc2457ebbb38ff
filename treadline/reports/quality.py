"""Data quality reports: constraint violations, duplicate keys, sensor faults and resampling to 1 Hz."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    last,
    length,
    lit,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from treadline.functions.clock import (
    MICROS_PER_SECOND,
    count_distinct_seconds,
    time_bucket,
    utc_date,
)
from treadline.functions.ranges import in_range
from treadline.operators.skew import CROWDED_ROWS, crowded_filter
from treadline.operators.timeline import (
    has_key,
    in_own_slice,
    merge_runs,
    aggregate_by_timestamp,
    slice_window,
    assign_overlapping_slices,
)
from treadline.schema import LABELS, MAX_LENGTH, READING_KEY, SEGMENT_KEY, SIGNALS
from treadline.sources.tables import (
    read_stored_features,
    read_stored_targets,
    read_telemetry,
)

_RESAMPLED_SIGNALS = ("speed_kmh", "acceleration", "vibration_g")


def _count_violations(
    df: DataFrame, row_count: Column, violation_conditions: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        coalesce(row_count, lit(0)).alias("rows_checked"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    return counts.unpivot(
        "rows_checked", list(violation_conditions), "check_name", "violations"
    )


def audit_constraints(
    readings: DataFrame, features: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the violation count for each constraint. Uniqueness checks count keys; all other checks count rows."""
    row_checks = {f"{name}_not_null": col(name).isNull() for name in READING_KEY}
    row_checks |= {
        f"{name}_length": length(name) > MAX_LENGTH[name] for name in SEGMENT_KEY
    }
    is_duplicate = col("vehicle_id").isNotNull() & (col("count") > 1)
    feature_counts = features.groupBy("vehicle_id").count()
    check_results = [
        _count_violations(readings, count("*"), row_checks),
        _count_violations(
            readings.groupBy(*READING_KEY).count(),
            F.sum("count"),
            {"telemetry_key": is_duplicate & has_key()},
        ),
        _count_violations(
            feature_counts, F.sum("count"), {"features_key": is_duplicate}
        ),
        _count_violations(
            targets.groupBy("vehicle_id").count(),
            F.sum("count"),
            {"targets_key": is_duplicate},
        ),
        _count_violations(
            targets.join(feature_counts, "vehicle_id", "left"),
            count("*"),
            {"targets_reference": isnull("count")},
        ),
    ]
    return reduce(DataFrame.unionByName, check_results).select(
        "check_name", "rows_checked", "violations"
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null, length, uniqueness and foreign key violations in the three tables without modifying them."""
    tables = (
        read(spark, data_dir)
        for read in (read_telemetry, read_stored_features, read_stored_targets)
    )
    return audit_constraints(*tables)


CONSTRAINT_AUDIT_SQL = """
SELECT check_name, rows_checked, violations FROM (UNPIVOT (
    SELECT count(*) AS rows_checked, count(*) - count(ts) AS ts_not_null,
           count(*) - count(vehicle_id) AS vehicle_id_not_null,
           count(*) FILTER (length(vehicle_id) > 10) AS vehicle_id_length,
           count(*) FILTER (length(archetype) > 30) AS archetype_length,
           count(*) FILTER (length(road_surface) > 20) AS road_surface_length,
           count(*) FILTER (length(driving_style) > 20) AS driving_style_length,
           (SELECT count(*) FROM (SELECT 1 FROM telemetry WHERE ts IS NOT NULL GROUP BY vehicle_id, ts
                                  HAVING count(vehicle_id) > 1)) AS telemetry_key
    FROM telemetry) ON COLUMNS(* EXCLUDE rows_checked) INTO NAME check_name VALUE violations)
UNION ALL SELECT 'features_key', (SELECT count(*) FROM stored_features), count(*)
FROM (SELECT 1 FROM stored_features GROUP BY vehicle_id HAVING count(vehicle_id) > 1)
UNION ALL SELECT 'targets_key', (SELECT count(*) FROM stored_targets), count(*)
FROM (SELECT 1 FROM stored_targets GROUP BY vehicle_id HAVING count(vehicle_id) > 1)
UNION ALL SELECT 'targets_reference', (SELECT count(*) FROM stored_targets), count(*)
FROM stored_targets ANTI JOIN stored_features USING (vehicle_id)
"""


def find_duplicate_keys(
    readings: DataFrame, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Return duplicate keys with their distinct row count and conflicting columns.

    A window count filters out the many unique keys, so only duplicates are compared column by column. Skewed slices
    bypass the window, which would shuffle all of a key's rows to one partition, and are aggregated directly.
    """
    value_cols = (*LABELS, *SIGNALS)
    keyed_readings = readings.filter(has_key())

    def keep_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("n", count("*").over(Window.partitionBy(*READING_KEY)))
            .filter(col("n") > 1)
            .drop("n")
        )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    is_skewed = crowded_filter(keyed_readings, crowded_rows)
    candidates = (
        keep_duplicates(keyed_readings)
        if is_skewed is None
        else keep_duplicates(keyed_readings.filter(~is_skewed)).unionByName(
            keyed_readings.filter(is_skewed)
        )
    )
    return (
        candidates.groupBy(*READING_KEY, *value_cols)
        .count()
        .groupBy(*READING_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(
                ",", *(when(has_conflict(name), name) for name in value_cols)
            ).alias("conflicting_columns"),
        )
        .filter(col("copies") > 1)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reading keys, distinguishing exact duplicates (one version) from conflicting rows."""
    return find_duplicate_keys(read_telemetry(spark, data_dir))


DUPLICATE_KEY_REPORT_SQL = f"""
SELECT vehicle_id, ts, count(*) AS copies, count(DISTINCT t) AS versions,
       concat_ws(',', {", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in (*LABELS, *SIGNALS))})
       AS conflicting_columns
FROM telemetry t WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def recording_coverage(readings: DataFrame) -> DataFrame:
    """Count readings, vehicles, distinct vehicle-seconds and the surplus (`readings - seconds`) per UTC date.

    Distinct seconds are counted with a bitmask per vehicle and minute to avoid shuffling individual readings.
    """
    per_minute = readings.groupBy(
        utc_date("ts").alias("date"), "vehicle_id", time_bucket("ts", 60)
    ).agg(
        count("*").alias("readings"),
        count_distinct_seconds(when(has_key(), col("ts"))).alias("seconds"),
    )
    per_day = per_minute.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.sum("seconds").alias("seconds"),
    )
    return per_day.withColumn("surplus", col("readings") - col("seconds"))


def daily_recording_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily recording volume and the overcount from treating every reading as one second."""
    return recording_coverage(read_telemetry(spark, data_dir))


DAILY_RECORDING_VOLUME_SQL = """
SELECT ts::DATE AS date, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT (vehicle_id, date_trunc('second', ts))) FILTER (vehicle_id IS NOT NULL AND ts IS NOT NULL)
       AS seconds, readings - seconds AS surplus
FROM telemetry GROUP BY 1
"""


def signal_quality(readings: DataFrame) -> DataFrame:
    """Compute reading, null and out-of-range counts and min/max values per UTC date and signal."""
    metric_structs = (
        struct(
            lit(signal).alias("signal_name"),
            count("*").alias("readings"),
            (count("*") - count(signal)).alias("missing"),
            count_if(~in_range(signal)).alias("out_of_range"),
            F.min(signal).cast("double").alias("min_value"),
            F.max(signal).cast("double").alias("max_value"),
        )
        for signal in SIGNALS
    )
    per_day = readings.groupBy(utc_date("ts").alias("date")).agg(
        array(*metric_structs).alias("reports")
    )
    return per_day.select("date", inline("reports"))


def daily_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quality metrics per signal to help detect sensor outages and faulty firmware."""
    return signal_quality(read_telemetry(spark, data_dir))


DAILY_SIGNAL_QUALITY_SQL = f"""
SELECT ts::DATE AS date, signal_name, count(*) AS readings, count(*) - count(x) AS missing,
       count(*) FILTER (CASE signal_name WHEN 'speed_kmh' THEN x NOT BETWEEN 0 AND 200
           WHEN 'engine_rpm' THEN x NOT BETWEEN 500 AND 7000 WHEN 'throttle_pct' THEN x NOT BETWEEN 0 AND 100
           WHEN 'braking_force' THEN x < 0 WHEN 'vibration_g' THEN x < 0 END) AS out_of_range,
       min(x) AS min_value, max(x) AS max_value
FROM telemetry UNPIVOT INCLUDE NULLS (x FOR signal_name IN {SIGNALS}) GROUP BY ALL
"""


def find_stuck_sensor_runs(readings: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Find runs of a constant non-zero value over at least `min_run_length` timestamps, at most one second apart.

    All signals share one sort. Only readings that repeat the previous value are kept, each as an interval between the
    two timestamps. Adjacent intervals are merged into runs, so a run always has at least two timestamps.
    """
    per_timestamp = aggregate_by_timestamp(
        readings, *(F.max(signal).cast("double").alias(signal) for signal in SIGNALS)
    )
    preceding_window = slice_window().rowsBetween(Window.unboundedPreceding, -1)
    lag_exprs, interval_exprs = [], []
    for signal in SIGNALS:
        value = col(signal)
        prev_value = col(f"{signal}_before")
        prev_micros = col(f"{signal}_since")
        lag_exprs += [
            last(value, ignorenulls=True)
            .over(preceding_window)
            .alias(f"{signal}_before"),
            F.max(when(value.isNotNull(), col("micros")))
            .over(preceding_window)
            .alias(f"{signal}_since"),
        ]
        is_repeat = (
            (value == prev_value)
            & (value != 0)
            & (col("micros") - prev_micros <= MICROS_PER_SECOND)
        )
        interval = struct(
            value.alias("stuck_value"), timestamp_micros(prev_micros).alias("start_ts")
        )
        interval_exprs.append(when(is_repeat, interval).alias(signal))
    intervals = (
        assign_overlapping_slices(per_timestamp, look_back=1)
        .select("*", *lag_exprs)
        .filter(in_own_slice())
        .unpivot(list(READING_KEY), interval_exprs, "signal_name", "link")
        .filter(col("link").isNotNull())
        .select(
            "vehicle_id",
            "signal_name",
            "link.*",
            col("ts").alias("end_ts"),
            lit(1).alias("links"),
        )
    )
    return (
        merge_runs(
            intervals,
            ["vehicle_id", "signal_name"],
            max_gap=0,
            measures={"links": F.sum, "stuck_value": F.max},
        )
        .withColumn("seconds", col("links") + 1)
        .filter(col("seconds") >= min_run_length)
        .select(
            "vehicle_id", "signal_name", "start_ts", "end_ts", "seconds", "stuck_value"
        )
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors stuck on one value for ten seconds or more, which would distort features and wear estimates."""
    return find_stuck_sensor_runs(read_telemetry(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH instants AS (
    SELECT vehicle_id, signal_name, ts, max(x) AS x FROM telemetry UNPIVOT (x FOR signal_name IN {SIGNALS})
    WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, x <> lag(x) OVER w OR ts > lag(ts) OVER w + INTERVAL 1 SECOND AS starts
    FROM instants WINDOW w AS (PARTITION BY vehicle_id, signal_name ORDER BY ts)
)
SELECT vehicle_id, signal_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS seconds, x AS stuck_value
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id, signal_name ORDER BY ts) AS run FROM marked)
WHERE x <> 0 GROUP BY vehicle_id, signal_name, run, x HAVING count(*) >= 10
"""


def resample(
    readings: DataFrame,
    signals: tuple[str, ...] = _RESAMPLED_SIGNALS,
    max_gap: int = 10,
) -> DataFrame:
    """Average readings to one row per vehicle and second, and linearly interpolate gaps of up to `max_gap` seconds."""
    truncated_readings = readings.withColumn(
        "ts", timestamp_seconds(time_bucket("ts", 1))
    )
    per_second = aggregate_by_timestamp(
        truncated_readings, *(avg(signal).alias(signal) for signal in signals)
    )
    gap = (
        (col("micros") - lag("micros").over(slice_window())) / MICROS_PER_SECOND
    ).cast("long")
    # Each observed second expands into itself (offset 0) and the missing seconds before it, counting backwards.
    offsets = sequence(lit(0), when(col("gap") <= max_gap, col("gap") - 1).otherwise(0))
    is_interpolated = col("back") > 0

    def interpolate(signal: str) -> Column:
        delta = (col(f"{signal}_before") - col(signal)) * col("back") / col("gap")
        return (
            when(is_interpolated, col(signal) + delta)
            .otherwise(col(signal))
            .alias(signal)
        )

    return (
        assign_overlapping_slices(per_second, look_back=max_gap)
        .select(
            "*",
            gap.alias("gap"),
            *(
                lag(name).over(slice_window()).alias(f"{name}_before")
                for name in signals
            ),
        )
        .filter(in_own_slice())
        .withColumn("back", explode(offsets))
        .select(
            "vehicle_id",
            timestamp_micros(col("micros") - col("back") * MICROS_PER_SECOND).alias(
                "ts"
            ),
            *map(interpolate, signals),
            is_interpolated.alias("interpolated"),
        )
    )


def resample_to_one_hertz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample speed, acceleration and vibration to a regular 1 Hz grid for signal processing."""
    return resample(read_telemetry(spark, data_dir))


RESAMPLE_TO_ONE_HERTZ_SQL = f"""
WITH seconds AS (
    SELECT vehicle_id, date_trunc('second', ts) AS ts, {", ".join(f"avg({c}) AS {c}" for c in _RESAMPLED_SIGNALS)}
    FROM telemetry WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), neighbours AS (
    SELECT s AS a, lead(s) OVER (PARTITION BY vehicle_id ORDER BY ts) AS b FROM seconds s
)
SELECT *, false AS interpolated FROM seconds
UNION ALL
SELECT a.vehicle_id, a.ts + to_seconds(k), {", ".join(f"a.{c} + (b.{c} - a.{c}) * k / gap" for c in _RESAMPLED_SIGNALS)}, true
FROM (SELECT *, epoch(b.ts) - epoch(a.ts) AS gap FROM neighbours) JOIN range(1, 10) steps(k) ON k < gap AND gap <= 10
"""
