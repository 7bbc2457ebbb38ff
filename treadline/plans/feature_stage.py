"""The feature stage, which builds the feature table and the surface and style summary from readings."""

from collections.abc import Callable
from operator import call

from pyspark.sql import DataFrame, SparkSession

from treadline.operators.features import FEATURES_OF_SQL, vehicle_features
from treadline.parallel import map_concurrently
from treadline.plans.ingest import counting, load_readings
from treadline.reports.fleet import (
    SURFACE_STYLE_SIGNALS_SQL,
    mean_signals_by_surface_and_style,
)
from treadline.settings import Settings, Thresholds
from treadline.sources.csv_files import UPLOADED_READINGS_SQL, write_csv
from treadline.sources.tables import (
    read_telemetry,
    read_telemetry_parquet,
    table_path,
    write_parquet,
)
from treadline.sources.workspace import resolve_output_dir

Writer = Callable[[DataFrame, str], DataFrame]


def write_summary(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write vehicle count and mean speed, vibration and rpm per surface and style as CSV, and return sorted rows."""
    renames = {
        "vehicle_count": "vehicles",
        "avg_speed_kmh": "avg_speed",
        "avg_vibration_g": "avg_vibration",
    }
    summary = (
        mean_signals_by_surface_and_style(readings)
        .drop("avg_fuel_rate")
        .withColumnsRenamed(renames)
    )
    return write_csv(summary, f"{output_dir}/surface_style_summary").orderBy(
        "road_surface", "driving_style"
    )


def surface_style_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the fleet summary without running the rest of the feature stage."""
    return write_summary(
        read_telemetry(spark, data_dir),
        resolve_output_dir(spark, output_dir, "summary"),
    )


SURFACE_STYLE_SUMMARY_SQL = f"""
SELECT road_surface, driving_style, vehicle_count AS vehicles, avg_speed_kmh AS avg_speed,
       avg_vibration_g AS avg_vibration, avg_rpm
FROM ({SURFACE_STYLE_SIGNALS_SQL})
"""


def _write_features(
    readings: DataFrame,
    summary_input: DataFrame,
    output_dir: str,
    thresholds: Thresholds,
    writer: Writer,
) -> DataFrame:
    readings.createOrReplaceTempView("telemetry")
    steps = (
        lambda: writer(
            vehicle_features(readings, thresholds), f"{output_dir}/vehicle_features"
        ),
        lambda: write_summary(summary_input, output_dir),
    )
    features, _ = map_concurrently(readings.sparkSession, call, steps)
    return features


def features_from_parquet(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write `vehicle_features` as Parquet and the summary, and register the readings as the temp view `telemetry`."""
    readings = read_telemetry_parquet(spark, input_path)
    with counting(readings, input_path, output_dir) as observed_readings:
        return _write_features(
            readings, observed_readings, output_dir, thresholds, write_parquet
        )


def features_from_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    input_format: str = "csv",
) -> DataFrame:
    """Like `features_from_parquet`, but parse raw files into `readings` first and write the features as CSV."""
    readings = load_readings(spark, input_path, output_dir, input_format)
    return _write_features(readings, readings, output_dir, thresholds, write_csv)


def vehicle_features_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the feature table from Parquet telemetry, as input to the archetype model and the wear indices."""
    resolved_dir = resolve_output_dir(spark, output_dir, "features")
    return features_from_parquet(
        spark, table_path(data_dir, "telemetry"), resolved_dir, settings.thresholds
    )


def feature_job_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the feature table from the uploaded CSV files and return it as read back from the CSV output."""
    resolved_dir = resolve_output_dir(spark, output_dir, "features")
    return features_from_csv(
        spark,
        table_path(data_dir, "telemetry_csv"),
        resolved_dir,
        settings.thresholds,
        "archive",
    )


UPLOADED_FEATURES_SQL = FEATURES_OF_SQL.format(readings=f"({UPLOADED_READINGS_SQL})")
