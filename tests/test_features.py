"""Test the feature table and jerk calculation on small, manually verified inputs and skewed data."""

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.fleet import make_df, make_edge_case_readings, reading, write_tables
from treadline.plans.feature_stage import features_from_parquet, vehicle_features_job
from treadline.reports.driving import JERK_AND_EVENT_FLAGS_SQL
from treadline.schema import DATED_TELEMETRY, EVENT_COUNTS, FEATURES
from treadline.settings import Settings, Thresholds
from treadline.sources import files

COUNT_COLUMNS = ("secs_over_100", "secs_idle", *EVENT_COUNTS)


@pytest.fixture
def crowded(spark, tmp_path, uncoalesced):
    """Build edge-case readings skewed by duplicate rows, repeated timestamps and null timestamps."""
    rows = make_edge_case_readings() + [reading(-1, acceleration=1.5)] * 900
    rows += [
        reading(second, acceleration=n % 97 / 8, braking_force=n % 5)
        for second in (2, None)
        for n in range(400)
    ]
    return make_df(spark, rows), write_tables(tmp_path, telemetry=rows)


def test_features_job_overwrites_output_and_applies_thresholds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", telemetry=[reading(0, braking_force=2), reading(1)]
    )
    output_dir = str(tmp_path / "new" / "folder")
    assert rows_of(
        vehicle_features_job(spark, data_dir, output_dir), *COUNT_COLUMNS
    ) == [(0, 0, 0, 0, 0)]
    strict_settings = Settings(thresholds=Thresholds(hard_brake_g=1, high_speed_kmh=40))
    assert rows_of(
        vehicle_features_job(spark, data_dir, output_dir, strict_settings),
        *COUNT_COLUMNS,
    ) == [(2, 0, 1, 0, 0)]
    assert files.read_metadata(spark, f"{output_dir}/load_report.json")["rows"] == 2
    assert (
        spark.read.csv(f"{output_dir}/surface_style_summary", header=True)
        .first()
        .avg_speed
        == "50.0"
    )
    assert spark.sql("SELECT count(*) FROM telemetry").first()[0] == 2


def test_external_parquet_is_normalized_to_telemetry_schema(spark, tmp_path):
    rows = [reading(-1, acceleration=1), reading(0, acceleration=2)]
    pandas_df = (
        make_df(spark, rows).toArrow().to_pandas().rename(columns={"ts": "timestamp"})
    )
    pandas_df["timestamp"] = pandas_df["timestamp"].dt.tz_localize(None)
    pandas_df.astype({"engine_rpm": "int64"}).to_parquet(tmp_path / "in.parquet")
    features_from_parquet(spark, str(tmp_path / "in.parquet"), str(tmp_path / "out"))
    expected_rows = [{**row, "date": row["ts"] and row["ts"].date()} for row in rows]
    assert_same_rows(
        spark.table("telemetry"), make_df(spark, expected_rows, DATED_TELEMETRY)
    )
