"""Tests for query plans: pruning, filter pushdown, shuffle counts and storage of intermediate results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import physical_plan, rows_of
from treadline.catalog import QUERIES
from treadline.sources.tables import register_views
from treadline.sources.workspace import (
    OUTPUT_SETTING,
    checkpoint,
    materialize,
    materialized,
    resolve_output_dir,
    get_shared_dir,
)


def get_query_plan(spark, data_dir: str, name: str) -> str:
    return physical_plan(QUERIES[name].run(spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hard_brake_by_archetype", {"archetype", "braking_force"}),
        ("vibration_by_surface", {"road_surface", "vibration_g"}),
        ("fuel_economy", {"vehicle_id", "speed_kmh", "fuel_rate_lph"}),
        ("roughest_minute", {"vehicle_id", "ts", "vibration_g"}),
        ("surface_transitions", {"vehicle_id", "ts", "road_surface"}),
        ("approx_active_vehicles", {"vehicle_id", "ts", "road_surface"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, tiny_dir, name, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(spark, tiny_dir, name)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("drive_event_episodes", "GreaterThan(braking_force,3.0)"),
        ("speed_rpm_load_histogram", "LessThanOrEqual(engine_rpm,7000)"),
        ("signal_correlations", "In(road_surface"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, name, pushed):
    (filters,) = re.findall(
        r"PushedFilters: (.*)", get_query_plan(spark, tiny_dir, name)
    )
    assert pushed in filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("top_suspension_wear", 0),
        ("standardize_signals", 0),
        ("vehicle_wear_scores", 1),
        ("daily_signal_quality", 1),
        ("fuel_rate_regression", 1),
        ("duplicate_key_report", 1),
        ("per_trip_features", 2),
        ("segment_trip_features", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_joins(spark, tiny_dir, name, shuffles):
    plan = get_query_plan(spark, tiny_dir, name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert "Join" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        spark, tiny_dir, "top_suspension_wear"
    )
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(spark, tiny_dir, "top_wear_per_archetype"),
    )


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("surface_style_summary", ("road_surface", "driving_style"), False),
        ("surface_style_signals", ("road_surface", "driving_style"), False),
        ("wear_by_predicted_archetype", ("predicted_archetype",), False),
        ("hard_brake_by_archetype", ("hard_brake_per_1k_sec",), True),
        ("vibration_by_surface", ("mean_vib",), True),
    ],
)
def test_reports_are_sorted(spark, odd_dir, uncoalesced, name, columns, descending):
    rows = rows_of(QUERIES[name].run(spark, odd_dir), *columns)
    assert rows == sorted(rows, key=nulls_first, reverse=descending)


def test_intermediate_results_are_stored_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())
    assert (
        checkpoint(spark.range(3)).count() == 3
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    with materialized(spark.range(3)) as materialized_df:
        temp_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        assert temp_dir.exists()
    assert not temp_dir.exists()


def test_output_dir_is_separate_from_checkpoint_dir(spark):
    session = spark.newSession()
    assert resolve_output_dir(session, None, "job").startswith(
        session.conf.get("spark.sql.warehouse.dir")
    )
    session.conf.set(OUTPUT_SETTING, "hdfs:///results/")
    assert resolve_output_dir(session, None, "job").startswith("hdfs:///results/job-")


def test_sql_date_filter_prunes_partitions(spark, tiny_dir, tmp_path):
    def assert_pruned(session) -> None:
        plan = physical_plan(
            session.sql("SELECT count(*) FROM telemetry WHERE date = DATE '2025-09-10'")
        )
        assert re.search(r"PartitionFilters: .*2025-09-10", plan)

    session = spark.newSession()
    QUERIES["weekly_fleet_report_job"].run(session, tiny_dir, str(tmp_path))
    assert_pruned(session)
    (tmp_path / "telemetry.parquet").symlink_to(tmp_path / "readings")
    for register in (register_views, QUERIES["vehicle_features_job"].run):
        register(session := spark.newSession(), str(tmp_path))
        assert_pruned(session)


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
