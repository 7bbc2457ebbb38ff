"""Tests for table merges: order independence, idempotency and crash recovery."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.compare import assert_same_rows, physical_plan, rows_of, run_sql
from tests.fleet import DAY, HOUR, make_df, make_message, reading, write_tables
from treadline.operators.messages import split_by_arrival
from treadline.operators.timeline import time_range_filter, get_vehicle_slices
from treadline.plans import merges
from treadline.plans.refresh import REFRESHED_FEATURES_SQL, FeatureRefresher
from treadline.plans.warehouse import TABLES, create_and_load_tables
from treadline.schema import FEATURES, FEED, READING_COLUMNS, TARGETS
from treadline.settings import Settings, Thresholds
from treadline.sources import files, merge_table
from treadline.sources.batch_log import BatchLog
from treadline.sources.merge_table import MergeTable, VehicleTable
from treadline.sources.revised_table import MergeOnReadTable
from treadline.sources.tables import read_feed, read_telemetry


class SimulatedCrash(Exception):
    """Simulates a crash of the whole application."""


def crash(*_):
    raise SimulatedCrash


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def counts(spark, **values):
    return make_df(
        spark,
        [{"part": part, "n": n} for part, n in values.items()],
        "part string, n long",
    )


def add_up(stored, incoming):
    return stored.unionByName(incoming).groupBy("part").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = MergeTable(spark, str(tmp_path), "part")
    seeded_table.seed(counts(spark, a=1, b=2))
    return seeded_table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    unaffected_files = list_parquet_files(tmp_path / "part=b")
    for _ in range(2):
        table.seed(counts(spark, a=99))
        table.merge("first", counts(spark, a=10, c=30), add_up)
    assert sorted(rows_of(spark.read.parquet(table.path), "part", "n")) == [
        ("a", 11),
        ("b", 2),
        ("c", 30),
    ]
    assert list_parquet_files(tmp_path / "part=b") == unaffected_files
    assert not list_parquet_files(tmp_path / "_changes")


def test_crash_before_staging_leaves_table_unchanged(spark, table):
    with pytest.raises(SimulatedCrash):
        table.merge("first", counts(spark, a=10), crash)
    assert sorted(rows_of(table.read())) == [("a", 1), ("b", 2)]
    assert not table.has_applied("first")


@pytest.mark.parametrize(
    "stops", ["between removing and replacing a partition", "after replacing it"]
)
def test_interrupted_publish_is_recovered_before_next_merge(
    spark, table, monkeypatch, stops
):
    original_overwrite = merge_table.overwrite_partitions

    def overwrite_and_crash(df, path, *columns):
        original_overwrite(df, path, *columns)
        if stops.startswith("between"):
            shutil.rmtree(f"{path}/part=a")
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(merge_table, "overwrite_partitions", overwrite_and_crash)
        table.merge("first", counts(spark, a=10), add_up)
    table.merge("second", counts(spark, a=100), add_up)
    table.merge("first", counts(spark, a=10), add_up)
    assert sorted(rows_of(table.read())) == [("a", 111), ("b", 2)]


def test_vehicle_table_keeps_original_bucket_count(spark, tmp_path):
    def make_vehicles_df(n):
        return make_df(
            spark,
            [{"vehicle_id": vehicle_id, "n": n} for vehicle_id in (None, *"abcdef")],
            "vehicle_id string, n long",
        )

    VehicleTable(spark, str(tmp_path), buckets=3).seed(make_vehicles_df(1))
    reopened_table = VehicleTable(spark, str(tmp_path), buckets=50)
    reopened_table.merge("again", make_vehicles_df(2), lambda _, incoming: incoming)
    assert_same_rows(reopened_table.rows(), make_vehicles_df(2))


def test_batch_log_deduplicates_without_dropping_replayed_batch(spark, tmp_path):
    def make_messages_df(*ids):
        return make_df(
            spark,
            [{"message_id": message_id} for message_id in ids],
            "message_id long, date date",
        )

    log = BatchLog(spark, str(tmp_path))
    log.append(0, make_messages_df(1, 2))
    for _ in range(2):
        log.append(1, log.unseen(1, make_messages_df(2, 3, 3)))
    assert sorted(rows_of(log.rows("message_id long"))) == [(1,), (2,), (3,)]


def test_telemetry_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    readings_df = read_telemetry(spark, odd_dir)
    feed_df = read_feed(spark, odd_dir)
    table = merges.TelemetryTable(spark, str(tmp_path))
    table.seed(readings_df)
    even_df, odd_df = (
        feed_df.filter(col("message_id") % 2 == remainder) for remainder in (0, 1)
    )
    table.upsert("odd", odd_df)
    table.upsert("even", even_df)
    null_key_count = sum(
        df.filter("vehicle_id IS NULL OR ts IS NULL").count()
        for df in (readings_df, feed_df)
    )
    assert spark.read.parquet(table.quarantine).count() == null_key_count
    merged_df = table.upsert("odd again", odd_df).select(*READING_COLUMNS)
    assert_same_rows(
        merged_df, run_sql(merges.TELEMETRY_UPSERT_SQL, odd_dir).select(READING_COLUMNS)
    )


@pytest.mark.parametrize(
    "job",
    [
        merges.telemetry_upsert,
        merges.late_data_backfill,
        merges.feature_table_merge,
        merges.durability_targets_upsert,
    ],
)
def test_merge_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)


def test_changed_thresholds_trigger_new_upsert(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", telemetry=[reading(0, braking_force=1)])
    for threshold, expected in ((3.0, (1.5, "inserted")), (0.5, (9.5, "updated"))):
        targets_df = merges.durability_targets_upsert(
            spark, data_dir, str(tmp_path), Settings(Thresholds(threshold))
        )
        assert rows_of(targets_df, "brake_wear_idx", "outcome") == [expected]


def test_backfills_are_cumulative_and_rewrite_only_affected_dates(spark, tmp_path):
    history = [reading(-1), reading(1), reading(DAY)]
    feeds = [
        [],
        [make_message(1, -1, speed_kmh=99), make_message(2, 2, speed_kmh=70)],
        [make_message(3, 3, speed_kmh=90)],
    ]
    output_dir, files_per_run = tmp_path / "out", []
    for index, feed in enumerate(feeds):
        data_dir = write_tables(
            tmp_path / f"data{index}", telemetry=history, telemetry_feed=feed
        )
        summary_df = merges.late_data_backfill(spark, data_dir, str(output_dir))
        files_per_run.append(list_parquet_files(output_dir / "daily_summary"))
    assert rows_of(summary_df.orderBy("date"), "readings", "added", "mean_speed") == [
        (1, 0, 50),
        (3, 2, 70),
        (1, 0, 50),
    ]
    assert {path.parent.name for path in files_per_run[0] ^ files_per_run[2]} == {
        "date=2025-03-02"
    }


def test_backfill_retry_after_crash_adds_readings_once(spark, tmp_path, monkeypatch):
    history_df = make_df(spark, [reading(1)])
    late_df = make_df(spark, [make_message(1, 2, speed_kmh=70)], FEED)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(MergeTable, "rewrite", crash)
        merges.backfill_summary(history_df, late_df, "first", str(tmp_path))
    for change_id in ("first", "same-again"):
        summary_df = merges.backfill_summary(
            history_df, late_df, change_id, str(tmp_path)
        )
        assert rows_of(summary_df, "readings", "added", "mean_speed") == [(2, 1, 60)]


def test_refresh_resumes_interrupted_batch_and_scans_only_affected_hours(
    spark, tmp_path, monkeypatch
):
    feed = [make_message(1, 5), make_message(2, 3 * HOUR), make_message(3, 9 * HOUR)]
    data_dir = write_tables(
        tmp_path / "data", telemetry=[reading(0), reading(DAY)], telemetry_feed=feed
    )
    refresher = FeatureRefresher(read_telemetry(spark, data_dir), str(tmp_path))
    refresher.seed()
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(refresher.features, "revise", crash)
        refresher.catch_up(read_feed(spark, data_dir), 2)
    refresher.catch_up(read_feed(spark, data_dir), 1)
    assert_same_rows(
        refresher.features.rows(), run_sql(REFRESHED_FEATURES_SQL, data_dir)
    )
    plan = physical_plan(
        refresher.readings_in(get_vehicle_slices(make_df(spark, feed[:1], FEED)), 1)
    )
    assert plan.count("PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,") == 2


def test_time_range_filter_merges_nearby_hours(spark):
    target_rows = [
        reading(None),
        *(reading(n * n * HOUR + HOUR - 1) for n in range(50)),
    ]
    other_rows = [
        reading(2 * HOUR),
        reading(2_400 * HOUR),
        reading(-1),
        reading(2_402 * HOUR),
    ]
    filtered_df = make_df(spark, target_rows + other_rows).filter(
        time_range_filter(get_vehicle_slices(make_df(spark, target_rows)))
    )
    assert_same_rows(filtered_df, make_df(spark, target_rows + other_rows[:1]))


def test_revisions_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    def make_vehicles_df(vehicle_ids, n):
        return make_df(
            spark,
            [{"vehicle_id": vehicle_id, "n": n} for vehicle_id in vehicle_ids],
            "vehicle_id string, n long",
        )

    table = MergeOnReadTable(spark, str(tmp_path), most_parts=3)
    other_ids = [f"V{index}" for index in range(5_000)]
    table.revise(0, make_vehicles_df([None, "a", "a", *other_ids], 0))
    base_files = list_parquet_files(tmp_path)
    for batch_id, vehicle_ids in enumerate(
        (["a", None], ["a", "b", "b"], ["c"], ["b"]), 1
    ):
        with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
            patched.setattr(files, "write_note", crash)
            table.revise(batch_id, make_vehicles_df(["lost"], batch_id))
        for n in (batch_id, 99):
            table.revise(batch_id, make_vehicles_df(vehicle_ids, n))
    expected = [(None, 1), ("a", 2), ("b", 4), ("c", 3)]
    assert (
        rows_of(table.rows().filter("n > 0").orderBy("vehicle_id")) == expected
        and table.rows().count() == 5_004
    )
    assert (
        rows_of(table.rows_of(make_vehicles_df([None, "a"], 0)).orderBy("vehicle_id"))
        == expected[:2]
    )
    assert table.rows_of(make_vehicles_df([None, *other_ids], 0)).count() == 5_001
    assert (
        base_files < list_parquet_files(tmp_path)
        and len(list(tmp_path.glob("part-*"))) <= 5
    )


def test_upsert_shuffles_only_affected_hours(spark, odd_dir, tmp_path):
    table = merges.TelemetryTable(spark, str(tmp_path))
    table.seed(read_telemetry(spark, odd_dir))
    stored = table.table.read()
    plan_tree = physical_plan(merges.merge_readings(stored, stored.limit(1))).split(
        "\n\n"
    )[0]
    unaffected_branch = plan_tree[: plan_tree.index("\n   +- ")]
    assert "LeftAnti" in unaffected_branch and "- Exchange" not in unaffected_branch


def test_feed_is_split_into_batches_without_gaps_or_overlap(spark):
    feed_df = make_df(
        spark,
        [make_message(message_id, message_id // 2) for message_id in range(14)],
        FEED,
    )
    batches = [
        sorted(rows_of(batch_df, "message_id"))
        for batch_df in split_by_arrival(feed_df, 3)
    ]
    assert all(batches) and sum(batches, []) == [
        (message_id,) for message_id in range(14)
    ]


def test_warehouse_tables_match_load_report_after_rerun(spark, odd_dir, tmp_path):
    first_report = create_and_load_tables(
        spark, odd_dir, str(tmp_path), "depot"
    ).toArrow()
    second_report = create_and_load_tables(spark, odd_dir, str(tmp_path), "depot")
    assert_same_rows(second_report, first_report)
    for name in TABLES:
        outcome_counts = dict(
            rows_of(
                second_report.filter(col("table_name") == name), "outcome", "row_count"
            )
        )
        assert spark.table(f"depot.{name}").count() == outcome_counts.pop("loaded")
        assert (
            spark.read.parquet(f"{tmp_path}/quarantine/{name}").count()
            == sum(outcome_counts.values())
            > 0
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/telemetry").drop(
        "outcome"
    )
    assert_same_rows(
        quarantined_df.unionByName(spark.table("depot.telemetry")),
        read_telemetry(spark, odd_dir),
    )
    assert ("vehicle_id", "varchar(10)") in rows_of(
        spark.sql("DESCRIBE depot.telemetry"), "col_name", "data_type"
    )


def without_broadcasts(spark):
    """Return a new session with automatic broadcast joins disabled, to simulate a large feed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_large_upsert_shuffles_only_affected_rows_once(spark, odd_dir, tmp_path):
    session = without_broadcasts(spark)
    table = merges.TelemetryTable(session, str(tmp_path))
    table.seed(read_telemetry(session, odd_dir))
    stored = table.table.read()
    plan = physical_plan(merges.merge_readings(stored, stored.filter("speed_kmh > 50")))
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    assert (
        sum("fuel_rate_lph" in columns for columns in shuffle_inputs) == 1
        and "SortMergeJoin" not in plan
    )


def test_seed_deduplicates_hot_key_keeping_max_reading(spark, tmp_path):
    hot_key_df = make_df(spark, [reading(0)]).withColumn(
        "engine_rpm", explode(sequence(lit(1), lit(100_001)))
    )
    table = merges.TelemetryTable(spark, str(tmp_path))
    table.seed(
        hot_key_df.unionByName(
            make_df(spark, [reading(1), reading(DAY), reading(DAY, engine_rpm=None)])
        )
    )
    assert rows_of(table.table.read().orderBy("ts"), "engine_rpm") == [
        (100_001,),
        (2_000,),
        (2_000,),
    ]


def test_large_batch_filters_history_by_vehicle_before_shuffle(spark, tmp_path):
    session = without_broadcasts(spark)
    affected_rows = [reading(0), reading(None, vehicle_id=None)]
    data_dir = write_tables(
        tmp_path / "data", telemetry=[*affected_rows, reading(0, vehicle_id="VH2")]
    )
    refresher = FeatureRefresher(read_telemetry(session, data_dir), str(tmp_path))
    readings_df = refresher.readings_in(
        get_vehicle_slices(make_df(session, affected_rows)), 0
    )
    assert_same_rows(readings_df.drop("date"), make_df(session, affected_rows))
    plan = physical_plan(readings_df)
    assert (
        re.findall(r"Exchange|\w+Join", plan[: plan.index("Scan parquet")])[-1]
        == "BroadcastHashJoin"
    )
