"""Tests that streaming results are independent of batch boundaries and that replays neither lose nor duplicate rows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct, raise_error

from tests.compare import accuracy_gain_over_baseline, rows_of, to_pandas
from tests.fleet import (
    SMALL_MODELS,
    timestamp_at,
    make_csv_line,
    make_df,
    make_message,
    write_tables,
)
from treadline.catalog import QUERIES
from treadline.models.specs import ROAD_SURFACE
from treadline.schema import FEED
from treadline.sources.csv_files import HEADER
from treadline.streaming import readings, vehicles, windows
from treadline.streaming.runtime import StreamJob, await_all, replay

NEVER_CLOSED = [
    "stream_event_features",
    "stream_wear_upsert",
    "stream_event_enrichment",
    "incremental_feature_refresh",
]

# With three batches, this feed splits at arrival times of about 400 and 800 seconds, so each case spans a boundary.
BOUNDARY_MESSAGES = [
    # Two trips that merge when a reading between them arrives one batch late.
    make_message(1, 0, delay=0),
    make_message(2, 350, delay=0, acceleration=1),
    make_message(3, 300, delay=200, acceleration=2),
    # Out-of-order events (braking arrives before the earlier acceleration), and an alert completed by the next batch.
    *(
        make_message(10 + n, 360 + n, delay=1 + 30 * n, braking_force=4 + n)
        for n in range(5)
    ),
    make_message(20, 355, delay=600, acceleration=3),
    # A duplicate delivery, then two corrections with the same arrival time.
    *[make_message(30, 390, vibration_g=5)] * 2,
    make_message(32, 390, delay=500, vibration_g=1, braking_force=9),
    make_message(31, 390, delay=500, vibration_g=3),
    # Just past the allowed lateness; exactly at the limit, arriving after newer events; and exactly one trip gap later.
    make_message(40, 100, delay=600.000001, acceleration=9),
    make_message(41, 799, delay=0, vehicle_id="VH2"),
    make_message(42, 201, delay=600, vehicle_id="VH2"),
    make_message(43, 1_099, delay=101, vehicle_id="VH2", acceleration=None),
]


@pytest.fixture
def crashing(monkeypatch):
    """Delete the latest checkpoint commit before each query restart, so that batch is reprocessed."""
    original_start = StreamJob._start

    def drop_last_commit_and_start(job, writer, name):
        commits = list(Path(job.path(f"checkpoints/{name}/commits")).glob("[0-9]*"))
        if commits:
            last_commit = max(commits, key=lambda path: int(path.name))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return original_start(job, writer, name)

    monkeypatch.setattr(StreamJob, "_start", drop_last_commit_and_start)


def test_rerun_ingests_newly_uploaded_files(spark, tmp_path):
    lines = [
        {
            "file_id": n // 2,
            "line_no": n % 2 + 1,
            "line_text": (HEADER, make_csv_line())[n % 2],
        }
        for n in range(12)
    ]
    for uploaded_lines in (lines[:4], lines):
        data_dir = write_tables(tmp_path / "data", telemetry_csv=uploaded_lines)
        daily_summary_df = readings.stream_csv_ingest(
            spark, data_dir, str(tmp_path / "out")
        )
        assert rows_of(daily_summary_df, "readings", "files") == [
            (len(uploaded_lines) // 2,) * 2
        ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    job = StreamJob(spark, str(tmp_path / "landing"), str(tmp_path), batch_bytes=1)
    make_df(spark, [make_message(n, n) for n in range(3)], FEED).repartition(
        3
    ).write.parquet(job.landing)
    await_all(vehicles.start_event_counting(job))
    counts_table = job.vehicle_table("event_features")
    assert counts_table.last_batch() > 0 and rows_of(
        counts_table.rows(), "total_seconds"
    ) == [(3,)]


def test_trip_is_emitted_only_after_it_ends(spark, tmp_path):
    job = StreamJob(spark, str(tmp_path / "landing"), str(tmp_path))
    batches = [
        [make_message(1, 0), make_message(2, 10)],
        [make_message(3, 1_000, vehicle_id="VH2")],
    ]
    batch_dfs = [make_df(spark, batch, FEED) for batch in batches]
    replay(job, windows.start_trip_detection, batch_dfs[:1])
    assert spark.read.parquet(job.path("trips")).isEmpty()
    replay(job, windows.start_trip_detection, batch_dfs[1:])
    assert rows_of(spark.read.parquet(job.path("trips")), "vehicle_id", "trip_end") == [
        ("VH1", timestamp_at(10))
    ]


def test_late_early_and_null_key_messages_are_quarantined(spark, tmp_path):
    feed = [
        make_message(1, 0),
        make_message(2, 1, delay=601),
        make_message(3, 2, delay=-1),
        make_message(4, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", telemetry_feed=[*feed, make_message(5, 3, vehicle_id=None)]
    )
    valid_df = readings.stream_dedup_readings(
        spark, data_dir, str(tmp_path / "out"), batches=1
    )
    assert rows_of(valid_df, "message_id") == [(1,)]
    assert sorted(
        rows_of(spark.read.parquet(f"{tmp_path}/out/set_aside"), "message_id")
    ) == [(2,), (3,), (4,), (5,)]


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, crashing):
    job = StreamJob(spark, str(tmp_path / "landing"), str(tmp_path))
    Path(job.landing).mkdir()
    for filename in ("monday.csv", "monday again.csv"):
        Path(job.landing, filename).write_text(
            f"{HEADER}\n{make_csv_line()}\n\n{make_csv_line(ts='')}\n"
        )
        await_all(readings.start_csv_ingest(job))
    daily_counts_df = (
        spark.read.parquet(job.path("readings"))
        .groupBy("date")
        .agg(count("*"), count_distinct("file_id"))
    )
    assert rows_of(daily_counts_df.orderBy("date")) == [
        (None, 2, 2),
        (timestamp_at(0).date(), 2, 2),
    ]


def test_streaming_surface_predictions_beat_baseline(spark, small_dir):
    predictions = to_pandas(
        readings.stream_surface_scoring(
            spark, small_dir, settings=SMALL_MODELS, batches=1
        )
    )
    assert accuracy_gain_over_baseline(predictions, ROAD_SURFACE) >= 0.25


def test_failing_query_stops_other_queries_and_leaves_session_conf_unchanged(
    spark, tmp_path
):
    job = StreamJob(spark, str(tmp_path / "landing"), str(tmp_path), every="1 second")
    make_df(spark, [make_message(1, 0)], FEED).write.parquet(job.landing)
    stream_df = spark.readStream.schema(FEED).parquet(job.landing)
    original_conf = spark.conf.getAll
    queries = [
        job.append(stream_df, "sound"),
        job.append(stream_df.where(raise_error("broken").isNull()), "failing"),
    ]
    with pytest.raises(Exception, match="broken"):
        await_all(queries)
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf
