"""Test the CLI commands and settings file validation."""

import json
from pathlib import Path

import pytest

from tests.compare import rows_of
from tests.fleet import (
    timestamp_at,
    make_csv_line,
    make_df,
    make_message,
    reading,
    write_tables,
)
from treadline.catalog import QUERIES
from treadline.cli import main
from treadline.schema import FEED, KNOWN_VALUES
from treadline.settings import Settings
from treadline.sources.csv_files import HEADER

ROOT = Path(__file__).parent.parent


@pytest.fixture
def treadline(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "settings.toml"
    model_sections = "".join(f"[{label}]\ntrees = 3\n" for label in KNOWN_VALUES)
    path.write_text(f"[thresholds]\nhard_brake_g = 1\n{model_sections}")
    return path


@pytest.fixture
def csv_file(tmp_path):
    lines = [
        make_csv_line(
            ts=f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}",
            vehicle_id=f"VH{vehicle_index}",
            speed_kmh=10 * vehicle_index,
            **{
                label: values[vehicle_index % len(values)]
                for label, values in KNOWN_VALUES.items()
            },
        )
        for vehicle_index in range(12)
        for second in range(5)
    ]
    path = tmp_path / "fleet.csv"
    path.write_text("\n".join([HEADER, *lines, "junk"]))
    return path


def test_pipeline_stages_produce_predictions_from_csv(
    spark, treadline, csv_file, settings_file, tmp_path, capsys
):
    common_args = ("--output", tmp_path / "out", "--settings", settings_file)
    assert treadline("run", "--stages", "score", *common_args) == 1
    assert "Run that stage first" in capsys.readouterr().err
    assert (
        treadline("run", "--stages", "features", "--input", csv_file, *common_args) == 0
    )
    assert treadline("run", "--stages", "score", "train", *common_args) == 0
    assert json.loads((tmp_path / "out/load_report.json").read_text())["rows"] == 61
    assert spark.read.csv(f"{tmp_path}/out/predictions", header=True).count() == 13

    saved_model_args = (
        "--input",
        csv_file,
        "--models",
        tmp_path / "out/models",
        "--output",
        tmp_path / "later",
    )
    assert (
        treadline("score", *saved_model_args) == 0
        and treadline("retrain", *saved_model_args, "--settings", settings_file) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/later/vehicle_predictions").count() == 12
    assert spark.read.parquet(f"{tmp_path}/later/promotion_report").count() == 11


def test_targets_command_builds_queryable_durability_table(
    treadline, csv_file, settings_file, tmp_path, capsys
):
    assert (
        treadline(
            "targets",
            "--input",
            csv_file,
            "--output",
            tmp_path,
            "--settings",
            settings_file,
        )
        == 0
    )
    statement = "SELECT vehicle_id FROM worn ORDER BY suspension_wear_idx DESC LIMIT 1"
    assert (
        treadline("sql", statement, "--table", "worn", tmp_path / "durability_targets")
        == 0
    )
    assert "VH11" in capsys.readouterr().out


def test_screen_command_quarantines_malformed_lines(
    spark, treadline, csv_file, tmp_path
):
    assert treadline("screen", "--input", csv_file, "--output", tmp_path) == 0
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line_no", "line_text"
    ) == [(62, "junk")]


def test_query_and_sql_commands_read_data_directory(
    spark, treadline, settings_file, tmp_path
):
    data_args = (
        "--data",
        write_tables(
            tmp_path / "data", telemetry=[reading(0, braking_force=2), reading(1)]
        ),
    )
    treadline(
        "query",
        "hard_brake_by_archetype",
        *data_args,
        "--settings",
        settings_file,
        "--save",
        tmp_path / "rates",
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/rates")) == [
        ("mixed_use", 2, 1, 500)
    ]
    treadline(
        "sql",
        "SELECT max(braking_force) AS peak FROM telemetry",
        *data_args,
        "--save",
        tmp_path / "peak",
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/peak")) == [(2,)]


def test_stream_command_processes_available_landing_files(
    spark, treadline, settings_file, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", stored_targets=[{"vehicle_id": "VH1", "brake_wear_idx": 7.0}]
    )
    make_df(spark, [make_message(1, 0, braking_force=2)] * 2, FEED).write.parquet(
        f"{tmp_path}/landing"
    )
    targets_path = f"{data_dir}/stored_targets.parquet"
    path_args = (
        "--landing",
        tmp_path / "landing",
        "--output",
        tmp_path,
        "--targets",
        targets_path,
    )
    assert (
        treadline("stream", "event_enrichment", *path_args, "--settings", settings_file)
        == 0
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/events"), "event_type", "stored_wear"
    ) == [("hard_brake", 7)]


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    query_docs = (ROOT / "docs/queries.md").read_text()
    assert [
        name
        for name in QUERIES
        if f"{name}: " not in stdout or f"`{name}`" not in query_docs
    ] == []


def test_example_settings_match_defaults():
    assert Settings.from_toml(str(ROOT / "settings.example.toml")) == Settings()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[thresholds]\nhard_break_g = 2", "Unknown settings: hard_break_g"),
        ("[archetype]\ntrees = 0", "at least one tree"),
        ("[archetype]\ntrees = 2.5", "trees must be of type int"),
        ("thresholds = 3", "thresholds must be a table"),
        ("holdout_share = 1", "holdout_share"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, capsys, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "--output",
                str(tmp_path),
                "--settings",
                str(tmp_path / "settings.toml"),
            ]
        )
    assert complaint in capsys.readouterr().err
