"""Tests for the feature, training and scoring stages: standalone, end-to-end, resumed and command-line runs."""

import logging
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import isnull

from tests.compare import (
    assert_same_rows,
    accuracy_gain_over_baseline,
    rows_of,
    run_sql,
    to_pandas,
)
from tests.fleet import SMALL_MODELS, make_csv_line
from treadline.errors import MissingInputError
from treadline.models.specs import ARCHETYPE
from treadline.plans import full_run, score_stage
from treadline.plans.feature_stage import UPLOADED_FEATURES_SQL
from treadline.plans.full_run import Run, full_run_job
from treadline.reports.wear import SEGMENT_WEAR_SQL
from treadline.schema import ARCHETYPES, PREDICTIONS, WEAR_INDICES
from treadline.settings import Thresholds
from treadline.sources.csv_files import HEADER

SCORED_COLUMNS = ["vehicle_id", "archetype", *WEAR_INDICES]


def fail(*_):
    raise RuntimeError("This step must not run.")


def test_scoring_trains_only_when_there_is_no_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    first_result = score_stage.predict_and_score_job(
        spark, odd_dir, str(tmp_path), SMALL_MODELS
    ).toArrow()
    assert first_result.column_names == PREDICTIONS.names
    assert set(first_result["predicted_archetype"].to_pylist()) <= set(ARCHETYPES)
    assert_same_rows(
        first_result.select(SCORED_COLUMNS),
        run_sql(SEGMENT_WEAR_SQL, odd_dir).select(SCORED_COLUMNS),
    )
    monkeypatch.setattr(score_stage, "train_model", fail)
    assert_same_rows(
        score_stage.predict_and_score_job(spark, odd_dir, str(tmp_path)), first_result
    )


def test_archetype_predictions_beat_baseline(spark, small_dir):
    assert (
        accuracy_gain_over_baseline(
            to_pandas(score_stage.predict_and_score_job(spark, small_dir)), ARCHETYPE
        )
        >= 0.15
    )
    assert (
        accuracy_gain_over_baseline(
            to_pandas(full_run_job(spark, small_dir, settings=SMALL_MODELS)), ARCHETYPE
        )
        >= 0.1
    )


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    return Run(
        spark,
        str(tmp_path),
        f"{tiny_dir}/telemetry_csv.parquet",
        "archive",
        SMALL_MODELS,
    )


def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, tiny_dir, run, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(full_run, "train_models", fail)
        run.execute()
    assert run.execute() == ["train", "score"]
    assert run.execute() == []
    assert_same_rows(
        run.predictions(), full_run_job(spark, tiny_dir, settings=SMALL_MODELS)
    )
    expected_wear = run_sql(
        f"WITH stored_features AS ({UPLOADED_FEATURES_SQL}) {SEGMENT_WEAR_SQL}",
        tiny_dir,
    )
    assert_same_rows(
        run.predictions().select(*SCORED_COLUMNS), expected_wear.select(SCORED_COLUMNS)
    )
    assert not rows_of(run.predictions().where(isnull("predicted_archetype")))

    Path(run.output_dir, "predictions/_SUCCESS").unlink()
    assert run.execute() == ["score"]
    assert run.execute(["score"], resume=False) == ["score"]

    stricter_run = replace(
        run, settings=replace(SMALL_MODELS, thresholds=Thresholds(hard_brake_g=1))
    )
    assert stricter_run.execute(["features"]) == ["features"]
    with pytest.raises(MissingInputError, match="output of the train stage"):
        stricter_run.execute(["score"])


def test_detects_same_size_edit_to_nested_input_file(spark, tmp_path):
    nested_file = tmp_path / "in/2025/03/fleet.csv"
    nested_file.parent.mkdir(parents=True)
    run = Run(spark, str(tmp_path / "out"), str(tmp_path / "in"))
    for speed in (1.0, 9.0):
        nested_file.write_text(f"{HEADER}\n{make_csv_line(speed_kmh=speed)}\n")
        assert (run.execute(["features"]), run.execute(["features"])) == (
            ["features"],
            [],
        )
        assert spark.read.csv(
            f"{run.output_dir}/vehicle_features", header=True
        ).first().mean_speed == str(speed)


def test_missing_input_or_unknown_stage_raises_descriptive_error(run, tmp_path):
    with pytest.raises(MissingInputError, match="output of the features stage"):
        run.execute(["train"])
    with pytest.raises(MissingInputError, match="needs telemetry"):
        replace(run, input_path=str(tmp_path / "absent")).execute()
    with pytest.raises(ValueError, match="Unknown stages: polish"):
        run.execute(["polish"])
