"""Tests for the classifiers: accuracy on held-out data and output guarantees."""

import math
import re
from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count

from tests.compare import (
    assert_same_rows,
    accuracy_gain_over_baseline,
    rows_of,
    to_pandas,
)
from tests.fleet import SMALL_MODELS, make_df, reading, write_tables
from treadline.models import archetype, explanations, inputs, per_second
from treadline.models.evaluation import classification_report
from treadline.models.specs import (
    ARCHETYPE,
    DRIVING_STYLE,
    MODELS,
    ROAD_SURFACE,
    ModelSpec,
)
from treadline.schema import (
    ARCHETYPES,
    MODEL_FEATURES,
    READING_KEY,
    ROAD_SURFACES,
    SEGMENT_KEY,
)
from treadline.sources.tables import read_stored_features, read_telemetry

ALL_MODELS = pytest.mark.parametrize("spec", MODELS, ids=lambda spec: spec.label)


def flatten_probabilities(predictions_df, spec: ModelSpec):
    probability_columns = {
        name: col("probabilities")[index] for index, name in enumerate(spec.classes)
    }
    return predictions_df.withColumns(probability_columns).drop("probabilities")


def assert_labels_every_reading(
    predictions_df, readings_df, spec: ModelSpec
) -> pd.DataFrame:
    assert_same_rows(
        *(df.select(*READING_KEY, spec.label) for df in (predictions_df, readings_df))
    )
    predictions = to_pandas(predictions_df)
    is_labelled = predictions[spec.label].isin(spec.classes)
    assert predictions[spec.prediction].isin(spec.classes).all()
    assert predictions["held_out"][is_labelled].mean() == pytest.approx(0.2, abs=0.01)
    assert not predictions["held_out"][~is_labelled].any()
    return predictions


def test_road_surface_model_beats_baseline_on_holdout(spark, small_dir):
    predictions_df = per_second.road_surface_predictions(spark, small_dir)
    predictions = assert_labels_every_reading(
        predictions_df, read_telemetry(spark, small_dir), ROAD_SURFACE
    )
    probabilities = predictions[list(ROAD_SURFACES)]
    assert (probabilities >= 0).all(axis=None) and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    assert (probabilities.idxmax(axis=1) == predictions["predicted_surface"]).all()
    assert (
        accuracy_gain_over_baseline(predictions[predictions["held_out"]], ROAD_SURFACE)
        > 0.45
    )


def test_driving_style_model_beats_baseline_on_holdout(spark, small_dir):
    predictions_df = per_second.driving_style_predictions(spark, small_dir)
    predictions = assert_labels_every_reading(
        predictions_df, read_telemetry(spark, small_dir), DRIVING_STYLE
    )
    assert (
        accuracy_gain_over_baseline(predictions[predictions["held_out"]], DRIVING_STYLE)
        > 0.2
    )


def test_archetype_model_beats_baseline_on_unseen_period(spark, small_dir):
    result = archetype.archetype_for_new_period(spark, small_dir).toArrow()
    segments_df = (
        read_telemetry(spark, small_dir)
        .groupBy(*SEGMENT_KEY)
        .agg(count("*").alias("readings"))
    )
    assert_same_rows(result.select(segments_df.columns), segments_df)
    predictions = result.to_pandas()
    assert predictions["confidence"].between(0.25, 1).all()
    assert accuracy_gain_over_baseline(predictions, ARCHETYPE) > 0.2


def test_classification_report_matches_hand_computed_metrics(spark):
    a, b, c, _ = ARCHETYPES
    pairs = [(a, a), (a, a), (a, b), (b, b), (c, a), (None, a), (a, "unknown")]
    columns = ("archetype", "predicted_archetype")
    predictions_df = make_df(
        spark,
        [dict(zip(columns, pair)) for pair in pairs],
        "archetype string, predicted_archetype string",
    )
    report = {
        label: tuple(metrics)
        for label, *metrics in rows_of(
            classification_report(predictions_df, "archetype")
        )
    }
    assert report[a] == pytest.approx((3, 3, 2, 2 / 3, 2 / 3, 2 / 3))
    assert report[b] == pytest.approx((1, 2, 1, 1 / 2, 1, 2 / 3))
    assert report[ARCHETYPES[3]] == (0, 0, 0, 0, 0, 0)
    assert report["accuracy"][3:] == pytest.approx((0.6,) * 3)
    assert report["macro_avg"][3:] == pytest.approx((7 / 24, 5 / 12, 1 / 3))
    assert report["weighted_avg"][3:] == pytest.approx((0.5, 0.6, 8 / 15))


def test_feature_importances_rank_predictive_feature_first(spark, tmp_path):
    rng = Random(11)
    rows = [
        {
            "vehicle_id": f"V{n}",
            "archetype": ARCHETYPES[n % 4],
            "max_brake": n % 4,
            "mean_rpm": rng.random(),
        }
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, stored_features=rows)
    names, importances, ranks = zip(
        *rows_of(archetype.archetype_feature_importances(spark, data_dir))
    )
    assert names == (
        "max_brake",
        "mean_rpm",
        *sorted(set(MODEL_FEATURES) - {"max_brake", "mean_rpm"}),
    )
    assert sum(importances) == pytest.approx(1) and not any(importances[2:])
    assert ranks == tuple(range(1, 20))


def test_folds_are_grouped_by_vehicle_and_balanced(spark, small_dir, uncoalesced):
    assignments = to_pandas(
        archetype.assign_folds(read_stored_features(spark, small_dir), folds=3, seed=42)
    )
    folds_by_vehicle = assignments.groupby("vehicle_id", dropna=False)["fold"]
    fold_sizes = folds_by_vehicle.first().value_counts()
    assert (folds_by_vehicle.nunique() == 1).all()
    assert (
        sorted(fold_sizes.index) == [1, 2, 3]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )


def test_cross_validation_selects_best_tree_count(spark, small_dir):
    trials = to_pandas(archetype.archetype_cross_validation(spark, small_dir))
    labels = pd.read_parquet(f"{small_dir}/stored_features.parquet").dropna(
        subset="vehicle_id"
    )["archetype"]
    labels = labels[labels.isin(ARCHETYPES)]
    by_tree_count = trials.groupby("trees")
    assert by_tree_count["test_rows"].sum().to_dict() == dict.fromkeys(
        (25, 50, 100), len(labels)
    )
    assert (trials["labelled_rows"] == len(labels)).all()
    assert trials["mean_accuracy"].to_numpy() == pytest.approx(
        by_tree_count["accuracy"].transform("mean").to_numpy()
    )
    assert (
        trials["chosen"].tolist()
        == (trials["trees"] == by_tree_count["mean_accuracy"].first().idxmax()).tolist()
    )
    assert (
        trials["mean_accuracy"].max() > labels.value_counts(normalize=True).max() + 0.2
    )


def test_explanations_rank_predictive_feature_first(spark, tmp_path):
    rows = [
        {
            "vehicle_id": f"V{n}",
            "archetype": ARCHETYPES[n % 2],
            "secs_idle": 50 * (n % 2),
        }
        for n in range(60)
    ]
    rows += [
        {"vehicle_id": "mislabelled", "archetype": ARCHETYPES[0], "secs_idle": 50},
        {"vehicle_id": "unlabelled"},
    ]
    explanations_df = explanations.archetype_prediction_explanations(
        spark, write_tables(tmp_path, stored_features=rows)
    )
    top_reasons = to_pandas(explanations_df.where("reason_rank = 1")).set_index(
        "vehicle_id"
    )
    assert set(top_reasons["feature"]) == {"secs_idle"}
    assert top_reasons["disagrees"][["V0", "mislabelled", "unlabelled"]].tolist() == [
        False,
        True,
        None,
    ]


def test_holdout_split_is_grouped_by_vehicle_and_stable_as_fleet_grows(spark, tmp_path):
    def run_split(vehicle_count, settings=SMALL_MODELS):
        rows = [
            reading(second, vehicle_id=f"V{n}")
            for n in range(vehicle_count)
            for second in (0, None)
        ]
        data_dir = write_tables(
            tmp_path / f"fleet{vehicle_count}",
            telemetry=[*rows, reading(0, vehicle_id=None)],
        )
        return set(
            rows_of(inputs.holdout_split(spark, data_dir, str(tmp_path), settings))
        )

    small_split = run_split(400)
    reseeded_split = run_split(400, replace(SMALL_MODELS, seed=1))
    large_split = run_split(2_500)
    holdout_ids = {vehicle_id for vehicle_id, side, _ in large_split if side == "test"}
    assert small_split < large_split and small_split != reseeded_split
    assert len(large_split) == 2_500 and {
        reading_count for _, _, reading_count in large_split
    } == {2}
    assert abs(len(holdout_ids) - 500) <= 80
    assert {
        row.vehicle_id
        for row in spark.read.parquet(f"{tmp_path}/holdout/side=test").collect()
    } == holdout_ids


def test_holdout_split_is_written_without_sorting(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_write = inputs.write_parquet
    plans = []
    session.sql(
        "CREATE TABLE sides (id long, side string) USING parquet PARTITIONED BY (side)"
    )

    def get_write_plan() -> str:
        return session.sql(
            "EXPLAIN INSERT INTO sides SELECT id, string(id % 2) FROM range(9)"
        ).first()[0]

    def explain_and_write(*args):
        plans.append(get_write_plan())
        return original_write(*args)

    monkeypatch.setattr(inputs, "write_parquet", explain_and_write)
    readings_df = make_df(session, [reading(0, vehicle_id=f"V{n}") for n in range(50)])
    assert_same_rows(
        inputs.write_holdout_split(readings_df, str(tmp_path)).drop("side"), readings_df
    )
    plans.append(get_write_plan())
    session.sql("DROP TABLE sides")
    assert ["Sort" in plan for plan in plans] == [False, True]


def test_label_index_is_ordered_across_partitions(spark, uncoalesced):
    labels = sorted(
        {"", "Z", "é", "Ａ", "\U0001f697", *(f"label {n}" for n in range(300))}
    )
    labels_df = make_df(
        spark,
        [{"label": label} for label in (*reversed(labels), None, "Z")],
        "label string",
    )
    assert dict(rows_of(inputs.build_label_index(labels_df, "label"))) == {
        label: index for index, label in enumerate(labels)
    }
