"""Tests for road surface segmentation and drive cycles built from one-minute telemetry samples."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.compare import physical_plan, rows_of, to_pandas
from tests.fleet import HOUR, SMALL_MODELS, timestamp_at, make_df, reading, write_tables
from treadline.models.per_second import smoothed_surface_stretches
from treadline.operators.stretches import (
    _build_surface_fragments,
    segment_trips_by_surface,
)
from treadline.reports.drive_cycle import build_drive_cycles, durability_test_cycle
from treadline.reports.driving import per_trip_features
from treadline.schema import ROAD_SURFACES, WEAR_INDICES


def make_probabilities_df(spark, predictions: dict[float, str]):
    rows = [
        {
            "vehicle_id": "VH1",
            "ts": timestamp_at(second),
            **{name: float(name == surface) for name in ROAD_SURFACES},
        }
        for second, surface in predictions.items()
    ]
    return make_df(
        spark,
        rows,
        f"vehicle_id string, ts timestamp, {', '.join(f'{s} double' for s in ROAD_SURFACES)}",
    )


@pytest.mark.parametrize("change", [-30, 0, 4])
def test_smoothing_removes_noise_and_preserves_surface_transition(spark, change):
    rng = Random(12)
    true_labels = {
        second: "urban" if second < change else "highway"
        for second in range(-200, HOUR + 200)
    }
    noisy_labels = {
        second: rng.choice(ROAD_SURFACES) if rng.random() < 0.2 else label
        for second, label in true_labels.items()
    }
    first, second = to_pandas(
        segment_trips_by_surface(make_probabilities_df(spark, noisy_labels)).orderBy(
            "stretch_no"
        )
    ).itertuples()
    assert (first.road_surface, second.road_surface) == ("urban", "highway")
    assert timestamp_at(change - 3) <= second.start_ts <= timestamp_at(change + 3)
    assert first.seconds + second.seconds == len(true_labels)
    assert second.confidence == pytest.approx(0.85, abs=0.03)


def test_short_trip_produces_single_stretch(spark):
    predictions = {0: "rural", 1: "urban", 2: "urban", 400: "offroad"}
    stretches = segment_trips_by_surface(
        make_probabilities_df(spark, predictions)
    ).orderBy("trip_no")
    assert rows_of(stretches, "trip_no", "stretch_no", "road_surface", "seconds") == [
        (1, 1, "urban", 3),
        (2, 1, "offroad", 1),
    ]


def test_segmentation_shuffles_once_and_preaggregates_duplicate_timestamps(spark):
    base_df = make_probabilities_df(
        spark, {second: "urban" for second in range(-20, 20)}
    )
    duplicates_df = make_probabilities_df(spark, {0: "rural"}).withColumn(
        "copy", explode(sequence(lit(1), lit(199_999)))
    )
    readings = base_df.unionByName(duplicates_df.drop("copy"))
    plan = physical_plan(_build_surface_fragments(readings, 7, 10))
    assert plan.count("hashpartitioning") == 1 and "Window" not in plan
    (stretch,) = segment_trips_by_surface(readings.repartition(3)).collect()
    assert (stretch.road_surface, stretch.seconds) == ("urban", 40)
    assert stretch.confidence == pytest.approx((39 + 1 / 200_000) / 40, abs=1e-12)


def test_stretches_span_each_trip_without_overlap(spark, odd_dir):
    stretches = to_pandas(
        smoothed_surface_stretches(spark, odd_dir, settings=SMALL_MODELS)
    ).sort_values("stretch_no")
    trips = (
        to_pandas(per_trip_features(spark, odd_dir))
        .set_index(["vehicle_id", "trip_no"])
        .sort_index()
    )
    by_trip = stretches.groupby(["vehicle_id", "trip_no"])
    assert by_trip["start_ts"].first().equals(trips["trip_start"]) and by_trip[
        "end_ts"
    ].last().equals(trips["trip_end"])
    assert not (by_trip["end_ts"].shift() >= stretches["start_ts"]).any()
    assert not (by_trip["road_surface"].shift() == stretches["road_surface"]).any()
    assert (by_trip.cumcount() + 1 == stretches["stretch_no"]).all()


def test_stretches_match_labelled_surfaces(spark, small_dir):
    stretches = to_pandas(
        smoothed_surface_stretches(spark, small_dir, settings=SMALL_MODELS)
    ).sort_values("start_ts")
    readings = pd.read_parquet(f"{small_dir}/telemetry.parquet").dropna(
        subset=["vehicle_id", "ts"]
    )
    labelled = readings[readings["road_surface"].isin(ROAD_SURFACES)].sort_values("ts")
    joined = pd.merge_asof(
        labelled, stretches, left_on="ts", right_on="start_ts", by="vehicle_id"
    )
    assert (joined["road_surface_x"] == joined["road_surface_y"]).mean() > 0.85
    assert len(stretches) < len(readings) / 30


def test_stretches_use_saved_model_for_unlabelled_data(spark, tmp_path):
    for name, surface in (("labelled", "rural"), ("unlabelled", None)):
        data_dir = write_tables(
            tmp_path / name,
            telemetry=[reading(n, road_surface=surface) for n in range(30)],
        )
        stretches = smoothed_surface_stretches(
            spark, data_dir, str(tmp_path), SMALL_MODELS
        )
        assert rows_of(stretches, "road_surface", "seconds") == [("rural", 30)]


def test_drive_cycle_matches_archetype_usage_mix(spark):
    highway_fields = {"speed_kmh": 130, "road_surface": "highway", "vibration_g": 0.25}
    rows = [
        reading(second, **(highway_fields if second % 240 < 60 else {}))
        for second in range(2_400)
    ]
    cycle = to_pandas(build_drive_cycles(make_df(spark, rows), minutes=4))
    assert sorted(cycle["position"]) == [1, 2, 3, 4]
    assert (cycle["start_ts"].dt.minute % 4 == 0).sum() == 1
    assert cycle["profile_error"].max() == pytest.approx(0)


def test_drive_cycle_matches_greedy_search_over_all_minutes(spark):
    rng = Random(13)
    loads = np.array([(rng.uniform(0, 100), rng.uniform(0, 3)) for _ in range(40)])
    rows = [
        reading(60 * minute + second, throttle_pct=throttle, braking_force=braking)
        for minute, (throttle, braking) in enumerate(loads)
        for second in range(60)
    ]
    z_scores = (loads - loads.mean(axis=0)) / loads.std(axis=0)
    selected = []
    for _ in range(6):
        candidates = set(range(len(loads))) - set(selected)
        selected.append(
            min(
                candidates,
                key=lambda minute: np.linalg.norm(
                    z_scores[[*selected, minute]].sum(axis=0)
                ),
            )
        )
    cycle = build_drive_cycles(make_df(spark, rows).repartition(5), minutes=6).orderBy(
        "position"
    )
    assert rows_of(cycle, "start_ts", "end_ts") == [
        (timestamp_at(60 * minute), timestamp_at(60 * minute + 59))
        for minute in selected
    ]


@pytest.mark.parametrize("seconds", [0, 49])
def test_drive_cycle_is_empty_when_no_minute_has_enough_coverage(spark, seconds):
    assert build_drive_cycles(
        make_df(spark, [reading(second) for second in range(seconds)] * 2)
    ).isEmpty()
