"""Tests for wear indices and wear reports."""

import math

import pytest

from tests.compare import rows_of
from tests.fleet import DAY, make_df, reading
from treadline.reports.wear import (
    cumulative_wear,
    mean_wear_by_prediction,
    top_vehicles_by_wear,
)
from treadline.schema import FEATURES, TARGETS, WEAR_INDICES

SEGMENT = {
    "mean_vibration": 1.0,
    "high_vib_rate": 0.2,
    "secs_over_100": 2,
    "total_seconds": 10,
    "mean_brake": 2.0,
    "hard_brake_rate": 0.25,
    "mean_rpm": 3000.0,
    "mean_throttle": 30.0,
}


def test_wear_trend_accumulates_by_utc_date(spark):
    rows = [
        reading(-1, vibration_g=1),
        reading(0, vibration_g=2),
        reading(9 * DAY, vibration_g=0),
    ]
    trend = cumulative_wear(make_df(spark, rows)).orderBy("date")
    assert rows_of(
        trend, "seconds_to_date", "suspension_wear_idx", "suspension_change"
    ) == [
        (1, 2, None),
        (2, 3, 1),
        (3, 2, -1),
    ]


def test_top_vehicles_rank_by_unrounded_wear_then_ascending_id(spark):
    wear = {"e": None, "a": 5.0001, "b": 5.0002, "d": 10.0, "c": 10.0}
    targets = make_df(
        spark,
        [
            {"vehicle_id": vehicle_id, "suspension_wear_idx": wear[vehicle_id]}
            for vehicle_id in wear
        ],
        TARGETS,
    )
    ranked = rows_of(top_vehicles_by_wear(targets), "vehicle_id", "suspension_wear")
    assert ranked == [("c", 10), ("d", 10), ("b", 5), ("a", 5), ("e", None)]


def test_mean_wear_is_rounded_half_to_even(spark):
    rows = [
        {
            "predicted_archetype": archetype,
            "suspension_wear_idx": 0.0625,
            "brake_wear_idx": 0.1875,
        }
        for archetype in ("b", None, "a")
    ]
    assert rows_of(mean_wear_by_prediction(make_df(spark, rows, TARGETS))) == [
        ("a", 0.062, 0.188),
        ("b", 0.062, 0.188),
    ]
