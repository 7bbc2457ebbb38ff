"""Tests that sketch estimates stay within their error bounds, even when the input exceeds sketch capacity."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of, to_pandas
from tests.fleet import DAY, MIDNIGHT
from treadline.reports.sketches import (
    approx_active_vehicles,
    approx_frequent_event_vehicles,
    approx_signal_quantiles,
)
from treadline.schema import DRIVING_STYLES, ROAD_SURFACES, SIGNALS


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write synthetic telemetry for tens of thousands of vehicles, heavily skewed towards a few of them."""
    rng, row_count = np.random.default_rng(9), 200_000
    vehicle_numbers = np.where(
        rng.random(row_count) < 0.5,
        rng.zipf(1.3, row_count),
        rng.integers(0, 90_000, row_count),
    )
    columns = {
        "ts": [
            MIDNIGHT + timedelta(seconds=second)
            for second in rng.uniform(0, 9 * DAY, row_count)
        ],
        "vehicle_id": [f"V{number}" for number in vehicle_numbers],
        "road_surface": rng.choice(ROAD_SURFACES[:2], row_count),
        "driving_style": ["eco"] * row_count,
        **{name: rng.exponential(3, row_count) for name in SIGNALS},
        "engine_rpm": rng.integers(500, 7_000, row_count, dtype="int32"),
    }
    directory = tmp_path_factory.mktemp("wide")
    pq.write_table(
        pa.table(columns), directory / "telemetry.parquet", row_group_size=20_000
    )
    return str(directory)


@pytest.fixture(params=["wide_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(data_dir):
    return pd.read_parquet(f"{data_dir}/telemetry.parquet")


def test_active_vehicle_counts_are_within_error_bounds(spark, data_dir, readings):
    valid_readings = readings[readings["road_surface"].isin(ROAD_SURFACES)].dropna(
        subset=["vehicle_id", "ts"]
    )
    valid_readings = valid_readings.assign(date=valid_readings["ts"].dt.date)
    estimates = rows_of(approx_active_vehicles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == valid_readings.groupby(
        ["date", "road_surface"]
    ).size().to_dict()
    for date, surface, _, *vehicle_counts in estimates:
        surface_readings = valid_readings[valid_readings["road_surface"] == surface]
        for lookback_days, estimate in zip((0, 6), vehicle_counts):
            exact_count = surface_readings[
                surface_readings["date"].between(date - timedelta(lookback_days), date)
            ]["vehicle_id"].nunique()
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_signal_quantiles_are_within_error_bounds(spark, data_dir, readings):
    valid_readings = readings[
        readings["road_surface"].isin(ROAD_SURFACES)
        & readings["driving_style"].isin(DRIVING_STYLES)
    ]
    values = valid_readings.melt(
        ["road_surface", "driving_style"], list(SIGNALS)
    ).dropna()
    groups = {
        key: np.sort(x)
        for key, x in values.groupby(["road_surface", "driving_style", "variable"])[
            "value"
        ]
    }
    estimates = rows_of(approx_signal_quantiles(spark, data_dir))
    assert sorted(row[:4] for row in estimates) == [
        (*key, len(x)) for key, x in groups.items()
    ]
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = np.flatnonzero(groups[row[:3]] == estimate) + 1
            assert np.abs(ranks - quantile * row[3]).min() <= 0.002 * row[3] + 1


@pytest.mark.parametrize(
    ("event", "signal", "limit"),
    [
        ("hard_brake", "braking_force", 3),
        ("harsh_accel", "acceleration", 2.5),
        ("high_vibration", "vibration_g", 2),
    ],
)
def test_frequent_event_vehicles_are_within_error_bounds(
    spark, data_dir, readings, event, signal, limit
):
    exact_counts = readings.loc[readings[signal] > limit, "vehicle_id"].value_counts()
    total = exact_counts.sum()
    estimates = to_pandas(approx_frequent_event_vehicles(spark, data_dir))
    heavy_hitters = estimates[estimates["event_type"] == event].set_index(
        "vehicle_id", verify_integrity=True
    )
    assert (
        set(exact_counts[exact_counts > 0.002 * total].index)
        <= set(heavy_hitters.index)
        <= set(exact_counts[exact_counts >= 0.001 * total].index)
    )
    assert (
        (heavy_hitters["estimated_events"] - exact_counts[heavy_hitters.index]).abs()
        <= 0.001 * total
    ).all()
    assert (heavy_hitters["total_events"] == total).all()
