"""Tests for scoring new telemetry with saved models and promoting a model only if it performs better."""

from dataclasses import replace

import pytest

from tests.compare import rows_of
from tests.fleet import timestamp_at, make_csv_line
from treadline.errors import MissingInputError
from treadline.models import per_second
from treadline.plans.new_telemetry import score_new_telemetry_job, score_telemetry
from treadline.plans.promotion import retrain_and_promote_job
from treadline.schema import LABELS
from treadline.sources.csv_files import HEADER

SLOW = ("city_commuter", "urban", "eco")
FAST = ("highway_cruiser", "highway", "aggressive")


def make_signals(level: int) -> dict:
    """Return signal values proportional to the level, so any decision tree can separate the levels."""
    values = {
        "speed_kmh": 40 * level,
        "engine_rpm": 1000 * level,
        "throttle_pct": 20 * level,
    }
    return values | dict.fromkeys(
        ("acceleration", "braking_force", "vibration_g", "fuel_rate_lph"), level / 2
    )


def make_upload_rows(vehicles: dict[str, tuple[int, tuple[str, ...]]]) -> list[dict]:
    lines = [
        make_csv_line(
            ts=f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}",
            vehicle_id=vehicle_id,
            **make_signals(level),
            **dict(zip(LABELS, labels)),
        )
        for vehicle_id, (level, labels) in vehicles.items()
        for second in range(3)
    ]
    return [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]


def test_scoring_without_saved_models_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no finished archetype model"):
        score_telemetry(spark, str(tmp_path), str(tmp_path), str(tmp_path))
