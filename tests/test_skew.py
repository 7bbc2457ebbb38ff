"""Tests for data skew: work stays distributed and results are unchanged when one vehicle, key or reading dominates."""

import pytest

from tests.compare import assert_same_rows, rows_of, run_sql
from tests.fleet import HOUR, make_df, make_edge_case_readings, reading, write_tables
from treadline.plans.warehouse import validate_telemetry
from treadline.reports.quality import DUPLICATE_KEY_REPORT_SQL, find_duplicate_keys

pytestmark = pytest.mark.usefixtures("uncoalesced")

SKEW_CASES = {
    "busy vehicle": [reading(n * HOUR / 50) for n in range(1_000)],
    "stuck clock": [reading(0, acceleration=n) for n in range(1_000)],
    "lost clock": [
        reading(None, vehicle_id=None, acceleration=n) for n in range(1_000)
    ],
    "copies": [reading(0)] * 1_000,
}


def test_finds_duplicate_keys_in_skewed_slices(spark, tmp_path):
    rows = make_edge_case_readings() + SKEW_CASES["copies"] + SKEW_CASES["stuck clock"]
    expected = run_sql(DUPLICATE_KEY_REPORT_SQL, write_tables(tmp_path, telemetry=rows))
    assert_same_rows(
        find_duplicate_keys(make_df(spark, rows), crowded_rows=40), expected
    )


def test_skew_handling_does_not_change_validation_results(spark):
    readings_df = make_df(
        spark,
        make_edge_case_readings()
        + SKEW_CASES["copies"]
        + SKEW_CASES["stuck clock"]
        + SKEW_CASES["lost clock"],
    )
    assert_same_rows(
        validate_telemetry(readings_df, crowded_rows=40),
        validate_telemetry(readings_df),
    )
