"""Test reports on small fleets against manually calculated expected values."""

import math

import pytest

from tests.compare import rows_of
from tests.fleet import timestamp_at, reading, write_tables
from treadline.catalog import QUERIES

MIXED, CITY = "mixed_use", "city_commuter"
FLEET = [
    reading(
        0,
        speed_kmh=36,
        vibration_g=1,
        engine_rpm=1000,
        fuel_rate_lph=3.6,
        braking_force=4,
    ),
    reading(1, speed_kmh=0, vibration_g=3, engine_rpm=1001, fuel_rate_lph=1.8),
    reading(
        1,
        speed_kmh=108,
        vibration_g=2,
        fuel_rate_lph=-1,
        road_surface="rural",
        driving_style="moderate",
    ),
    reading(
        0.5,
        vehicle_id="VH2",
        speed_kmh=None,
        vibration_g=None,
        archetype=CITY,
        road_surface="rural",
    ),
]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        predicate: str = "true",
        columns: tuple[str, ...] = (),
        **tables,
    ):
        result_df = (
            QUERIES[query_name]
            .run(
                spark,
                write_tables(tmp_path / query_name, **{"telemetry": FLEET, **tables}),
            )
            .filter(predicate)
        )
        result_df = result_df.select(*columns or result_df.columns)
        rows = rows_of(result_df.orderBy(*result_df.columns))
        assert rows == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_query_result


def test_signals_by_surface_and_style(expect):
    rural_rows = [
        ("rural", "eco", 1, None, None, 2000, 2),
        ("rural", "moderate", 1, 108, 2, 2000, -1),
    ]
    expect(
        "surface_style_signals", [*rural_rows, ("urban", "eco", 1, 18, 2, 1001, 2.7)]
    )
    expect("vibration_by_surface", [("rural", 2, None, 2), ("urban", 2, 1.4142, 3)])


def test_event_rates_use_defaults_for_missing_thresholds(expect):
    rates = [
        ("soft", CITY, 1, 0, 0, 0, 0, 0),
        ("soft", MIXED, 3, 1 / 3, 0, 2 / 3, 1 / 3, 1),
    ]
    expect(
        "event_rates_by_threshold_set",
        rates,
        threshold_sets=[{"set_name": "soft", "high_vibration_g": 1.0}],
    )


def test_usage_cube_and_mix(expect):
    surface_rows = [
        (5, None, "rural", None, 2, 2, 0, 108, 2),
        (5, None, "urban", None, 2, 1, 1, 18, 2),
    ]
    expect(
        "fleet_usage_cube",
        [*surface_rows, (7, None, None, None, 4, 2, 1, 48, 2)],
        "rollup_level IN (5, 7)",
    )
    misspelt_reading = reading(
        2, archetype=" Mixed_Use", road_surface="URBAN ", driving_style="éco"
    )
    usage_mix = [
        (CITY, 1, 0, 0, 1, 0, 0, 1, 0),
        (MIXED, 4, 0, 0, 0.25, 0.75, 0, 2 / 3, 1 / 3),
    ]
    expect("usage_mix_by_archetype", usage_mix, telemetry=[*FLEET, misspelt_reading])


def test_load_histogram_and_fuel_economy(expect):
    bins = [
        (MIXED, speed, rpm, 1, 1 / 3, 20)
        for speed, rpm in ((0, 1000), (30, 1000), (100, 2000))
    ]
    expect("speed_rpm_load_histogram", bins)
    expect("fuel_economy", [("VH1", 3, 0.04, 0.0015, 0.0005, 3.75)])


def test_majority_label_tie_breaking(expect):
    tied_reading = reading(
        5, vehicle_id="VH2", archetype=None, road_surface="highway", driving_style=None
    )
    expected = [
        ("VH1", 3, MIXED, "urban", "eco", 1, 2 / 3, 2 / 3),
        ("VH2", 2, CITY, "highway", "eco", 1, 0.5, 1),
    ]
    expect("vehicle_majority_labels", expected, telemetry=[*FLEET, tied_reading])


def test_top_wear_and_percentiles(expect):
    targets = [
        {"vehicle_id": f"V{n:02d}", "brake_wear_idx": min(n, 10)} for n in range(12)
    ]
    top_rows = [
        (None, "brake_wear_idx", rank, f"V{n:02d}", min(n, 10))
        for rank, n in enumerate([10, 11, 9], 1)
    ]
    last_row = (None, "brake_wear_idx", 10, "V02", 2)
    expect(
        "top_wear_per_archetype",
        [*top_rows, last_row],
        "wear_rank NOT BETWEEN 4 AND 9",
        stored_targets=targets,
    )
    # Braking forces of 0, 1 and 2 produce brake wear indices of 0, 1.5 and 3.
    readings = [
        reading(0, vehicle_id=f"V{force}", braking_force=force) for force in range(3)
    ]
    percentiles = [(None, "brake_wear_idx", 3, 1.5, 2.7, 2.85)]
    expect(
        "wear_percentile_targets",
        percentiles,
        "index_name = 'brake_wear_idx'",
        telemetry=readings,
    )


def test_peer_vibration_outliers(expect):
    readings = [
        reading(n, vehicle_id=f"V{level}", vibration_g=level)
        for level in (1, 2, 9)
        for n in range(30)
    ]
    insufficient_readings = [
        reading(n, vehicle_id="V5", vibration_g=5) for n in range(29)
    ]
    scores = [
        (f"V{level}", "urban", level, 2, 1, (level - 2) / 1.4826, level == 9)
        for level in (1, 2, 9)
    ]
    expect(
        "peer_vibration_outliers", scores, telemetry=readings + insufficient_readings
    )


def test_constraint_audit_and_duplicate_keys(expect):
    tables = {
        "telemetry": [*FLEET, reading(None, vehicle_id="VH345678901")],
        "stored_features": [
            {"vehicle_id": "VH1", "archetype": archetype} for archetype in (MIXED, CITY)
        ],
        "stored_targets": [
            {"vehicle_id": "VH1"},
            {"vehicle_id": "VH2"},
            {"vehicle_id": "VH3"},
        ],
    }
    violations = [
        ("features_key", 2, 1),
        ("targets_reference", 3, 2),
        ("telemetry_key", 5, 1),
        ("ts_not_null", 5, 1),
    ]
    expect(
        "constraint_audit",
        [*violations, ("vehicle_id_length", 5, 1)],
        "violations > 0",
        **tables,
    )
    conflicting_columns = (
        "road_surface,driving_style,speed_kmh,vibration_g,engine_rpm,fuel_rate_lph"
    )
    expect(
        "duplicate_key_report",
        [("VH1", timestamp_at(1), 3, 2, conflicting_columns)],
        telemetry=[*FLEET, FLEET[1]],
    )


def test_daily_volume_and_quality(expect):
    day = timestamp_at(0).date()
    expect("daily_recording_volume", [(day, 4, 2, 3, 1)])
    expected = [(day, "speed_kmh", 5, 1, 1, 0, 201)]
    expect(
        "daily_signal_quality",
        expected,
        "signal_name = 'speed_kmh'",
        telemetry=[*FLEET, reading(9, speed_kmh=201)],
    )


def test_surface_style_association(expect):
    cells = [("rural", "eco", 1, 1.5, 2 / 3), ("rural", "moderate", 1, 0.5, 2)]
    cells += [("urban", "eco", 2, 1.5, 4 / 3), ("urban", "moderate", 0, 0.5, 0)]
    expect(
        "surface_style_association",
        [(*cell, 4 / 3, math.sqrt(1 / 3)) for cell in cells],
    )


def test_wear_exposure_correlations(expect):
    # Correlate rural exposures of 0, 0 and 1 with brake wear indices of 0, 1.5 and 3.
    surfaces = ("urban", "urban", "rural")
    readings = [
        reading(0, vehicle_id=f"V{n}", braking_force=n, road_surface=surface)
        for n, surface in enumerate(surfaces)
    ]
    expected = [
        ("eco", 3, None),
        ("rural", 3, math.sqrt(3) / 2),
        ("urban", 3, -math.sqrt(3) / 2),
    ]
    predicate = (
        "index_name = 'brake_wear_idx' AND exposure IN ('eco', 'rural', 'urban')"
    )
    expect(
        "wear_exposure_correlations",
        expected,
        predicate,
        ("exposure", "vehicles", "correlation"),
        telemetry=readings,
    )


def test_mean_speed_feature_drift(expect):
    # The segments in FLEET have mean speeds of 18, 108 and null.
    baseline_features = [
        {"vehicle_id": f"V{n}", "mean_speed": speed}
        for n, speed in enumerate((10.0, 20.0, math.nan))
    ]
    drift = [
        (
            "mean_speed",
            2,
            2,
            15,
            63,
            math.sqrt(50),
            math.sqrt(4050),
            48 / math.sqrt(2050),
        )
    ]
    expect(
        "feature_drift",
        drift,
        "feature = 'mean_speed'",
        stored_features=baseline_features,
    )


def test_model_inputs(expect):
    # The speeds 36, 0, 108 and 0 have a mean of 36 and a population variance of 1944.
    z_scores = [(deviation / math.sqrt(1944), 0) for deviation in (-36, -36, 0, 72)]
    expect("standardize_signals", z_scores, columns=("z_speed_kmh", "z_throttle_pct"))
    labels = {"V1": MIXED, "V2": "", "V3": None, "V4": "Zebra"}
    values = {"std_speed": math.nan, "secs_idle": 7}
    features = [
        {"vehicle_id": vehicle_id, "archetype": label, **values}
        for vehicle_id, label in labels.items()
    ]
    encoded_rows = [
        ("V1", 2, 0, 7),
        ("V2", 0, 0, 7),
        ("V3", None, 0, 7),
        ("V4", 1, 0, 7),
    ]
    columns = ("vehicle_id", "label_code", "std_speed", "secs_idle")
    expect(
        "archetype_model_input", encoded_rows, columns=columns, stored_features=features
    )


def test_confusion_matrix_of_stored_predictions(expect):
    targets = [
        {
            "vehicle_id": "VH1",
            "predicted_style": "eco",
            "predicted_archetype": "unknown",
        },
        {
            "vehicle_id": "VH2",
            "predicted_style": "moderate",
            "predicted_archetype": MIXED,
        },
    ]
    cells = [("archetype", CITY, MIXED, 1, 1)]
    cells += [
        ("driving_style", "eco", prediction, 1, 0.5)
        for prediction in ("eco", "moderate")
    ]
    expect("prediction_confusion_matrix", cells, "vehicles > 0", stored_targets=targets)
