"""Test operators that cannot be expressed in SQL against brute-force reference implementations."""

import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, rows_of, to_pandas
from tests.fleet import DAY, HOUR, make_df, make_edge_case_readings, reading
from treadline.models.inputs import take_first_readings
from treadline.models.peers import (
    approx_similar_vehicles,
    cluster_profiles,
    usage_clusters,
)
from treadline.operators.clipping import sigma_clip
from treadline.operators.correlation import pairwise_correlations
from treadline.operators.neighbours import nearest_neighbours
from treadline.operators.quantiles import exact_quantiles
from treadline.reports.relations import fit_fuel_rate, fuel_rate_regression
from treadline.reports.vibration import (
    fatigue_damage,
    load_spectrum,
    vibration_baseline_clipped,
    vibration_fatigue_damage,
    vibration_rainflow_cycles,
)
from treadline.schema import (
    ARCHETYPES,
    LABELS,
    READING_COLUMNS,
    READING_KEY,
    ROAD_SURFACES,
    SIGNALS,
)

ALL_FLEETS = pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir", "empty_dir"])
POINT_SCHEMA = "vehicle_id string, point array<double>"


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def read_telemetry(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/telemetry.parquet")


def assert_rows_equal(result_df, expected_rows: list[tuple]) -> None:
    actual = result_df.toArrow()
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            [dict(zip(actual.column_names, row)) for row in expected_rows],
            actual.schema,
        ),
    )


def reference_cycle_ranges(series: list[float]) -> list[float]:
    deduplicated = [
        value for i, value in enumerate(series) if not i or value != series[i - 1]
    ]
    reversals = [
        b
        for a, b, c in zip(deduplicated, deduplicated[1:], deduplicated[2:])
        if (a < b) != (b < c)
    ]
    points, ranges, i = [deduplicated[0], *reversals, deduplicated[-1]], [], 0
    while i + 3 < len(points):
        a, b, c, d = points[i : i + 4]
        if min(a, d) <= min(b, c) and max(b, c) <= max(a, d):
            ranges.append(abs(b - c))
            del points[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    return ranges


def reference_spectrum(readings: pd.DataFrame) -> list[tuple]:
    rows = []
    for vehicle_id, group in readings.dropna(subset=["ts", "vibration_g"]).groupby(
        "vehicle_id"
    ):
        ranges = [
            round(cycle_range, 4)
            for cycle_range in reference_cycle_ranges(
                group.groupby("ts")["vibration_g"].max().tolist()
            )
        ]
        for bin_start, cycle_count in Counter(
            cycle_range // 0.25 * 0.25 for cycle_range in ranges
        ).items():
            rows.append(
                (
                    vehicle_id,
                    bin_start,
                    cycle_count,
                    max(
                        cycle_range
                        for cycle_range in ranges
                        if cycle_range < bin_start + 0.25
                    ),
                )
            )
    return rows


@ALL_FLEETS
def test_rainflow_cycles(spark, data_dir):
    assert_rows_equal(
        vibration_rainflow_cycles(spark, data_dir),
        reference_spectrum(read_telemetry(data_dir)),
    )


def test_rainflow_cycles_with_ties_across_periods_and_arrow_batches(spark):
    rng, rows = Random(4), []
    for vehicle_id in "ABC":
        second = 0
        for _ in range(400):
            second += rng.choice((1, 1, 1, 1, HOUR, 30 * DAY))
            rows.append(
                reading(
                    second, vehicle_id=vehicle_id, vibration_g=rng.randint(0, 6) / 4
                )
            )
    amplitudes = [*range(40, 0, -1), *range(1, 45)]
    rows += [
        reading(n * 600, vehicle_id="spiral", vibration_g=(-1) ** n * amplitude)
        for n, amplitude in enumerate(amplitudes)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_rows_equal(
            load_spectrum(make_df(spark, rows)).drop("damage"),
            reference_spectrum(pd.DataFrame(rows)),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fatigue_damage_scales_with_fifth_power_of_range(spark):
    series = {"few": [0, 3, 1, 4], "many": [0, *[2, 1] * 32, 4], "flat": [1, 1, None]}
    rows = [
        reading(n, vehicle_id=vehicle_id, vibration_g=x)
        for vehicle_id, values in series.items()
        for n, x in enumerate(values)
    ]
    damage = rows_of(fatigue_damage(make_df(spark, rows)).orderBy("vehicle_id"))
    assert damage == [("few", 1, 2, 32), ("many", 32, 1, 32)]


def test_fatigue_damage_matches_exact_sum_over_cycles(spark, tiny_dir):
    readings = read_telemetry(tiny_dir).dropna(subset=["ts", "vibration_g"])
    series = (
        readings.groupby(["vehicle_id", "ts"])["vibration_g"]
        .max()
        .groupby("vehicle_id")
    )
    expected = {
        vehicle_id: sum(
            cycle_range**5 for cycle_range in reference_cycle_ranges(values.tolist())
        )
        for vehicle_id, values in series
    }
    actual = dict(
        rows_of(
            vibration_fatigue_damage(spark, tiny_dir), "vehicle_id", "equivalent_cycles"
        )
    )
    assert actual == pytest.approx(
        {vehicle_id: damage for vehicle_id, damage in expected.items() if damage},
        rel=1e-9,
    )


def reference_clipped_stats(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while iterations < 10 and len(inliers) > 1:
        within_bounds = (
            np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        )
        if within_bounds.all():
            break
        inliers = inliers[within_bounds]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


@ALL_FLEETS
def test_vibration_baselines(spark, data_dir):
    readings = read_telemetry(data_dir).dropna(subset="vibration_g")
    known_surface_readings = readings[readings["road_surface"].isin(ROAD_SURFACES)]
    groups = known_surface_readings.groupby(["vehicle_id", "road_surface"])[
        "vibration_g"
    ]
    assert_rows_equal(
        vibration_baseline_clipped(spark, data_dir),
        [(*key, *reference_clipped_stats(x.to_numpy())) for key, x in groups],
    )


@pytest.mark.parametrize("large_group_rows", [0, 40, 1_000])
def test_sigma_clip_is_independent_of_large_group_threshold(spark, large_group_rows):
    groups = {
        "single": [1.0],
        "constant": [0.1] * 50,
        "spike": [0.1] * 30 + [9.0],
        "both tails": [*np.linspace(0, 1, 80), -50.0, 4.0, 700.0],
        "never settles": [
            *np.linspace(0, 1, 60),
            *(10.0**power for power in range(1, 14)),
        ],
    }
    df = make_df(
        spark,
        [{"k": key, "x": x} for key, values in groups.items() for x in values],
        "k string, x double",
    )
    expected = [
        (key, *reference_clipped_stats(np.array(values)))
        for key, values in groups.items()
    ]
    assert_rows_equal(sigma_clip(df, ["k"], "x", large_group_rows), expected)


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(5)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(2_000)],
        "ties": [float(rng.choice((0, 10, 10, rng.randint(1, 9)))) for _ in range(999)],
        "two halves": [0.0] * 100 + [1.0] * 100,
        "two": [1.0, 2.0],
        "one": [3.0],
    }
    rows = [
        {"k": key, "x": x} for key, values in groups.items() for x in (*values, None)
    ]
    probabilities = {"least": 0.0, "p50": 0.5, "p95": 0.95, "greatest": 1.0}
    result_df = exact_quantiles(
        make_df(spark, rows, "k string, x double"), ["k"], "x", probabilities, accuracy
    )
    assert_rows_equal(
        result_df,
        [
            (key, len(x), *np.quantile(x, list(probabilities.values())))
            for key, x in groups.items()
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(6)
    values = pd.DataFrame(rng.normal(size=(300, 3)), columns=["a", "b", "c"]).cumsum(
        axis=1
    )
    values = (
        values.assign(a=values["a"] + 1e6, flat=0.1)
        .mask(rng.random((300, 4)) < 0.3)
        .assign(never=None)
    )
    rows = values.astype(object).where(values.notna(), None).to_dict("records")
    pairs = [("a", "b"), ("b", "c"), ("a", "flat"), ("c", "never")]
    expected = [
        (
            a,
            b,
            len(values[[a, b]].dropna()),
            values[a].corr(values[b]) if len(b) == 1 else None,
        )
        for a, b in pairs
    ]
    schema = ", ".join(f"{name} double" for name in values)
    assert_rows_equal(
        pairwise_correlations(make_df(spark, rows, schema), [], pairs), expected
    )


@ALL_FLEETS
def test_fuel_rate_regression_matches_least_squares(spark, data_dir):
    feature_columns = ["throttle_pct", "engine_rpm", "speed_kmh"]
    expected = []
    readings = read_telemetry(data_dir).dropna(
        subset=[*feature_columns, "fuel_rate_lph"]
    )
    for archetype, group in readings[readings["archetype"].isin(ARCHETYPES)].groupby(
        "archetype"
    ):
        x = np.c_[np.ones(len(group)), group[feature_columns]]
        y = group["fuel_rate_lph"].to_numpy()
        coefficients = np.linalg.lstsq(x, y)[0]
        mse = np.mean((x @ coefficients - y) ** 2)
        expected.append(
            (archetype, len(group), *coefficients, math.sqrt(mse), 1 - mse / y.var())
        )
    assert_rows_equal(fuel_rate_regression(spark, data_dir), expected)


def test_rank_deficient_fit_is_null_and_constant_target_has_null_r2(spark):
    rng, rows = Random(7), []
    for second in range(30):
        features = {
            "throttle_pct": rng.random(),
            "engine_rpm": rng.randint(1, 99),
            "speed_kmh": rng.random(),
        }
        collinear = {"speed_kmh": 2 * features["throttle_pct"] + 1}
        constant = {"engine_rpm": 900}
        for archetype, overrides in zip(ARCHETYPES, (collinear, constant, {})):
            rows.append(reading(second, archetype=archetype, **features | overrides))
    fits = rows_of(fit_fuel_rate(make_df(spark, rows)).orderBy("archetype"))
    assert [fit[2:] for fit in fits] == [
        (None,) * 6,
        (None,) * 6,
        pytest.approx((2, 0, 0, 0, 0, None)),
    ]


def reference_profiles(data_dir: str) -> pd.DataFrame:
    means = (
        read_telemetry(data_dir).groupby("vehicle_id")[list(SIGNALS)].mean().dropna()
    )
    return ((means - means.mean()) / means.std(ddof=0)).fillna(0)


def neighbours(points: dict[str, list[float]], k: int) -> list[tuple]:
    rows = []
    for vehicle_id, point in points.items():
        nearest = sorted(
            (math.dist(point, points[peer_id]), peer_id)
            for peer_id in points
            if peer_id != vehicle_id
        )[:k]
        rows += [
            (vehicle_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(nearest, 1)
        ]
    return rows


@ALL_FLEETS
def test_similar_vehicles(spark, data_dir):
    assert_rows_equal(
        approx_similar_vehicles(spark, data_dir),
        neighbours(reference_profiles(data_dir).T.to_dict("list"), k=5),
    )


@pytest.mark.parametrize("count", [1, 3, 400])
def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(
    spark, count, monkeypatch
):
    monkeypatch.setattr("treadline.operators.neighbours._SEEKERS_PER_TASK", 10)
    rng = Random(8)
    coordinates = [
        [0.0] * 3 if n % 3 == 0 else [float(rng.randint(-9, 9)) for _ in range(3)]
        for n in range(count)
    ]
    points = {f"V{i}": point for i, point in enumerate(coordinates)}
    df = make_df(
        spark,
        [
            {"vehicle_id": vehicle_id, "point": point}
            for vehicle_id, point in points.items()
        ],
        POINT_SCHEMA,
    )
    assert_rows_equal(
        nearest_neighbours(df, dimensions=3, k=5, cell_points=30),
        neighbours(points, k=5),
    )


def test_clusters_are_compact_converged_and_deterministic(spark, small_dir):
    result_df = usage_clusters(spark, small_dir)
    points = reference_profiles(small_dir)
    assignments = to_pandas(result_df).set_index("vehicle_id").loc[points.index]
    centroids = points.groupby(assignments["cluster_id"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    speed_quartile_residuals = points - points.groupby(
        pd.qcut(points["speed_kmh"], 4, labels=False)
    ).transform("mean")
    assert list(centroids.index) == [0, 1, 2, 3]
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[range(len(points)), assignments["cluster_id"]]
    )
    assert np.mean(distances.argmin(axis=1) == assignments["cluster_id"]) >= 0.98
    assert (assignments["distance"] ** 2).sum() < (
        speed_quartile_residuals**2
    ).to_numpy().sum()
    assert_same_rows(usage_clusters(spark, small_dir), result_df)


@pytest.mark.parametrize("values", [[], [1], [1, 1, 2], [0] * 200 + [1, 2, 3]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, values):
    rows = [
        {"vehicle_id": f"V{i}", "point": [value] * len(SIGNALS)}
        for i, value in enumerate(values)
    ]
    actual = to_pandas(cluster_profiles(make_df(spark, rows, POINT_SCHEMA)))
    assert (len(actual), actual["cluster_id"].nunique(), actual["distance"].sum()) == (
        len(values),
        len(set(values)),
        0,
    )


@pytest.mark.parametrize("share", [0, 0.001, 0.3, 0.99, 2])
def test_take_first_readings_matches_full_sort(spark, share):
    rows = make_edge_case_readings()
    limit = int(share * len(rows))
    sorted_rows = sorted(
        rows,
        key=lambda row: [
            (row[c] is None, row[c]) for c in (*READING_KEY, *LABELS, *SIGNALS)
        ],
    )
    expected = [
        tuple(row[name] for name in READING_COLUMNS) for row in sorted_rows[:limit]
    ]
    assert rows_of(take_first_readings(make_df(spark, rows), limit)) == expected
