"""Tests for per-vehicle time series reports at gap thresholds and time slice boundaries."""

from tests.compare import rows_of
from tests.fleet import DAY, HOUR, timestamp_at, make_df, reading
from treadline.reports.driving import (
    braking_in_context,
    count_surface_transitions,
    event_episodes,
    trip_features,
)
from treadline.reports.quality import resample, find_stuck_sensor_runs
from treadline.reports.vibration import roughest_windows


def test_trips_split_only_on_gaps_over_five_minutes(spark):
    readings = make_df(spark, map(reading, (-300, 0, 0, 300.000001, 301)))
    trips = trip_features(readings).orderBy("trip_no")
    assert rows_of(trips, "trip_no", "trip_start", "trip_end", "readings") == [
        (1, timestamp_at(-300), timestamp_at(0), 3),
        (2, timestamp_at(300.000001), timestamp_at(301), 2),
    ]


def test_episode_can_span_multiple_time_slices(spark):
    idle_rows = [
        reading(second, speed_kmh=second % 3) for second in range(-5, 2 * HOUR + 5)
    ]
    episodes = event_episodes(
        make_df(spark, [*idle_rows, idle_rows[9], reading(2 * HOUR + 5.5, speed_kmh=1)])
    )
    assert rows_of(
        episodes.orderBy("start_ts"), "event_type", "start_ts", "seconds", "peak"
    ) == [
        ("idle", timestamp_at(-5), len(idle_rows), 2),
        ("idle", timestamp_at(2 * HOUR + 5.5), 1, 1),
    ]


def test_braking_context_uses_five_second_windows_and_unbounded_acceleration_lookback(
    spark,
):
    speeds = {-6: 999, -5: 80, -1: 60, 5: 10, 5.000001: 999}
    rows = [reading(second, speed_kmh=speed) for second, speed in speeds.items()]
    rows += [
        reading(-400 * DAY, acceleration=3),
        reading(0, braking_force=4, acceleration=3, speed_kmh=999),
    ]
    assert rows_of(braking_in_context(make_df(spark, rows))) == [
        ("VH1", timestamp_at(0), 4, 70, 10, timestamp_at(-400 * DAY))
    ]


def test_surface_transitions_skip_unknown_surfaces_and_long_gaps(spark):
    surfaces = [
        (-200, "urban"),
        (-200, "rural"),
        (0, "gravel"),
        (100, "urban"),
        (401, "highway"),
    ]
    readings = make_df(
        spark, [reading(second, road_surface=surface) for second, surface in surfaces]
    )
    assert rows_of(count_surface_transitions(readings)) == [("rural", "urban", 1, 1, 1)]


def test_stuck_sensor_requires_ten_equal_nonzero_values(spark):
    values = [7] * 10 + [8] * 9 + [0] * 12
    readings = make_df(
        spark,
        [reading(second, speed_kmh=value) for second, value in enumerate(values, -4)],
    )
    runs = find_stuck_sensor_runs(readings).filter("signal_name = 'speed_kmh'")
    assert rows_of(runs, "start_ts", "end_ts", "seconds", "stuck_value") == [
        (timestamp_at(-4), timestamp_at(5), 10, 7)
    ]


def test_resample_averages_per_second_and_interpolates_short_gaps(spark):
    speeds = {-2: 5, -1.5: 15, 2: 50, 13: 0}
    series = resample(
        make_df(
            spark,
            [reading(second, speed_kmh=speed) for second, speed in speeds.items()],
        )
    )
    expected = [
        (-2, 10, False),
        (-1, 20, True),
        (0, 30, True),
        (1, 40, True),
        (2, 50, False),
        (13, 0, False),
    ]
    assert rows_of(series.orderBy("ts"), "ts", "speed_kmh", "interpolated") == [
        (timestamp_at(s), *rest) for s, *rest in expected
    ]


def test_roughest_window_breaks_ties_by_earliest_timestamp(spark):
    rows = [reading(second, vibration_g=2) for second in range(-20, 20)]
    rows += [reading(DAY + second, vibration_g=2 + 1e-10) for second in range(40)]
    rows += [reading(2 * DAY + second, vibration_g=9) for second in range(29)]
    assert rows_of(roughest_windows(make_df(spark, rows))) == [
        ("VH1", timestamp_at(9), 30, 2, 2)
    ]


def test_outlier_has_no_effect_after_leaving_rolling_window(spark):
    rows = [reading(0, vibration_g=-1e30)] + [
        reading(second, vibration_g=0.25) for second in range(1, 70)
    ]
    assert rows_of(roughest_windows(make_df(spark, rows))) == [
        ("VH1", timestamp_at(60), 60, 0.25, 0.25)
    ]
