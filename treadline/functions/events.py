"""Column expressions for threshold-based driving event detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from treadline.schema import EVENT_COUNTS, EVENT_RATES
from treadline.settings import Thresholds

# Source signal column for each event type.
EVENT_SIGNAL = {
    "hard_brake": "braking_force",
    "harsh_accel": "acceleration",
    "high_vibration": "vibration_g",
    "high_speed": "speed_kmh",
    "idle": "speed_kmh",
}
STRAIN_EVENTS = ("hard_brake", "harsh_accel", "high_vibration")


def is_event(event: str, thresholds: Thresholds = Thresholds()) -> Column:
    """Return whether a reading triggers the event, or null if its signal is null."""
    signal = col(EVENT_SIGNAL[event])
    if event == "idle":
        return signal < thresholds.idle_speed_kmh
    threshold_by_event = {
        "hard_brake": thresholds.hard_brake_g,
        "harsh_accel": thresholds.harsh_accel_ms2,
        "high_vibration": thresholds.high_vibration_g,
        "high_speed": thresholds.high_speed_kmh,
    }
    return signal > threshold_by_event[event]


def is_any_event(
    events: tuple[str, ...], thresholds: Thresholds = Thresholds()
) -> Column:
    """Return a predicate matching any of the events, in a form that supports Parquet predicate pushdown."""
    predicate, *remaining_conditions = (is_event(event, thresholds) for event in events)
    for condition in remaining_conditions:
        predicate |= condition
    return predicate


def explode_events(
    events: tuple[str, ...], thresholds: Thresholds = Thresholds()
) -> Column:
    """Explode each reading into one (`event_type`, `signal_value`) row per triggered event."""
    event_arrays = (
        when(
            is_event(event, thresholds),
            array(
                struct(
                    lit(event).alias("event_type"),
                    col(EVENT_SIGNAL[event]).alias("signal_value"),
                )
            ),
        ).otherwise(array())
        for event in events
    )
    return inline(concat(*event_arrays))


def event_counts(thresholds: Thresholds = Thresholds()) -> list[Column]:
    """Return aggregates counting strain events and readings. An event count is null if its signal is always null."""
    counts = [
        F.sum(is_event(event, thresholds).cast("int")).alias(f"{event}_events")
        for event in STRAIN_EVENTS
    ]
    return [*counts, F.count("*").alias("total_seconds")]


def event_rates() -> list[Column]:
    """Compute events per reading from the columns produced by `event_counts`."""
    return [
        (col(count) / col("total_seconds")).alias(rate)
        for count, rate in zip(EVENT_COUNTS, EVENT_RATES)
    ]
