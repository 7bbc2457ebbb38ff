"""Physical range checks for sensor signals."""

from pyspark.sql import Column
from pyspark.sql.functions import col

_UNBOUNDED = float("inf")

# Inclusive (min, max) bounds. Acceleration and fuel rate are unbounded.
PHYSICAL_RANGE = {
    "speed_kmh": (0.0, 200.0),
    "braking_force": (0.0, _UNBOUNDED),
    "vibration_g": (0.0, _UNBOUNDED),
    "engine_rpm": (500, 7000),
    "throttle_pct": (0.0, 100.0),
}


def in_range(signal: str) -> Column:
    """Return whether the signal is within its physical range, or null if the signal is null."""
    return col(signal).between(*PHYSICAL_RANGE.get(signal, (-_UNBOUNDED, _UNBOUNDED)))
