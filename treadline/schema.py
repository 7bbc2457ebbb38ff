"""Label values, signal names and the declared schema of every table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The known values of each label, in alphabetical order.
ARCHETYPES = ("city_commuter", "highway_cruiser", "mixed_use", "offroad_explorer")
ROAD_SURFACES = ("highway", "offroad", "rural", "urban")
DRIVING_STYLES = ("aggressive", "eco", "moderate")

KNOWN_VALUES = {
    "archetype": ARCHETYPES,
    "road_surface": ROAD_SURFACES,
    "driving_style": DRIVING_STYLES,
}
LABELS = tuple(KNOWN_VALUES)
PREDICTION_COLUMN_BY_LABEL = {
    "archetype": "predicted_archetype",
    "road_surface": "predicted_surface",
    "driving_style": "predicted_style",
}

READING_KEY = ("vehicle_id", "ts")
SEGMENT_KEY = ("vehicle_id", *LABELS)
SIGNALS = (
    "speed_kmh",
    "acceleration",
    "braking_force",
    "vibration_g",
    "engine_rpm",
    "throttle_pct",
    "fuel_rate_lph",
)
WEAR_INDICES = ("suspension_wear_idx", "brake_wear_idx", "engine_stress_idx")

# Feature table columns: segment-level statistics, followed by vehicle-level event counts and rates.
SEGMENT_FEATURES = (
    "mean_speed",
    "std_speed",
    "max_speed",
    "mean_accel",
    "std_accel",
    "mean_brake",
    "max_brake",
    "mean_vibration",
    "max_vibration",
    "mean_rpm",
    "mean_throttle",
    "mean_fuel_rate",
    "secs_over_100",
    "secs_idle",
    "mean_jerk",
    "std_jerk",
)
EVENT_COUNTS = ("hard_brake_events", "harsh_accel_events", "high_vibration_events")
EVENT_RATES = ("hard_brake_rate", "harsh_accel_rate", "high_vib_rate")
MODEL_FEATURES = (*SEGMENT_FEATURES, *EVENT_RATES)

_COUNT_COLUMNS = ("secs_over_100", "secs_idle", *EVENT_COUNTS, "total_seconds")
_NON_DOUBLE_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        (*SEGMENT_KEY, *PREDICTION_COLUMN_BY_LABEL.values(), "line_text", "set_name"),
        StringType(),
    ),
    **dict.fromkeys((*_COUNT_COLUMNS, "message_id", "file_id", "line_no"), LongType()),
    **dict.fromkeys(("ts", "received_at"), TimestampType()),
    "engine_rpm": IntegerType(),
    "date": DateType(),
}


def _build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema from the shared type mapping, so a column has the same type in every table."""
    return StructType(
        [
            StructField(name, _NON_DOUBLE_TYPES.get(name, DoubleType()))
            for name in columns
        ]
    )


READING_COLUMNS = ("ts", *SEGMENT_KEY, *SIGNALS)

TELEMETRY = _build_schema(READING_COLUMNS)
DATED_TELEMETRY = _build_schema((*READING_COLUMNS, "date"))
FEED = _build_schema(("message_id", "received_at", *READING_COLUMNS))
UPLOAD_LINES = _build_schema(("file_id", "line_no", "line_text"))
FEATURES = _build_schema(
    (*SEGMENT_KEY, *SEGMENT_FEATURES, *EVENT_COUNTS, "total_seconds", *EVENT_RATES)
)
PREDICTIONS = _build_schema(
    ("vehicle_id", "archetype", "predicted_archetype", *WEAR_INDICES)
)
TARGETS = _build_schema(
    ("vehicle_id", *PREDICTION_COLUMN_BY_LABEL.values(), *WEAR_INDICES)
)
THRESHOLD_SETS = _build_schema(
    (
        "set_name",
        "hard_brake_g",
        "harsh_accel_ms2",
        "high_vibration_g",
        "high_speed_kmh",
    )
)

# Maximum string lengths, in code points, that the warehouse tables accept.
MAX_LENGTH = {
    "vehicle_id": 10,
    "archetype": 30,
    "road_surface": 20,
    "driving_style": 20,
    "predicted_archetype": 30,
    "predicted_surface": 20,
    "predicted_style": 20,
}
