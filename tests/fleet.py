"""Fleet test data builders. All ids, labels, values and CSV lines are synthetic, and many are deliberately corrupt."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treadline import schema
from treadline.settings import Ensemble, Settings
from treadline.sources.csv_files import HEADER

Record = dict[str, Any]

# Second 0 falls on a minute, hour and UTC date boundary, so readings around it cross all three at once.
MIDNIGHT = datetime(2025, 3, 2, tzinfo=UTC)
HOUR, DAY = 3_600, 86_400

SCHEMAS = {
    "telemetry": schema.TELEMETRY,
    "telemetry_feed": schema.FEED,
    "telemetry_csv": schema.UPLOAD_LINES,
    "stored_features": schema.FEATURES,
    "stored_targets": schema.TARGETS,
    "threshold_sets": schema.THRESHOLD_SETS,
}

# For tests that check how jobs handle models, where model quality does not matter.
SMALL_MODELS = Settings(
    archetype=Ensemble(8, 5, 16),
    road_surface=Ensemble(3, 3, 8),
    driving_style=Ensemble(5, 4, 8),
)

_DEFAULT_READING = dict(
    zip(
        schema.READING_COLUMNS[1:],
        ("VH1", "mixed_use", "urban", "eco", 50, 0, 0, 0.5, 2000, 20, 2),
    )
)
_EDGE_CASE_IDS = (
    None,
    "",
    " VH1",
    "vh1",
    "VH345678901",
    "VH\U0001f697\U0001f697345678",
    "VHＡ",
    "V" * 1_100,
)
_EDGE_CASE_LABELS = (
    None,
    "",
    " urban",
    "Eco ",
    "MIXED_USE",
    "éco",
    "éco",
    'a,"b"\\',
    "two\nlines",
    "x" * 31,
)
_EDGE_CASE_INTERVALS = (
    0,
    0,
    0.000001,
    0.5,
    1.000001,
    2,
    5,
    5.000001,
    10,
    10.000001,
    11,
)
_GAP_SECONDS = (60, 300, 300.000001, 301)
# Per signal: (typical minimum, typical maximum, boundary and out-of-range values).
_SIGNALS = {
    "speed_kmh": (0, 140, (0, 5, 100, 200, 200.5, -1, 9.999999999999998)),
    "acceleration": (-3, 4, (0, 2.5, -19.5)),
    "braking_force": (0, 4.5, (0, 3, -1, 25.5)),
    "vibration_g": (0, 3, (0, 2, -0.5, 16, 0.25)),
    "engine_rpm": (600, 6000, (0, 500, 7000, 7001)),
    "throttle_pct": (0, 100, (0, 100, -2, 127.5)),
    "fuel_rate_lph": (0, 8, (0, -0.25)),
}


def timestamp_at(second: float | None) -> datetime | None:
    """Return the timestamp at the given offset in seconds from `MIDNIGHT`."""
    return None if second is None else MIDNIGHT + timedelta(seconds=second)


def reading(second: float | None, **values: Any) -> Record:
    """Build a default reading, overriding fields with `values`."""
    return {"ts": timestamp_at(second), **_DEFAULT_READING, **values}


def make_message(
    message_id: int, second: float | None, delay: float = 1, **values: Any
) -> Record:
    """Build a feed message received `delay` seconds after its event time."""
    return {
        "message_id": message_id,
        "received_at": timestamp_at((second or 0) + delay),
        **reading(second, **values),
    }


def _to_arrow_table(rows: Iterable[Record], row_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(row_schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Record],
    row_schema: StructType | str = schema.TELEMETRY,
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(
            rows,
            (
                StructType.fromDDL(row_schema)
                if isinstance(row_schema, str)
                else row_schema
            ),
        )
    )


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, row_schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), row_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_label(rng: Random, label: str) -> str | None:
    return rng.choice(
        schema.KNOWN_VALUES[label] if rng.random() < 0.8 else _EDGE_CASE_LABELS
    )


def _random_signal(rng: Random, name: str) -> float | None:
    low, high, edge_values = _SIGNALS[name]
    if rng.random() < 0.12:
        return rng.choice((None, None, *edge_values))
    return rng.randint(low, high) if name == "engine_rpm" else rng.uniform(low, high)


def _generate_trip(
    rng: Random, vehicle_id: str | None, second: float, num_readings: int
) -> list[Record]:
    labels = {label: _random_label(rng, label) for label in schema.LABELS}
    rows = []
    for _ in range(num_readings):
        if rng.random() < 0.04:
            label_to_change = rng.choice(schema.LABELS)
            labels[label_to_change] = _random_label(rng, label_to_change)
        signals = {name: _random_signal(rng, name) for name in schema.SIGNALS}
        row = reading(
            None if rng.random() < 0.02 else second,
            vehicle_id=vehicle_id,
            **labels,
            **signals,
        )
        rows += [row] * (1 if rng.random() < 0.95 else 3)
        second += rng.choice(
            rng.choices(
                [(1,), _EDGE_CASE_INTERVALS, _GAP_SECONDS], weights=(85, 14, 1)
            )[0]
        )
    return rows


def make_edge_case_readings() -> list[Record]:
    """Generate trips that cross hour and day boundaries (one starting before 1970) and cover every logger fault."""
    rng = Random(1)
    rows = []
    for vehicle_id in (*(f"VH{number}" for number in range(1, 13)), *_EDGE_CASE_IDS):
        for boundary in rng.sample((0, HOUR, 5 * HOUR, DAY, 20 * DAY), 2):
            rows += _generate_trip(rng, vehicle_id, boundary - rng.randint(5, 70), 70)
    rows += _generate_trip(rng, "VH1969", -MIDNIGHT.timestamp() - 40, 70)
    rows += [
        reading(second, vehicle_id="VHSTUCK", speed_kmh=50 + (second > 3))
        for second in range(-40, 13)
    ]
    rows += [
        reading(second, vehicle_id="VHSILENT", **dict.fromkeys(schema.SIGNALS))
        for second in range(3)
    ]
    rows += [reading(7, vehicle_id="VHONCE"), dict.fromkeys(schema.READING_COLUMNS)]
    rng.shuffle(rows)
    return rows


def _make_edge_case_messages(
    rng: Random, existing_readings: list[Record]
) -> list[Record]:
    rows = [
        row
        for vehicle_id in ("VH1", "VH2", "VHNEW", "", None)
        for row in _generate_trip(rng, vehicle_id, -60, 90)
    ]
    rows += (
        _generate_trip(rng, "VH1", 1_500, 60)
        + _generate_trip(rng, "VH2", 2 * HOUR - 20, 60)
        + rng.sample(existing_readings, 40)
    )
    corrections = [
        row | {name: _random_signal(rng, name) for name in schema.SIGNALS}
        for row in rng.sample(rows, 80)
    ]
    messages = []
    for message_id, row in zip(
        rng.sample(range(10_000), len(rows) + len(corrections)), rows + corrections
    ):
        # Readings timestamped outside the three-hour feed window still arrive within it, so are very late or early.
        sent_at = (
            row["ts"]
            if row["ts"] and timestamp_at(-100) < row["ts"] < timestamp_at(3 * HOUR)
            else timestamp_at(rng.randint(0, HOUR))
        )
        delay = rng.choice((0, 1, 1, 1, 2.5, 8, 40, 350, 599, 600, 600.000001, 900, -1))
        message = row | {
            "message_id": message_id,
            "received_at": sent_at + timedelta(seconds=delay),
        }
        messages += [message] * (1 if rng.random() < 0.9 else 2)
    return messages


def make_csv_line(**overrides: Any) -> str:
    """Build a CSV line from valid defaults. Overrides are written verbatim, without quoting or escaping."""
    return ",".join(
        map(str, (reading(0) | {"ts": "2025-03-02 00:00:00"} | overrides).values())
    )


def make_edge_case_files() -> dict[int, list[str]]:
    """Return the lines of valid and malformed CSV uploads, keyed by file id."""
    rng = Random(2)
    timestamps = [
        f"{timestamp_at(second):%Y-%m-%d %H:%M:%S}" for second in range(-20, 20)
    ]
    valid_lines = [
        make_csv_line(
            ts=ts, vehicle_id=rng.choice("AB"), acceleration=rng.uniform(-3, 4)
        )
        for ts in timestamps
    ]
    invalid_timestamps = (
        "",
        "2025-02-30 00:00:00",
        "2025-03-02T00:00:00",
        "2025-03-02 00:00:00.5",
        "2025-3-2 0:00:00",
    )
    numbers = (
        "",
        " ",
        " 1.5 ",
        "+.5",
        "5.",
        "1e2",
        '"7"',
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "n/a",
    )
    texts = (
        "",
        '""',
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        'lone"quote',
        "back\\slash",
        "é",
        "null",
        "#1",
    )
    edge_case_lines = [
        *(
            make_csv_line(ts=ts)
            for ts in (
                *invalid_timestamps,
                " 2025-03-02 00:00:01 ",
                '"2025-03-02 00:00:02"',
            )
        ),
        *(make_csv_line(speed_kmh=number) for number in numbers),
        *(
            make_csv_line(engine_rpm=number)
            for number in (" 900 ", "+900", "900.0", "9e2", "2147483647", "2147483648")
        ),
        *(make_csv_line(vehicle_id=text) for text in texts),
        *(
            "",
            " \t",
            HEADER,
            "," * 11,
            "," * 30_000,
            "junk",
            make_csv_line() + ",extra",
            make_csv_line().rsplit(",", 3)[0],
        ),
    ]
    swapped_header = HEADER.replace("speed_kmh,acceleration", "acceleration,speed_kmh")
    return {
        1: [HEADER, *valid_lines],
        2: [HEADER, *valid_lines],
        3: [HEADER, *edge_case_lines],
        4: valid_lines[:5],
        5: [HEADER],
        6: [swapped_header, *valid_lines[:3], ""],
        -7: ["", HEADER, *valid_lines[:2]],
    }


def to_upload_rows(files: dict[int, list[str]]) -> list[Record]:
    """Flatten files into upload archive rows, one per line."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_edge_case_features(rng: Random) -> list[Record]:
    def random_value(type_name: str) -> float | None:
        if type_name == "long":
            return rng.choice((None, 0, rng.randint(1, 500), rng.randint(1, 500)))
        return (
            rng.uniform(0, 2)
            if rng.random() < 0.85
            else rng.choice((None, math.nan, -3.0, 1e6))
        )

    segments = {}
    for vehicle_id in (
        *(f"VH{number}" for number in range(5, 25)),
        *_EDGE_CASE_IDS,
    ) * 3:
        key = (vehicle_id, *(_random_label(rng, label) for label in schema.LABELS))
        values = {
            field.name: random_value(field.dataType.typeName())
            for field in schema.FEATURES
        }
        segments[key] = values | dict(
            zip(schema.SEGMENT_KEY, key), secs_over_100=rng.randint(0, 3), secs_idle=7
        )
    return list(segments.values())


def _make_edge_case_targets(rng: Random) -> list[Record]:
    return [
        {"vehicle_id": vehicle_id}
        | {
            prediction: _random_label(rng, label)
            for label, prediction in schema.PREDICTION_COLUMN_BY_LABEL.items()
        }
        | {
            index: rng.choice((None, 10.0, 10.0, rng.uniform(0, 10)))
            for index in schema.WEAR_INDICES
        }
        for vehicle_id in (
            *(f"VH{number}" for number in range(3, 70)),
            *_EDGE_CASE_IDS[1:],
        )
    ]


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Generate deterministic edge-case data for all six tables."""
    rng = Random(3)
    readings = make_edge_case_readings()
    upload_missing_first_line = {
        "file_id": 8,
        "line_no": 2,
        "line_text": make_csv_line(),
    }
    return {
        "telemetry": readings,
        "telemetry_feed": _make_edge_case_messages(rng, readings),
        "telemetry_csv": [
            *to_upload_rows(make_edge_case_files()),
            upload_missing_first_line,
        ],
        "stored_features": _make_edge_case_features(rng),
        "stored_targets": _make_edge_case_targets(rng),
        "threshold_sets": [
            {"set_name": ""},
            {"set_name": "it's strict", "hard_brake_g": 0.0, "high_speed_kmh": -1.0},
        ],
    }
