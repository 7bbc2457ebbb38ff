"""Test raw CSV parsing, validation and lossless write/read round trips."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import regexp_extract

from tests.compare import assert_same_rows, rows_of
from tests.fleet import (
    timestamp_at,
    make_csv_line,
    make_df,
    to_upload_rows,
    make_edge_case_files,
)
from treadline.errors import MissingInputError
from treadline.plans.ingest import (
    validate_lines,
    load_readings,
    read_readings,
    validate_uploads,
)
from treadline.schema import UPLOAD_LINES
from treadline.sources import csv_files, files
from treadline.sources.csv_files import HEADER

# Each case is (column, raw text, parsed value, line rejection reason). Most inputs are deliberately malformed.
FIELD_CASES = [
    ("ts", " 2025-03-02 00:00:07 ", timestamp_at(7), None),
    ("ts", "2025-02-30 00:00:00", None, "bad_timestamp"),
    ("ts", "2025-03-02 24:00:00", None, "bad_timestamp"),
    ("ts", "2025-03-02 23:59:60", None, "bad_timestamp"),
    ("ts", "2025-03-02", None, "bad_timestamp"),
    ("vehicle_id", '""', None, "missing_vehicle"),
    ("vehicle_id", " ", " ", None),
    ("archetype", '"pool, north"', "pool, north", None),
    ("speed_kmh", " -1.5e1 ", -15, None),
    ("speed_kmh", "", None, None),
    ("speed_kmh", "NaN", None, "bad_number"),
    ("speed_kmh", "1e999", None, "bad_number"),
    ("speed_kmh", "12f", None, "bad_number"),
    ("engine_rpm", "900.0", None, "bad_number"),
    ("engine_rpm", "2147483648", None, "bad_number"),
    ("fuel_rate_lph", "3,4", 3, "field_count"),
]


def make_uploads_df(spark, uploads):
    return make_df(spark, to_upload_rows(uploads), UPLOAD_LINES)


def write_files(
    directory: Path, uploads: dict[int, list[str]], line_end: str = "\n"
) -> str:
    directory.mkdir()
    for file_id, lines in uploads.items():
        (directory / f"upload{file_id}.csv").write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)


def test_fields_are_parsed_and_validated_independently(spark):
    lines_df = make_uploads_df(
        spark,
        {
            1: [
                HEADER,
                *(make_csv_line(**{name: text}) for name, text, _, _ in FIELD_CASES),
            ]
        },
    )
    validated_rows = validate_lines(lines_df).orderBy("line_no").toArrow().to_pylist()
    actual = [
        (name, text, row[name], row["reason"])
        for (name, text, _, _), row in zip(FIELD_CASES, validated_rows, strict=True)
    ]
    assert actual == FIELD_CASES
    assert {row["throttle_pct"] for row in validated_rows} == {20}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_files_and_archived_lines_produce_same_readings(spark, tmp_path, line_end):
    readings_df = read_readings(
        spark, write_files(tmp_path / "in", make_edge_case_files(), line_end), "csv"
    )
    assert_same_rows(
        readings_df,
        csv_files.parse_readings(
            csv_files.drop_header_lines(make_uploads_df(spark, make_edge_case_files()))
        ),
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    uploads = {
        1: [
            HEADER,
            *(make_csv_line(engine_rpm=n) if n % 7 else "" for n in range(300)),
        ],
        2: ["only"],
    }
    input_dir = write_files(tmp_path / "in", uploads)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = csv_files.read_numbered_lines(spark, input_dir)
        actual_df = lines_df.withColumn(
            "file_id", regexp_extract("file_id", r"upload(\d)\.csv", 1).cast("long")
        )
        assert_same_rows(actual_df, make_uploads_df(spark, uploads))
        assert read_readings(spark, input_dir, "csv").count() == sum(
            map(bool, uploads[1][1:])
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("block_bytes", [500, 10**9])
def test_only_header_lines_are_dropped_regardless_of_partitioning(
    spark, tmp_path, block_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    uploads = {
        file_id: lines
        for file_id, lines in make_edge_case_files().items()
        if max(map(len, lines)) < 500
    } | {9: []}
    readings_df = read_readings(session, write_files(tmp_path / "in", uploads), "csv")
    assert_same_rows(
        readings_df,
        csv_files.parse_readings(
            csv_files.drop_header_lines(make_uploads_df(spark, uploads))
        ),
    )
    # Pushing the filter down below header detection would drop an extra line from each file.
    assert readings_df.filter("vehicle_id = 'A'").count() == rows_of(
        readings_df, "vehicle_id"
    ).count(("A",))


def test_gzip_load_partitions_by_date_and_reports_row_count(spark, tmp_path):
    lines = [
        HEADER,
        make_csv_line(ts="2025-03-01 23:59:59"),
        make_csv_line(),
        make_csv_line(),
    ]
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    load_readings(spark, str(tmp_path / "in.csv.gz"), str(tmp_path / "out"))
    assert {path.name for path in (tmp_path / "out/readings").glob("date=*")} == {
        "date=2025-03-01",
        "date=2025-03-02",
    }
    assert (
        files.read_metadata(spark, str(tmp_path / "out/load_report.json"))["rows"] == 3
    )


def test_validation_reports_accepted_and_rejected_lines_for_every_file(spark, tmp_path):
    uploads = {
        1: [HEADER, make_csv_line(), "", "junk", HEADER],
        2: [make_csv_line(), make_csv_line()],
        3: [HEADER],
    }
    rejected_df = validate_uploads(make_uploads_df(spark, uploads), str(tmp_path))
    assert sorted(rows_of(rejected_df, "file_id", "line_no", "reason")) == [
        (1, 4, "field_count"),
        (1, 5, "bad_timestamp"),
        (2, 1, "bad_header"),
        (2, 2, "bad_header"),
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/accepted"), "file_id", "ts", "engine_rpm"
    ) == [(1, timestamp_at(0), 2000)]
    assert sorted(rows_of(spark.read.parquet(f"{tmp_path}/file_report"))) == [
        (1, 1, 2),
        (2, 0, 2),
        (3, 0, 0),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " pad ",
        "a,b",
        '"',
        '""',
        "\\",
        'x\\"',
        "two\nlines",
        "cr\rlf\r\n",
    ]
    texts += ["#", "null", "text", "é"]
    numbers = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308]
    rows = [{"text": text, "number": number} for text in texts for number in numbers]
    written_df = csv_files.write_csv(
        make_df(spark, rows, "text string, number double"), str(tmp_path / "table")
    )
    assert sorted(map(repr, rows_of(written_df))) == sorted(
        repr(tuple(row.values())) for row in rows
    )


def test_read_csv_rejects_table_without_success_marker(spark, tmp_path):
    written_df = csv_files.write_csv(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="partly written"):
        csv_files.read_csv(spark, str(tmp_path), written_df.schema)
