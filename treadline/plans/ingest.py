"""Ingestion of uploaded CSV into Parquet, either permissively or with malformed lines quarantined."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    size,
    when,
)

from treadline.functions.clock import utc_date
from treadline.parallel import map_concurrently
from treadline.schema import READING_COLUMNS, SIGNALS, UPLOAD_LINES
from treadline.sources import csv_files, files
from treadline.sources.tables import (
    read_parquet,
    read_telemetry_parquet,
    read_uploads,
    table_path,
    write_parquet,
)
from treadline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

INPUT_FORMATS = ("csv", "archive", "parquet")


def read_readings(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    """Return readings with a `date` column from `csv` files, an `archive` of numbered CSV lines, or `parquet`."""
    if input_format == "csv":
        return csv_files.parse_readings(csv_files.read_data_lines(spark.read, path))
    if input_format == "archive":
        return csv_files.parse_readings(
            csv_files.drop_header_lines(read_parquet(spark, path, UPLOAD_LINES))
        )
    if input_format == "parquet":
        return read_telemetry_parquet(spark, path)
    raise ValueError(
        f"Unknown input format {input_format!r}; choose one of {', '.join(INPUT_FORMATS)}."
    )


def load_readings(
    spark: SparkSession, input_path: str, output_dir: str, input_format: str = "csv"
) -> DataFrame:
    """Parse the input once into the `readings` table, partitioned by date, and return it. No lines are rejected."""
    with counting(
        read_readings(spark, input_path, input_format), input_path, output_dir
    ) as readings:
        return write_parquet(readings, f"{output_dir}/readings", "date")


@contextmanager
def counting(
    readings: DataFrame, input_path: str, output_dir: str
) -> Iterator[DataFrame]:
    """Observe the row count during the `with` block's single pass, then log it and write it to `load_report.json`."""
    observation = Observation()
    yield readings.observe(observation, count("*").alias("rows"))
    # Spark prunes an empty input from the plan, along with its observation.
    row_count = 0 if readings.isEmpty() else observation.get["rows"]
    log.info("Loaded %d readings from %s", row_count, input_path)
    files.write_note(
        readings.sparkSession,
        f"{output_dir}/load_report.json",
        {"input": input_path, "rows": row_count},
    )


def telemetry_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded files as typed readings with a `date` column. Unparseable fields become null."""
    resolved_dir = resolve_output_dir(spark, output_dir, "csv-load")
    return load_readings(
        spark, table_path(data_dir, "telemetry_csv"), resolved_dir, "archive"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines and add a rejection `reason` (null if valid). Blank lines and valid headers are dropped."""
    is_header = (col("line_no") == 1) & (col("line_text") == csv_files.HEADER)
    headers = lines.groupBy("file_id").agg((~bool_or(is_header)).alias("bad_header"))
    cast_failures = (
        col(name).isNull() & (get("fields", READING_COLUMNS.index(name)) != "")
        for name in SIGNALS
    )
    reason = (
        when(col("bad_header"), "bad_header")
        .when(size("fields") != len(READING_COLUMNS), "field_count")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("vehicle_id").isNull(), "missing_vehicle")
        .when(greatest(*cast_failures), "bad_number")
    )
    return (
        lines.filter(~csv_files.is_blank() & ~is_header)
        .join(materialize(headers.filter("bad_header")), "file_id", "left")
        .withColumn("fields", csv_files.split_fields())
        .select("*", *csv_files.cast_fields())
        .select(
            "file_id", "line_no", reason.alias("reason"), "line_text", *READING_COLUMNS
        )
    )


def validate_uploads(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to `accepted`, others to `quarantine` and counts to `file_report`; return the quarantine."""
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        validate_lines(lines).withColumn(
            "line_text", when(is_rejected, col("line_text"))
        )
    )
    counts = count_if(~is_rejected).alias("accepted"), count_if(is_rejected).alias(
        "rejected"
    )
    file_ids = lines.select("file_id").distinct()
    tables = {
        "quarantine": validated.filter(is_rejected).select(
            "file_id", "line_no", "reason", "line_text"
        ),
        "accepted": validated.filter(~is_rejected).select(
            *READING_COLUMNS, utc_date("ts").alias("date"), "file_id"
        ),
        "file_report": file_ids.join(
            validated.groupBy("file_id").agg(*counts), "file_id", "left"
        ).fillna(0),
    }
    outputs = map_concurrently(
        lines.sparkSession,
        lambda name: write_parquet(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    log.info("Accepted and rejected lines per file are in %s/file_report", output_dir)
    return outputs[0]


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the uploads and return the rejected lines, each with the first validation rule it fails."""
    return validate_uploads(
        read_uploads(spark, data_dir),
        resolve_output_dir(spark, output_dir, "csv-screening"),
    )


CSV_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT file_id, line_no, CASE
        WHEN file_id NOT IN (SELECT file_id FROM telemetry_csv WHERE line_no = 1 AND line_text = '{csv_files.HEADER}')
            THEN 'bad_header'
        WHEN line_no = 1 THEN NULL WHEN len(f) <> 12 THEN 'field_count' WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN vehicle_id IS NULL THEN 'missing_vehicle'
        WHEN f[10] <> '' AND engine_rpm IS NULL OR len([i FOR i IN range(6, 13) IF f[i] <> '' AND n[i] IS NULL]) > 0
            THEN 'bad_number' END AS reason, line_text
    FROM ({csv_files.PARSED_LINES_SQL}))
WHERE reason IS NOT NULL
"""
