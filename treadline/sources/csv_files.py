"""Telemetry CSV I/O: parse raw lines into typed readings and write results as lossless CSV.

Spark's CSV reader parses `NaN`, `1d` and `0x1p3` as numbers and fails on lines with too many commas. Loggers emit such
malformed data, so lines are read as text and fields are validated against the declared types with SQL expressions.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    pandas_udf,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from treadline.errors import MissingInputError
from treadline.functions.clock import utc_date
from treadline.schema import READING_COLUMNS, TELEMETRY
from treadline.sources import files
from treadline.sources.workspace import materialize

HEADER = ",".join(("timestamp", *READING_COLUMNS[1:]))

# Accepted text format for each declared type.
_PATTERN_BY_TYPE = {
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "int": r"[+-]?\d++",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
}
_FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A".*"\z'

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_blank() -> Column:
    """Return a predicate that is true when `line_text` is empty or only whitespace."""
    return ~col("line_text").rlike(r"(?U)\S")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(
        field.rlike(_QUOTED_FIELD_PATTERN), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def split_fields() -> Column:
    """Split `line_text` on commas outside double quotes and unquote each field."""
    line = col("line_text")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _cast_field(field: Column, declared: DataType) -> Column:
    if isinstance(declared, StringType):
        return when(field != "", field)
    text = (
        concat(trim(field), lit("Z")) if isinstance(declared, TimestampType) else field
    )
    value = when(
        field.rlike(rf"\A *+{_PATTERN_BY_TYPE[declared.simpleString()]} *+\z"), text
    ).try_cast(declared)
    if isinstance(declared, DoubleType):
        return nullif(nullif(value, lit(float("inf"))), lit(float("-inf")))
    return value


def cast_fields() -> list[Column]:
    """Cast the `fields` array to the twelve reading columns by position. Empty, missing or invalid values are null."""
    return [
        _cast_field(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(TELEMETRY)
    ]


def parse_readings(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-blank line into a reading with its UTC `date`. Header lines must already be removed."""
    return (
        lines.where(~is_blank())
        .select(*passthrough_cols, split_fields().alias("fields"))
        .select(*cast_fields(), *passthrough_cols)
        .withColumn("date", utc_date("ts"))
    )


def drop_header_lines(numbered_lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, which is treated as the header regardless of its content."""
    return numbered_lines.where(col("line_no") != 1)


def read_data_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files under a path as `line_text`, skipping each first line, with the file path as `file_id`.

    Runs in a single pass with no shuffle. Spark's `header` option would drop the second line if the first is blank.
    """

    @pandas_udf("boolean")
    def is_first_in_block(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        previous_block_id = 0
        for block_ids in batches:
            yield block_ids != block_ids.shift(fill_value=previous_block_id)
            previous_block_id = block_ids.iloc[-1]

    file_id = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    # The UDF depends on scan order, so mark it nondeterministic to keep filters from being pushed below it.
    is_header = is_first_in_block.asNondeterministic()(xxhash64(file_id, offset)) & (
        offset == 0
    )
    lines = reader.text(path, recursiveFileLookup=True)
    return lines.where(~is_header).select(
        file_id.alias("file_id"), col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under a path, with the file path as `file_id` and a 1-based `line_no`.

    Large files are read in blocks, so a line number is the position in the block plus the line count of earlier blocks.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = materialize(
        blocks.select(
            "file_id", "block", (last_line_no - col("last_serial")).alias("offset")
        )
    )
    line_no = (col("serial") + col("offset")).alias("line_no")
    return lines.join(offsets, ["file_id", "block"]).select(
        "file_id", line_no, "line_text"
    )


def write_csv(frame: DataFrame, folder: str) -> DataFrame:
    """Overwrite a directory with CSV files, including headers, and return a DataFrame that reads them back."""
    frame.write.options(**_LOSSLESS_CSV_OPTIONS).csv(folder, mode="overwrite")
    return read_csv(frame.sparkSession, folder, frame.schema)


def read_csv(spark: SparkSession, folder: str, declared: StructType) -> DataFrame:
    """Read `write_csv` output losslessly, preserving whitespace and keeping empty strings distinct from nulls."""
    if not files.is_complete(spark, folder):
        raise MissingInputError(
            f"The table {folder} is missing or was only partly written."
        )
    # The default `nullValue` is the empty string, which would also turn quoted empty fields into nulls.
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, nullValue="\x00", multiLine=True, enforceSchema=False
    )
    return reader.schema(declared).csv(folder)


# The fields and typed values of every non-blank archived line.
PARSED_LINES_SQL = r"""
WITH split AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '(?s)".*"') THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS f
    FROM telemetry_csv WHERE regexp_matches(line_text, '[^\s\pZ]')
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END FOR x IN f] AS n
    FROM split
)
SELECT file_id, line_no, line_text, f, n,
       CASE WHEN regexp_full_match(f[1], ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
            THEN try_strptime(trim(f[1]), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS ts,
       nullif(f[2], '') AS vehicle_id, nullif(f[3], '') AS archetype, nullif(f[4], '') AS road_surface,
       nullif(f[5], '') AS driving_style, n[6] AS speed_kmh, n[7] AS acceleration, n[8] AS braking_force,
       n[9] AS vibration_g, CASE WHEN regexp_full_match(f[10], ' *[+-]?\d+ *') THEN TRY_CAST(f[10] AS INT) END
       AS engine_rpm, n[11] AS throttle_pct, n[12] AS fuel_rate_lph
FROM numbers
"""

UPLOADED_READINGS_SQL = f"""
SELECT {", ".join(READING_COLUMNS)}, ts::DATE AS date FROM ({PARSED_LINES_SQL}) WHERE line_no <> 1
"""
