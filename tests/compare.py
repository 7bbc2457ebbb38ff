"""Helpers for comparing Spark results with each other and with DuckDB."""

import io
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from treadline.models.specs import ModelSpec

TABLES = (
    "telemetry",
    "telemetry_feed",
    "telemetry_csv",
    "stored_features",
    "stored_targets",
    "threshold_sets",
)

_EXPLAIN_LOCK = Lock()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                # Parquet statistics exclude NaN, so DuckDB would otherwise assume the data has no NaN values.
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{path}', can_have_nan = true)"
                )
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas with UTC timestamps, regardless of the session time zone."""
    return df.toArrow().to_pandas()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples with UTC timestamps, preserving row order."""
    return [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def accuracy_gain_over_baseline(predictions: pd.DataFrame, spec: ModelSpec) -> float:
    """Return the accuracy on labelled rows minus the majority-class baseline."""
    labelled = predictions[predictions[spec.label].isin(spec.classes)]
    accuracy = (labelled[spec.label] == labelled[spec.prediction]).mean()
    return accuracy - labelled[spec.label].value_counts(normalize=True).max()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error cannot reorder rows."""
    exact_keys = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_keys = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9; null and NaN differ."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows against {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in"
            f" {actual.take(mismatches[:1]).to_pylist()} against {expected.take(mismatches[:1]).to_pylist()}"
        )
