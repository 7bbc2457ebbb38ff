"""Label validation and encoding. Misspelt, empty and null values are treated as unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from treadline.schema import KNOWN_VALUES


def is_known_label(label: str) -> Column:
    """Return whether the label exactly matches a known value, or null if the label is null."""
    return col(label).isin(*KNOWN_VALUES[label])


def encode(label: str) -> Column:
    """Encode a label as its zero-based index in the alphabetically sorted known values, or null if unknown."""
    return coalesce(
        *(
            when(col(label) == value, code)
            for code, value in enumerate(KNOWN_VALUES[label])
        )
    )


def decode(label: str, code: Column) -> Column:
    """Map a `code` produced by `encode` back to its label value."""
    return get(lit(list(KNOWN_VALUES[label])), code.cast("int"))
