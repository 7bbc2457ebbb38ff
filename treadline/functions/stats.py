"""Null-safe and numerically stable statistics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    shiftrightunsigned,
    var_pop,
    when,
    xxhash64,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Return null for null or NaN, where `least` and `greatest` alone would return a bound."""
    return when(
        value.isNotNull() & ~isnan(value), greatest(lit(low), least(lit(high), value))
    )


def varies(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


class Moments(NamedTuple):
    """A sample's size, mean and sum of squared deviations; all three are 0 for an empty sample."""

    n: Column
    mean: Column
    m2: Column

    @classmethod
    def aggregate(cls, value: Column | str) -> "Moments":
        """Return the moments of a group's non-null values, for use in `agg`."""
        n = F.count(value)
        return cls(
            n, coalesce(avg(value), lit(0.0)), coalesce(var_pop(value) * n, lit(0.0))
        )

    @classmethod
    def repeated(cls, value: Column, count: Column) -> "Moments":
        """Return the moments of `value` repeated `count` times. A null value produces an empty sample."""
        return cls(
            when(value.isNotNull(), count).otherwise(0),
            coalesce(value, lit(0.0)),
            lit(0.0),
        )

    @classmethod
    def stored(cls, prefix: str) -> "Moments":
        """Read moments from the prefixed columns produced by `named`."""
        return cls(*(col(f"{prefix}_{field}") for field in cls._fields))

    def named(self, prefix: str) -> dict[str, Column]:
        """Return the three moment expressions keyed by prefixed column name."""
        return {f"{prefix}_{field}": column for field, column in self._asdict().items()}

    def plus(self, other: "Moments") -> "Moments":
        """Merge the moments of two samples (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / greatest(n, lit(1))
        return Moments(
            n,
            self.mean + delta * weight,
            self.m2 + other.m2 + delta * delta * self.n * weight,
        )
