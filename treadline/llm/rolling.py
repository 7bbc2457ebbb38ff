"""Polynomial rolling hashes of arbitrary array ranges, computed with a single prefix-sum pass."""

from functools import cache

import numpy as np

from treadline.llm.hash_table import GOLDEN_RATIO_64

_CACHED_POWERS = 1 << 19


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, pow(int(GOLDEN_RATIO_64), sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )


_cached_powers = cache(_compute_powers)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Return a position-independent 64-bit hash of the unsigned values in each [start, end) range."""
    count = len(values) + 1
    powers, inverse_powers = (
        _cached_powers(_CACHED_POWERS)
        if count <= _CACHED_POWERS
        else _compute_powers(count)
    )
    prefix_sums = np.zeros(count, np.uint64)
    np.cumsum(values * inverse_powers[: len(values)], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[:count][ends]
