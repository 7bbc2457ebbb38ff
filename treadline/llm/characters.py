"""Vectorized case folding."""

from functools import cache

import numpy as np

from treadline.llm.arrays import NUM_CODE_POINTS


@cache
def folding(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters, keeps digits if `keep_digits` and maps the rest to 0."""
    code_points = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    characters = code_points.view("U1")
    table = code_points * (
        np.char.isalnum(characters) if keep_digits else np.char.isalpha(characters)
    )
    uppercase = np.flatnonzero(np.char.istitle(characters) & (table > 0))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5)
