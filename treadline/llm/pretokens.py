r"""Vectorized pre-tokenization for byte-level BPE, equivalent to matching the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Match boundaries depend only on nearby characters, so a whole batch can be split with a few array operations, without
creating a Python object per pre-token.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from treadline.llm.arrays import (
    NUM_CODE_POINTS,
    decode_code_points,
    flatten_strings,
    unflatten_strings,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return each code point's character class, using the tokenizer libraries' Unicode version rather than Python's."""
    code_points = np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        class_table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_table


def split(texts: pa.Array, class_table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning a flat array of pre-tokens and the offset of each text within it."""
    code_points, text_offsets = decode_code_points(texts)
    char_classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace is its own pre-token, or prefixes the next if it is a space.
    is_whitespace = char_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    data = flatten_strings(texts)[0]
    token_offsets = np.flatnonzero(is_token_start)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return unflatten_strings(data, byte_offsets[token_offsets]), np.searchsorted(
        token_offsets, text_offsets
    )
