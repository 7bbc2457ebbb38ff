"""Array-backed hash table that is cheap to broadcast and supports vectorized batch lookups."""

import numpy as np
import pyarrow as pa

from treadline.llm.arrays import flatten_strings

SHORT_STRING_BYTES = 15

# 2^64 divided by the golden ratio, the Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset from 0 to `len(data) + 8`, padding with zeros."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def pack_string_keys(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each short string's bytes and length into two 64-bit words. Longer strings never collide with short ones."""
    data, offsets = flatten_strings(strings)
    words = sliding_uint64_words(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    low = words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return low, high | np.minimum(lengths, SHORT_STRING_BYTES + 1).astype(
        np.uint64
    ) << np.uint64(56)


class HashTable:
    """Linear-probing hash table for unique keys of one or more 64-bit words. Keys are compared in full."""

    def __init__(self, keys: tuple[np.ndarray, ...], values: np.ndarray):
        self._keys = [np.append(word, np.uint64(0)) for word in keys]
        self._values = np.append(values, values.dtype.type(0))
        self._bits = max(1, (2 * len(values)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int32)
        # The last write wins on a collision, so insert in reverse to give earlier entries the shortest probe sequences.
        entries = np.arange(len(values))[::-1]
        slots = self._home(keys)[::-1]
        while len(entries):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = entries[is_empty]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self._values) - 1

    def get(self, keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (zero if missing) and the indices of the missing keys."""
        slots = self._home(keys)
        entries = self._slots.take(slots)
        pending = np.flatnonzero(self._collides(entries, keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            entries[pending] = self._slots[slots[pending]]
            pending = pending[
                self._collides(entries[pending], tuple(word[pending] for word in keys))
            ]
        return self._values.take(entries), np.flatnonzero(entries < 0)

    def _home(self, keys: tuple[np.ndarray, ...]) -> np.ndarray:
        hashes = keys[0] * GOLDEN_RATIO_64
        for word in keys[1:]:
            hashes = (hashes ^ hashes >> np.uint64(32) ^ word) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _collides(
        self, entries: np.ndarray, keys: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        key_mismatch = np.logical_or.reduce(
            [stored.take(entries) != word for stored, word in zip(self._keys, keys)]
        )
        return key_mismatch & (entries >= 0)
