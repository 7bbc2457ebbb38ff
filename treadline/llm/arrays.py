"""Utilities for viewing Arrow batches as flat NumPy arrays and limiting batch size."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
NUM_CODE_POINTS = 0x110000

# Match a known non-whitespace character followed by a space or newline. No word or pre-token spans this boundary.
_WORD_END = re.compile(
    rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|[\xe0\xe4-\xef][\x80-\xbf]{2})(?=[ \n])"
)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their start offsets. The final offset is the total length."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list of values per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between adjacent offsets, returning zero for empty segments."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with identical keys, including the first run."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 texts into code points and offsets, using the same layout as `flatten_strings`."""
    code_points = np.frombuffer(
        str(flatten_strings(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts.cast(pa.binary()).view(pa.string())).to_numpy()
    )


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `max_size`. Oversized items get their own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_batch_slices(
    texts: pa.Array, max_size: int = BATCH_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Yield row slices of up to `max_size` bytes (elements for list arrays), adding `row_bytes` of overhead per row."""
    offsets = (
        texts.offsets.to_numpy()
        if pa.types.is_list(texts.type)
        else flatten_strings(texts)[1]
    )
    return slice_by_size(offsets + row_bytes * np.arange(len(texts) + 1), max_size)


def split_long_text(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split a batch holding one oversized text into one-row chunks at word boundaries. Other batches are not split."""
    if len(texts) != 1:
        yield texts
        return
    data, start = flatten_strings(texts)[0], 0
    while boundary := _WORD_END.search(data, start + target_bytes):
        yield unflatten_strings(data, np.array([start, boundary.end()]))
        start = boundary.end()
    yield unflatten_strings(data, np.array([start, len(data)]))


def align_batches_to_keys(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by numeric keys so that no key spans two batches. The caller must bound rows per key."""
    buffered: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy() for key in keys]
        last_start = find_run_starts(*columns)[-1]
        last_key = [column[-1] for column in columns]
        if last_key != buffered_key and (buffered or last_start):
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
        buffered_key = last_key
    if buffered:
        yield pa.concat_batches(buffered)


def split_at_keys(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by numeric keys at each key change, preserving existing batch boundaries."""
    for batch in filter(len, batches):
        starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def count_values(values: pa.Array) -> pa.Table:
    """Return a table of distinct values (`key`) and their frequencies (`count`)."""
    return pa.table(pc.value_counts(values).flatten(), ["key", "count"])


def merge_counts(
    tables: Iterable[pa.Table], max_rows: int = 1 << 20
) -> Iterator[pa.Table]:
    """Sum `count` by `key` across tables, buffering about `max_rows` rows and flushing partial sums when full."""

    def sum_by_key(parts: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(parts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"key": summed["key"], "count": summed["count_sum"]})

    buffered: list[pa.Table] = []
    for table in tables:
        buffered.append(table)
        if (
            sum(map(len, buffered)) > max_rows
            or sum(part.nbytes for part in buffered) > 64 * max_rows
        ):
            buffered = [sum_by_key(buffered)]
            if len(buffered[0]) > 0.75 * max_rows or buffered[0].nbytes > 48 * max_rows:
                yield buffered.pop()
    if buffered:
        yield sum_by_key(buffered)
