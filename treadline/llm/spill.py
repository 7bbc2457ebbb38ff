"""Arrays and priority queues that spill to local disk when they exceed a memory budget.

Like Spark's own spill files, the files belong to one task attempt. They are anonymous and are deleted once released.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_RUNS_PER_MERGE = 16


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using the fastest method for their range."""
    if keys.max(initial=0) < 1 << 16:
        return keys.astype(np.uint16).argsort(kind="stable")
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def _sort_by_key(rows: np.ndarray) -> np.ndarray:
    return rows.take(stable_argsort(rows[:, 0]), axis=0)


def _scratch_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=next(filter(os.path.isdir, local_dirs), None))


class SpillableArray:
    """An array builder that buffers blocks and spills them to disk once they exceed `memory_bytes`."""

    def __init__(self, memory_bytes: int):
        self._room = memory_bytes
        self._held = []
        self._file = None

    def append(self, block: np.ndarray) -> None:
        self._held.append(np.ascontiguousarray(block))
        self._room -= block.nbytes
        if self._room < 0:
            self._file = self._file or _scratch_file()
            self._file.writelines(buffered.tobytes() for buffered in self._held)
            self._held = [block[:0].copy()]

    def finish(self, last_blocks: Iterable[np.ndarray] = ()) -> np.ndarray:
        """Return all blocks as a single array, which must not be modified. Requires at least one block."""
        for block in last_blocks:
            self.append(block)
        buffered, self._held = self._held, []
        if self._file is None:
            return np.concatenate(buffered)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, buffered[0].dtype, "r")).reshape(
                -1, *buffered[0].shape[1:]
            )


@dataclass(frozen=True)
class SpillStorage:
    """Array storage for blockwise processing: in memory up to `array_bytes` per array, memory-mapped above that."""

    array_bytes: int = 16 << 20
    block_rows: int = 1 << 16

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a writable, zero-filled array."""
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with _scratch_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def collect(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more blocks, spilling to disk if they exceed the memory budget."""
        return SpillableArray(self.array_bytes).finish(blocks)

    @staticmethod
    def spill(blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Like `collect`, but spill to disk regardless of size."""
        return SpillableArray(0).finish(blocks)

    def blocks(self, length: int) -> list[slice]:
        """Split `range(length)` into slices of at most `block_rows`."""
        return [
            slice(start, min(start + self.block_rows, length))
            for start in range(0, length, self.block_rows)
        ]


@dataclass
class _SortedRun:
    rows: np.ndarray
    generation: int = 0


def _pop_smallest(runs: list[_SortedRun], target_rows: int) -> np.ndarray:
    """Pop roughly `target_rows` of the smallest rows from sorted runs, which must be listed oldest first."""
    lookahead = max(1, 2 * target_rows // (len(runs) + 1))
    cutoffs = [
        (run.rows[lookahead - 1, 0], i)
        for i, run in enumerate(runs)
        if len(run.rows) > lookahead
    ]
    cutoff_key, cutoff_run = min(cutoffs, default=(np.inf, len(runs)))
    parts = []
    for i, run in enumerate(runs):
        count = run.rows[:lookahead, 0].searchsorted(
            cutoff_key, "right" if i <= cutoff_run else "left"
        )
        parts.append(run.rows[:count])
        run.rows = run.rows[count:]
    runs[:] = [run for run in runs if len(run.rows)]
    return parts[0] if len(parts) == 1 else _sort_by_key(np.concatenate(parts))


class PriorityQueue:
    """A sequence heap (Sanders, 2000) of integer rows with bulk operations.

    Rows are ordered by their first column, which must be non-negative, with ties in insertion order. A small sorted
    head buffer is refilled from sorted runs. Runs are merged as they accumulate and spill to disk when over budget.
    """

    def __init__(self, storage: SpillStorage, width: int, dtype: np.dtype):
        self._storage = storage
        self._head = np.empty((0, width), dtype)
        self._arrivals: list[np.ndarray] = []
        self._waiting = 0
        self._in_memory: list[_SortedRun] = []
        self._on_disk: list[_SortedRun] = []

    def push(self, rows: np.ndarray) -> None:
        """Add rows, which must already be sorted by their first column."""
        head_count = (
            rows[:, 0].searchsorted(self._head[-1, 0]) if len(self._head) else 0
        )
        if head_count:
            merged = np.concatenate([self._head, rows[:head_count]])
            self._head = merged.take(merged[:, 0].argsort(kind="stable"), axis=0)
        if head_count < len(rows):
            self._arrivals.append(rows[head_count:])
            self._waiting += len(rows) - head_count
            if self._waiting * rows[0].nbytes > self._storage.array_bytes // 4:
                self._close_run()

    def front(self, max_rows: int) -> np.ndarray:
        """Peek at up to `max_rows` of the smallest rows. The result is empty only if the queue is empty."""
        if not len(self._head):
            self._close_run()
            if runs := self._on_disk + self._in_memory:
                self._head = _pop_smallest(
                    runs, min(8 * max_rows, 4 * self._storage.block_rows)
                )
                self._on_disk = [run for run in self._on_disk if len(run.rows)]
                self._in_memory = [run for run in self._in_memory if len(run.rows)]
        return self._head[:max_rows]

    def drop(self, count: int) -> None:
        """Remove the first `count` rows returned by the preceding call to `front`."""
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in blocks."""
        while len(rows := self.front(self._storage.block_rows)):
            self.drop(len(rows))
            yield rows

    def _close_run(self) -> None:
        if self._arrivals:
            self._in_memory.append(
                _SortedRun(_sort_by_key(np.concatenate(self._arrivals)))
            )
            self._arrivals, self._waiting = [], 0
        if sum(run.rows.nbytes for run in self._in_memory) > self._storage.array_bytes:
            self._on_disk.append(
                _SortedRun(self._storage.spill(self._merge(self._in_memory)))
            )
        for runs, store in (
            (self._in_memory, self._storage.collect),
            (self._on_disk, self._storage.spill),
        ):
            while (
                len(runs) >= _RUNS_PER_MERGE
                and runs[-_RUNS_PER_MERGE].generation == runs[-1].generation
            ):
                newest_runs = runs[-_RUNS_PER_MERGE:]
                generation = runs[-1].generation
                runs[-_RUNS_PER_MERGE:] = [
                    _SortedRun(store(self._merge(newest_runs)), generation + 1)
                ]

    def _merge(self, runs: list[_SortedRun]) -> Iterator[np.ndarray]:
        while runs:
            yield _pop_smallest(runs, 4 * self._storage.block_rows)
