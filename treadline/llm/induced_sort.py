"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), replacing the array with priority queues as in Bingmann, Fischer and
Osipov (2013). A suffix is S-type if it is smaller than the next suffix and L-type otherwise. The first suffix in a run
of S-types is a leftmost S-type (LMS) suffix, or seed. Given sorted LMS suffixes, an ascending scan induces the order of
all L-types and a descending scan that of all S-types. LMS suffixes are sorted by naming the LMS substrings and
recursively sorting the reduced text of names, until it is small enough to sort in memory.

Queues hold (bucket, position, LCP) tuples. Large texts and lookup arrays are memory-mapped.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from treadline.llm.spill import PriorityQueue, SpillStorage, stable_argsort

# Blocks of (suffix position, LCP with the previous row) rows.
SuffixBlocks = Iterator[np.ndarray]

_MIN_STEP = 512
_DOUBLING_BYTES = 16


def _stack_columns(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    rows = np.empty((len(columns[0]), len(columns)), dtype)
    for index, column in enumerate(columns):
        rows[:, index] = column
    return rows


class _RunningMinima:
    """Monotonic stack for querying the minimum value after a given rank. Holds at most one entry per distinct value."""

    def __init__(self, cap: int, dtype: np.dtype):
        self.count = 0
        self._ranks = np.empty(0, np.int64)
        self._values = np.array([cap], dtype)

    def after(self, ranks: np.ndarray) -> np.ndarray:
        return self._values[self._ranks.searchsorted(ranks, "right")]

    def extend(self, values: np.ndarray) -> None:
        minima = np.minimum.accumulate(
            np.concatenate([self._values[-1:], values[::-1]])
        )[::-1]
        increases = np.flatnonzero(minima[:-1] < minima[1:])
        num_retained = self._values.searchsorted(minima[0])
        self._ranks = np.concatenate(
            [self._ranks[:num_retained], self.count + increases]
        )
        self._values = np.concatenate(
            [self._values[:num_retained], minima[increases], minima[-1:]]
        )
        self.count += len(values)


class _RecursionLevel:
    """One level of the SA-IS recursion. The text must end with a unique sentinel symbol, 0."""

    def __init__(self, text: np.ndarray, alphabet_size: int, storage: SpillStorage):
        self._text = text
        self._storage = storage
        self._top = 2 * alphabet_size - 1
        self._dtype = np.dtype(np.int32 if len(text) < 1 << 30 else np.int64)
        self._buckets = self._classify()

    def _classify(self) -> np.ndarray:
        """Compute the bucket of each suffix: twice its first symbol, plus one if it is S-type."""
        buckets = self._storage.zeros(len(self._text), np.min_scalar_type(self._top))
        buckets[-1] = 1
        for block in reversed(self._storage.blocks(len(self._text) - 1)):
            symbols = self._text[block]
            next_symbols = self._text[block.start + 1 : block.stop + 1]
            # All suffixes in a run of equal symbols have the same type as the last one.
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            types = np.append(symbols < next_symbols, buckets[block.stop] & 1)[run_ends]
            buckets[block] = (
                2 * symbols.astype(buckets.dtype)
                + np.repeat(types, np.diff(run_ends, prepend=-1))[:-1]
            )
        return buckets

    def _is_seed(self, positions: np.ndarray) -> np.ndarray:
        return self._buckets.take(positions) & 1 > self._buckets.take(positions - 1) & 1

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray, cap: int
    ) -> np.ndarray:
        """Compute LCPs of distinct suffixes up to `cap`, starting at `min_lcp` and comparing chunks of growing size."""
        lcp, width = np.minimum(min_lcp, cap), 1
        active = np.flatnonzero(lcp < cap)
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            left_chunk, right_chunk = (
                self._text.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
            mismatches = left_chunk != right_chunk
            all_match = ~mismatches.any(axis=1)
            lcp[active] += np.where(all_match, width, mismatches.argmax(axis=1))
            active, width = active[all_match & (lcp[active] < cap)], min(2 * width, 32)
        return np.minimum(lcp, cap)

    def _sweep(
        self, suffixes: Iterable[np.ndarray], ascending: bool, cap: int, growth: int
    ) -> SuffixBlocks:
        """Scan the suffixes in order, inducing each one's predecessor if its bucket is still ahead of the scan.

        The LCP of consecutive induced suffixes is the LCP of their inducers plus `growth`. An ascending scan yields
        only the L-type suffixes, and a descending scan yields all suffixes.
        """

        def get_sort_keys(positions: np.ndarray) -> np.ndarray:
            buckets = self._buckets.take(positions).astype(self._dtype)
            return buckets if ascending else self._top - buckets

        queue = PriorityQueue(self._storage, 3, self._dtype)
        for block in suffixes:
            rows = _stack_columns(
                self._dtype, get_sort_keys(block[:, 0]), block[:, 0], block[:, 1]
            )
            queue.push(
                rows
                if growth or not ascending
                else rows.take(stable_argsort(rows[:, 0]), axis=0)
            )

        minima = _RunningMinima(cap, self._dtype)
        last_inducers = self._storage.zeros(self._top + 1, self._dtype)
        prev_row = np.array([[-2, 0, 0]], self._dtype)
        batch_size = _MIN_STEP
        while len(front := queue.front(batch_size)):
            # In both directions, the suffix type being induced has even keys.
            induced_keys = get_sort_keys(front[:, 1] - 1)
            induced_keys[(induced_keys & 1 == 1) | (front[:, 1] == 0)] = self._top
            # Rows can be dequeued as one batch as long as none sorts after a suffix induced by an earlier row.
            count = 1 + np.count_nonzero(
                front[1:, 0] <= np.minimum.accumulate(induced_keys[:-1])
            )
            queue.drop(count)
            batch_size = min(
                self._storage.block_rows, max(_MIN_STEP, 2 * count, batch_size * 3 // 4)
            )
            batch = np.concatenate([prev_row, front[:count]])
            keys, positions, lcp = batch[:, 0], batch[:, 1], batch[1:, 2].copy()
            prev_row = batch[-1:]

            # The LCP is 0 at a bucket boundary, except between the L-type and S-type buckets of the same symbol.
            bucket_starts = np.flatnonzero(keys[1:] != keys[:-1])
            lcp[bucket_starts] = 0
            if growth:
                type_bounds = bucket_starts[
                    keys[bucket_starts] ^ keys[bucket_starts + 1] == 1
                ]
                lcp[type_bounds] = self._common_prefixes(
                    positions[type_bounds],
                    positions[type_bounds + 1],
                    np.ones_like(type_bounds),
                    cap,
                )

            inducers = np.flatnonzero(induced_keys[:count] != self._top)
            if len(inducers):
                inducers = inducers[stable_argsort(induced_keys[inducers])]
                target_keys = induced_keys[inducers]
                inducer_lcp = np.empty(len(inducers), self._dtype)
                downcast_lcp = np.append(lcp, 0).astype(np.min_scalar_type(cap))
                inducer_lcp[1:] = np.minimum.reduceat(downcast_lcp, inducers + 1)[:-1]
                boundaries = np.flatnonzero(target_keys[1:] != target_keys[:-1])
                run_starts = np.concatenate([[0], boundaries + 1])
                run_ends = np.concatenate([boundaries, [-1]])
                prev_minima = minima.after(last_inducers[target_keys[run_starts]])
                inducer_lcp[run_starts] = np.minimum(
                    prev_minima, np.minimum.accumulate(lcp)[inducers[run_starts]]
                )
                last_inducers[target_keys[run_ends]] = minima.count + inducers[run_ends]
                queue.push(
                    _stack_columns(
                        self._dtype,
                        target_keys,
                        positions[inducers + 1] - 1,
                        np.minimum(inducer_lcp + growth, cap),
                    )
                )
            minima.extend(lcp)

            scanned = _stack_columns(self._dtype, positions[1:], lcp)
            yield scanned.compress(keys[1:] & 1 == 0, axis=0) if ascending else scanned

    def _reverse(self, suffixes: SuffixBlocks) -> SuffixBlocks:
        stored = self._storage.collect(suffixes)
        prev_lcp = 0
        for block in reversed(self._storage.blocks(len(stored))):
            rows = stored[block][::-1]
            yield _stack_columns(
                self._dtype, rows[:, 0], np.append(prev_lcp, rows[:-1, 1])
            )
            prev_lcp = rows[-1, 1]

    def _induce(
        self, seeds: Iterable[np.ndarray], cap: int, growth: int
    ) -> SuffixBlocks:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        yield from self._sweep(
            self._reverse(self._sweep(seeds, True, cap, growth)), False, cap, growth
        )
        yield np.array([[len(self._text) - 1, 0]], self._dtype)

    def _name_substrings(self, seeds: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings.

        All LMS suffixes start out tied. With `growth=0`, an LCP of 1 only indicates that two substrings are equal.
        """
        by_position = PriorityQueue(self._storage, 2, self._dtype)
        last_group, last_seed_group, num_names = 0, 0, 0
        unsorted = (
            _stack_columns(self._dtype, seeds[block], 1)
            for block in self._storage.blocks(len(seeds))
        )
        for block in self._in_blocks(self._induce(unsorted, cap=1, growth=0)):
            group_ids = last_group + np.cumsum(block[:, 1] == 0)
            seed_rows = np.flatnonzero(self._is_seed(block[:, 0]))
            last_group = group_ids[-1]
            if len(seed_rows):
                ranks = num_names + np.cumsum(
                    np.diff(group_ids[seed_rows], prepend=last_seed_group) > 0
                )
                last_seed_group, num_names = group_ids[seed_rows[-1]], int(ranks[-1])
                rows = _stack_columns(self._dtype, block[seed_rows, 0], ranks)
                by_position.push(rows.take(stable_argsort(rows[:, 0]), axis=0))
        return (
            self._storage.collect(
                num_names - rows[:, 1] for rows in by_position.drain()
            ),
            num_names,
        )

    def _name_in_memory(self, seeds: np.ndarray) -> tuple[np.ndarray, int]:
        """In-memory version of `_name_substrings`. Each pass breaks ties on as many buckets as fit in a sort key."""
        bucket_bits = self._top.bit_length()
        buckets_per_key = (63 - len(seeds).bit_length()) // bucket_bits
        lengths = np.diff(seeds, append=seeds[-1]) + 1
        ranks = np.zeros(len(seeds), np.int64)
        tied, depth = np.arange(len(seeds)), 0
        while len(tied):
            keys = ranks[tied]
            starts = seeds[tied]
            tied_lengths = lengths[tied]
            for offset in range(depth, depth + buckets_per_key):
                keys = keys << bucket_bits | self._buckets.take(
                    starts + offset, mode="clip"
                ) * (offset < tied_lengths)
            order = keys.argsort()
            depth = depth + buckets_per_key
            keys, tied = keys[order], tied[order]
            run_starts = keys.searchsorted(keys)
            ranks[tied] += run_starts - ranks[tied].searchsorted(ranks[tied])
            tied = tied[
                (keys.searchsorted(keys, "right") > run_starts + 1)
                & (lengths[tied] > depth)
            ]
        names = np.cumsum(np.bincount(ranks) > 0, dtype=self._dtype)
        return names[ranks] - 1, int(names[-1])

    def _in_blocks(self, chunks: SuffixBlocks) -> SuffixBlocks:
        buffer, buffered_rows = [], 0
        for chunk in chunks:
            if buffered_rows >= self._storage.block_rows:
                yield np.concatenate(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += len(chunk)
        yield np.concatenate(buffer)

    def _sorted_seeds(self, cap: int) -> SuffixBlocks:
        blocks = (
            np.arange(span.start, span.stop, dtype=self._dtype)
            for span in self._storage.blocks(len(self._text))
        )
        seeds = self._storage.collect(
            positions[self._is_seed(positions)] for positions in blocks
        )
        fits_in_memory = (len(seeds) - 1) * _DOUBLING_BYTES <= self._storage.array_bytes
        name_substrings = (
            self._name_in_memory if fits_in_memory else self._name_substrings
        )
        # Each name covers at least two symbols. Matching names give most of the LCP, and direct comparison the rest.
        reduced = _RecursionLevel(*name_substrings(seeds), self._storage)
        name_cap = (cap + 1) // 2
        last_index = 0
        for block in (
            reduced.rising_in_memory(name_cap)
            if fits_in_memory
            else self._reverse(reduced.falling(name_cap))
        ):
            current = block[:, 0]
            previous = np.append(last_index, block[:-1, 0])
            name_lcp = block[:, 1]
            min_lcp = seeds[current + name_lcp] - seeds[current]
            yield _stack_columns(
                self._dtype,
                seeds[current],
                self._common_prefixes(seeds[current], seeds[previous], min_lcp, cap),
            )
            last_index = current[-1]

    def falling(self, cap: int) -> SuffixBlocks:
        return self._in_blocks(self._induce(self._sorted_seeds(cap), cap, growth=1))

    def rising_in_memory(self, cap: int) -> SuffixBlocks:
        """Sort suffixes in ascending order by prefix doubling. This is the base case of the recursion."""
        ranks = self._text.astype(np.int64)
        prefix_length = 1
        while ranks.max() < len(ranks) - 1:
            ranks = np.unique(
                ranks * len(ranks) + np.pad(ranks[prefix_length:], (0, prefix_length)),
                return_inverse=True,
            )[1]
            prefix_length *= 2
        order = np.argsort(ranks)
        previous = np.roll(order, 1)
        for block in self._storage.blocks(len(order)):
            lcp = self._common_prefixes(
                order[block], previous[block], np.zeros_like(order[block]), cap
            )
            yield _stack_columns(
                self._dtype, order[block], lcp * (order[block] != previous[block])
            )


def iter_suffixes_descending(
    text: np.ndarray,
    alphabet_size: int,
    cap: int,
    storage: SpillStorage = SpillStorage(),
) -> SuffixBlocks:
    """Yield blocks of all suffixes in descending order, with their LCPs capped at `cap`.

    All symbols must be less than `alphabet_size`, and the text must end with a unique sentinel symbol, 0.
    """
    if len(text) == 1:
        return iter([np.zeros((1, 2), np.int32)])
    return _RecursionLevel(text, alphabet_size, storage).falling(cap)
