"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Fingerprints are stored as bit planes: word `b` of plane `i` holds bit `i` of the 64 fingerprints in block `b`, one per
lane. Distance counters are also bit-sliced, so each bitwise operation processes 64 pairs.
"""

from collections.abc import Iterator

import numpy as np

from treadline.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges

LANES = 64

_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and lane indices of active lanes in each probe's block within Hamming distance `radius`."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(blocks), _LOW_LANE_MASKS[LANES * (bias >> digit & 1)])
        for digit in range(counter_bits)
    ]
    probe_indices = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i].take(blocks) ^ (probes << 63 - i >> 63).view(np.uint64)
            for i in (bit, bit + 1)
        )
        # A carry-save adder processes two planes at once; only the carry propagates to higher counter bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_mask = active_mask & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active_rows = np.flatnonzero(active_mask)
            probe_indices, probes, blocks, active_mask = (
                probe_indices[active_rows],
                probes[active_rows],
                blocks[active_rows],
                active_mask[active_rows],
            )
            counters = [counter[active_rows] for counter in counters]
    match_indices, lanes = np.nonzero(unpack_bits(active_mask))
    return probe_indices[match_indices], lanes


def find_close_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of signed 64-bit fingerprints that share a bucket and differ in at most `radius` bits.

    Buckets are contiguous ranges beginning at `bucket_starts`. Pairs are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    bucket_offsets = np.append(bucket_starts, len(fingerprints))
    rows = np.arange(len(fingerprints))
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    first_blocks = (rows + 1) // LANES
    block_counts = np.where(
        rows + 1 < bucket_ends, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    for batch in slice_by_size(lengths_to_offsets(block_counts), _BLOCKS_PER_BATCH):
        probes = np.repeat(rows[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        in_bucket = _LOW_LANE_MASKS[
            np.clip(bucket_ends[probes] - LANES * blocks, 0, LANES)
        ]
        after_probe = ~_LOW_LANE_MASKS[np.clip(probes + 1 - LANES * blocks, 0, LANES)]
        match_indices, lanes = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, in_bucket & after_probe, radius
        )
        yield probes[match_indices], LANES * blocks[match_indices] + lanes
