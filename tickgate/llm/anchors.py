"""Content-defined chunking, so that identical byte windows can be routed to the same partition.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash over its substrings
of two thirds the window length. Identical windows share an anchor, and adjacent windows usually do
too. A *segment* is a run of windows with the same anchor. Only periodic text produces long runs.
"""

from typing import NamedTuple

import numpy as np

from tickgate.llm.arrays import (
    combine_hashes,
    sliding_uint64_view,
    splitmix64,
    concat_ranges,
    runs,
)

# Number of windows hashed at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_MAX_SEGMENT_LENGTH = 128
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Segments(NamedTuple):
    """Parallel arrays of each segment's start offset, window count, anchor and content hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


def find_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Return segments covering every ``width``-byte window that lies within a single text."""
    gram_size = max(8, width // 12 * 8)
    grams_per_window = width - gram_size + 1
    is_valid_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    segments = [
        Segments(
            *(
                np.zeros(0, dtype)
                for dtype in (np.int64, np.int64, np.uint64, np.uint64)
            )
        )
    ]
    for base in range(0, len(data) - width + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(data[base : base + _CHUNK_SIZE + width - 1], gram_size)
        minimizers = _sliding_minimum(hashes, grams_per_window)
        starts, lengths = runs(
            minimizers, is_valid_start[base : base + len(minimizers)]
        )
        num_splits = is_valid_start[base + starts] * -(-lengths // _MAX_SEGMENT_LENGTH)
        split_offsets = _MAX_SEGMENT_LENGTH * concat_ranges(
            np.zeros_like(num_splits), num_splits
        )
        starts = starts.repeat(num_splits) + split_offsets
        lengths = np.minimum(
            lengths.repeat(num_splits) - split_offsets, _MAX_SEGMENT_LENGTH
        )
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        digests = (
            prefix_sums[starts + lengths + grams_per_window - 1] - prefix_sums[starts]
        )
        segments.append(
            Segments(
                base + starts,
                lengths,
                splitmix64(minimizers[starts]),
                splitmix64(digests),
            )
        )
    return Segments(*map(np.concatenate, zip(*segments)))


def window_parts(data: np.ndarray, starts: np.ndarray, width: int) -> list[np.ndarray]:
    """Return 64-bit words that together cover every byte of the windows at ``starts``."""
    words = sliding_uint64_view(data)
    return [words[starts + offset] for offset in (*range(0, width - 8, 8), width - 8)]


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full contents of each window."""
    hashes = np.zeros(len(starts), np.uint64)
    for part in window_parts(data, starts, width):
        hashes = combine_hashes(hashes, part)
    return hashes


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    words = sliding_uint64_view(data).copy()
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for offset in range(0, gram_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
