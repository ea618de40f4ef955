"""MinHash signatures of word shingles, with LSH bands for search and bitmaps for comparison.

An *odd sketch* (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per MinHash value.
Values shared by two texts cancel in the XOR of their bitmaps, so all bits are used to measure the
few that differ. For similar texts, a 64-byte sketch is nearly as precise as the 960-byte signature.

A second parity bitmap encodes the full shingle set in the same way. Each set bit in its XOR proves
that a shingle differs, which for short texts rules out even pairs just below the threshold.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    combine_hashes,
    to_list_array,
    splitmix64,
    row_sums,
    offsets_to_row_indices,
    runs,
)
from tickgate.llm.words import Words

# Sets with a Jaccard similarity of 0.8 share no band with a probability of about 5e-6.
BANDS = 40
NUM_PERMUTATIONS = 240
SKETCH_BITS = 512
SET_BITS = 1024

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, bands array<bigint>, parity binary, set_parity binary"

_MULTIPLIERS, _MASKS = splitmix64(np.arange(2 * NUM_PERMUTATIONS)).astype(
    np.uint32
).reshape(2, -1) | np.uint32(1)


class Outlines(NamedTuple):
    """Shingle counts and both parity bitmaps for a batch of sets, with one row per set."""

    n_shingles: np.ndarray
    parity: np.ndarray
    set_parity: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Outlines":
        """Build an instance from the batch columns that match the field names."""
        bitmaps = [
            get_binary_buffers(batch[name])[0].view(np.uint64)
            for name in cls._fields[1:]
        ]
        return cls(
            batch["n_shingles"].to_numpy(),
            *[b.reshape(len(batch), -1) for b in bitmaps]
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of row pairs from their odd sketches."""
        odd_fraction = _hamming_distance(self.parity, left, right) / SKETCH_BITS
        symmetric_diff_size = (
            -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * odd_fraction, 1e-9))
        )
        return np.maximum(1 - symmetric_diff_size / (2 * NUM_PERMUTATIONS), 0)

    def plausible(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return the candidate pairs whose similarity may reach ``threshold_pct`` percent.

        ``left`` and ``right`` follow NumPy broadcasting rules.
        """
        sizes = self.n_shingles[left], self.n_shingles[right]
        min_diff_size = _hamming_distance(self.set_parity, left, right).clip(
            abs(sizes[0] - sizes[1])
        )
        is_candidate = min_diff_size * (100 + threshold_pct) <= sum(sizes) * (
            100 - threshold_pct
        )
        pairs = np.stack(
            [side[is_candidate] for side in np.broadcast_arrays(left, right)]
        )
        return pairs[
            :, self.similarity(*pairs) >= similarity_lower_bound(threshold_pct / 100)
        ]


def sketch(texts: pa.Array, width: int, bands: int = BANDS) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns. Equal shingle sets have equal 128-bit digests."""
    words = Words.split(texts)
    shingles, offsets = _build_shingle_sets(words, words.ngrams(width)[-1], width)
    digests = np.column_stack(
        [row_sums(hashes, offsets) for hashes in (shingles, splitmix64(shingles))]
    )
    signatures = combine_hashes(
        splitmix64(np.arange(NUM_PERMUTATIONS)),
        _compute_minhash_signatures(shingles, offsets),
    )
    return [
        np.diff(offsets),
        to_binary_array(digests.ravel(), 2 * np.arange(len(texts) + 1)),
        to_list_array(
            signatures.reshape(len(texts), bands, -1).sum(axis=2).view(np.int64)
        ),
        _build_parity_bitmaps(
            signatures.ravel(),
            NUM_PERMUTATIONS * np.arange(len(texts) + 1),
            SKETCH_BITS,
        ),
        _build_parity_bitmaps(shingles, offsets, SET_BITS),
    ]


def build_exact_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, dictionary-encoded rather than hashed, and offsets."""
    words = Words.split(texts)
    ngram_ids = words.codes.astype(np.int64)
    for _ in range(1, width):
        prefix_ids = np.where(words.places > 0, np.roll(ngram_ids, 1) + 1, 0)
        ngram_ids = pa.array(prefix_ids << 32 | words.codes).dictionary_encode().indices
        ngram_ids = ngram_ids.to_numpy().astype(np.int64)
    return _build_shingle_sets(words, ngram_ids, width)


def similarity_lower_bound(similarity: float, z_score: float = 5.0) -> float:
    """Return the estimate below which the true value is almost certainly under ``similarity``."""
    minhash_variance = similarity * (1 - similarity) / NUM_PERMUTATIONS
    load = 8 * NUM_PERMUTATIONS * (1 - similarity) / SKETCH_BITS
    sketch_variance = (
        SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_PERMUTATIONS) ** 2
    )
    return similarity - z_score * math.sqrt(minhash_variance + sketch_variance)


def _hamming_distance(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=-1, dtype=np.int64)


def _build_parity_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray, num_bits: int
) -> pa.Array:
    """Build a parity bitmap for each row by flipping one bit per hash."""
    flip_counts = np.zeros(num_bits * (len(offsets) - 1), np.uint8)
    np.add.at(
        flip_counts,
        num_bits * offsets_to_row_indices(offsets)
        + (hashes % num_bits).astype(np.int64),
        np.uint8(1),
    )
    return to_binary_array(
        np.packbits(flip_counts & 1), num_bits // 8 * np.arange(len(offsets))
    )


def _build_shingle_sets(
    words: Words, ngrams: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct full-width n-grams and the per-text offsets.

    A text with at least one word but fewer than ``width`` yields a single shorter n-gram.
    """
    is_complete = words.places >= np.minimum(words.counts, width)[words.texts] - 1
    shingles = ngrams[is_complete]
    text_indices = words.texts[is_complete]
    for start, length in zip(*runs(text_indices)):
        shingles[start : start + length].sort()
    unique_indices = runs(text_indices, shingles)[0]
    return shingles[unique_indices], np.searchsorted(
        text_indices[unique_indices], np.arange(len(words.offsets))
    )


def _compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row per set with its minimum under each permutation. Empty sets get zeros."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    elements = (shingles >> np.uint64(32)).astype(np.uint32)
    signatures = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint32)
    permuted = np.empty_like(elements)
    for permutation in range(NUM_PERMUTATIONS):
        np.bitwise_xor(elements, _MASKS[permutation], out=permuted)
        permuted *= _MULTIPLIERS[permutation]
        signatures[nonempty_rows, permutation] = np.minimum.reduceat(
            permuted, offsets[nonempty_rows]
        )
    return signatures
