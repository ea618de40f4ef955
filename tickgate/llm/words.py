"""Vectorised word splitting and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    combine_hashes,
    splitmix64,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_rows(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash for each row of a binary column."""
    data, offsets = get_binary_buffers(values)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return splitmix64(row_sums(splitmix64(positions << 8 | data), offsets))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from texts split on ASCII whitespace.

    Text ``t`` has the words ``vocabulary[codes[offsets[t]:offsets[t + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split UTF-8 texts into words, lowercasing ASCII letters if ``lower`` is true."""
        data, offsets = get_binary_buffers(texts)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_word_byte = ~is_whitespace(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & is_boundary[1:])
        words = to_binary_array(
            data[is_word_byte], lengths_to_offsets(inclusive_ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - self.offsets[self.texts]

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each word, for n from 1 to ``order``.

        N-grams near the start of a text are truncated to the available words.
        """
        unigram_hashes = hash_rows(self.vocabulary)[self.codes]
        hashes = [unigram_hashes]
        for _ in range(1, order):
            ngram_hashes = combine_hashes(np.roll(hashes[-1], 1), unigram_hashes)
            hashes.append(np.where(self.places > 0, ngram_hashes, unigram_hashes))
        return hashes
