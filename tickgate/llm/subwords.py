"""A fastText-style text classifier on hashed word and subword embeddings (Joulin et al., 2017).

A text's features are its word unigrams, word bigrams and per-word character n-grams, each hashed
into a bucket. Every bucket has a learned embedding. The embeddings are averaged over the text and
fed to a softmax layer, and both are trained jointly by stochastic gradient descent (SGD).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickgate.llm.arrays import (
    get_binary_buffers,
    combine_hashes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from tickgate.llm.words import Words

BUCKETS = 1 << 17
DIMENSIONS = 8
CHARACTER_NGRAMS = (2, 3)

# All repeated-word bigrams share one bucket, so keyword stuffing is detected for unseen words too.
_REPEATED_WORD_BUCKET = 0

# Each bucket gets only a small fraction of a text's gradient, so embeddings need a higher rate.
_EMBEDDING_LEARNING_RATE = 20.0
_LAYER_LEARNING_RATE = 0.02
_NEGLIGIBLE_ERROR = 1e-3


@dataclass(frozen=True)
class Features:
    """Hashed features for a batch of texts. Subword buckets are stored once per distinct word."""

    words: Words
    word_buckets: np.ndarray
    subword_buckets: np.ndarray
    subword_owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Hash complete UTF-8 texts, preserving case and punctuation as quality signals."""
        words = Words.split(texts, lower=False)
        unigrams, bigrams = words.ngrams(2)
        bigrams[(words.codes == np.roll(words.codes, 1)) & (words.places > 0)] = (
            _REPEATED_WORD_BUCKET
        )
        return cls(
            words,
            _to_buckets(np.stack([unigrams, bigrams])),
            *_extract_subwords(words.vocabulary),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of features in each text, or 1 if it has none."""
        return self._totals(np.ones(BUCKETS)).clip(min=1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features."""
        return self._totals(values) / self.counts

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct buckets, their relative frequencies, and the text offsets."""
        words = self.words
        text_word_keys, word_counts = np.unique(
            words.texts << 32 | words.codes, return_counts=True
        )
        text_indices, codes = np.divmod(text_word_keys, 1 << 32)
        subword_counts = np.bincount(
            self.subword_owners, minlength=len(words.vocabulary)
        )
        buckets_by_word = self.subword_buckets[
            np.argsort(self.subword_owners, kind="stable")
        ]
        subwords = buckets_by_word[
            concat_ranges(
                lengths_to_offsets(subword_counts)[codes], subword_counts[codes]
            )
        ]
        keys = text_indices.repeat(subword_counts[codes]) * BUCKETS + subwords
        keys = np.append(keys, words.texts * BUCKETS + self.word_buckets)
        weights = np.append(
            word_counts.repeat(subword_counts[codes]), np.ones(self.word_buckets.size)
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        text_indices, buckets = np.divmod(keys, BUCKETS)
        frequencies = np.bincount(inverse, weights) / self.counts[text_indices]
        offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
        return buckets.astype(np.int32), frequencies.astype(np.float32), offsets

    def _totals(self, values: np.ndarray) -> np.ndarray:
        words = self.words
        subword_values = values[self.subword_buckets]
        subword_sums = np.bincount(
            self.subword_owners, subword_values, len(words.vocabulary)
        )
        word_sums = subword_sums[words.codes] + values[self.word_buckets].sum(axis=0)
        return np.bincount(words.texts, word_sums, len(words.counts))


@dataclass(frozen=True)
class SubwordModel:
    """An embedding per bucket, plus the weights and biases of the softmax layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
        classes: int = 2,
        steps: int = 24_000,
        learning_rate: float = 1.0,
        seed: int = 0,
    ) -> "SubwordModel":
        """Train on (buckets, frequencies, label) examples by SGD, decaying the learning rate to 0.

        With no examples, the model predicts a uniform distribution for any text.
        """
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        weights = rng.normal(size=(DIMENSIONS, classes)).astype(np.float32)
        biases = np.zeros(classes, np.float32)
        epochs = -(-steps // len(examples)) if examples else 0
        example_order = [
            index for _ in range(epochs) for index in rng.permutation(len(examples))
        ]
        for step, index in enumerate(example_order):
            buckets, frequencies, label = examples[index]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            error = _softmax(hidden @ weights + biases)
            error[label] -= 1
            if -error[label] > _NEGLIGIBLE_ERROR:
                error *= learning_rate * (1 - step / len(example_order))
                embeddings[buckets] = (
                    vectors
                    - np.outer(frequencies, weights @ error) * _EMBEDDING_LEARNING_RATE
                )
                weights -= np.outer(hidden, error) * _LAYER_LEARNING_RATE
                biases -= error * _LAYER_LEARNING_RATE
        return cls(embeddings, weights, biases)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, one row per text.

        The logits are linear in the embeddings, so they are computed per bucket and then averaged.
        """
        features = Features.of(texts)
        logits = np.column_stack(
            [features.mean(class_logits) for class_logits in self._bucket_logits]
        )
        return _softmax(logits + self.biases)

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        return np.ascontiguousarray((self.embeddings @ self.weights).T, np.float64)


def _to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _extract_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and word index of each character n-gram. Spaces mark word boundaries."""
    data, offsets = get_binary_buffers(vocabulary)
    padded_text = np.insert(data, offsets, ord(" ")).tobytes().decode()
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    char_to_word = np.cumsum(code_points == ord(" ")) - 1
    hashes = splitmix64(code_points)
    buckets = []
    word_indices = []
    for length in range(2, max(CHARACTER_NGRAMS) + 1):
        hashes = combine_hashes(hashes[:-1], code_points[length - 1 :])
        if length in CHARACTER_NGRAMS:
            within_word = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[length - 2 :][: len(hashes)]
            )
            buckets.append(_to_buckets(hashes[within_word]))
            word_indices.append(char_to_word[within_word])
    return np.concatenate(buckets), np.concatenate(word_indices)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
