"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

Token ids are stored as a binary value of little-endian unsigned 32-bit integers. This is much
smaller than an array column and is the format that training jobs read.
"""

import itertools
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
)
from tickgate.llm.words import hash_rows, is_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

CACHE_BYTES = 32 << 20
_CACHE_SLOTS = 1 << 23
_WORDS_PER_CALL = 1024
_PROBE_TEXT = "It's  12 o'clock,\n\n and\tthe café isn't open ."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file must be available at the same path on every executor.
    """
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class WordwiseTokenizer:
    """A caching wrapper that matches the library's output. Tokens must never span two words."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._ids = to_list_array(np.zeros((1, 0), TOKEN_ID_DTYPE))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        per_word_ids = [
            self.encode(pa.array([word]))[0]
            for word in re.findall(r"\s*\S+", _PROBE_TEXT)
        ]
        if np.concatenate(per_word_ids).tolist() != expected_ids:
            raise ValueError(f"The tokens of {path} span white space")

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. If given, ``end_id`` terminates each text."""
        data, offsets = get_binary_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
        starts = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)
        if end_id is None:
            return ids, starts
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses.

        On a hash collision, a slot keeps its first word, which tends to be a frequent one.
        """
        slots = hash_rows(words) % _CACHE_SLOTS
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batches = np.split(misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL))
        ids = pa.concat_arrays(
            [self._ids, *[self._ask(words.take(batch)) for batch in batches]]
        )
        if self._words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            insertable = misses[self._slots[slots[misses]] == 0]
            self._slots[slots[insertable]] = cache_indices[insertable]
        return ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them because the library is faster on continuous text."""
        data, offsets = get_binary_buffers(words)
        char_offsets = lengths_to_offsets(data >> 6 != 0b10)[offsets]
        chunk_bounds = np.flatnonzero(~_find_word_boundaries(data)[offsets])
        ids: list[int] = []
        token_ends: list[int] = []
        for start, end in itertools.pairwise(chunk_bounds):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            base_offset = int(char_offsets[start])
            ids += encoding.ids
            token_ends += [base_offset + token_end for _, token_end in encoding.offsets]
        return to_list_array(
            np.array(ids, TOKEN_ID_DTYPE),
            np.searchsorted(token_ends, char_offsets, "right"),
        )


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordwiseTokenizer:
    """Load a tokenizer from a file. Each worker reuses it, and its word cache, across tasks."""
    return WordwiseTokenizer(path)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of where ASCII whitespace follows a visible character."""
    is_space = is_whitespace(data)
    # Non-ASCII whitespace is encoded as C2 xx, or as E1, E2 or E3 xx xx. Never split after those.
    maybe_space = is_space.copy()
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~maybe_space[:-1]
    return is_boundary
