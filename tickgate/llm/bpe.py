"""Streaming byte-level BPE encoder (bytes to tokens) and decoder (tokens to text).

The encoder emits a token once it has enough lookahead to finalize it, and buffers only the
remaining bytes. The decoder buffers at most three bytes of an incomplete character. Both match the
output of the ``tokenizers`` library on the full text, regardless of how the input is chunked.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgate.llm import pretokens
from tickgate.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from tickgate.llm.batches import (
    passthrough_struct,
    map_batches,
    map_texts,
    slice_batches,
)
from tickgate.llm.merges import NO_TOKEN, MergeList
from tickgate.llm.tokenizing import TOKEN_ID_DTYPE

# Bytes of each document passed to the encoder or decoder per step.
STEP_BYTES = 1 << 18

# In the vocabulary, these bytes map to themselves; the rest map to characters from U+0100 onward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class EncoderState(NamedTuple):
    """Buffered encoder input, of which the first ``context`` bytes are already encoded."""

    data: bytes = b""
    context: int = 0


class ByteBpe:
    """Streaming byte-level BPE encoder and decoder, built from a ``tokenizers`` JSON config."""

    def __init__(self, description: dict):
        _require_plain_byte_level(description)
        vocabulary = description["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_bytes = {
            token_id: text.translate(unicode_to_byte).encode("latin-1")
            for text, token_id in vocabulary.items()
            if text not in added_tokens
        }
        pairs = [
            p.split(" ") if isinstance(p, str) else p
            for p in description["model"]["merges"]
        ]
        self.merges = MergeList(
            id_to_bytes,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )

        self._added = {
            text.encode(): token_id for text, token_id in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        id_to_bytes |= {token_id: text for text, token_id in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )
        self._sizes = np.diff(get_binary_buffers(self._spellings)[1])
        self._context = 2 * pretokens.CONTEXT_BYTES + max(
            map(len, self._added), default=0
        )
        self.lookahead = self.merges.lookahead + self._context

    def encode_stream(self, chunks: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Encode one chunked UTF-8 text, yielding token IDs as soon as they are final."""
        state = EncoderState()
        for chunk in chunks:
            ((ids, state),) = self.step([state], [chunk], [False])
            yield ids
        yield self.step([state], [b""], [True])[0][0]

    def encode(
        self, texts: Sequence[bytes], step_bytes: int = STEP_BYTES
    ) -> list[np.ndarray]:
        """Encode a batch of UTF-8 texts to token IDs, streaming them in lockstep."""
        emitted: list[list[np.ndarray]] = [[] for _ in texts]
        states, offset = dict.fromkeys(range(len(texts)), EncoderState()), 0
        while states:
            chunks = [texts[stream][offset : offset + step_bytes] for stream in states]
            offset += step_bytes
            eof_flags = [len(texts[stream]) <= offset for stream in states]
            results = zip(
                states, eof_flags, self.step(list(states.values()), chunks, eof_flags)
            )
            states = {}
            for stream, is_eof, (ids, state) in results:
                emitted[stream].append(ids)
                if not is_eof:
                    states[stream] = state
        return [np.concatenate(parts) for parts in emitted]

    def step(
        self,
        states: Sequence[EncoderState],
        chunks: Sequence[bytes],
        eof_flags: Sequence[bool],
    ) -> list[tuple[np.ndarray, EncoderState]]:
        """Advance each stream by one chunk and return its finalized token IDs and new state."""
        inputs = [state.data + chunk for state, chunk in zip(states, chunks)]
        bounds = lengths_to_offsets(np.array([len(data) for data in inputs]))
        resume_offsets = bounds[:-1] + [state.context for state in states]
        ids = self._tokenize(b"".join(inputs), bounds, resume_offsets)

        offsets = lengths_to_offsets(self._sizes[ids])
        limits = np.where(
            eof_flags,
            bounds[1:],
            np.maximum(bounds[1:] - self.lookahead, resume_offsets),
        )
        starts = np.searchsorted(offsets, resume_offsets)
        ends = np.searchsorted(offsets, limits, "right") - 1
        results = []
        for data, start, end, consumed in zip(
            inputs, starts, ends, offsets[ends] - bounds[:-1]
        ):
            context = min(self._context, int(consumed))
            results.append(
                (ids[start:end], EncoderState(data[consumed - context :], context))
            )
        return results

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token IDs, yielding text as soon as its characters are complete.

        Unknown IDs are skipped, and invalid UTF-8 bytes become U+FFFD.
        """
        pending = b""
        for ids in chunks:
            token_bytes = self._spellings.take(
                np.minimum(ids, len(self._spellings) - 1)
            )
            data = pending + get_binary_buffers(token_bytes)[0].tobytes()
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        """Decode one sequence of token IDs to text."""
        step = STEP_BYTES // TOKEN_ID_DTYPE.itemsize
        return "".join(
            self.decode_stream(ids[n : n + step] for n in range(0, len(ids), step))
        )

    def _tokenize(
        self, buffer: bytes, bounds: np.ndarray, resume_offsets: np.ndarray
    ) -> np.ndarray:
        """Tokenize the inputs delimited by ``bounds``, treating each as complete.

        No token crosses an offset in ``resume_offsets``. Each distinct word is encoded only once.
        """
        added_spans = [
            match.span()
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())
            for match in self._added_pattern.finditer(buffer, start, end)
        ]
        added_spans = np.array(added_spans, np.int64).reshape(-1, 2)
        data = np.frombuffer(buffer, np.uint8)
        is_start = pretokens.find_word_starts(
            data, np.concatenate([bounds, added_spans.ravel()])
        )
        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        is_start[resume_offsets] = True

        words = to_binary_array(data, np.flatnonzero(is_start)).dictionary_encode()
        word_bytes, offsets = get_binary_buffers(words.dictionary)
        tokens = self.merges.transduce(word_bytes, offsets)
        for text, token_id in self._added.items() if len(added_spans) else ():
            if (idx := words.dictionary.index(text).as_py()) >= 0:
                tokens[offsets[idx] : offsets[idx + 1]] = [token_id] + [NO_TOKEN] * (
                    len(text) - 1
                )
        token_offsets = lengths_to_offsets(tokens != NO_TOKEN)[offsets]
        codes = words.indices.to_numpy()
        token_indices = concat_ranges(
            token_offsets[codes], np.diff(token_offsets)[codes]
        )
        return tokens[tokens != NO_TOKEN].astype(TOKEN_ID_DTYPE)[token_indices]


@lru_cache(maxsize=1)
def load_bpe(path: str) -> ByteBpe:
    """Load a ``ByteBpe`` from a tokenizer file. Each worker caches it across tasks."""
    with open(path, encoding="utf-8") as file:
        return ByteBpe(json.load(file))


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's text to ``n_tokens`` and ``ids`` (packed little-endian uint32).

    No tokens are added, and there is no padding or truncation. A special token's literal text is
    encoded as that token. Null or empty text has no IDs. Every row is encoded regardless of
    ``doc_id``, without a shuffle.
    """

    def encode(texts: pa.Array) -> list:
        id_arrays = load_bpe(tokenizer_path).encode(texts.to_pylist())
        counts = np.array([len(ids) for ids in id_arrays], np.int64)
        return [
            counts,
            to_binary_array(np.concatenate(id_arrays), lengths_to_offsets(counts)),
        ]

    return map_texts(documents_df, encode, "n_tokens bigint, ids binary", keep)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` to ``text``, including special tokens. Null IDs give empty text."""
    result_schema = StructType.fromDDL("text string")
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    input_df = encoded_df.select(
        passthrough_struct(keep, result_schema).alias("carried"), ids
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_bpe(tokenizer_path)
        for batch in slice_batches(batches, "ids"):
            id_arrays = [
                np.frombuffer(value.as_buffer(), TOKEN_ID_DTYPE)
                for value in batch["ids"]
            ]
            texts = pa.array([tokenizer.decode(ids) for ids in id_arrays], pa.string())
            yield pa.record_batch([batch["carried"], texts], ["carried", "text"])

    decoded_df = map_batches(
        input_df, decode, StructType([input_df.schema["carried"], *result_schema])
    )
    return decoded_df.select("carried.*", "text")


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or description.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(o) for token in description["added_tokens"] for o in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or word markers can be streamed"
        )
