"""Pre-tokenization for byte-level BPE: find word boundaries before merges are applied.

A word is an English contraction suffix; a run of letters, digits or other symbols with at most one
leading space; or a run of whitespace. A boundary depends on at most ``CONTEXT_BYTES`` bytes on
either side, so that much context is enough to split a stream.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTEXT_BYTES = 8

# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def find_word_starts(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with one entry per byte and one for the end of the data.

    ``text_boundaries`` holds the byte offsets where texts start and end.
    """
    num_bytes = len(data)
    data = np.concatenate([data, np.zeros(CONTEXT_BYTES, np.uint8)])
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_boundaries] = True
    char_classes = _classify_bytes(data)
    is_whitespace = char_classes == _BLANK

    is_word_start = is_text_boundary.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from the rest of its run.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:]
    )
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_text_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start[: num_bytes + 1]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. ``data`` must end in zero padding."""
    lookup_table = bytes(
        _classify_code_point(byte) if byte < 0x80 else _SIGN for byte in range(256)
    )
    char_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = lead_positions[widths == width, None] + np.arange(width)
        positions = positions[(data[positions[:, 1:]] >> 6 == 0b10).all(axis=1)]
        payload = data[positions] & np.array([0x7F >> width] + [0x3F] * (width - 1))
        code_points, inverse = np.unique(
            payload @ 64 ** np.arange(width)[::-1], return_inverse=True
        )
        char_classes[positions] = np.array(
            [_classify_code_point(code) for code in code_points.tolist()], np.uint8
        )[inverse, None]
    return char_classes


@cache
def _classify_code_point(code: int) -> int:
    """Classify a code point by probing ``tokenizers``, so both use the same Unicode version."""
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(sample + chr(code))) == 1:
            return char_class
    return _BLANK
