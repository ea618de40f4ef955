"""Small synthetic corpora, edge-case rows and reference implementations for operator tests."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import create_df
from tickgate.llm.plans import BYTE_TOKENIZER, WORD_TOKENIZER
from tickgate.llm.tokenizing import resolve_tokenizer_path

BYTE_BPE = resolve_tokenizer_path(BYTE_TOKENIZER)
WORD_BPE = resolve_tokenizer_path(WORD_TOKENIZER)

# Names that operators use for their own columns.
CONFLICTING_COLUMNS = (
    "carried bundle recipient document ids score n_tokens kept root bucket pool owner terms weight "
    "left right host path rule word name content node start length piece _key"
).split()

# Contractions, whitespace variants, combining marks, case-mapping edge cases and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"astdm'' \n\t1é漢😀!\x00Σİ가",
    *["re", "ll", " ", " ", " ", "　", "\x85", "\x1c", "́", "ᄀ", "ᅡ"],
    *["<|endoftext|>", "<|"],
]


def generate_text(n_words, seed=0):
    """Generate a text of ``n_words`` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo zu pé".split()
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_edge_case_rows():
    """Return (doc_id, text) rows with null, empty, blank, unspaced, long and duplicate texts and extreme IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Ünï 漢字 😀 \x00 it's <|endoftext|> done  \n",
        "a" * 5000,
        generate_text(40_000, 1),
        generate_text(60, 2),
        generate_text(60, 2),
    ]
    return [
        *enumerate(texts),
        (-(2**63), generate_text(30, 3)),
        (2**63 - 2, generate_text(30, 3)),
    ]


def create_corpus_df(spark, rows):
    """Create a DataFrame from texts or (doc_id, text) pairs, adding columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df):
    """Add dummy columns that no operator should read, to expose column name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def reference_token_ids(path, texts):
    """Return the expected token IDs by encoding each full text with the tokenizers library."""
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(packed_ids):
    """Unpack little-endian uint32 token IDs from a binary value."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
