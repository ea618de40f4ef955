"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_FRAGMENTS,
    WORD_BPE,
    create_corpus_df,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
)
from tickgate.llm.bpe import (
    ByteBpe,
    EncoderState,
    decode_documents,
    encode_documents,
    load_bpe,
)
from tickgate.llm.tokenizing import WordwiseTokenizer


def generate_edge_case_texts(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(16)))
        for _ in range(count)
    ]


def make_tokenizer(merges, use_regex=True):
    """Build a byte-level BPE tokenizer from a custom merge list."""
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=use_regex
    )
    return tokenizer


def encode_in_chunks(bpe, text, chunk_size):
    data = text.encode()
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    return np.concatenate(list(bpe.encode_stream(chunks))).tolist()


def test_edge_case_encoding_matches_reference():
    texts = generate_edge_case_texts(5000)
    encoded = load_bpe(BYTE_BPE).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == reference_token_ids(BYTE_BPE, texts)


@pytest.mark.parametrize("size", [1, 7, 200])
def test_encoding_is_independent_of_chunk_boundaries(size):
    long_word = "".join(random.Random(size).choices("etaoinshr", k=600))
    text = (
        "".join(generate_edge_case_texts(12 * size, size))
        + long_word
        + "-" * 500
        + "'s"
        + " " * 300
        + "x"
    )
    assert (
        encode_in_chunks(load_bpe(BYTE_BPE), text, size)
        == reference_token_ids(BYTE_BPE, [text])[0]
    )


def test_encodes_words_spanning_multiple_windows():
    texts = [
        "".join(random.Random(n).choices("etaoinshr", k=9000 + n)) for n in range(20)
    ]
    encoded = load_bpe(BYTE_BPE).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == reference_token_ids(BYTE_BPE, texts)


@pytest.mark.parametrize("unit", ["a", " ", "=", "漢", "word "])
def test_encoder_buffer_is_bounded(unit):
    bpe = load_bpe(BYTE_BPE)
    state = EncoderState()
    emitted_chars = 0
    for _ in range(10):
        ((ids, state),) = bpe.step([state], [unit.encode() * 1000], [False])
        emitted_chars += len(bpe.decode(ids))
        assert len(state.data) <= 3 * bpe.lookahead
    assert emitted_chars > 9000 * len(unit)


def test_lookahead_covers_merge_chain_where_last_byte_changes_first_token():
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    reference = make_tokenizer(list(zip(letters, letters[1:]))[::-1])
    bpe = ByteBpe(json.loads(reference.to_str()))
    assert reference.encode(letters).ids[0] != reference.encode(letters[:-1]).ids[0]
    assert bpe.merges.lookahead == len(letters) - 1
    text = letters * 3 + letters[:-1] * 4
    assert encode_in_chunks(bpe, text, 5) == reference.encode(text).ids


@settings(deadline=None, max_examples=25)
@given(st.randoms(use_true_random=True))
def test_streaming_matches_reference_for_random_merges(rng):
    tokens, merges = ["a", "b"], []
    while len(merges) < 12:
        if "".join(pair := (rng.choice(tokens), rng.choice(tokens[:5]))) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    reference = make_tokenizer(merges)
    text = "".join(rng.choices("ab", k=1500))
    assert (
        encode_in_chunks(ByteBpe(json.loads(reference.to_str())), text, 400)
        == reference.encode(text).ids
    )


def test_batch_and_streaming_decoding_match_reference():
    reference = Tokenizer.from_file(BYTE_BPE)
    bpe = load_bpe(BYTE_BPE)
    candidate_ids = [*range(94, 256), 447, 8582, 50_256, 99_999]
    for ids in np.random.default_rng(0).choice(candidate_ids, (300, 12)):
        expected = reference.decode(ids.tolist(), skip_special_tokens=False)
        assert bpe.decode(ids) == "".join(bpe.decode_stream(ids[:, None])) == expected


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(), (None, "no id"), (3, "one")]
    encoded_df = encode_documents(
        create_corpus_df(spark, rows), BYTE_BPE, keep=["doc_id", "ids", "a.b"]
    )
    assert encoded_df.columns == ["doc_id", "a.b", "n_tokens", "ids"]
    expected = reference_token_ids(BYTE_BPE, [text for _, text in rows])
    assert_rows_equal(
        [
            (row.doc_id, row.n_tokens, unpack_token_ids(row.ids))
            for row in encoded_df.collect()
        ],
        [(doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, expected)],
    )
    assert_rows_equal(
        decode_documents(encoded_df, BYTE_BPE),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_handles_empty_input_and_null_token_ids(spark):
    assert encode_documents(create_corpus_df(spark, []), BYTE_BPE).collect() == []
    null_ids_df = create_df(spark, [(1, None)], "doc_id bigint, ids binary")
    assert_rows_equal(decode_documents(null_ids_df, BYTE_BPE), [(1, "")])


def test_rejects_tokenizers_that_cannot_be_streamed_or_split(tmp_path):
    with pytest.raises(ValueError, match="Only byte-level"):
        ByteBpe(json.loads(Path(WORD_BPE).read_text()))
    with pytest.raises(ValueError, match="before it is made"):
        ByteBpe(json.loads(make_tokenizer([("ab", "c"), ("a", "b")]).to_str()))
    make_tokenizer([("s", "Ġ")], use_regex=False).save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="span white space"):
        WordwiseTokenizer(str(tmp_path / "spanning.json"))


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_wordwise_encoding_matches_full_text_encoding(path):
    tokenizer = WordwiseTokenizer(path)
    for seed in range(3):
        texts = generate_edge_case_texts(3000, seed)
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, texts)
