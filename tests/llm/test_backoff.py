"""Test Stupid Backoff scoring against a naive n-gram counting implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tickgate.llm import parcels
from tickgate.llm.arrays import lengths_to_offsets
from tickgate.llm.backoff import score_documents


def ngram_counts(words, order):
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def reference_scores(rows, order=3, other_texts=None):
    def tokenize(text):
        return (text or "").encode().lower().split()

    corpus_counts = Counter()
    for text in [text for _, text in rows] if other_texts is None else other_texts:
        corpus_counts.update(ngram_counts(tokenize(text), order))
    for doc_id, text in rows:
        words = tokenize(text)
        doc_counts = ngram_counts(words if other_texts is None else [], order)
        log_score, n_backoffs = 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while len(ngram) > 1 and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            ngram_count, context_count = (
                max(corpus_counts[g] - doc_counts[g], 1) for g in (ngram, ngram[:-1])
            )
            log_score += math.log10(ngram_count / context_count)
        log_score += n_backoffs * math.log10(0.4)
        yield doc_id, len(words), n_backoffs, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def test_score_matches_manual_calculation(spark):
    result = score_documents(
        create_corpus_df(spark, ["a b d"]), create_corpus_df(spark, ["a b c", "b d"])
    ).first()
    # "a" is 1 of 5 words, "b" always follows it, and "d" backs off to the shorter context "b".
    assert result.log10_score == pytest.approx(math.log10(1 / 5 * 1 * 0.4 * 1 / 2))
    assert (result.n_words, result.n_backoffs) == (3, 1)


@pytest.mark.parametrize(
    ("order", "bundle_bytes"), [(1, 1 << 22), (3, 10_000), (5, 1 << 22)]
)
def test_leave_one_out_scores_match_reference(spark, order, bundle_bytes):
    rows = [
        *make_edge_case_rows(),
        *[(100 + n, generate_text(n, n)) for n in range(80)],
        (None, "ka lo"),
        (3, "one"),
    ]
    scores_df = score_documents(
        create_corpus_df(spark, rows), order=order, bundle_bytes=bundle_bytes
    )
    assert_rows_equal(scores_df, reference_scores(rows, order))


@pytest.mark.parametrize(
    "other_texts", [[generate_text(500, 7), None, generate_text(500, 8)], []]
)
def test_scores_with_counts_from_separate_corpus(spark, other_texts):
    rows = [(n, generate_text(20 * n, n)) for n in range(9)]
    scores_df = score_documents(
        create_corpus_df(spark, rows), create_corpus_df(spark, other_texts)
    )
    assert_rows_equal(scores_df, reference_scores(rows, other_texts=other_texts))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(create_corpus_df(spark, [])).collect() == []


def test_texts_and_ngrams_are_each_shuffled_once(spark, folders):
    scores_df = score_documents(
        spark.read.parquet(f"{folders['sample']}/documents.parquet")
    )
    scores_df.collect()
    final_plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    exchanges = [
        line
        for line in final_plan.splitlines()
        if "- Exchange shufflepartitionid" in line
    ]
    assert len(exchanges) == 3 and "hashpartitioning" not in final_plan


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_integer_codecs_round_trip(rows):
    values = np.array([value for row in rows for value in sorted(row)], np.int64)
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
    codecs = {parcels.pack: parcels.unpack, parcels.pack_rising: parcels.unpack_rising}
    for pack, unpack in codecs.items():
        actual_values, actual_offsets = unpack(pack(values, offsets))
        assert (actual_values.tolist(), actual_offsets.tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )
