"""Test that the collision rate of fingerprint samples matches generalised Jaccard similarity."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import INF, NAN, create_df
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tickgate.llm.fingerprints import (
    SAMPLES,
    fingerprint_documents,
    fingerprint_terms,
    fingerprint_similarity,
)

TERM_SCHEMA = "pair int, side int, term string, weight double"


def mean_similarity(fingerprints_df, pair_key):
    pairs_df = fingerprints_df.groupBy(pair_key).agg(
        F.min("fingerprint"), F.max("fingerprint")
    )
    return (
        pairs_df.toDF("pair", "a", "b")
        .agg(F.avg(fingerprint_similarity("a", "b")))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1.0], [4.0]),
        ([0.02, 3.5, 700.0], [0.05, 0.0, 500.0]),
        ([1.0] * 9 + [0.0], [0.0] + [1.0] * 9),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(spark, first, second):
    rows = [
        (pair, side, f"{pair}-{term}", weight)
        for pair in range(400)
        for side, weights in enumerate([first, second])
        for term, weight in enumerate(weights)
    ]
    fingerprints_df = fingerprint_terms(
        create_df(spark, rows, TERM_SCHEMA), ["pair", "side"]
    )
    expected = sum(map(min, first, second)) / sum(map(max, first, second))
    four_sigma = 2 / (400 * SAMPLES) ** 0.5
    assert mean_similarity(fingerprints_df, "pair") == pytest.approx(
        expected, abs=four_sigma
    )


def test_words_are_weighted_by_term_frequency(spark):
    texts = []
    for n in range(300):
        words = [f"a{n}"] * 6 + [f"B{n}"] * 2 + [f"c{n}"]
        texts += [" ".join(random.Random(n).sample(words, 9)), f"\ta{n} b{n}\n d{n} "]
    fingerprints_df = fingerprint_documents(create_corpus_df(spark, texts))
    assert mean_similarity(
        fingerprints_df, F.floor(F.col("doc_id") / 2)
    ) == pytest.approx(0.2, abs=0.02)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (None, "one"), (3, "one")]
    fingerprints = dict(fingerprint_documents(create_corpus_df(spark, rows)).collect())
    assert set(fingerprints) == {doc_id for doc_id, _ in rows}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[4] == fingerprints[None]
    )
    assert fingerprints[8] == fingerprints[9] and len(set(fingerprints.values())) == 7
    assert fingerprint_documents(create_corpus_df(spark, [])).collect() == []


def test_ignores_null_non_finite_and_non_positive_weights(spark):
    invalid_rows = [(0, 1, "b", weight) for weight in (None, NAN, INF, 0.0, -1.0)]
    terms_df = create_df(
        spark,
        [(0, 0, "a", 2.0), (0, 1, "a", 2.0), (0, 1, "a", 1.0), *invalid_rows],
        TERM_SCHEMA,
    )
    assert mean_similarity(fingerprint_terms(terms_df, ["pair", "side"]), "pair") == 1


def test_plan_has_no_python_udfs_or_sort_aggregates(spark):
    fingerprints_df = fingerprint_documents(create_corpus_df(spark, ["a"]))
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "SortAggregate")
    )
    assert plan.count("Exchange") <= 1
