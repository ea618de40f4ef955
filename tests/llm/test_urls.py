"""Tests for URL rules, word segmentation and naive Bayes classification on synthetic URLs."""

import itertools
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import with_conflicting_columns
from tickgate.llm.plans import URL_RULES, filter_urls
from tickgate.llm.segmenting import viterbi_segment, segment_names
from tickgate.llm.urls import UrlClassifier, classify_urls

WORD_COUNTS = {
    "casino": 20,
    "win": 30,
    "now": 50,
    "wine": 10,
    "news": 40,
    "daily": 30,
    "no": 90,
    "w": 1,
}


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    )


def train(spark, examples):
    word_counts_df = create_df(spark, WORD_COUNTS.items(), "word string, count bigint")
    return UrlClassifier.train(
        create_df(spark, examples, "url string, blocked boolean"), word_counts_df
    )


@pytest.fixture(scope="module")
def classifier(spark):
    allowed_examples = [("http://dailynews.test/", False)] * 2
    return train(
        spark,
        [
            ("http://casino-win.test/", True),
            *allowed_examples,
            ("http://now.test/", None),
        ],
    )


@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", max_size=4), st.integers(1, 9)),
)
def test_viterbi_finds_maximum_likelihood_segmentation(name, counts):
    def likelihood(words):
        return math.prod(
            counts[w] / 100 if w in counts else 0.01 ** len(w) / 101 for w in words
        )

    spans = itertools.combinations(range(len(name) + 1), 2)
    known_spans = [
        [start, end, counts[name[start:end]]]
        for start, end in spans
        if name[start:end] in counts
    ]
    separator_patterns = itertools.product(["", " "], repeat=len(name))
    segmentations = [
        "".join(itertools.chain(*zip(name, pattern))).split()
        for pattern in separator_patterns
    ]
    actual = viterbi_segment(name, known_spans, 100)
    assert "".join(actual) == name
    assert math.isclose(likelihood(actual), max(map(likelihood, segmentations)))


def test_segments_names_into_known_words_and_unknown_substrings(spark):
    names_df = create_df(
        spark,
        zip(["wincasinonow", "winenews", "xqzdaily", "", None] * 2),
        "name string",
    )
    segmented_df = segment_names(
        names_df, create_df(spark, WORD_COUNTS.items(), "word string, count bigint")
    )
    assert dict(segmented_df.collect()) == {
        "wincasinonow": ["win", "casino", "now"],
        "winenews": ["wine", "news"],
        "xqzdaily": ["xqz", "daily"],
    }


def test_naive_bayes_blocks_host_with_concatenated_spam_words(spark, classifier):
    classified_df = classify_urls(
        create_pages_df(spark, ["ftp://WinCasinoNow/", "ftp://x/news", None]),
        [],
        classifier,
    )
    # The vocabulary has five words. The blocked URL has three tokens; the allowed URLs have six.
    prior = math.log(2 / 3)
    spam_weight = math.log(1.1 / 3.5) - math.log(0.1 / 6.5)
    news_weight = math.log(0.1 / 3.5) - math.log(2.1 / 6.5)
    expected = [
        (0, "block", prior + 2 * spam_weight),
        (1, "allow", prior + news_weight),
        (2, "allow", prior),
    ]
    assert_rows_equal(classified_df.select("page_id", "verdict", "log_odds"), expected)


def test_applies_longest_rule_matching_host_or_parent_domain(spark, classifier):
    cases = {
        "x://WWW.Example.COM/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#x": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "http://net/fr/\nx://y/": ("net", "/fr/\nx://y/", "net/fr/", "block"),
        "http://internet/fr/": ("internet", "/fr/", None, "allow"),
        "http://casino.com?/": ("casino.com", "", None, "block"),
        "http://É.com:80/": ("É.com:80", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a' * 500_000}": ("a" * 500_000, "", None, "allow"),
    }
    pages_df = create_pages_df(spark, cases)
    classified_df = classify_urls(pages_df.union(pages_df), URL_RULES, classifier).drop(
        "log_odds"
    )
    assert_rows_equal(
        classified_df, [(n, *expected) for n, expected in enumerate(cases.values())] * 2
    )


def test_empty_training_set_allows_urls_and_empty_input_returns_no_rows(spark):
    empty_classifier = train(spark, [])
    assert (
        classify_urls(create_pages_df(spark, ["x://casino/"]), [], empty_classifier)
        .first()
        .verdict
        == "allow"
    )
    assert (
        classify_urls(create_pages_df(spark, []), URL_RULES, empty_classifier).collect()
        == []
    )


def test_blocks_only_spam_hosts_among_sample_pages_without_matching_rule(
    spark, folders
):
    unmatched_rows = (
        filter_urls(spark, folders["sample"]).filter("rule IS NULL").collect()
    )
    spam_flags = [
        any(word in row.host for word in ("casino", "pills", "xxx"))
        for row in unmatched_rows
    ]
    assert [row.verdict == "block" for row in unmatched_rows] == spam_flags and any(
        spam_flags
    )
