"""Test MinHash near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import random
import re
from functools import partial

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    create_corpus_df,
    reference_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tickgate.llm import clusters, near_duplicates, sketches
from tickgate.llm.batches import map_texts
from tickgate.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def reference_duplicate_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if 0 < 4 * len(left) <= 5 * len(right) and 0 < 4 * len(right) <= 5 * len(left)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_clusters_transitively_at_80_percent_similarity(spark):
    spans = [(0, 90), (10, 100), (20, 110), (31, 121)]
    clusters_df = find_near_duplicates(
        create_corpus_df(spark, [numbered_words(*span) for span in spans]), width=1
    )
    assert_rows_equal(
        clusters_df,
        [(0, 90, 0, True), (1, 90, 0, False), (2, 90, 0, False), (3, 90, 3, True)],
    )


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_rows_match_reference(spark, width):
    rows = [
        *make_edge_case_rows(),
        (20, "É"),
        (21, "é"),
        (22, "a\x0bb"),
        (23, "A b"),
        (24, "a b"),
    ]
    assert_rows_equal(
        find_near_duplicates(create_corpus_df(spark, rows), width),
        reference_duplicate_groups(rows, width),
    )


def test_finds_all_near_threshold_matches_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_MEMBERS", 16)
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 40)
    # Each document has one near-duplicate; the other candidates in its buckets just miss the threshold.
    common_prefix = numbered_words(0, 60)
    starts = range(100, 12_000, 100)
    texts = [
        f"{common_prefix} {numbered_words(n, n + suffix_len)}"
        for n in starts
        for suffix_len in (9, 22)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(create_corpus_df(spark, rows), 2),
        reference_duplicate_groups(rows, 2),
    )


def test_sample_documents_match_reference(spark, folders):
    docs_df = spark.read.parquet(f"{folders['sample']}/documents.parquet")
    expected = reference_duplicate_groups(docs_df.select("doc_id", "text").collect(), 2)
    assert_rows_equal(find_near_duplicates(docs_df, 2), expected)


def test_odd_sketch_estimates_high_similarity_accurately(spark):
    starts = [1000 * pair + shift for pair in range(100) for shift in (0, 10)]
    texts = [numbered_words(start, start + 190) for start in starts]
    sketches_df = map_texts(
        create_corpus_df(spark, texts),
        partial(sketches.sketch, width=1),
        sketches.SKETCH_SCHEMA,
    )
    sketch_batch = sketches.Outlines.of(sketches_df.orderBy("doc_id").toArrow())
    estimates = sketch_batch.similarity(np.arange(0, 200, 2), np.arange(1, 200, 2))
    assert estimates.mean() == pytest.approx(0.9, abs=0.007)
    assert estimates.std() < 0.026
    assert estimates.min() > sketches.similarity_lower_bound(0.9)


def test_deduplication_preserves_columns_and_rows_with_null_id_or_text(spark):
    text = generate_text(50)
    docs_df = create_corpus_df(
        spark, [(2, text), (1, text), (1, text), (None, text), (3, None), (4, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (1,), (None,), (3,), (4,)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).collect() == []


def test_long_chain_forms_one_cluster_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 100)
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = create_df(
        spark, list(itertools.pairwise(nodes)), "left bigint, right bigint"
    )
    assert_rows_equal(clusters.find_clusters(edges_df), [(node, 0) for node in nodes])
