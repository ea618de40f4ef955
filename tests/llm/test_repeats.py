"""Test suffix arrays against naive sorting, and substring deduplication against a sliding-window scan."""

import itertools
import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, generate_text
from tickgate.llm.arrays import lengths_to_offsets
from tickgate.llm.repeats import remove_duplicate_spans, deduplicate_text
from tickgate.llm.suffix_array import build_suffix_arrays


def reference_remove_repeats(rows, width=50):
    def sort_key(row):
        return row[0] is None, row[0]

    seen_windows = set()
    for _, group in itertools.groupby(sorted(rows, key=sort_key), sort_key):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            duplicate_mask = np.zeros(len(data), bool)
            for start in range(len(data) - width + 1):
                group_windows.add(window := data[start : start + width])
                if window in seen_windows:
                    duplicate_mask[start : start + width] = True
            spans = np.flatnonzero(
                np.diff(duplicate_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
            yield doc_id, len(data), int(duplicate_mask.sum()), [
                *map(tuple, spans.tolist())
            ], retained_bytes
        seen_windows |= group_windows


def assert_matches_reference(spark, rows, **options):
    result_df = remove_duplicate_spans(create_corpus_df(spark, rows), **options)
    assert_rows_equal(
        result_df, reference_remove_repeats(rows, options.get("width", 50))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 3, 256]), max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    texts = [[*text, 0] for text in texts]
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets.tolist())
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.concatenate(texts).astype(np.uint16), offsets).tolist()
        == expected
    )


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = string.ascii_letters[:50]
    texts = [f"1{passage}1", f"2{passage}2", f"3{passage[:49]}3"]
    result_df = remove_duplicate_spans(create_corpus_df(spark, texts)).select(
        "doc_id", "n_removed", "kept"
    )
    assert_rows_equal(
        result_df,
        [(0, 0, texts[0].encode()), (1, 50, b"22"), (2, 0, texts[2].encode())],
    )


def test_edge_case_rows_match_reference(spark):
    duplicate = generate_text(60, 4)
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            (50, duplicate),
            (50, duplicate),
            (None, duplicate),
            (60, "a" * 70),
        ],
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(30)
    assert_matches_reference(
        spark, [(1, text[:40]), (2, text[40:80]), (3, text), (4, text), (5, text)]
    )


@pytest.mark.parametrize(
    ("width", "bundle_bytes"), [(50, 1 << 22), (50, 8000), (8, 30_000), (133, 30_000)]
)
def test_removes_rare_frequent_and_partial_duplicates(spark, width, bundle_bytes):
    rng = random.Random(width)
    boilerplate = generate_text(12, 100)
    base_text = generate_text(120, 101)
    texts = [
        f"{generate_text(8, n)} {boilerplate} {generate_text(8, -n)}"
        for n in range(300)
    ] + [base_text] * 40
    for _ in range(100):
        start = rng.randrange(300)
        edit_pos = rng.randrange(300, 600)
        texts.append(base_text[start:edit_pos] + "#" + base_text[edit_pos:])
    texts += [generate_text(100, 200 + n // 2)[n:] for n in range(40)]
    texts += ["ab" * n for n in range(20, 90, 7)]
    rng.shuffle(texts)
    assert_matches_reference(
        spark, list(enumerate(texts)), width=width, bundle_bytes=bundle_bytes
    )


@pytest.mark.parametrize("short_runs", [0, 150])
def test_long_periodic_texts_produce_only_small_blocks(spark, short_runs):
    texts = [f"{'a' * (50 + n)} {n}" for n in range(short_runs)]
    texts += [
        "a" * 1_000_000,
        "b" + "a" * 900_000,
        "tick " * 90_000,
        "tick " * 20,
        generate_text(9) * 5000,
    ]
    assert_matches_reference(spark, list(enumerate([*texts, generate_text(9) * 3000])))


def test_sample_documents_match_reference(spark, folders):
    docs_df = spark.read.parquet(f"{folders['sample']}/documents.parquet")
    assert_matches_reference(
        spark, [tuple(row) for row in docs_df.select("doc_id", "text").collect()]
    )


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    # "é" and "è" share their first UTF-8 byte, so the duplicate span ends mid-character.
    passage = "x" + generate_text(30)
    docs_df = create_corpus_df(
        spark, [f"{passage}é", f"kept{passage}èend", passage, None, ""]
    )
    deduplicated_df = deduplicate_text(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(0, f"{passage}é"), (1, "keptend"), (3, None), (4, "")]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input_and_rejects_width_below_minimum(spark):
    assert remove_duplicate_spans(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_duplicate_spans(create_corpus_df(spark, []), width=7)
