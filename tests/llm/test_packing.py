"""Test bin-packing local search and document reconstruction from packed sequences."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpora import (
    BYTE_BPE,
    create_corpus_df,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tickgate.llm.bin_search import best_fit, improve_packing
from tickgate.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces


def sorted_bin_totals(bins):
    return sorted(map(sum, bins), reverse=True)


@pytest.mark.parametrize(
    ("bins", "after"),
    [
        pytest.param([[12], [8], [19]], [20, 19], id="a move"),
        pytest.param(
            [[11, 7], [9, 6], [14], [14], [14]], [20, 20, 14, 14, 7], id="one for one"
        ),
        pytest.param(
            [[11, 4, 4], [9, 6], [14], [14], [14]], [20, 20, 18, 18], id="two for one"
        ),
    ],
)
def test_moves_and_swaps_fill_bins(bins, after):
    assert sorted_bin_totals(improve_packing(bins, 20)) == after


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(0)
    lengths = [rng.randint(520, 900) for _ in range(1500)]
    initial_bins = best_fit(lengths, 2048)
    lower_bound = math.ceil(sum(lengths) / 2048)
    assert len(improve_packing(initial_bins, 2048)) - lower_bound < 0.75 * (
        len(initial_bins) - lower_bound
    )


@given(st.lists(st.integers(1, 30), max_size=80))
def test_local_search_preserves_items_and_never_worsens_packing(lengths):
    initial_bins = best_fit(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(item for items in bins for item in items) == sorted(lengths)
    assert all(0 < load <= 30 for load in sorted_bin_totals(bins)) and len(bins) <= len(
        initial_bins
    )
    assert sum(load**2 for load in sorted_bin_totals(bins)) >= sum(
        load**2 for load in sorted_bin_totals(initial_bins)
    )


def test_packing_preserves_documents_and_splits_only_at_capacity(spark):
    rows = [
        *make_edge_case_rows(),
        *[(100 + n, generate_text(n, n)) for n in range(200)],
        (99, " a" * 511),
    ]
    pieces_df = tokenize_into_pieces(
        create_corpus_df(spark, rows), BYTE_BPE, end_id=0, capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, pool_pieces=300)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 256
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    expected = [
        [*ids, 0] for ids in reference_token_ids(BYTE_BPE, [text for _, text in rows])
    ]
    assert [tokens_by_doc[doc_id] for doc_id, _ in rows] == expected
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) <= 256 and sum(lengths) == sum(map(len, expected))
    assert len(lengths) <= 1.02 * sum(lengths) / 256


def test_handles_duplicate_null_and_empty_pieces_and_conflicting_columns(spark):
    rows = [
        (1, 0, 5, "a", 9),
        (1, 0, 5, "a", 9),
        (None, None, 10, "b", 9),
        (2, 0, None, "c", 9),
    ]
    pieces_df = create_df(
        spark, rows, "doc_id bigint, piece int, length int, pool string, offset int"
    )
    packed_df = pack_pieces(pieces_df, capacity=10).select("doc_id", "pool", "offset")
    assert_rows_equal(packed_df, [(1, "a", 0), (1, "a", 5), (None, "b", 0)])


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_corpus_df(spark, []), BYTE_BPE, 0)
        ).collect()
        == []
    )
