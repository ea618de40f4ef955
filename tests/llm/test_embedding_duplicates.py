"""Test embedding deduplication by lattice hashing against brute-force cosine similarity."""

import numpy as np
import pytest

from tests.helpers import INF, NAN, assert_rows_equal, create_df
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tickgate.llm.embedding_duplicates import find_embedding_duplicates
from tickgate.llm.lattice import NEIGHBOURS, LatticeHash, nearest_point


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoder_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    nearest = nearest_point(points)
    assert len(NEIGHBOURS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all()
    assert (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


def test_lattice_cells_are_independent_of_batching():
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(50, 64)))
    unbatched_cells = np.vstack(
        [LatticeHash().cells(vector[None], 3) for vector in vectors]
    )
    assert (unbatched_cells == LatticeHash().cells(vectors, 3)).all()


@pytest.mark.parametrize("tile_side", [16, 256])
def test_matches_brute_force_with_dense_clusters_duplicates_and_labels(
    spark, tile_side
):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(60, 64)))
    near_duplicates = rotate_vectors(
        centroids[[0] * 150 + [1] * 5 + [2] * 2], 0.995, rng
    )
    vectors = np.vstack(
        [centroids, near_duplicates, near_duplicates[:20], 3 * centroids[5:9]]
    )[rng.permutation(241)]
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]
    embeddings_df = embeddings(
        spark, list(zip(range(241), vectors.tolist(), labels.tolist()))
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, tile_side=tile_side), expected
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(1000, 64)))
    vectors = [
        originals,
        rotate_vectors(originals[:500], 0.9301, rng),
        rotate_vectors(originals[500:], 0.9299, rng),
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(np.vstack(vectors).tolist())]
    duplicates = (
        find_embedding_duplicates(embeddings(spark, rows)).filter("NOT kept").collect()
    )
    assert all(
        1000 <= row.vec_id < 1500 and row.component_id == row.vec_id - 1000
        for row in duplicates
    )
    assert len(duplicates) >= 0.98 * 500


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [(30, [1e300, 2e300], 0), (31, [1e-300, 2e-300], 0), (31, None, 0)]
    rows += [(32, [1.0, 2.0, 0.0], 0)]
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 32]]
    expected = [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    assert_rows_equal(find_embedding_duplicates(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
