"""Near-duplicate embedding detection using lattice LSH and exact cosine similarity.

Identical vectors are deduplicated first. Candidate generation shuffles only cell keys, and vectors
are joined back only for cells that can contain a candidate pair. Each cell is searched in tiles of
bounded size. A tile emits per-vector link counts and star edges instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm.arrays import to_list_array
from tickgate.llm.batches import map_batches, rebatch_by_group
from tickgate.llm.clusters import find_clusters, local_connected_components
from tickgate.llm.lattice import LatticeHash
from tickgate.llm.tiles import SLICE_COLUMNS, partition_into_tiles, iter_tiles
from tickgate.operators.rows import keep_max_per_key, join_lookup, ensure_parallelism
from tickgate.workspace import materialized

THRESHOLD = 0.93
TILE_SIDE = 256

_BATCH_ROWS = 2048
_HASHED_VECTOR_SCHEMA = "node bigint, family bigint, keys array<bigint>"


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    hashing: LatticeHash = LatticeHash(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine
    similarity is at least ``threshold``. There are no false positives. The default hashing has over
    99% recall at 0.93 and finds nearly all closer pairs. A component's ID is its lowest ``vec_id``.

    An ``embedding`` that is null or zero, has a null or non-finite element, or has a null label
    is never linked. Rows with the same ``vec_id`` are deduplicated by keeping the maximum, and rows
    with a null ``vec_id`` are dropped.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    content = F.when(is_valid, F.struct("label", "embedding")).alias("content")
    rows = embeddings.select(F.col("vec_id").cast("bigint"), content).dropna(
        subset="vec_id"
    )
    rows = keep_max_per_key(rows, ["vec_id"], ["content"])

    grouped = rows.dropna().groupBy("content")
    distinct = materialized(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    vectors = distinct.select("node", "copies", "content.*")
    tiles = _build_tiles(_build_probes(vectors, hashing), vectors, tile_side)
    search = partial(_search_tiles, hashing, threshold)
    matches = materialized(
        map_batches(tiles, search, "node bigint, root bigint, links bigint")
    )

    edges = (
        matches.filter("root < node")
        .select("root", "node")
        .distinct()
        .toDF("left", "right")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_clusters(materialized(edges))
    clustered = distinct.join(degrees, "node", "left").join(roots, "node", "left")
    component = F.coalesce("root", "node", "vec_id")
    return join_lookup(rows, clustered, "content").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows of each embedding dimension and their vectors as a rescaled float64 matrix."""
    dims = pc.list_value_length(batch["embedding"]).to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        vectors = (
            rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_probes(vectors: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return one row per vector, ``table`` and probed ``cell``; ``is_own`` marks its own cell."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                for rows, matrix in _group_by_dimension(
                    batch.slice(start, _BATCH_ROWS)
                ):
                    normalized = _normalize_vectors(matrix)
                    keys = np.hstack(
                        [hashing.cells(normalized, n) for n in range(hashing.tables)]
                    )
                    yield rows.drop_columns("embedding").append_column(
                        "keys", to_list_array(keys)
                    )

    family = F.xxhash64("label", F.size("embedding")).alias("family")
    rows = ensure_parallelism(vectors.select("node", family, "embedding"))
    hashed = materialized(map_batches(rows, hash_vectors, _HASHED_VECTOR_SCHEMA))
    table = F.floor(F.col("place") / (hashing.probes + 1))
    return hashed.select(
        "node", "family", F.posexplode("keys").alias("place", "key")
    ).select(
        "node",
        table.cast("int").alias("table"),
        F.xxhash64("family", table, "key").alias("cell"),
        (F.col("place") % (hashing.probes + 1) == 0).alias("is_own"),
    )


def _build_tiles(probes: DataFrame, vectors: DataFrame, tile_side: int) -> DataFrame:
    """Partition each cell into tiles that pair a slice of query vectors with one of indexed vectors.

    Queries (visitors) only match indexed vectors (residents) with higher IDs, so cells without such
    a pair are pruned.
    """
    cells = probes.groupBy("cell").agg(
        F.ceil(F.count_if("is_own") / tile_side).alias("resident_slices"),
        F.ceil(F.count("*") / tile_side).alias("visitor_slices"),
        (F.min("node") < F.max(F.when(F.col("is_own"), F.col("node")))).alias(
            "promising"
        ),
    )
    candidates = join_lookup(probes, cells.filter("promising"), "cell", "inner").join(
        vectors, "node"
    )
    return partition_into_tiles(
        candidates, "cell", "node", resides=F.col("is_own"), visits=F.lit(True)
    )


def _search_tiles(
    hashing: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["cell", *SLICE_COLUMNS], _BATCH_ROWS):
        for rows, vectors in _group_by_dimension(batch):
            nodes = rows["node"].to_numpy()
            copy_counts = rows["copies"].to_numpy()
            pairs = _find_similar_pairs(rows, vectors, threshold)
            pairs = pairs[:, nodes[pairs[0]] < nodes[pairs[1]]]
            pairs = _deduplicate_pairs_across_tables(
                pairs, _normalize_vectors(vectors), rows["table"].to_numpy(), hashing
            )
            linked_nodes, roots = local_connected_components(*nodes[pairs])
            indices = np.searchsorted(linked_nodes, nodes[pairs].ravel())
            link_counts = np.bincount(indices, copy_counts[pairs[::-1]].ravel()).astype(
                np.int64
            )
            yield pa.record_batch(
                [linked_nodes, roots, link_counts], ["node", "root", "links"]
            )


def _find_similar_pairs(
    rows: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return (query, indexed) row pairs that share a tile and label and meet the cosine threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    matches = []
    for queries, indexed in iter_tiles(rows, "cell"):
        dot_products = vectors[queries] @ vectors[indexed].T
        is_similar = dot_products / (norms[queries, None] * norms[indexed]) >= threshold
        matches.append(np.argwhere(is_similar) + (queries.start, indexed.start))
    pairs = np.concatenate(matches).T
    labels = rows["label"].dictionary_encode().indices.to_numpy()
    return pairs[:, labels[pairs[0]] == labels[pairs[1]]]


def _deduplicate_pairs_across_tables(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    tables: np.ndarray,
    hashing: LatticeHash,
) -> np.ndarray:
    """Drop pairs that also collide in an earlier hash table, so each link is counted once."""
    unique_pairs = []
    for table in range(hashing.tables):
        in_table = tables[pairs[0]] == table
        unique_pairs.append(pairs[:, in_table])
        if not (pairs := pairs[:, ~in_table]).size:
            break
        row_indices = np.flatnonzero(np.bincount(pairs.ravel()))
        cells = np.zeros((len(unit_vectors), hashing.probes + 1), np.int64)
        cells[row_indices] = hashing.cells(unit_vectors[row_indices], table)
        pairs = pairs[:, (cells[pairs[0]] != cells[pairs[1], :1]).all(axis=1)]
    return np.hstack(unique_pairs)
