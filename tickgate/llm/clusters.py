"""Cluster duplicates by finding the connected components of duplicate pairs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm.batches import map_batches
from tickgate.operators.components import connected_components

LINKS_PER_TASK = 1 << 20


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def find_clusters(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to ``root``, its component's minimum.

    Each task first reduces a bounded partition of edges to star graphs, so the distributed
    algorithm needs few iterations. ``edges_df`` is evaluated twice. A node absent from the result
    is its own root.
    """

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            endpoints = [
                column.to_numpy() for column in pa.concat_batches(partition).columns
            ]
            yield pa.record_batch(
                list(local_connected_components(*endpoints)), ["node", "root"]
            )

    num_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    pairs_df = edges_df.select(
        F.col("left").cast("bigint"), F.col("right").cast("bigint")
    )
    stars_df = map_batches(
        pairs_df.repartition(num_partitions), build_stars, "node bigint, root bigint"
    )
    return connected_components(stars_df, "node", "root")
