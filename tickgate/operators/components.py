"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains converge in a logarithmic number of iterations, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.operators.rows import join_lookup
from tickgate.workspace import materialized


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the minimum node in its component."""
    edges = materialized(
        input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_forest_of_stars(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_lookup(edges, min_neighbours, "root")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _find_min_neighbours(edges), "node", "inner")
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        child.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node either has exactly one root or appears only as a root."""
    assignments = edges.unionByName(edges.select(F.col("root").alias("node"), "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("torn")
    )
    return conflict_flags.filter("torn").isEmpty()
