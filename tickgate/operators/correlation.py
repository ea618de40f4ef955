"""Correlation matrices for groups of time series with missing values.

A self-join would produce a row per pair *and timestamp*. Instead, each group's matrix is split
into tiles of about ``block_members`` squared cells, and each task computes one tile for one time
chunk using matrix products. Tasks emit only a few summary statistics per cell, and a group of any
size is distributed over as many tasks as it has tiles.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.operators.rows import join_lookup

BLOCK_MEMBERS = 128

_CELL_KEYS = ("group_id", "member_a", "member_b")
_STAT_COLUMNS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
# A difference below this fraction of its operands is unreliable due to catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-3

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_correlation_matrices(
    chunks: DataFrame, members: DataFrame, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Compute pairwise Pearson correlations within each group, over each pair's shared timestamps.

    ``members`` maps each string ``member`` to one bigint ``group_id``. ``chunks`` has one row per
    ``member`` and time chunk (``stretch``), with a bounded ``points`` array of (``time``,
    ``value``) structs. The result has ``member_a`` < ``member_b``, the count of ``shared``
    timestamps, and a ``correlation`` that is null if either series is constant over them.
    """
    sizes = members.groupBy("group_id").agg(
        F.ceil(F.count("*") / block_members).alias("blocks")
    )
    block_assignments = join_lookup(members, sizes, "group_id", "inner").withColumn(
        "block", F.pmod(F.xxhash64("member"), F.col("blocks"))
    )
    tiles = (
        join_lookup(chunks, block_assignments, "member", "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"top": F.least("block", "other"), "side": F.greatest("block", "other")}
        )
        .select("group_id", "top", "side", "stretch", "member", "block", "points")
    )
    stats_schema = ", ".join(f"{name} double" for name in _STAT_COLUMNS)
    return _merge_stats(
        tiles.groupBy("group_id", "top", "side", "stretch").applyInArrow(
            _compute_tile_stats,
            f"group_id bigint, member_a string, member_b string, {stats_schema}",
        )
    )


def _compute_tile_stats(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("member")
    points = tile["points"].combine_chunks()
    flat = points.flatten()
    times, columns = np.unique(flat.field("time").to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(times)), np.nan)
    matrix[points.value_parent_indices().to_numpy(), columns] = flat.field(
        "value"
    ).to_numpy()

    blocks = tile["block"].to_numpy()
    on_diagonal = tile["top"][0] == tile["side"][0]
    valid_mask = np.isfinite(matrix).astype(float)
    in_tile = on_diagonal | (blocks[:, None] != blocks)
    idx_a, idx_b = np.nonzero(np.triu(valid_mask @ valid_mask.T, 1) * in_tile)
    members = [tile["member"].take(idx_a), tile["member"].take(idx_b)]
    columns = [
        tile["group_id"].take(idx_a),
        *members,
        *_compute_cell_stats(matrix, idx_a, idx_b),
    ]
    return pa.table(columns, names=[*_CELL_KEYS, *_STAT_COLUMNS])


def _compute_cell_stats(
    matrix: np.ndarray, idx_a: np.ndarray, idx_b: np.ndarray
) -> np.ndarray:
    """Compute ``_STAT_COLUMNS`` for the given pairs of rows, where NaN marks a missing value.

    A few matrix products cover all pairs. If either series is nearly constant over the shared
    timestamps, cancellation loses too much precision, so that cell is recomputed separately.
    """
    valid_mask = np.isfinite(matrix).astype(float)
    medians = np.nanmedian(matrix, axis=1)
    offsets = np.nan_to_num(matrix - medians[:, None])
    row_idx = np.stack([idx_a, idx_b])
    col_idx = np.stack([idx_b, idx_a])
    n = (valid_mask @ valid_mask.T)[idx_a, idx_b]
    mean_offsets = (offsets @ valid_mask.T)[row_idx, col_idx] / n
    raw_sum_squares = (np.square(offsets) @ valid_mask.T)[row_idx, col_idx]
    sum_squares = raw_sum_squares - n * mean_offsets**2
    products = (offsets @ offsets.T)[idx_a, idx_b] - n * mean_offsets.prod(axis=0)
    stats = np.vstack([n, medians[row_idx] + mean_offsets, sum_squares, products])
    unstable = np.flatnonzero(
        (sum_squares < _MIN_VARIANCE_RATIO * raw_sum_squares).any(axis=0)
    )
    for start in range(0, len(unstable), len(matrix)):
        cells = unstable[start : start + len(matrix)]
        stats[:, cells] = _compute_stable_stats(
            matrix[idx_a[cells]], matrix[idx_b[cells]]
        )
    return stats


def _compute_stable_stats(values_a: np.ndarray, values_b: np.ndarray) -> np.ndarray:
    """Compute ``_STAT_COLUMNS`` for corresponding rows of ``values_a`` and ``values_b``.

    Each series is shifted by its first shared value, so a constant series yields exact zeros.
    """
    shared = np.isfinite(values_a) & np.isfinite(values_b)
    n = shared.sum(axis=1)
    first_shared = (np.arange(len(shared)), shared.argmax(axis=1))
    origin_a = values_a[first_shared]
    origin_b = values_b[first_shared]
    a = np.where(shared, values_a - origin_a[:, None], 0.0)
    b = np.where(shared, values_b - origin_b[:, None], 0.0)
    shift_a = a.sum(axis=1) / n
    shift_b = b.sum(axis=1) / n
    squares_a = np.einsum("ij,ij->i", a, a) - n * shift_a**2
    squares_b = np.einsum("ij,ij->i", b, b) - n * shift_b**2
    products = np.einsum("ij,ij->i", a, b) - n * shift_a * shift_b
    return np.stack(
        [n, origin_a + shift_a, origin_b + shift_b, squares_a, squares_b, products]
    )


def _merge_stats(stats: DataFrame) -> DataFrame:
    """Compute each cell's correlation by combining within-chunk and between-chunk variation."""
    cell_window = Window.partitionBy(*_CELL_KEYS)
    n = F.col("n")

    def centre(name: str) -> Column:
        return F.col(name) - F.sum(n * F.col(name)).over(cell_window) / F.sum(n).over(
            cell_window
        )

    def compute_centred_norm(side: str) -> Column:
        varies = (F.max(f"squares_{side}") > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )
        sum_squares = F.sum(F.col(f"squares_{side}") + n * F.col(f"offset_{side}") ** 2)
        return F.when(varies, F.sqrt(sum_squares))

    merged_df = (
        stats.withColumns({"offset_a": centre("mean_a"), "offset_b": centre("mean_b")})
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum(n).cast("bigint").alias("shared"),
            F.try_divide(
                F.sum(F.col("products") + n * F.col("offset_a") * F.col("offset_b")),
                compute_centred_norm("a") * compute_centred_norm("b"),
            ).alias("correlation"),
        )
    )
    correlation = F.col("correlation")
    clamped = F.when(F.abs(correlation) > 1, F.sign(correlation)).otherwise(correlation)
    return merged_df.withColumn("correlation", clamped)
