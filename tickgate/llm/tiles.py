"""Split a search within an arbitrarily large group into tiles of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.llm.arrays import runs

SLICE_COLUMNS = ("resident_slice", "visitor_slice")


def partition_into_tiles(
    df: DataFrame, group_col: str, key_col: str, resides: Column, visits: Column
) -> DataFrame:
    """Repartition and sort by tile, pairing each query slice of a group with each candidate slice.

    ``resides`` selects candidate rows and ``visits`` selects query rows. A row may have both roles;
    ``resident`` is true on its candidate copies. Rows are sliced by the hash of ``key_col``, and
    the ``resident_slices`` and ``visitor_slices`` columns give the slice count for each role.
    """
    roles = F.array(F.when(resides, True), F.when(visits, False))
    tiled_df = df.withColumn("resident", F.explode(roles)).dropna(subset="resident")
    for name, has_role in zip(SLICE_COLUMNS, (F.col("resident"), ~F.col("resident"))):
        slice_count = F.col(f"{name}s")
        hashed_slice = F.array(F.pmod(F.xxhash64(key_col), slice_count))
        all_slices = F.sequence(slice_count * 0, slice_count - 1)
        tiled_df = tiled_df.withColumn(
            name, F.explode(F.when(has_role, hashed_slice).otherwise(all_slices))
        )
    tile_cols = [group_col, *SLICE_COLUMNS]
    tiled_df = tiled_df.drop(*[f"{name}s" for name in SLICE_COLUMNS])
    return tiled_df.repartition(*tile_cols).sortWithinPartitions(*tile_cols, "resident")


def iter_tiles(batch: pa.RecordBatch, group_col: str) -> Iterator[tuple[slice, slice]]:
    """Yield the (query, candidate) row slices of each tile. The batch must hold complete tiles."""
    starts, sizes = runs(
        *[batch[name].to_numpy() for name in (group_col, *SLICE_COLUMNS)]
    )
    candidate_counts = np.add.reduceat(
        batch["resident"].to_numpy(zero_copy_only=False), starts
    )
    for start, candidate_start, end in zip(
        starts, starts + sizes - candidate_counts, starts + sizes
    ):
        yield slice(start, candidate_start), slice(candidate_start, end)
