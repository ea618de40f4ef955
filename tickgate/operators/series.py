"""Ordered per-key computations that avoid collecting a key's whole series in one task.

Each series is split into consecutive chunks of bounded size: by calendar period where that bounds
the row count (such as a week of a symbol's clean bars), and otherwise by range partitioning.
Window functions run within each chunk, and only the few boundary rows are shuffled again by key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgate.workspace import materialized


@dataclass(frozen=True)
class Series:
    """The partitioning and ordering of rows that form one series per ``keys``.

    ``order`` must be unique within a series, and ``chunk`` must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: str

    def cut_into_ranges(self, df: DataFrame) -> DataFrame:
        """Add the chunk column by range partitioning.

        Use this when no calendar period bounds the row count, e.g. when rows can share a timestamp.
        A chunk is a series' rows in one range partition, so it fits in a task by construction. The
        result is materialized because Spark would sample different ranges on each evaluation.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialized(
            partitioned_df.withColumn(self.chunk, F.spark_partition_id())
        )

    def within_chunk(self) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and chunk."""
        return Window.partitionBy(*self.keys, self.chunk).orderBy(*self.order)

    def look_back(
        self,
        df: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        where: Column | None = None,
        candidate: Column | bool = True,
    ) -> DataFrame:
        """Add window columns from ``build_columns`` that read at most ``max_lag`` preceding rows.

        This is equivalent to one window over the whole series. Only a chunk's first ``max_lag``
        rows read across its boundary, and they only need earlier chunks' last ``max_lag`` rows.

        For a selective filter, pass ``where`` so that chunks are read once instead of twice. It may
        reference the window columns, which must then not replace existing ones. ``candidate`` is
        any part of that filter that doesn't depend on them, and avoids shuffling the first rows of
        most chunks.
        """
        chunk_window = self.within_chunk()
        flagged_df = df.withColumns(
            {
                "_head": F.row_number().over(chunk_window) <= max_lag,
                "_tail": F.lead(F.lit(1), max_lag).over(chunk_window).isNull(),
            }
        )
        if where is not None:
            return self._picked(flagged_df, build_columns, where, candidate).drop(
                "_head", "_tail"
            )
        interior_df = flagged_df.withColumns(build_columns(chunk_window)).filter(
            "NOT _head"
        )
        head_df = (
            flagged_df.filter("_head OR _tail")
            .withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
            .filter("_head")
        )
        return interior_df.unionByName(head_df).drop("_head", "_tail")

    def with_previous(self, df: DataFrame, *cols: str) -> DataFrame:
        """Add ``previous``, a struct of ``cols`` from the preceding row (null in the first row)."""
        return self.look_back(
            df, 1, lambda w: {"previous": F.lag(F.struct(*cols)).over(w)}
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a 1-based ``row_no`` and ``following``, a struct of the next row's order columns.

        ``df`` is read twice, so it should be a table or materialized.
        """
        chunk_key = [*self.keys, self.chunk]
        sort_key = F.struct(*self.order)
        series_window = Window.partitionBy(*self.keys).orderBy(self.chunk)
        chunk_offsets = (
            df.groupBy(*chunk_key)
            .agg(F.count("*").alias("_rows"), F.min(sort_key).alias("_first"))
            .select(
                *chunk_key,
                (F.sum("_rows").over(series_window) - F.col("_rows")).alias("_before"),
                F.lead("_first").over(series_window).alias("_next"),
            )
        )
        chunk_window = self.within_chunk()
        return df.join(chunk_offsets, chunk_key).select(
            *df.columns,
            (F.col("_before") + F.row_number().over(chunk_window)).alias("row_no"),
            F.coalesce(F.lead(sort_key).over(chunk_window), "_next").alias("following"),
        )

    def runs(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return one row per maximal run of consecutive equal ``value_col`` values, nulls included.

        Besides the keys and the value, the result has ``run_first`` and ``run_last`` (values of the
        single order column), ``run_rows`` and ``next_first`` (the start of the next run, if any).
        """
        (order_col,) = self.order
        single_row_runs = df.withColumns(
            {
                "run_first": F.col(order_col),
                "run_last": F.col(order_col),
                "run_rows": F.lit(1),
                "next_first": F.lit(None),
            }
        )
        chunk_runs = _merge_adjacent_runs(
            single_row_runs, [*self.keys, self.chunk], value_col
        )
        # A chunk's first and last runs may cross its boundaries, but never merge with each other.
        is_boundary = (F.col("_run") == 1) | F.col("next_first").isNull()
        merged_df = _merge_adjacent_runs(
            chunk_runs.filter(is_boundary), self.keys, value_col, F.col("_run") > 1
        )
        return merged_df.unionByName(
            chunk_runs.filter(~is_boundary).drop(self.chunk)
        ).drop("_run")

    def _picked(
        self,
        flagged_df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        where: Column,
        candidate: Column | bool,
    ) -> DataFrame:
        """Run a filtered lookback in one pass over boundary rows and matching interior rows."""
        chunk_window = self.within_chunk()
        is_head = F.col("_head")
        full_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_boundary = F.col("_tail") | (
            is_head & F.bool_or(is_head & candidate).over(full_window)
        )
        filtered_df = (
            flagged_df.withColumns(
                {**build_columns(chunk_window), "_edge": is_boundary}
            ).filter(F.col("_edge") | where)
            # Keep interior rows partitioned by chunk so only a series' boundary rows share a task.
            .withColumn("_apart", F.when(~F.col("_edge"), F.col(self.chunk)))
        )
        exprs = build_columns(
            Window.partitionBy(*self.keys, "_apart").orderBy(*self.order)
        )
        corrected = {
            name: F.when(is_head, exprs[name]).otherwise(F.col(name)) for name in exprs
        }
        return filtered_df.withColumns(corrected).filter(where).drop("_edge", "_apart")


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    force_new_run: Column | bool = False,
) -> DataFrame:
    """Merge adjacent runs with equal values, and number the merged runs in ``_run``."""
    window = Window.partitionBy(*keys).orderBy("run_first")
    value_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    flagged_df = runs.withColumns(
        {
            "_starts": (F.row_number().over(window) == 1)
            | value_changed
            | force_new_run,
            "next_first": F.coalesce("next_first", F.lead("run_first").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("_run", F.count_if("_starts").over(running_window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            F.sum("run_rows").alias("run_rows"),
            F.max_by("next_first", "run_first").alias("next_first"),
        )
    )
