"""DataFrame helpers for deduplication, joins and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.workspace import materialized


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the max ``order_by`` (nulls lowest, NaN highest).

    The remaining columns break ties, so task retries are deterministic. Using an aggregate rather
    than a window reduces duplicates before the shuffle. ``extra_aggs`` are additional aggregates
    over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    return max_df.select(
        *[
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        ],
        *max_df.columns[len(keys) + 1 :],
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` with one row per key.

    Spark broadcasts ``lookup_df`` if its measured size allows. Otherwise AQE splits the skewed
    partition, but only if no operator before or after the join shares its shuffle. Wrapping the
    join keys in a struct prevents that sharing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keyed_lookup = (
        lookup_df.dropna(subset=keys).withColumn("_key", F.struct(*keys)).drop(*keys)
    )
    return (
        df.withColumn("_key", F.struct(*keys))
        .join(keyed_lookup, "_key", how)
        .drop("_key")
    )


def split_by_size(
    df: DataFrame, keys: Sequence[str], size_expr: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups whose aggregate ``size_expr`` is within ``limit`` and the rest.

    The small groups can then be processed one group at a time. The second result is None if no
    group exceeds the limit. Keys must not be null.
    """
    sizes = df.groupBy(*keys).agg(size_expr.alias("_size"))
    large_keys = materialized(sizes.filter(F.col("_size") > limit).select(*keys))
    if large_keys.isEmpty():
        return df, None
    return join_lookup(df, large_keys, keys, "left_anti"), join_lookup(
        df, large_keys, keys, "left_semi"
    )


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression into each filter, so a parse would
    run once per predicate. Filters can't be pushed through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core, unless it already has at least that many."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)
