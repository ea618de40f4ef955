"""Exact medians for groups of any size.

Spark's built-in ``median`` collects a group's values in one task. Here, a large group's search
range is first narrowed with histograms, which aggregate before the shuffle, until the remaining
median candidates are few enough to sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.workspace import materialized

SORT_LIMIT = 100_000
HISTOGRAM_BINS = 4_096


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Return the count (``values``) and ``median`` of each group with non-null ``keys``.

    ``value_col`` must be finite. For an even count the median is the mean of the middle two values.
    ``df`` is read several times, so it should be a table or materialized.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value"))
    brackets = materialized(
        values.groupBy(*keys).agg(
            F.count("*").alias("values"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            F.lit(0).cast("bigint").alias("_below"),
            F.count("*").alias("_candidates"),
        )
    )
    is_unresolved = (F.col("_candidates") > 0) & (F.col("_low") < F.col("_high"))
    exceeds_limit = is_unresolved & (F.col("_candidates") > sort_limit)
    histogram_bin = F.width_bucket("_value", "_low", "_high", F.lit(HISTOGRAM_BINS))
    while not brackets.filter(exceeds_limit).isEmpty():
        narrowed_df = _narrow_brackets(
            values, brackets.filter(exceeds_limit), keys, histogram_bin
        )
        brackets = materialized(
            brackets.filter(~exceeds_limit).unionByName(narrowed_df)
        )
    bounds = brackets.filter(~is_unresolved).unionByName(
        _narrow_brackets(values, brackets.filter(is_unresolved), keys, F.col("_value"))
    )
    return bounds.select(
        *keys, "values", ((F.col("_low") + F.col("_high")) / 2).alias("median")
    )


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Narrow each bracket (search range) to the bin that contains its group's median.

    If the two middle values fall in different bins, they are the lower bin's maximum and the upper
    bin's minimum. They then become the bracket's bounds, with no candidates left.
    """
    bins = (
        values.join(brackets, list(keys))
        .filter(F.col("_value").between(F.col("_low"), F.col("_high")))
        .groupBy(*keys, "values", "_below", bin_expr.alias("_bin"))
        .agg(
            F.count("*").alias("_n"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )
    last_rank = F.col("_below") + F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_bin")
    )
    median_bins = (
        bins.withColumn("_through", last_rank)
        .withColumn("_before", F.col("_through") - F.col("_n"))
        .filter(F.col("values").between(2 * F.col("_before"), 2 * F.col("_through")))
    )
    is_single_bin = F.count("*") == 1
    return median_bins.groupBy(*keys, "values").agg(
        F.when(is_single_bin, F.min("_min")).otherwise(F.min("_max")).alias("_low"),
        F.when(is_single_bin, F.max("_max")).otherwise(F.max("_min")).alias("_high"),
        F.min("_before").alias("_below"),
        F.when(is_single_bin, F.sum("_n")).otherwise(0).alias("_candidates"),
    )
