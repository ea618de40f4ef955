"""Iterative sigma clipping: remove outliers from each group until convergence.

Groups whose value count fits in one task are clipped locally, with all iterations in that task.
Larger groups are clipped with repeated distributed aggregations. The two paths sum in different
orders, so they share one rounding tolerance, and a value exactly on a limit is kept by both.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.operators.rows import split_by_size
from tickgate.operators.series import Series
from tickgate.workspace import materialized

VALUES_PER_TASK = 500_000

# Well above the relative error of a long sum, and well below the spacing of float32 prices.
_ROUNDING_TOLERANCE = 1e-11

_LIMITS_SCHEMA = (
    "total bigint, kept bigint, passes int, lower_limit double, upper_limit double"
)
_LIMITS_ARROW_TYPE = pa.struct(
    {
        "total": pa.int64(),
        "kept": pa.int64(),
        "passes": pa.int32(),
        "lower_limit": pa.float64(),
        "upper_limit": pa.float64(),
    }
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_sigma_clip_limits(
    df: DataFrame,
    series: Series,
    value_col: str,
    num_stddevs: float,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute the sigma clipping limits of each series.

    Each pass removes all finite values more than ``num_stddevs`` population standard deviations
    from the mean of the remaining values. The result has the ``total`` and ``kept`` value counts,
    the number of ``passes`` that removed values, and the limits of the final pass.
    """
    if num_stddevs <= 1:
        raise ValueError("Clipping at one deviation or less could remove every value")
    keys = list(series.keys)
    chunks = materialized(
        df.dropna(subset=value_col)
        .groupBy(*keys, series.chunk)
        .agg(F.collect_list(F.col(value_col).cast("double")).alias("_values"))
    )
    small_df, large_df = split_by_size(
        chunks, keys, F.sum(F.size("_values")), values_per_task
    )

    def clip(groups: pa.Array) -> pa.Array:
        return _clip_groups(groups, num_stddevs)

    limits = (
        small_df.groupBy(*keys)
        .agg(F.flatten(F.collect_list("_values")).alias("_values"))
        .select(*keys, F.arrow_udf(clip, _LIMITS_SCHEMA)("_values").alias("_limits"))
        .select(*keys, "_limits.*")
    )
    if large_df is not None:
        for converged_df in _clip_by_aggregates(large_df, keys, num_stddevs):
            limits = limits.unionByName(converged_df.select(*limits.columns))
    return limits


def _compute_limits[Number](
    mean: Number, stddev: Number, num_stddevs: float
) -> tuple[Number, Number]:
    """Return the inclusive lower and upper clipping limits, as scalars or columns."""
    margin = (
        num_stddevs * stddev * (1 + _ROUNDING_TOLERANCE)
        + (mean * mean) ** 0.5 * _ROUNDING_TOLERANCE / 1000
    )
    return mean - margin, mean + margin


def _clip_groups(groups: pa.Array, num_stddevs: float) -> pa.Array:
    results = []
    for group in groups:
        values = np.sort(group.values.to_numpy())
        passes = 0
        while True:
            # Clamp so that the mean of identical values is exact despite rounding in their sum.
            mean = np.clip(values.mean(), values[0], values[-1])
            lower, upper = _compute_limits(
                mean, math.sqrt(np.square(values - mean).mean()), num_stddevs
            )
            within_limits = (values >= lower) & (values <= upper)
            if within_limits.all():
                break
            values, passes = values[within_limits], passes + 1
        results.append((len(group), len(values), passes, lower, upper))
    return pa.array(results, _LIMITS_ARROW_TYPE)


def _clip_by_aggregates(
    chunks: DataFrame, keys: list[str], num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the groups that converge in each pass. Retained values always form an interval."""
    pending_df = materialized(
        chunks.groupBy(*keys)
        .agg(F.sum(F.size("_values")).alias("total"))
        .withColumns(
            {"passes": F.lit(0), "_low": F.lit(-math.inf), "_high": F.lit(math.inf)}
        )
    )
    mean = F.greatest(F.min("_value"), F.least(F.max("_value"), F.avg("_value")))
    lower, upper = _compute_limits(mean, F.stddev_pop("_value"), num_stddevs)
    converged = (F.col("_low") >= F.col("lower_limit")) & (
        F.col("_high") <= F.col("upper_limit")
    )
    while not pending_df.isEmpty():
        pass_stats = materialized(
            chunks.join(pending_df, keys)
            .withColumn("_value", F.explode("_values"))
            .filter(F.col("_value").between(F.col("_low"), F.col("_high")))
            .groupBy(*keys, "total", "passes")
            .agg(
                F.count("*").alias("kept"),
                F.min("_value").alias("_low"),
                F.max("_value").alias("_high"),
                lower.alias("lower_limit"),
                upper.alias("upper_limit"),
            )
        )
        yield pass_stats.filter(converged)
        pending_df = pass_stats.filter(~converged).select(
            *keys,
            "total",
            (F.col("passes") + 1).alias("passes"),
            F.greatest("_low", "lower_limit").alias("_low"),
            F.least("_high", "upper_limit").alias("_high"),
        )
