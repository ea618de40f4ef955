"""Exponential moving averages over series of any length.

The recurrence is linear, so a block of rows can be averaged as if it started from zero and be
corrected later by what it inherits. Only one summary per block is ever gathered per key.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.operators.series import Series

BLOCK_ROWS = 1_024

# Decimal orders of magnitude: what a block may scale its values by, and the span of a double.
_SCALING_DIGITS = 200
_UNDERFLOW_DIGITS = 324


def add_exponential_averages(
    rows: DataFrame,
    series: Series,
    value: str,
    weights: Mapping[str, float],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a column per entry of ``weights``, each strictly between 0 and 1.

    An average starts at its series' first ``value`` and then moves towards each next one by its
    weight's share of the distance. Keys and values must not be null.
    """
    if not all(0 < weight < 1 for weight in weights.values()):
        raise ValueError("Weights lie strictly between 0 and 1")
    digits_per_row = [-math.log10(1 - weight) for weight in weights.values()]
    block_rows = min(block_rows, int(_SCALING_DIGITS / max(digits_per_row)))
    # Beyond this distance, a row's weight is exactly zero in 64-bit arithmetic.
    horizon = math.ceil(_UNDERFLOW_DIGITS / min(digits_per_row)) + block_rows

    # The join would add these filters to one side only, and its sides would share no shuffle.
    for name in (*series.keys, series.chunk):
        rows = rows.filter(F.col(name).isNotNull())
    blocks = _average_blocks(rows, series, value, weights, block_rows)
    inherited = F.col("_inherited")[F.col("_block")]

    def finished(name: str, weight: float) -> Column:
        average = F.col(name) + inherited[name] * F.pow(1 - weight, "_step")
        # Rounding must not carry an average outside the values seen so far.
        low = F.least("_low", inherited["low"])
        high = F.greatest("_high", inherited["high"])
        return F.greatest(low, F.least(high, average)).alias(name)

    heritage = _compute_initial_states(blocks, series, weights, horizon)
    return blocks.join(heritage, [*series.keys, series.chunk]).select(
        *rows.columns, *[finished(name, weight) for name, weight in weights.items()]
    )


def _average_blocks(
    rows: DataFrame,
    series: Series,
    value: str,
    weights: Mapping[str, float],
    block_rows: int,
) -> DataFrame:
    """Cut chunks into blocks and average each from zero, as a running sum of scaled values."""
    row_no = F.row_number().over(series.within_chunk()) - 1
    placed = rows.withColumns(
        {
            "_value": F.col(value).cast("double"),
            "_block": F.floor(row_no / block_rows).cast("int"),
            "_step": row_no % block_rows + 1,
        }
    )
    so_far = (
        Window.partitionBy(*series.keys, series.chunk, "_block")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = {
        "_low": F.min("_value").over(so_far),
        "_high": F.max("_value").over(so_far),
    }
    for name, weight in weights.items():
        decay = F.pow(1 - weight, "_step")
        columns[name] = F.sum(weight * F.col("_value") / decay).over(so_far) * decay
    return placed.withColumns(columns)


def _compute_initial_states(
    blocks: DataFrame, series: Series, weights: Mapping[str, float], horizon: int
) -> DataFrame:
    """Per chunk, an array of the averages and extremes with which each of its blocks starts."""
    summaries = blocks.groupBy(*series.keys, series.chunk, "_block").agg(
        F.count("*").alias("_rows"),
        F.min_by("_value", "_step").alias("_first"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        *[F.max_by(name, "_step").alias(name) for name in weights],
    )
    in_order = Window.partitionBy(*series.keys).orderBy(series.chunk, "_block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = summaries.withColumns(
        {
            "_start": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
            "_origin": F.first("_first").over(in_order),
            "low": F.min("_low").over(before),
            "high": F.max("_high").over(before),
        }
    )
    in_reach = (
        Window.partitionBy(*series.keys).orderBy("_start").rangeBetween(-horizon, -1)
    )
    placed = placed.withColumn(
        "_past", F.collect_list(F.struct("_rows", *weights)).over(in_reach)
    )

    def carried(name: str, weight: float) -> Column:
        def advance(average: Column, block: Column) -> Column:
            return average * F.pow(1 - weight, block["_rows"]) + block[name]

        return F.aggregate("_past", F.col("_origin"), advance).alias(name)

    start = F.struct(
        "_block", "low", "high", *[carried(*item) for item in weights.items()]
    )
    return placed.groupBy(*series.keys, series.chunk).agg(
        F.sort_array(F.collect_list(start)).alias("_inherited")
    )
