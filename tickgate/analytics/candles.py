"""Resampling of clean bars: OHLC candles, daily top movers and a forward-filled price grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.analytics.bars import bar_day
from tickgate.functions.prices import relative_change
from tickgate.functions.times import (
    BAR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    round_down,
)


def build_candles(bars: DataFrame, period: Column | str) -> DataFrame:
    """Aggregate bars into one OHLC candle per symbol and ``period``."""
    return bars.groupBy("symbol", period).agg(
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.count("*").alias("bars"),
    )


def build_daily_candles(bars: DataFrame) -> DataFrame:
    """Build daily candles with ``day_change``, the return since the symbol's prior trading day."""
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol").orderBy("bar_day")
    )
    return build_candles(bars, bar_day()).withColumn(
        "day_change", relative_change(previous_close, F.col("close"))
    )


def top_movers(bars: DataFrame, listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close return.

    Spark also applies the limit on ``place`` within each task, which avoids shuffling all of a
    day's symbols to one partition.
    """
    day_return = relative_change(F.col("open"), F.col("close"))
    side = F.when(day_return > 0, "gainer").otherwise("loser")
    rank_window = Window.partitionBy("bar_day", "side").orderBy(
        F.abs("day_return").desc(), "symbol"
    )
    return (
        build_candles(bars, bar_day())
        .filter(day_return != 0)
        .select("bar_day", "symbol", side.alias("side"), day_return.alias("day_return"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(listings.select("symbol", "company"), "symbol", "left")
        .select("bar_day", "side", "place", "symbol", "company", "day_return")
    )


def forward_fill_prices(bars: DataFrame) -> DataFrame:
    """Forward-fill closes onto a five-minute grid between each day's first and last bar.

    Each bar is exploded into the grid points before the next bar, which avoids a calendar join.
    """
    second = F.col("second")
    next_second = F.lead(second).over(
        Window.partitionBy("symbol", "bar_day").orderBy(second)
    )
    intervals = bars.select(
        "symbol", "close", bar_day(), epoch_seconds(F.col("bar_time")).alias("second")
    ).withColumns(
        {
            "first_mark": round_down(second + (BAR_SECONDS - 1), BAR_SECONDS),
            "valid_until": F.coalesce(next_second - 1, second),
        }
    )
    grid_points = F.sequence(
        "first_mark", "valid_until", F.lit(BAR_SECONDS).cast("bigint")
    )
    return (
        intervals.filter(F.col("first_mark") <= F.col("valid_until"))
        .withColumn("mark", F.explode(grid_points))
        .select(
            "symbol",
            from_epoch_seconds(F.col("mark")).alias("grid_time"),
            "close",
            (F.col("mark") - second).alias("age_seconds"),
        )
    )
