"""Dashboard rollups of clean bars by listing attributes and calendar periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.analytics.bars import bar_day
from tickgate.functions.prices import bar_range
from tickgate.functions.times import format_time_of_day, round_down, second_of_day
from tickgate.operators.median import exact_median
from tickgate.workspace import materialized

UNKNOWN = "Unknown"
ALL = "ALL"
HALF_HOUR_SECONDS = 1_800


def weekly_sector_rollup(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute bar count, distinct symbols and mean range by sector and week, with all subtotals.

    Bars are pre-aggregated by symbol and week before the join and the cube's row expansion.
    """
    week_start = F.trunc(bar_day(), "week").alias("week_start")
    per_symbol = bars.groupBy("symbol", week_start).agg(
        F.count("*").alias("bars"), F.sum(bar_range()).alias("ranges")
    )
    cube = (
        per_symbol.join(listings.select("symbol", "sector"), "symbol", "left")
        .fillna({"sector": UNKNOWN})
        .cube("sector", "week_start")
        .agg(
            F.sum("bars").alias("bars"),
            F.count_distinct("symbol").alias("symbols"),
            (F.sum("ranges") / F.sum("bars")).alias("avg_range"),
        )
    )

    def label_dimension(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(ALL)).alias(name)

    by_sector = F.col("sector").isNotNull()
    by_week = F.col("week_start").isNotNull()
    grain = (
        F.when(by_sector & by_week, "sector_week")
        .when(by_sector, "sector")
        .when(by_week, "week")
        .otherwise("total")
    )
    return cube.select(
        grain.alias("grain"),
        label_dimension("sector"),
        label_dimension("week_start"),
        "bars",
        "symbols",
        "avg_range",
    )


def trading_day_profile(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each half-hour bucket's share of a venue's bars and its exact median range."""
    time_bucket = round_down(second_of_day(F.col("bar_time")), HALF_HOUR_SECONDS)
    ranges = bars.select(
        "symbol", time_bucket.alias("slot"), bar_range().alias("range")
    )
    with_venue = ranges.join(listings, "symbol", "left").fillna({"venue": UNKNOWN})
    keys = ["venue", "slot"]
    medians = exact_median(
        materialized(with_venue.select(*keys, "range")), keys, "range"
    )
    return medians.select(
        "venue",
        F.substring(format_time_of_day(F.col("slot")), 1, 5).alias("half_hour"),
        F.col("values").alias("bars"),
        (F.col("values") / F.sum("values").over(Window.partitionBy("venue"))).alias(
            "bar_share"
        ),
        F.col("median").alias("median_range"),
    )
