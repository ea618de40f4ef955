"""Per-symbol feed audits: disallowed symbols, gaps, freshness and flat prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.analytics.bars import BAR_SERIES, with_week
from tickgate.functions.text import normalize_symbol
from tickgate.functions.times import (
    BAR_SECONDS,
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    parse_time,
    round_down,
    seconds_between,
)
from tickgate.operators.rows import join_lookup, with_computed
from tickgate.schemas import PRICES
from tickgate.workspace import materialized


def find_disallowed_symbols(
    staged: DataFrame, allowed: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return symbols missing from the allow-list, with blocked batch counts and suggested fixes.

    ``sole_batches`` counts batches with no other disallowed symbol. ``suggestion`` is the allowed
    symbol that a misspelling normalizes to; ``listed`` flags a known company that could be allowed.
    """
    batch_counts = staged.dropna(subset="symbol").groupBy("batch_id", "symbol").count()
    disallowed = materialized(
        join_lookup(batch_counts, allowed.select("symbol"), "symbol", "left_anti")
    )
    totals = disallowed.groupBy("symbol").agg(
        F.sum("count").alias("bars"), F.count("*").alias("batches")
    )
    sole_batch_counts = (
        disallowed.groupBy("batch_id")
        .agg(F.count("*").alias("symbols"), F.min("symbol").alias("symbol"))
        .filter("symbols = 1")
        .groupBy("symbol")
        .agg(F.count("*").alias("sole_batches"))
    )
    suggestions = allowed.select(F.col("symbol").alias("suggestion")).distinct()
    return (
        totals.join(sole_batch_counts, "symbol", "left")
        .join(listings.select("symbol", F.lit(True).alias("listed")), "symbol", "left")
        .join(
            suggestions,
            normalize_symbol(F.col("symbol")) == F.col("suggestion"),
            "left",
        )
        .fillna({"sole_batches": 0, "listed": False})
        .select("symbol", "bars", "batches", "sole_batches", "suggestion", "listed")
    )


def find_bar_gaps(stocks: DataFrame) -> DataFrame:
    """Return the ranges of missing five-minute bars between two bars of the same symbol and day."""
    timestamped = with_computed(
        stocks, "second", epoch_seconds(parse_time(F.col("date")))
    )
    # A day has 288 five-minute intervals, so each set stays small regardless of duplicates.
    daily_times = (
        timestamped.filter(F.col("second") % BAR_SECONDS == 0)
        .groupBy("symbol", round_down(F.col("second"), DAY_SECONDS))
        .agg(F.sort_array(F.collect_set("second")).alias("marks"))
    )
    candidate_gaps = F.zip_with(
        "marks",
        F.slice("marks", 2, F.size("marks")),
        lambda bar_time, next_time: F.struct(
            (bar_time + BAR_SECONDS).alias("first"),
            (next_time - BAR_SECONDS).alias("last"),
        ),
    )
    gaps = daily_times.select(
        "symbol", F.inline(F.filter(candidate_gaps, lambda g: g["first"] <= g["last"]))
    )
    return gaps.select(
        "symbol",
        from_epoch_seconds(F.col("first")).alias("gap_start"),
        from_epoch_seconds(F.col("last")).alias("gap_end"),
        ((F.col("last") - F.col("first")) / BAR_SECONDS + 1)
        .cast("bigint")
        .alias("missing_bars"),
    )


def compute_freshness(
    stocks: DataFrame,
    tracked_symbols: DataFrame,
    stale_after_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Compute how far each tracked symbol's latest bar lags behind the latest bar in the store."""
    latest_per_symbol = materialized(
        stocks.groupBy("symbol").agg(
            F.max(parse_time(F.col("date"))).alias("last_bar_time"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    max_bar_time = latest_per_symbol.select(F.max("last_bar_time")).scalar()
    status = (
        F.when(F.col("last_bar_time").isNull(), "never")
        .when(F.col("seconds_behind") > stale_after_seconds, "stale")
        .otherwise("fresh")
    )
    return (
        tracked_symbols.select("symbol")
        .distinct()
        .join(latest_per_symbol, "symbol", "left")
        .withColumn(
            "seconds_behind", seconds_between(F.col("last_bar_time"), max_bar_time)
        )
        .withColumn("status", status)
    )


def find_flat_price_runs(bars: DataFrame, min_bars: int = 4) -> DataFrame:
    """Find runs of clean bars whose OHLC prices all equal one value, even across gaps and days."""
    flat_price = F.when(F.least(*PRICES) == F.greatest(*PRICES), F.col("close"))
    prices = with_week(bars.select("symbol", "bar_time", flat_price.alias("price")))
    runs = BAR_SERIES.runs(prices, "price")
    return runs.filter(
        F.col("price").isNotNull() & (F.col("run_rows") >= min_bars)
    ).select(
        "symbol",
        F.col("run_first").alias("start_time"),
        F.col("run_last").alias("end_time"),
        F.col("run_rows").alias("bars"),
        "price",
    )
