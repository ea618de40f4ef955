"""Bar cleaning and return calculation, the basis for all time-series metrics.

Stored data includes replays, corrections, malformed dates and invalid prices. Clean bars are
deduplicated to one row per symbol and second, so a symbol has at most 604,800 rows per week
regardless of reloads. Windows are therefore partitioned by week to bound their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.prices import relative_change, has_valid_prices
from tickgate.functions.times import (
    BAR_SECONDS,
    WEEK_SECONDS,
    epoch_seconds,
    parse_time,
    round_down,
)
from tickgate.operators.rows import keep_max_per_key, with_computed
from tickgate.operators.series import Series
from tickgate.schemas import PRICES

BAR_SERIES = Series(keys=["symbol"], order=["bar_time"], chunk="week")

# Deduplication keeps the most recently loaded version of a bar, with prices as tie-breakers.
PRICE_ORDER = ("close", "open", "high", "low")
LOAD_ORDER = ("loaded_at", *PRICE_ORDER)


def parse_bar_times(bars: DataFrame) -> DataFrame:
    """Strictly parse ``date`` into ``bar_time`` and drop rows that fail to parse."""
    parsed = with_computed(bars, "bar_time", parse_time(F.col("date")))
    return parsed.filter(F.col("bar_time").isNotNull())


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid date and finite, positive OHLC prices, adding ``bar_time``."""
    return parse_bar_times(bars.filter(has_valid_prices()))


def get_latest_versions(
    valid_bars: DataFrame, price_cols: Sequence[str] = PRICES, by_symbol: bool = False
) -> DataFrame:
    """Return ``price_cols`` from the most recently loaded row per ``symbol`` and ``bar_time``.

    Spark can't prune tie-breaker columns, so request only the prices you need. With ``by_symbol``,
    rows are clustered by symbol within each task, which improves shuffle compression.
    """
    # Tie-breakers after the last requested price column can't affect the output, so omit them.
    order_cols = LOAD_ORDER[: max(map(LOAD_ORDER.index, price_cols), default=0) + 1]
    # Spark sorts faster with a high-cardinality leading key, such as a hash of the other keys.
    hashed = valid_bars.withColumn("digest", F.hash("symbol", "bar_time"))
    keys = ["symbol", "bar_time"] if by_symbol else ["digest", "symbol", "bar_time"]
    latest = keep_max_per_key(hashed.select(*keys, *order_cols), keys, order_cols)
    return latest.select("symbol", "bar_time", *price_cols)


def clean_bars(
    stocks: DataFrame, price_cols: Sequence[str] = PRICES, by_symbol: bool = False
) -> DataFrame:
    """Drop invalid bars and deduplicate the rest with :func:`get_latest_versions`.

    The result contains ``symbol``, ``bar_time`` and the columns in ``price_cols``.
    """
    return get_latest_versions(filter_valid_bars(stocks), price_cols, by_symbol)


def bar_day() -> Column:
    """Return the calendar date of ``bar_time``."""
    return F.col("bar_time").cast("date").alias("bar_day")


def with_week(bars: DataFrame) -> DataFrame:
    """Add ``week``, the chunk column of ``BAR_SERIES``."""
    return bars.withColumn("week", _week())


def with_previous_bar(bars: DataFrame, *cols: str) -> DataFrame:
    """Add ``week`` and ``previous_<name>`` columns from the bar exactly five minutes earlier.

    Bars in the last five minutes of a week are replicated into the next week's partition, so a
    single window is enough.
    """
    interval = f"INTERVAL {BAR_SECONDS} SECONDS PRECEDING"
    frame = f"PARTITION BY symbol, week ORDER BY bar_time RANGE BETWEEN {interval} AND {interval}"
    weeks = F.sequence(_week(), _week(BAR_SECONDS), F.lit(WEEK_SECONDS).cast("bigint"))
    return (
        bars.withColumn("week", F.explode(weeks))
        .withColumns(
            {f"previous_{name}": F.expr(f"max({name}) OVER ({frame})") for name in cols}
        )
        .filter(F.col("week") == _week())
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``week`` and ``bar_return``, the five-minute close-to-close return (null after a gap)."""
    lagged = with_previous_bar(bars, "close")
    return lagged.withColumn(
        "bar_return", relative_change(F.col("previous_close"), F.col("close"))
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Compute returns for clean bars, dropping those with no bar five minutes earlier."""
    returns = with_returns(bars).filter(F.col("previous_close").isNotNull())
    return returns.select("symbol", "week", "bar_time", "bar_return")


def _week(offset_seconds: int = 0) -> Column:
    return round_down(epoch_seconds(F.col("bar_time")) + offset_seconds, WEEK_SECONDS)
