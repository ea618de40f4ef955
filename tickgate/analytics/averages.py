"""Average prices, computed directly or incrementally from partial aggregates.

Rows are equally weighted, nulls are ignored per column, and NaN and infinity propagate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.prices import to_cents
from tickgate.schemas import PRICES

PRICE_TOTALS_SCHEMA = "symbol string, bars bigint, " + ", ".join(
    f"sum_{price} double, count_{price} bigint" for price in PRICES
)


def average_columns() -> list[Column]:
    """Return an ``avg_<price>`` aggregate expression for each OHLC column."""
    return [to_cents(F.avg(price)).alias(f"avg_{price}") for price in PRICES]


def average_prices(
    bars: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute the average OHLC prices for each group."""
    return bars.groupBy(*group_cols).agg(*average_columns())


def average_prices_with_count(
    bars: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute the row count (``bars``) and average OHLC prices for each group."""
    return bars.groupBy(*group_cols).agg(F.count("*").alias("bars"), *average_columns())


def total_columns() -> list[Column]:
    """Return ``sum_<price>`` and ``count_<price>`` aggregate expressions for each OHLC column."""
    sums = [F.sum(price).alias(f"sum_{price}") for price in PRICES]
    return sums + [F.count(price).alias(f"count_{price}") for price in PRICES]


def price_totals(bars: DataFrame) -> DataFrame:
    """Compute the sums and counts needed to derive each symbol's average prices."""
    return bars.groupBy("symbol").agg(F.count("*").alias("bars"), *total_columns())


def merge_price_totals(totals: DataFrame) -> DataFrame:
    """Merge partial sums and counts into one row per symbol."""
    total_cols = [
        "bars",
        *[f"{stat}_{price}" for stat in ("sum", "count") for price in PRICES],
    ]
    return totals.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in total_cols]
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Add average price columns derived from the sums and counts."""
    return totals.withColumns(
        {f"avg_{p}": to_cents(F.try_divide(f"sum_{p}", f"count_{p}")) for p in PRICES}
    )
