"""Risk metrics per symbol, computed over the full history of clean bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.analytics.bars import BAR_SERIES, bar_returns, with_returns
from tickgate.functions.prices import relative_change
from tickgate.operators.clipping import compute_sigma_clip_limits
from tickgate.operators.median import exact_median
from tickgate.workspace import materialized


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each symbol's total return, volatility and maximum drawdown.

    Bars are pre-aggregated by week. The maximum drawdown either occurs within one week or runs
    from an earlier week's peak to a later week's lowest close.
    """
    window = Window.partitionBy("symbol").orderBy("week")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_peak = F.max("peak").over(window.rowsBetween(Window.unboundedPreceding, -1))
    num_returns = F.col("returns")
    mean = F.col("mean")
    overall_mean = F.try_divide(
        F.sum(num_returns * mean).over(full_window),
        F.sum(num_returns).over(full_window),
    )
    weekly = _weekly_risk(bars).withColumns(
        {
            "offset": mean - overall_mean,
            "long_fall": _drawdown(
                prior_peak, F.col("lowest.close"), F.col("lowest.bar_time")
            ),
        }
    )
    sum_of_squares = F.sum(num_returns * (F.col("variance") + F.col("offset") ** 2))
    max_drawdown = F.min(F.least("fall", "long_fall"))
    return weekly.groupBy("symbol").agg(
        F.sum("bars").alias("bars"),
        relative_change(F.min_by("first", "week"), F.max_by("last", "week")).alias(
            "total_return"
        ),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(num_returns) - 1)).alias(
            "volatility"
        ),
        F.coalesce(-max_drawdown["change"], F.lit(0.0)).alias("max_drawdown"),
        max_drawdown["bar_time"].alias("trough_time"),
    )


def return_limits(bars: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Compute per-symbol return alert limits, sigma-clipped to exclude spikes and bad prints."""
    limits = compute_sigma_clip_limits(
        bar_returns(bars), BAR_SERIES, "bar_return", num_stddevs
    )
    return limits.withColumnsRenamed(
        {"total": "total_returns", "kept": "kept_returns", "passes": "rounds"}
    )


def market_betas(bars: DataFrame, min_observations: int = 30) -> DataFrame:
    """Compute each symbol's beta and R-squared against the median return of all symbols."""
    returns = materialized(bar_returns(bars).drop("week"))
    market_returns = exact_median(returns, ["bar_time"], "bar_return").select(
        "bar_time", "median"
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    slope = F.when(
        has_variance("bar_return"), F.regr_slope("bar_return", "median")
    ).otherwise(0.0)
    r_squared = F.when(
        has_variance("bar_return"),
        F.least(F.regr_r2("bar_return", "median"), F.lit(1.0)),
    )
    return (
        returns.join(materialized(market_returns), "bar_time")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_variance("median"), slope).alias("beta"),
            F.when(has_variance("median"), r_squared).alias("r_squared"),
        )
        .filter(F.col("observations") >= min_observations)
    )


def _weekly_risk(bars: DataFrame) -> DataFrame:
    running_window = BAR_SERIES.within_chunk().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closes = with_returns(bars.select("symbol", "bar_time", "close"))
    drawdown = _drawdown(
        F.max("close").over(running_window), F.col("close"), F.col("bar_time")
    )
    return (
        closes.withColumn("fall", drawdown)
        .groupBy("symbol", "week")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("close", "bar_time").alias("first"),
            F.max_by("close", "bar_time").alias("last"),
            F.max("close").alias("peak"),
            F.min(F.struct("close", "bar_time")).alias("lowest"),
            F.min("fall").alias("fall"),
            F.count("bar_return").alias("returns"),
            F.avg("bar_return").alias("mean"),
            F.var_pop("bar_return").alias("variance"),
        )
    )


def _drawdown(peak: Column, close: Column, bar_time: Column) -> Column:
    """Return a ``(change, bar_time)`` struct if ``close`` is below ``peak``, otherwise null.

    The minimum struct is the largest drawdown, with ties broken by earliest time.
    """
    return F.when(
        close < peak,
        F.struct(
            relative_change(peak, close).alias("change"), bar_time.alias("bar_time")
        ),
    )
