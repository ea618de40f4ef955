"""Plans that compute market analytics from stored bars."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.analytics import candles, indicators, peers, risk, rollups
from tickgate.analytics.averages import average_prices
from tickgate.plans.run import PlanRun


def symbol_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average open, high, low and close per symbol over all stored rows."""
    return average_prices(PlanRun(spark, data_dir).read("stocks"))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A candle per symbol and day, with the change since its previous trading day."""
    return candles.build_daily_candles(PlanRun(spark, data_dir).clean_bars())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each trading day."""
    run = PlanRun(spark, data_dir)
    return candles.top_movers(run.clean_bars(), run.read("listings"))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close on a five-minute grid to align charts and comparisons."""
    return candles.forward_fill_prices(PlanRun(spark, data_dir).clean_bars())


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands on close prices, at two standard deviations."""
    return indicators.bollinger_bands(PlanRun(spark, data_dir).clean_bars())


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages of close prices."""
    return indicators.price_trend(PlanRun(spark, data_dir).clean_bars())


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for price moves that are both large and unusual for the symbol."""
    run = PlanRun(spark, data_dir)
    alerts = run.table("alerts", indicators.SPIKE_ALERT_SCHEMA)
    alerts.replace(
        indicators.detect_price_spikes(run.clean_bars(["close"], by_symbol=True))
    )
    return alerts.read()


def symbol_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown per symbol."""
    return risk.risk_summary(PlanRun(spark, data_dir).clean_bars())


def clipped_return_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert thresholds from each symbol's returns after iteratively removing outliers."""
    return risk.return_limits(PlanRun(spark, data_dir).clean_bars())


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta and goodness of fit."""
    return risk.market_betas(PlanRun(spark, data_dir).clean_bars())


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of five-minute returns within each industry."""
    run = PlanRun(spark, data_dir)
    return peers.industry_correlations(run.clean_bars(), run.read("listings"))


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of the peer correlation graph."""
    run = PlanRun(spark, data_dir)
    return peers.cluster_correlated_symbols(run.clean_bars(), run.read("listings"))


def sector_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage and price swing by sector and week, with subtotals and a grand total."""
    run = PlanRun(spark, data_dir)
    return rollups.weekly_sector_rollup(run.clean_bars(), run.read("listings"))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and median swing by exchange and half hour to show both intraday peaks."""
    run = PlanRun(spark, data_dir)
    return rollups.trading_day_profile(run.clean_bars(), run.read("listings"))
