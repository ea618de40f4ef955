"""Technical indicators and alerts over each symbol's clean bars, spanning gaps and sessions."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickgate.analytics.bars import BAR_SERIES, bar_returns, with_week
from tickgate.operators.smoothing import add_exponential_averages

SPIKE_ALERT_SCHEMA = "symbol string, bar_time timestamp_ntz, bar_return double, baseline double, direction string"


def bollinger_bands(
    bars: DataFrame, window_size: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over ``window_size`` closes; null until the window is full."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - window_size, 0)
        has_full_window = F.row_number().over(window) >= window_size
        return {
            "moving_avg": F.when(has_full_window, F.avg("close").over(rolling_window)),
            "width": num_stddevs * F.stddev_pop("close").over(rolling_window),
        }

    closes = with_week(bars.select("symbol", "bar_time", "close"))
    return BAR_SERIES.look_back(closes, window_size - 1, rolling_stats).select(
        "symbol",
        "bar_time",
        "close",
        "moving_avg",
        (F.col("moving_avg") + F.col("width")).alias("upper_band"),
        (F.col("moving_avg") - F.col("width")).alias("lower_band"),
    )


def price_trend(bars: DataFrame, fast_span: int = 12, slow_span: int = 26) -> DataFrame:
    """Compute fast and slow exponential moving averages of the close over the full history."""
    alphas = {"ema_fast": 2 / (fast_span + 1), "ema_slow": 2 / (slow_span + 1)}
    closes = with_week(bars.select("symbol", "bar_time", "close"))
    smoothed = add_exponential_averages(closes, BAR_SERIES, "close", alphas)
    return smoothed.select("symbol", "bar_time", *alphas)


def detect_price_spikes(
    bars: DataFrame,
    min_abs_return: float = 0.01,
    factor: float = 5.0,
    lookback: int = 20,
) -> DataFrame:
    """Find returns of magnitude at least ``min_abs_return`` and above ``factor`` times baseline.

    The ``baseline`` is the mean absolute value of the previous ``lookback`` returns. No alert is
    emitted until that many are available.
    """
    abs_return = F.abs("bar_return")
    is_candidate = abs_return >= min_abs_return

    def rolling_baseline(window: WindowSpec) -> dict[str, Column]:
        has_full_window = F.row_number().over(window) > lookback
        mean_abs_return = F.avg(abs_return).over(window.rowsBetween(-lookback, -1))
        return {"baseline": F.when(is_candidate & has_full_window, mean_abs_return)}

    is_spike = is_candidate & (abs_return > factor * F.col("baseline"))
    spikes = BAR_SERIES.look_back(
        bar_returns(bars),
        lookback,
        rolling_baseline,
        where=is_spike,
        candidate=is_candidate,
    )
    direction = (
        F.when(F.col("bar_return") > 0, "up").otherwise("down").alias("direction")
    )
    return spikes.select("symbol", "bar_time", "bar_return", "baseline", direction)
