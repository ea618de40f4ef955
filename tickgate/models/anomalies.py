"""Score incoming bars for anomalies against per-symbol baselines.

The static validation rules miss a tenfold price, an extreme swing or a close far outside the bar's
range. This module computes several metrics per bar and compares each with its historical median
and spread. Both are based on quantiles, so they are robust to bad prints in the stored data.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickgate.analytics.estimates import QUANTILE_ACCURACY
from tickgate.functions.prices import has_valid_prices
from tickgate.operators.rows import join_lookup
from tickgate.schemas import PRICES
from tickgate.workspace import materialized

THRESHOLD = 8.0

# Weight of the market-wide prior in each symbol's baseline, as an equivalent number of bars.
MARKET_WEIGHT = 10

# Minimum spread per metric. Prices drift, so the level needs more tolerance than history suggests.
MIN_SPREADS = {"level": 0.1, "range": 0.001, "move": 0.001, "overshoot": 0.0001}

# The width of a normal distribution's central 90% interval, in standard deviations.
_NORMAL_90_INTERVAL_WIDTH = 3.29


def build_metric_columns() -> dict[str, Column]:
    """Build a valid bar's price level, range, move and overshoot (open or close out of range)."""
    log_max = F.log(F.greatest(*PRICES))
    log_min = F.log(F.least(*PRICES))
    return {
        "level": F.log("close"),
        "range": F.log("high") - F.log("low"),
        "move": F.log("close") - F.log("open"),
        "overshoot": (log_max - F.log("high")) + (F.log("low") - log_min),
    }


class Baselines(NamedTuple):
    """Per-symbol and market-wide (``centre``, ``spread``) statistics for each metric."""

    symbols: DataFrame
    market: Row | None


def fit_baselines(bars: DataFrame) -> Baselines:
    """Compute baselines from valid bars, along with each symbol's bar count, ``history``."""
    baseline_cols = []
    for name, metric in build_metric_columns().items():
        quantiles = F.percentile_approx(metric, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
        spread = F.greatest(
            (quantiles[2] - quantiles[0]) / _NORMAL_90_INTERVAL_WIDTH,
            F.lit(MIN_SPREADS[name]),
        )
        baseline_cols.append(
            F.struct(quantiles[1].alias("centre"), spread.alias("spread")).alias(name)
        )
    is_market = (F.grouping("symbol") == 1).alias("is_market")
    bar_count = F.count("*").alias("history")
    baselines_df = materialized(
        bars.rollup("symbol").agg(is_market, bar_count, *baseline_cols)
    )
    return Baselines(
        baselines_df.filter("NOT is_market"), baselines_df.filter("is_market").first()
    )


def score_bars(
    bars: DataFrame, baselines: Baselines, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the ``anomaly_score``, ``reason`` and ``is_anomaly`` columns.

    The score is the largest absolute robust z-score across the metrics, and the reason names that
    metric. Except for the price level, a symbol's baseline is shrunk towards the market's, less so
    as its history grows. The score is null for 'bad_prices' (always an anomaly) and 'no_history'
    (the whole store is empty). ``bars`` may be a streaming DataFrame.
    """
    bar_count = F.zeroifnull("history")

    def get_baseline(name: str, statistic: str) -> Column:
        symbol_value = F.col(name)[statistic]
        if name == "level" or baselines.market is None:
            return symbol_value
        weighted_sum = (
            bar_count * F.zeroifnull(symbol_value)
            + MARKET_WEIGHT * baselines.market[name][statistic]
        )
        return weighted_sum / (bar_count + MARKET_WEIGHT)

    deviations = [
        F.struct(
            (
                F.abs(metric - get_baseline(name, "centre"))
                / get_baseline(name, "spread")
            ).alias("score"),
            F.lit(name).alias("reason"),
        )
        for name, metric in build_metric_columns().items()
    ]
    is_valid = F.coalesce(has_valid_prices(), F.lit(False))
    score = F.col("worst.score")
    reason = F.when(~is_valid, "bad_prices").when(score.isNull(), "no_history")
    return (
        join_lookup(bars, baselines.symbols, "symbol")
        .withColumn("worst", F.when(is_valid, F.greatest(*deviations)))
        .select(
            *bars.columns,
            score.alias("anomaly_score"),
            reason.otherwise(F.col("worst.reason")).alias("reason"),
            F.coalesce(score > threshold, ~is_valid).alias("is_anomaly"),
        )
    )
