"""Low-cost approximate aggregations using sketches whose size is independent of row count."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.analytics.bars import parse_bar_times
from tickgate.analytics.rollups import ALL
from tickgate.functions.prices import is_finite
from tickgate.functions.times import seconds_between

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Sized to keep a symbol's count error within 10% of the heavy-hitter threshold.
SKETCH_SLOTS_PER_HEAVY_SYMBOL = 30


def estimate_distinct_counts(stocks: DataFrame) -> DataFrame:
    """Estimate distinct ids, bars and symbols per load date, and overall by merging sketches."""
    hashes = {
        "approx_ids": F.when(F.col("id").isNotNull(), F.xxhash64("id")),
        "approx_bars": F.xxhash64("symbol", "date"),
        "approx_symbols": F.xxhash64("symbol"),
    }
    daily = stocks.groupBy(F.col("loaded_at").cast("date").alias("day")).agg(
        F.count("*").alias("total_rows"),
        *[
            F.hll_sketch_agg(h, DISTINCT_SKETCH_BITS).alias(name)
            for name, h in hashes.items()
        ],
    )
    overall = daily.agg(
        F.lit(ALL).alias("day"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        *[F.hll_union_agg(name).alias(name) for name in hashes],
    )
    sketches = daily.withColumn("day", F.col("day").cast("string")).unionByName(overall)
    return sketches.select(
        F.col("day").alias("load_day"),
        "total_rows",
        *[F.hll_sketch_estimate(name).alias(name) for name in hashes],
    )


def close_quantiles(stocks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each symbol's finite closes."""
    percentiles = {"close_p05": 0.05, "close_p50": 0.5, "close_p95": 0.95}
    return (
        stocks.filter(is_finite(F.col("close")))
        .groupBy("symbol")
        .agg(F.count("*").alias("closes"), *quantiles("close", percentiles))
    )


def ingest_latency(bars: DataFrame, triggers: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles, in seconds from a bar's time to its first trigger."""
    triggered_at = F.col("triggered_at")
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        parse_bar_times(bars)
        .join(triggers, "batch_id")
        .groupBy("symbol", "bar_time")
        .agg(F.min(triggered_at).alias("triggered_at"))
        .withColumn("delay", seconds_between(F.col("bar_time"), triggered_at))
        .groupBy(triggered_at.cast("date").alias("trigger_day"))
        .agg(
            F.count("*").alias("bars"),
            F.max("delay").alias("max_seconds"),
            *quantiles("delay", percentiles),
        )
    )


def find_heavy_hitters(bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols with roughly ``min_share`` or more of a day's messages, with estimated counts.

    The threshold is 25% below ``min_share`` so that sketch error can't cause false negatives.
    """
    threshold = 0.75 * min_share
    max_tracked = math.ceil(SKETCH_SLOTS_PER_HEAVY_SYMBOL / min_share)
    daily = bars.groupBy(F.col("sent_at").cast("date").alias("sent_day")).agg(
        F.count("*").alias("day_messages"),
        F.expr(
            f"approx_top_k(symbol, {math.ceil(2 / min_share)}, {max_tracked})"
        ).alias("top"),
    )
    return (
        daily.select(
            "sent_day",
            "day_messages",
            F.inline("top").alias("symbol", "approx_messages"),
        )
        .filter(F.col("approx_messages") >= threshold * F.col("day_messages"))
        .select("sent_day", "symbol", "day_messages", "approx_messages")
    )


def quantiles(column: str, percentiles: Mapping[str, float]) -> list[Column]:
    """Return one named aggregate expression per percentile, all sharing the same sketch."""
    estimates = F.percentile_approx(
        column, list(percentiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(percentiles)]
