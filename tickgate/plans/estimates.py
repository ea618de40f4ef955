"""Plans that compute approximate aggregates using sketches."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.analytics import estimates
from tickgate.ingest.messages import decode_bars
from tickgate.plans.run import PlanRun


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID, bar and symbol counts per load date and for the whole store."""
    return estimates.estimate_distinct_counts(PlanRun(spark, data_dir).read("stocks"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's p5, median and p95 close as a robust complement to its averages."""
    return estimates.close_quantiles(PlanRun(spark, data_dir).read("stocks"))


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from a bar's event time to its first trigger."""
    run = PlanRun(spark, data_dir)
    return estimates.ingest_latency(
        decode_bars(run.messages()), run.read("micro_batches")
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's daily heavy-hitter symbols, with approximate message counts."""
    return estimates.find_heavy_hitters(
        decode_bars(PlanRun(spark, data_dir).messages())
    )
