"""Streaming jobs that consume the topic without a quality gate."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.plans.run import PlanRun
from tickgate.streaming.arrivals import DeadLetters, SpikeAlerts, DeduplicatedBars
from tickgate.streaming.boards import HourlyCandles, LatestQuotes
from tickgate.streaming.jobs import StreamingTable
from tickgate.streaming.monitors import FeedSessions, LatenessMonitor, PeakLoad


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages the gated load would silently drop, and return the reason for each."""
    return _consume_topic(PlanRun(spark, data_dir), DeadLetters).drop(
        "sent_at", "value"
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's messages, and return the remaining bars."""
    return _consume_topic(PlanRun(spark, data_dir), DeduplicatedBars)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once on each move of at least 2% between consecutive bars, and return the alerts."""
    return _consume_topic(PlanRun(spark, data_dir), SpikeAlerts)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest bar, and return its final state."""
    return _consume_topic(PlanRun(spark, data_dir), LatestQuotes)


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles, including late bars and corrections, and return their final state."""
    return _consume_topic(PlanRun(spark, data_dir), HourlyCandles)


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's out-of-order bars, and return the totals."""
    return _consume_topic(PlanRun(spark, data_dir), LatenessMonitor).drop("frontier")


def stream_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in 15-minute sliding windows, to show peaks such as the market open."""
    return _consume_topic(PlanRun(spark, data_dir), PeakLoad)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's messages to reveal gaps in its feed."""
    return _consume_topic(PlanRun(spark, data_dir), FeedSessions)


def _consume_topic(run: PlanRun, kind: type[StreamingTable]) -> DataFrame:
    consumer = kind(run.spark, run.path("table"))
    run.stream("topic_messages", consumer.job)
    return consumer.table.read()
