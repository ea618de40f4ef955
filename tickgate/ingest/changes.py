"""Detect new and revised bars by comparing them with previously sent versions.

Consecutive responses overlap almost entirely, so sending only changes eliminates most messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgate.functions.times import parse_time
from tickgate.ingest.quotes import FETCH_ORDER
from tickgate.operators.rows import keep_max_per_key, join_lookup, split_by_size
from tickgate.operators.series import Series
from tickgate.schemas import BAR_KEY, PRICES
from tickgate.sources.tables import Table, resolve_load_name
from tickgate.workspace import materialized

BARS_PER_TASK = 100_000

SYMBOL_DAY = ("symbol", "bar_day")

SENT_BAR_SCHEMA = (
    "response_id bigint, date string, symbol string, open double, high double, low double, "
    "close double, reason string, run_id bigint, fetched_at timestamp_ntz, bar_day string"
)


class SentBars:
    """Producer state for change detection: every sent bar, partitioned by ``bar_day``."""

    def __init__(
        self, spark: SparkSession, path: str, bars_per_task: int = BARS_PER_TASK
    ):
        self.table = Table(spark, path, SENT_BAR_SCHEMA, partition_by=["bar_day"])
        self.bars_per_task = bars_per_task

    def record_changes(
        self, bars: DataFrame, load_name: str | None = None
    ) -> DataFrame:
        """Record and return the bars to send, with ``reason`` set to 'new' or 'revised'.

        Bars fetched no later than their last sent version are ignored, so responses can be
        replayed. Retrying a load returns the same bars as the first attempt, so a producer that
        failed before sending them can still do so.
        """
        load_name = resolve_load_name(load_name)
        if not self.table.has(load_name):
            day = parse_time(F.col("date")).cast("date").cast("string")
            with_day = bars.withColumn("bar_day", F.coalesce(day, F.lit("undated")))
            self.table.append(self._changes(materialized(with_day)), load_name)
        return self.table.read_load(load_name)

    def _changes(self, bars: DataFrame) -> DataFrame:
        """Return bars that differ from their previous version in the input, or else the last sent.

        Sent bars are looked up by symbol and day. There are far fewer of these keys than bars, so
        Spark can usually broadcast them instead of shuffling the state table.
        """
        symbol_days = materialized(bars.select(*SYMBOL_DAY).distinct())
        sent_bars = self.table.read_groups(symbol_days, SYMBOL_DAY).select(
            *BAR_KEY,
            F.struct(*FETCH_ORDER).alias("sent_fetch"),
            F.struct(*PRICES).alias("sent_prices"),
        )
        last_sent = materialized(keep_max_per_key(sent_bars, BAR_KEY, ["sent_fetch"]))
        regular_bars, skewed_bars = self._split_by_copies(bars)
        with_previous = _with_previous_by_bar(regular_bars, last_sent)
        if skewed_bars is not None:
            with_previous = with_previous.unionByName(
                _with_previous_by_range(skewed_bars, last_sent)
            )
        previous = F.coalesce("previous", "sent_prices")
        changed = with_previous.filter(~previous.eqNullSafe(F.struct(*PRICES)))
        return changed.withColumn(
            "reason", F.when(previous.isNull(), "new").otherwise("revised")
        )

    def _split_by_copies(self, bars: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split off skewed keys too large for one task. Only oversized symbol-days can have any."""
        small_days, large_days = split_by_size(
            bars, SYMBOL_DAY, F.count("*"), self.bars_per_task
        )
        if large_days is None:
            return bars, None
        regular_bars, skewed_bars = split_by_size(
            large_days, BAR_KEY, F.count("*"), self.bars_per_task
        )
        return (
            (bars, None)
            if skewed_bars is None
            else (small_days.unionByName(regular_bars), skewed_bars)
        )


def _with_previous_by_bar(bars: DataFrame, last_sent: DataFrame) -> DataFrame:
    """Drop stale bars and add the ``previous`` prices. The join and window share one shuffle."""
    previous = F.lag(F.struct(*PRICES)).over(
        Window.partitionBy(*BAR_KEY).orderBy(*FETCH_ORDER)
    )
    newer_bars = bars.join(last_sent, list(BAR_KEY), "left").filter(
        _is_after_last_sent()
    )
    return newer_bars.withColumn("previous", previous)


def _with_previous_by_range(bars: DataFrame, last_sent: DataFrame) -> DataFrame:
    """Like :func:`_with_previous_by_bar`, but range-partition keys too large for one task."""
    series = Series(BAR_KEY, FETCH_ORDER, "chunk")
    newer_bars = join_lookup(bars, last_sent, BAR_KEY).filter(_is_after_last_sent())
    return series.with_previous(series.cut_into_ranges(newer_bars), *PRICES).drop(
        "chunk"
    )


def _is_after_last_sent() -> Column:
    return F.col("sent_fetch").isNull() | (F.struct(*FETCH_ORDER) > F.col("sent_fetch"))
