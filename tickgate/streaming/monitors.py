"""Streaming metrics for feed health: throughput, activity gaps and late bars.

None of the monitors uses a watermark, since every message must be counted however late it arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.bars import parse_bar_times
from tickgate.functions.times import (
    HOUR_SECONDS,
    epoch_millis,
    epoch_seconds,
    round_down,
)
from tickgate.ingest.messages import decode, decode_bars
from tickgate.operators.rows import join_lookup
from tickgate.sources.tables import KeyedTable
from tickgate.streaming.jobs import StreamJob, MicroBatch, save_aggregate
from tickgate.workspace import cached, materialized

PERIOD_LOAD_SCHEMA = (
    "period_start timestamp_ntz, messages bigint, value_bytes bigint, dropped bigint"
)
SESSION_SCHEMA = "symbol string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, messages bigint"
LATENESS_SCHEMA = (
    "symbol string, bars bigint, late_bars bigint, very_late_bars bigint, max_late_seconds bigint, "
    "frontier struct<batch_id: bigint, mark: bigint, newest: bigint>"
)


class PeakLoad:
    """Counts messages, bytes and malformed messages per sliding window over ``sent_at``."""

    def __init__(
        self, spark: SparkSession, path: str, minutes: int = 15, slide_minutes: int = 5
    ):
        self.table = KeyedTable(spark, path, PERIOD_LOAD_SCHEMA, ["period_start"])
        self.period = F.window(
            "sent_at", f"{minutes} minutes", f"{slide_minutes} minutes"
        )

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the job that aggregates throughput for a message stream."""
        metrics = (
            decode(messages, schemas.SYMBOL_SCHEMA)
            .groupBy(self.period)
            .agg(
                F.count("*").alias("messages"),
                F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias(
                    "value_bytes"
                ),
                F.count_if(F.col("symbol").isNull()).alias("dropped"),
            )
        )
        return save_aggregate(
            metrics.withColumn("period_start", F.col("window.start")), self.table
        )


class _SessionTable(KeyedTable):
    """Sessions partitioned by end date. A zero message count marks a session merged into another."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["symbol", "first_sent_at"]
        super().__init__(
            spark, path, SESSION_SCHEMA, keys, part=_epoch_day(F.col("last_sent_at"))
        )

    def read(self, before: str | None = None, where: Column | None = None) -> DataFrame:
        return super().read(before, where).filter("messages > 0")


class FeedSessions:
    """Sessionizes each symbol's messages by inactivity gap. A late message can merge two sessions.

    A micro-batch reads only the stored sessions recent enough to merge with its messages, and
    upserts only those that change.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_minutes: int = 90):
        self.table = _SessionTable(spark, path)
        self.silence_seconds = 60 * max_gap_minutes
        self.silence = F.lit(self.silence_seconds).cast("interval second")

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the job that sessionizes a message stream."""
        events = (
            decode(messages, schemas.SYMBOL_SCHEMA).select("symbol", "sent_at").dropna()
        )
        return StreamJob(events, self._handle)

    def _handle(self, events: DataFrame, micro_batch: MicroBatch) -> None:
        # Pre-aggregate to bound the row count: messages in one gap-sized bucket share a session.
        bucket = round_down(epoch_millis(F.col("sent_at")), 1000 * self.silence_seconds)
        intervals = events.groupBy("symbol", bucket.alias("period")).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("messages"),
        )
        intervals = materialized(
            intervals.drop("period").withColumn("is_stored", F.lit(False))
        )
        cutoff = F.min("first_sent_at") - self.silence
        if (first_day := intervals.agg(_epoch_day(cutoff)).first()[0]) is None:
            return
        recent = self.table.read(where=F.col("part") >= first_day)
        recent = join_lookup(
            recent, intervals.groupBy("symbol").agg(cutoff.alias("since")), "symbol"
        )
        stored = recent.filter("last_sent_at >= since").withColumn(
            "is_stored", F.lit(True)
        )
        self.table.upsert(
            self._changes(intervals.unionByName(stored.drop("since"))), micro_batch.load
        )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return sessions with new messages, plus tombstones for stored sessions merged into them."""
        window = Window.partitionBy("symbol").orderBy("first_sent_at", "is_stored")
        previous_end = F.max("last_sent_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            intervals.withColumn(
                "opens", F.col("first_sent_at") > previous_end + self.silence
            )
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy("symbol", "session")
            .agg(
                F.min("first_sent_at").alias("start"),
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("messages").alias("total"),
                F.collect_list(
                    F.when(F.col("is_stored"), F.col("first_sent_at"))
                ).alias("starts"),
                F.bool_and("is_stored").alias("untouched"),
            )
            .filter("NOT untouched")
            .withColumn(
                "first_sent_at", F.explode(F.array_union("starts", F.array("start")))
            )
        )
        return sessions.withColumn(
            "messages", F.expr("IF(first_sent_at = start, total, 0)")
        )


class LatenessMonitor:
    """Tracks, per symbol, how many bars are older than a bar from an earlier batch, and by how much.

    Alongside its totals, each symbol stores a ``frontier``: its last batch ID, the high-water
    ``mark`` that batch was compared with, and the batch's ``newest`` bar time. A batch that
    continues into the next micro-batch is therefore compared with the same high-water mark.
    """

    def __init__(
        self, spark: SparkSession, path: str, very_late_seconds: int = HOUR_SECONDS
    ):
        self.table = KeyedTable(spark, path, LATENESS_SCHEMA, ["symbol"])
        self.very_late_seconds = very_late_seconds

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the job for a message stream, which must arrive in ``batch_id`` order."""
        event_time = epoch_seconds(F.col("bar_time")).alias("second")
        bars = parse_bar_times(decode_bars(messages)).select(
            "symbol", "batch_id", event_time
        )
        return StreamJob(bars, self._handle)

    def _handle(self, bars: DataFrame, micro_batch: MicroBatch) -> None:
        sums = [
            F.sum(name).alias(name) for name in ("bars", "late_bars", "very_late_bars")
        ]
        maxima = [F.max(name).alias(name) for name in ("max_late_seconds", "frontier")]
        with cached(micro_batch.label(bars)) as bars:
            existing = self.table.read_groups(bars, ["symbol"])
            metrics = self._measure(bars, existing).unionByName(existing)
            self.table.upsert(
                metrics.groupBy("symbol").agg(*sums, *maxima), micro_batch.load
            )

    def _measure(self, bars: DataFrame, existing: DataFrame) -> DataFrame:
        """Compute lateness metrics per symbol and batch, matching the table's schema."""
        window = Window.partitionBy("symbol").orderBy("batch_id")
        high_water_mark = F.greatest(
            "frontier.mark",
            F.when(
                F.col("frontier.batch_id") != F.col("batch_id"),
                F.col("frontier.newest"),
            ),
            F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        high_water_marks = (
            bars.groupBy("symbol", "batch_id")
            .agg(F.max("second").alias("newest"))
            .join(existing.select("symbol", "frontier"), "symbol", "left")
            .select("symbol", "batch_id", high_water_mark.alias("mark"), "newest")
        )
        late_seconds = F.greatest(F.col("mark") - F.col("second"), F.lit(0))
        return (
            join_lookup(bars, high_water_marks, ["symbol", "batch_id"], "inner")
            .groupBy("symbol", F.struct("batch_id", "mark", "newest").alias("frontier"))
            .agg(
                F.count("*").alias("bars"),
                F.count_if(late_seconds > 0).alias("late_bars"),
                F.count_if(late_seconds > self.very_late_seconds).alias(
                    "very_late_bars"
                ),
                F.max(late_seconds).alias("max_late_seconds"),
            )
        )


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))
