"""Streaming jobs that append each new bar, spike alert or dead letter exactly once.

Duplicates and adjacent bars may arrive arbitrarily far apart, so there is no watermark and state
is retained on disk indefinitely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.bars import filter_valid_bars
from tickgate.functions.prices import relative_change
from tickgate.functions.times import BAR_SECONDS
from tickgate.ingest.messages import dead_letters, decode_bars
from tickgate.schemas import BAR_KEY, PRICES
from tickgate.sources.tables import Table
from tickgate.streaming.jobs import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    MicroBatch,
    save_aggregate,
)

DEAD_LETTER_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, reason string, value_bytes bigint"
UNIQUE_BAR_SCHEMA = f"partition_id bigint, message_offset bigint, {schemas.BAR_SCHEMA}"
SPIKE_ALERT_SCHEMA = "symbol string, bar_time timestamp_ntz, previous_close float, close float, bar_return double"


class DeadLetters:
    """Messages dropped by the quality-gated load, with their raw payload and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, DEAD_LETTER_SCHEMA)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the streaming job that appends to the dead-letter table."""
        return StreamJob(dead_letters(messages), self._handle)

    def _handle(self, rejected_df: DataFrame, batch: MicroBatch) -> None:
        self.table.append(rejected_df, batch.load)


class DeduplicatedBars:
    """Bars deduplicated by id, keeping the first arrival. Bars with a null id are all kept."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, UNIQUE_BAR_SCHEMA)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the streaming job that deduplicates bars."""
        bars = _decode_incoming_bars(messages)
        first = _first_arrival(*BAR_KEY, *PRICES).alias("first")
        new_bars = (
            bars.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(first)
            .filter("first.is_new")
        )
        columns = self.table.schema.names
        deduped_df = new_bars.select("id", "first.*").select(*columns)
        null_id_df = bars.filter("id IS NULL").select(*columns)
        return save_aggregate(
            deduped_df.union(null_id_df), self.table, settings=ROCKSDB_STATE_CONF
        )


class SpikeAlerts:
    """Alerts on returns of at least ``min_move`` in either direction, using first bar versions."""

    def __init__(self, spark: SparkSession, path: str, min_move: float = 0.02):
        self.table = Table(spark, path, SPIKE_ALERT_SCHEMA)
        self.min_move = min_move

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the streaming job that detects price spikes between adjacent bars.

        Each bar is exploded into two rows, keyed by its own timestamp and by the next bar's. The
        alert is emitted once both bars of a pair have arrived, in either order.
        """
        offset = F.col("steps_ahead")
        pair_time = F.col("bar_time") + (offset * BAR_SECONDS).cast("interval second")
        pairs = (
            filter_valid_bars(_decode_incoming_bars(messages))
            .withColumn("steps_ahead", F.explode(F.lit([0, 1])))
            .groupBy("symbol", pair_time.alias("bar_time"))
            .agg(
                _first_arrival("close", among=offset == 0).alias("own"),
                _first_arrival("close", among=offset == 1).alias("previous"),
            )
        )
        returns = pairs.filter("own.is_new OR previous.is_new").select(
            "symbol",
            "bar_time",
            F.col("previous.close").alias("previous_close"),
            F.col("own.close").alias("close"),
            relative_change(F.col("previous.close"), F.col("own.close")).alias(
                "bar_return"
            ),
        )
        spikes = returns.filter(F.abs("bar_return") >= self.min_move)
        return save_aggregate(spikes, self.table, settings=ROCKSDB_STATE_CONF)


def _decode_incoming_bars(messages: DataFrame) -> DataFrame:
    """Decode bars and add ``seen_at``, the micro-batch timestamp, which is stable on replay."""
    return decode_bars(messages).withColumn("seen_at", F.current_timestamp())


def _first_arrival(*columns: str, among: Column | None = None) -> Column:
    """Return a group's first message as a struct, with ``is_new`` set if it is in this micro-batch.

    ``dropDuplicates`` would shuffle all duplicates in a micro-batch and keep an arbitrary one.
    """
    among = F.lit(True) if among is None else among
    arrival = F.struct(
        "seen_at", "batch_id", "partition_id", "message_offset", *columns
    )
    first = F.min(F.when(among, arrival))
    last_seen_at = F.max(F.when(among, F.col("seen_at")))
    now = F.current_timestamp()
    return first.withField("is_new", (first["seen_at"] == now) & (last_seen_at == now))
