"""Live price tables that use event time and accept arbitrarily late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.bars import bar_day, filter_valid_bars
from tickgate.analytics.candles import build_candles
from tickgate.functions.times import HOUR_SECONDS, period_start
from tickgate.ingest.messages import decode_bars
from tickgate.operators.rows import keep_max_per_key
from tickgate.schemas import PRICES
from tickgate.sources.tables import KeyedTable, Table
from tickgate.streaming.jobs import StreamJob, MicroBatch, save_aggregate

# Deduplication order: keep the most recently sent message for each bar.
SEND_ORDER = ("sent_at", "partition_id", "message_offset")

QUOTE_SCHEMA = f"symbol string, bar_time timestamp_ntz, {schemas.PRICE_COLUMNS_DDL}, sent_at timestamp_ntz"
CANDLE_SCHEMA = (
    f"symbol string, hour_start timestamp_ntz, {schemas.PRICE_COLUMNS_DDL}, bars bigint"
)
SENT_VERSION_SCHEMA = f"{QUOTE_SCHEMA}, partition_id bigint, message_offset bigint, hour_start timestamp_ntz, bar_day date"


class LatestQuotes:
    """The latest bar per symbol. Corrections replace it, while older bars are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, QUOTE_SCHEMA, ["symbol"])

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the streaming job that upserts the latest quotes."""
        latest = keep_max_per_key(
            _decode_bar_versions(messages), ["symbol"], ["bar_time", *SEND_ORDER]
        )
        return save_aggregate(latest, self.table)


class HourlyCandles:
    """One candle per symbol and clock hour, updated whenever one of its bars arrives or changes.

    A running maximum can't retract a high that is later corrected. Instead, bar versions are
    stored partitioned by day, and each micro-batch recomputes the affected hours.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, f"{path}/candles", CANDLE_SCHEMA, ["symbol", "hour_start"]
        )
        self.versions = Table(
            spark, f"{path}/versions", SENT_VERSION_SCHEMA, partition_by=["bar_day"]
        )

    def job(self, messages: DataFrame) -> StreamJob:
        """Build the streaming job that upserts hourly candles."""
        return StreamJob(_decode_bar_versions(messages), self._handle)

    def _handle(self, versions: DataFrame, batch: MicroBatch) -> None:
        hour_start = period_start(F.col("bar_time"), HOUR_SECONDS).alias("hour_start")
        self.versions.append(
            _get_latest_versions(versions).select("*", hour_start, bar_day()),
            batch.load,
        )
        changes_df = self.versions.read_load(batch.load)
        # Each file spans only a few hours, so this lower bound skips earlier files within a day.
        first_hour = F.lit(
            changes_df.agg(F.min("hour_start").cast("string")).first()[0]
        )
        affected_df = self.versions.read_groups(changes_df, self.table.keys)
        affected_df = affected_df.filter(
            F.col("hour_start") >= first_hour.cast("timestamp_ntz")
        )
        self.table.upsert(
            build_candles(_get_latest_versions(affected_df), "hour_start"), batch.load
        )


def _decode_bar_versions(messages: DataFrame) -> DataFrame:
    return filter_valid_bars(decode_bars(messages)).select(
        "symbol", "bar_time", *PRICES, *SEND_ORDER
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_max_per_key(versions, ["symbol", "bar_time"], SEND_ORDER)
