"""Produce one message per bar, from quote responses or from the store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.ingest.changes import SentBars
from tickgate.ingest.messages import DELIVERY_KEY, delivery_id, encode_bar
from tickgate.ingest.quotes import unpack_responses
from tickgate.operators.rows import join_lookup
from tickgate.sources.tables import TargetTable
from tickgate.sources.topics import Topic
from tickgate.workspace import cached, materialized, short_lived

log = logging.getLogger(__name__)

WITHHELD_SCHEMA = (
    "response_id bigint, run_id bigint, symbol string, date string, error string"
)


def produce(
    responses: DataFrame,
    topic: Topic,
    error_table: TargetTable,
    load_name: str | None = None,
    batch_by_run: bool = False,
    memory: SentBars | None = None,
) -> int:
    """Send every parseable bar in ``responses`` and return the message count.

    Invalid responses and bars with a bad price go to ``error_table``. They can't be sent with
    nulls, because a null high or low passes the consumer's checks. If ``memory`` is given,
    bars whose prices are unchanged since they were last sent are skipped.
    """
    with cached(unpack_responses(responses)) as unpacked:
        error_table.append(unpacked.filter(F.col("error").isNotNull()), load_name)
        bars = unpacked.filter(F.col("error").isNull()).drop("error")
        if memory:
            bars = memory.record_changes(bars, load_name)
        return send_bars(bars, topic, load_name, batch_by_run)


def send_bars(
    bars: DataFrame,
    topic: Topic,
    load_name: str | None = None,
    batch_by_run: bool = False,
) -> int:
    """Assign delivery IDs to fetched bars, send them, and return the message count.

    With ``batch_by_run``, the consumer validates each producer run as one batch. Every message then
    carries the batch size, so the consumer can detect when the batch is complete.
    """
    batch_cols = []
    with short_lived(bars.sparkSession):
        if batch_by_run:
            batch_size = F.count_distinct(*DELIVERY_KEY).alias("batch_size")
            # Materialize the lookup so Spark knows it is small and avoids shuffling every bar.
            bars = join_lookup(
                bars, materialized(bars.groupBy("run_id").agg(batch_size)), "run_id"
            )
            batch_cols = [F.col("run_id").alias("batch_id"), "batch_size"]
        sent_count = topic.send(
            bars.withColumn("id", delivery_id()).select(encode_bar(), *batch_cols),
            load_name,
        )
    log.info("Sent %d messages", sent_count)
    return sent_count


def republish(bars: DataFrame, topic: Topic, load_name: str | None = None) -> int:
    """Resend stored bars with their existing IDs and return the message count."""
    sent_count = topic.send(bars.select(encode_bar()), load_name)
    log.info("Sent %d stored bars", sent_count)
    return sent_count
