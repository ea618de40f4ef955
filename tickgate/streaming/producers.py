"""Streaming producer jobs that poll the quote service or read responses from the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.ingest.changes import SentBars
from tickgate.ingest.fetching import fetch
from tickgate.ingest.producer import produce, send_bars
from tickgate.ingest.quotes import sendable_bars
from tickgate.sources.quote_service import QuoteService
from tickgate.sources.tables import Table, TargetTable
from tickgate.sources.topics import Topic
from tickgate.streaming.jobs import StreamJob, MicroBatch


def build_polling_job(
    symbols: DataFrame,
    service: QuoteService,
    landing_table: Table,
    topic: Topic,
    rejects_table: TargetTable,
    sent_bars: SentBars | None = None,
) -> StreamJob:
    """Build a job that fetches all symbols, lands the responses and publishes bars on each trigger.

    The ``run_id`` is the trigger time in epoch milliseconds. It is stable on replay, so a replayed
    trigger requests only the symbols that are still missing. If ``sent_bars`` is given, only new
    and revised bars are published.
    """

    def process_batch(trigger_df: DataFrame, micro_batch: MicroBatch) -> None:
        responses = fetch(symbols, service, landing_table, trigger_df.first()["run_id"])
        produce(responses, topic, rejects_table, micro_batch.load, memory=sent_bars)

    reader = symbols.sparkSession.readStream
    rate_df = reader.load(format="rate-micro-batch", rowsPerBatch=1, numPartitions=1)
    return StreamJob(
        rate_df.select(F.unix_millis(F.current_timestamp()).alias("run_id")),
        process_batch,
    )


class ChangeProducer:
    """Publishes a bar only when it is new or its prices have been revised.

    ``table`` records the published bars.
    """

    def __init__(self, spark: SparkSession, path: str, topic: Topic):
        self.memory = SentBars(spark, path)
        self.table = self.memory.table
        self.topic = topic

    def job(self, responses: DataFrame) -> StreamJob:
        """Build the job for a stream of responses, which must arrive in fetch order."""
        return StreamJob(responses, self._handle)

    def _handle(self, responses: DataFrame, micro_batch: MicroBatch) -> None:
        # Repartition because parsing dominates and the responses may be skewed into a few splits.
        num_cores = responses.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(num_cores, responses.rdd.getNumPartitions())
        bars = sendable_bars(responses.repartition(num_partitions, "response_id"))
        send_bars(
            self.memory.record_changes(bars, micro_batch.load),
            self.topic,
            micro_batch.load,
        )
