"""Run streaming queries indefinitely or over the available input, and persist their output."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickgate.sources.tables import Table
from tickgate.workspace import is_local_mode, short_lived

# For per-symbol state that grows over time and would not fit on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. The ``load`` ID is stable on replay and unique across checkpoints."""

    number: int
    load: str

    def label(self, df: DataFrame) -> DataFrame:
        """Fill null ``batch_id`` values with the micro-batch ID."""
        return df.withColumn("batch_id", F.coalesce("batch_id", F.lit(self.number)))


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    ``settings`` holds default Spark configs. Values set on the session take precedence.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, MicroBatch], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint: str, interval: str = "0 seconds") -> StreamingQuery:
        """Start a long-running query with a processing-time trigger."""
        return self._start(checkpoint, processingTime=interval)

    @contextmanager
    def running(
        self, checkpoint: str, interval: str = "0 seconds"
    ) -> Iterator[StreamingQuery]:
        """Run the query during a ``with`` block, then process the remaining input and stop."""
        query = self.start(checkpoint, interval)
        try:
            yield query
            # Wait twice: a trigger that started before the last data arrived can end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    def drain(self, checkpoint: str) -> None:
        """Process all input available since the checkpoint, then stop."""
        self._start(checkpoint, availableNow=True).awaitTermination()

    def _start(self, checkpoint: str, **trigger_options: str | bool) -> StreamingQuery:
        query_id: Future[str] = Future()

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with short_lived(df.sparkSession):
                self.handle(df, MicroBatch(batch_id, f"{query_id.result()}-{batch_id}"))

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        with _with_default_settings(self.rows.sparkSession, self.settings):
            query = writer.trigger(**trigger_options).start(
                checkpointLocation=str(checkpoint)
            )
        query_id.set_result(query.id)
        return query


class StreamingTable(Protocol):
    """A table stored in its own directory and maintained by a streaming job."""

    table: Table

    def __init__(self, spark: SparkSession, path: str): ...

    def job(self, df: DataFrame) -> StreamJob: ...


def save_aggregate(
    aggregate: DataFrame, table: Table, settings: Mapping[str, str] | None = None
) -> StreamJob:
    """Build a job that appends a stateful stream's updates to a table, or upserts if it is keyed."""

    def process_batch(df: DataFrame, micro_batch: MicroBatch) -> None:
        if table.has(micro_batch.load):
            # A replayed micro-batch must still be computed, or its state would not be committed.
            df.write.format("noop").mode("append").save()
        else:
            table.append(df, micro_batch.load)

    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(_state_partitions(aggregate.sparkSession))
    }
    return StreamJob(
        aggregate, process_batch, "update", {**shuffle_conf, **(settings or {})}
    )


def _state_partitions(spark: SparkSession) -> int:
    """Use one partition per core, with headroom on a cluster as the checkpoint fixes the count."""
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set missing configs temporarily, which suffices because a query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
