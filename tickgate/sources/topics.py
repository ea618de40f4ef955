"""Message topics backed by Kafka or a directory. Both expose ``SIZED_MESSAGE_SCHEMA``.

A producer may tag messages with a ``batch_id`` and a ``batch_size``, the number of distinct ids in
the batch. Untagged messages are batched by the consumer's triggers.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.functions.times import from_instant, utc_now
from tickgate.sources.inbox import Inbox
from tickgate.workspace import cached

KAFKA_SCHEME = "kafka://"
BATCH_HEADERS = ("batch_id", "batch_size")

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A durable sequence of unkeyed messages."""

    def send(self, messages: DataFrame, load_name: str | None = None) -> int:
        """Send each row's binary ``value`` with any ``BATCH_HEADERS``. Return the message count."""

    def read(self) -> DataFrame:
        """Read all messages in the topic as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""


class FolderTopic(Inbox):
    """A directory-backed topic. Sends are idempotent per load name."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, path, schemas.SIZED_MESSAGE_SCHEMA, options)

    def send(self, messages: DataFrame, load_name: str | None = None) -> int:
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        headers = {
            name: F.col(name) if name in messages.columns else F.lit(None)
            for name in BATCH_HEADERS
        }
        records = messages.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (row_index + (self.deliveries() << _ROW_BITS)).alias("message_offset"),
            *[header.cast("bigint").alias(name) for name, header in headers.items()],
            utc_now().alias("sent_at"),
            "value",
        )
        if load_name is not None and self.has(load_name):
            # A retry skips the write, so count the messages from the original delivery.
            return self.deliver(records, load_name).count()
        observation = Observation()
        self.deliver(
            records.observe(observation, F.count("*").alias("messages")), load_name
        )
        return observation.get["messages"]


class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, with at-least-once delivery.

    ``options`` are passed to the connector, e.g. ``kafka.*`` client settings,
    ``maxOffsetsPerTrigger`` and ``minPartitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def send(self, messages: DataFrame, load_name: str | None = None) -> int:
        columns = [F.col("value")]
        if headers := [
            _header(name) for name in BATCH_HEADERS if name in messages.columns
        ]:
            columns.append(F.array(*headers).alias("headers"))
        with cached(messages.select(*columns)) as records:
            records.write.save(format="kafka", topic=self.name, **self.options)
            return records.count()

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self._subscription()))

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self._subscription())
        )

    def _subscription(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {**defaults, **self.options}


def _header(name: str) -> Column:
    value = F.col(name).cast("string").cast("binary")
    return F.struct(F.lit(name).alias("key"), value.alias("value"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""

    def parse_header(name: str) -> Column:
        headers = F.filter("headers", lambda header: header["key"] == name)
        return F.get(headers, 0)["value"].cast("string").try_cast("bigint").alias(name)

    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        parse_header("batch_id"),
        from_instant(F.col("timestamp")).alias("sent_at"),
        "value",
        parse_header("batch_size"),
    )


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, or other URIs as a folder."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, uri, options)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, not {uri!r}")
    return KafkaTopic(spark, servers, name, options)
