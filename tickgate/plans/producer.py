"""Plans that ingest quotes from the quote service and publish them to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.ingest import messages
from tickgate.ingest.fetching import fetch
from tickgate.ingest.producer import WITHHELD_SCHEMA, produce, republish
from tickgate.ingest.quotes import audit_responses, flatten_responses, sendable_bars
from tickgate.plans.run import PlanRun
from tickgate.schemas import BAR_FIELDS, PRICES
from tickgate.sources.quote_service import RecordedQuoteService
from tickgate.sources.topics import FolderTopic
from tickgate.streaming.producers import ChangeProducer, build_polling_job


def fetch_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every allowed symbol from the recorded service, and land each response or error."""
    run = PlanRun(spark, data_dir)
    service = RecordedQuoteService(run.read("quote_responses"))
    landing = run.table("landing", schemas.QUOTE_RESPONSE_SCHEMA)
    responses = fetch(run.read("allowed_symbols"), service, landing, run_id=1, waves=2)
    return responses.selectExpr(
        "requested_symbol AS symbol", "http_status", "payload", "error"
    )


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all usable responses into typed bars, flagging those with an unparseable price."""
    return flatten_responses(PlanRun(spark, data_dir).responses())


def quote_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every response to show data loss from outages, throttling and format changes."""
    return audit_responses(PlanRun(spark, data_dir).responses())


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign random ids to sendable bars, for consumers that treat each fetch as a new record."""
    bars = sendable_bars(PlanRun(spark, data_dir).responses())
    return bars.withColumn("id", messages.random_id()).select(
        "response_id", *BAR_FIELDS
    )


def stable_bar_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every staged bar a deterministic id that is stable across refetches and resends."""
    staged = PlanRun(spark, data_dir).read("staged_bars")
    return staged.select(
        "batch_id", "symbol", "date", messages.bar_id().alias("bar_id")
    )


def produce_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per parseable bar, and return the decoded fields from the topic."""
    run = PlanRun(spark, data_dir)
    topic = FolderTopic(spark, run.path("topic"))
    produce(run.responses(), topic, run.table("withheld", WITHHELD_SCHEMA))
    return messages.decode(topic.read(), schemas.FETCHED_BAR_SCHEMA).select(*BAR_FIELDS)


def republish_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish all stored bars to a topic, and return each message's raw text and fields."""
    run = PlanRun(spark, data_dir)
    topic = FolderTopic(spark, run.path("topic"))
    republish(run.read("stocks"), topic)
    return messages.decode(topic.read()).select(
        F.col("value").cast("string"), *BAR_FIELDS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message, flagging those with a symbol as ``kept`` for the quality checks."""
    decoded = messages.decode(PlanRun(spark, data_dir).messages())
    has_symbol = F.col("symbol").isNotNull().alias("kept")
    return decoded.select("partition_id", "message_offset", *BAR_FIELDS, has_symbol)


def stream_produce_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses, publish only new and revised bars, and return the published bars."""
    run = PlanRun(spark, data_dir)
    producer = ChangeProducer(
        spark, run.path("sent"), FolderTopic(spark, run.path("topic"))
    )
    run.stream("quote_responses", producer.job)
    return producer.table.read().select(
        "response_id", "date", "symbol", *PRICES, "reason"
    )


def poll_quotes_continuously(
    spark: SparkSession, data_dir: str, polls: int = 3
) -> DataFrame:
    """Poll every allowed symbol repeatedly, and return the bars published to the topic.

    The recorded responses are split into ``polls`` consecutive slices, and the service returns
    each symbol's latest response in the current slice. More polls therefore see more responses.
    """
    run = PlanRun(spark, data_dir)
    topic = FolderTopic(spark, run.path("topic"))
    landing = run.table("landing", schemas.QUOTE_RESPONSE_SCHEMA)
    withheld = run.table("withheld", WITHHELD_SCHEMA)
    symbols = run.read("allowed_symbols")
    for responses in run.deliveries("quote_responses", polls):
        job = build_polling_job(
            symbols, RecordedQuoteService(responses), landing, topic, withheld
        )
        job.drain(run.path("checkpoint"))
    return messages.decode(topic.read(), schemas.FETCHED_BAR_SCHEMA).select(*BAR_FIELDS)
