"""Tests for Spark Kafka connector options and record conversion. No broker is required."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.helpers import assert_rows_equal, create_df
from tickgate.sources.topics import open_topic

ADDRESS = "kafka://one.invalid:9092,two.invalid:9092/bars"
SERVERS = {"kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"}
RECORD_SCHEMA = (
    "value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def test_subscription_starts_at_earliest_offset(spark, monkeypatch):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    batch_headers = [("trace", b"1"), ("batch_id", b"42"), ("batch_size", b"42")]
    headers = [None, batch_headers, [("batch_id", b"junk")]]
    records = [
        (b"{}", 3, n, sent_at.replace(tzinfo=UTC), h) for n, h in enumerate(headers)
    ]
    captured_options = {}

    def fake_load(reader, **options):
        captured_options.update(options)
        return create_df(spark, records, RECORD_SCHEMA)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    messages_df = open_topic(spark, ADDRESS, {"minPartitions": "64"}).stream()
    header_values = [None, 42, None]
    assert_rows_equal(
        messages_df,
        [(3, n, value, sent_at, b"{}", value) for n, value in enumerate(header_values)],
    )
    expected_options = {
        "format": "kafka",
        "subscribe": "bars",
        "startingOffsets": "earliest",
    }
    assert (
        captured_options.items()
        >= (expected_options | SERVERS | {"minPartitions": "64"}).items()
    )


def test_messages_are_sent_unkeyed_with_batch_id_header(spark, monkeypatch):
    save_calls = []

    def fake_save(writer, **options):
        save_calls.append(
            (options, [row.asDict(recursive=True) for row in writer._df.collect()])
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    messages_df = create_df(spark, [(b"{}", 42)], "value binary, batch_id bigint")
    assert open_topic(spark, ADDRESS).send(messages_df) == 1
    expected_record = {"value": b"{}", "headers": [{"key": "batch_id", "value": b"42"}]}
    assert save_calls == [
        ({"format": "kafka", "topic": "bars"} | SERVERS, [expected_record])
    ]


def test_address_requires_topic_name(spark):
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one.invalid:9092")
