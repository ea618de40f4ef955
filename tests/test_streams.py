"""Tests for streaming jobs without a quality gate, restarting the query between micro-batches."""

import dataclasses
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    time_after_open,
    make_bar,
    make_response_body,
    make_series_entry,
    create_df,
    message,
    response,
    collect_sorted_rows,
)
from tickgate import schemas
from tickgate.sources.inbox import Inbox
from tickgate.sources.topics import FolderTopic
from tickgate.streaming.arrivals import SpikeAlerts, DeduplicatedBars
from tickgate.streaming.boards import HourlyCandles, LatestQuotes
from tickgate.streaming.check_alerts import CheckAlerts
from tickgate.streaming.jobs import ROCKSDB_STATE_CONF
from tickgate.streaming.monitors import FeedSessions, LatenessMonitor, PeakLoad
from tickgate.streaming.producers import ChangeProducer


@pytest.fixture
def feed(spark, tmp_path):
    """Return a micro-batch runner. With ``replay``, the batch fails after writing and is retried."""

    def run_micro_batch(processor, *rows, replay=False, schema=schemas.MESSAGE_SCHEMA):
        inbox = Inbox(spark, tmp_path / "inbox", schema)
        inbox.deliver(create_df(spark, rows, schema))
        job = processor.job(inbox.stream())

        def handle_and_fail(batch_df, micro_batch):
            job.handle(batch_df, micro_batch)
            raise InterruptedError

        if replay:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                dataclasses.replace(job, handle=handle_and_fail).drain(
                    tmp_path / "checkpoint"
                )
        job.drain(tmp_path / "checkpoint")

    return run_micro_batch


def test_deduplication_state_persists_across_replay(spark, tmp_path, feed):
    deduplicated = DeduplicatedBars(spark, tmp_path / "table")
    first_batch = [
        message(2, make_bar(id="x"), 1),
        message(1, make_bar(id="x"), 1),
        message(3, make_bar(id=None), 1),
    ]
    feed(deduplicated, *first_batch, replay=True)
    feed(
        deduplicated,
        message(0, make_bar("BBB", id="x"), 2),
        message(5, make_bar(id=None), 2),
    )
    assert collect_sorted_rows(deduplicated.table.read(), "message_offset") == [
        (1,),
        (3,),
        (5,),
    ]
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_CONF)


def test_spike_alert_is_emitted_once_when_previous_bar_arrives_late(
    spark, tmp_path, feed
):
    alerts = SpikeAlerts(spark, tmp_path / "table")
    feed(
        alerts,
        message(1, make_bar(minute=5, price=12.0)),
        message(2, make_bar(minute=15, price=50.0)),
    )
    assert alerts.table.read().isEmpty()
    feed(alerts, message(3, make_bar(minute=0, price=8.0)), replay=True)
    feed(
        alerts,
        message(0, make_bar(minute=0, price=12.0)),
        message(4, make_bar(minute=5, price=99.0)),
    )
    assert collect_sorted_rows(alerts.table.read()) == [
        ("AAA", time_after_open(5), 8.0, 12.0, 0.5)
    ]


def test_latest_quotes_apply_corrections_and_ignore_older_bars(spark, tmp_path, feed):
    latest_quotes = LatestQuotes(spark, tmp_path / "table")
    feed(
        latest_quotes,
        message(1, make_bar("AAA", 10)),
        message(2, make_bar("BBB", 10)),
        replay=True,
    )
    feed(
        latest_quotes,
        message(3, make_bar("AAA", 5, price=1.0)),
        message(4, make_bar("BBB", 10, price=2.0)),
    )
    expected = [("AAA", time_after_open(10), 10.0), ("BBB", time_after_open(10), 2.0)]
    assert (
        collect_sorted_rows(latest_quotes.table.read(), "symbol", "bar_time", "close")
        == expected
    )


def test_candle_is_recomputed_when_bar_is_corrected(spark, tmp_path, feed):
    candles = HourlyCandles(spark, tmp_path / "table")
    feed(
        candles,
        message(1, make_bar(minute=25, price=900.0)),
        message(2, make_bar(minute=30)),
        replay=True,
    )
    feed(
        candles,
        message(3, make_bar(minute=25, price=6.0)),
        message(4, make_bar(minute=0, price=4.0)),
    )
    assert collect_sorted_rows(candles.table.read()) == [
        ("AAA", time_after_open(30), 10.0, 20.0, 5.0, 10.0, 1),
        ("AAA", time_after_open(-30), 4.0, 12.0, 2.0, 6.0, 2),
    ]


def test_splitting_batch_across_micro_batches_does_not_inflate_lateness(
    spark, tmp_path, feed
):
    monitor = LatenessMonitor(spark, tmp_path / "table")
    feed(
        monitor, message(1, make_bar(minute=10), 1), message(2, make_bar(minute=100), 2)
    )
    feed(
        monitor,
        message(3, make_bar(minute=5), 2),
        message(4, make_bar(minute=50), 2),
        replay=True,
    )
    feed(
        monitor, message(5, make_bar(minute=40), 3), message(6, make_bar(minute=35), 3)
    )
    assert collect_sorted_rows(monitor.table.read().drop("frontier")) == [
        ("AAA", 6, 3, 1, 3_900)
    ]


def test_late_message_merges_sessions_at_exact_gap_threshold(spark, tmp_path, feed):
    sessions = FeedSessions(spark, tmp_path / "table")
    feed(
        sessions,
        message(0, make_bar()),
        message(180, make_bar()),
        message(271, make_bar()),
    )
    assert sessions.table.read().count() == 3
    feed(sessions, message(90, make_bar()), replay=True)
    assert_rows_equal(
        sessions.table.read(),
        [
            ("AAA", time_after_open(0), time_after_open(180), 3),
            ("AAA", time_after_open(271), time_after_open(271), 1),
        ],
    )


def test_message_is_counted_in_three_sliding_windows_regardless_of_lateness(
    spark, tmp_path, feed
):
    peak_load = PeakLoad(spark, tmp_path / "table")
    feed(peak_load, message(5, b'{"symbol":""}'), replay=True)
    feed(peak_load, message(4, None))
    expected = [
        (time_after_open(-10), 1, 0, 1),
        (time_after_open(-5), 2, 13, 1),
        (time_after_open(0), 2, 13, 1),
        (time_after_open(5), 1, 13, 0),
    ]
    assert_rows_equal(peak_load.table.read(), expected)


def test_alert_is_reassigned_to_late_arriving_outcome(spark, tmp_path, feed):
    def make_outcome(minute, passed):
        return (
            minute,
            "table",
            "suite",
            "check",
            passed,
            None,
            time_after_open(minute),
        )

    alerts = CheckAlerts(spark, tmp_path / "table")
    feed(
        alerts,
        make_outcome(2, False),
        make_outcome(4, True),
        schema=schemas.CHECK_OUTCOME_SCHEMA,
    )
    assert collect_sorted_rows(alerts.standing(), "outcome_id", "alert") == [
        (2, "opened"),
        (4, "resolved"),
    ]
    feed(
        alerts,
        make_outcome(1, None),
        make_outcome(4, True),
        replay=True,
        schema=schemas.CHECK_OUTCOME_SCHEMA,
    )
    updated_rows = collect_sorted_rows(alerts.table.read(), "outcome_id", "alert")
    assert updated_rows == [(1, "opened"), (2, None), (4, "resolved")]


def test_bar_is_resent_only_when_prices_change(spark, tmp_path, feed):
    def make_responses(**prices):
        return [
            response(
                int(key[1:]), make_response_body("AAA", {"d": make_series_entry(price)})
            )
            for key, price in prices.items()
        ]

    topic = FolderTopic(spark, tmp_path / "topic")
    producer = ChangeProducer(spark, tmp_path / "sent", topic)
    feed(
        producer,
        *make_responses(r1="1", r2="1.00", r3="NaN"),
        replay=True,
        schema=schemas.QUOTE_RESPONSE_SCHEMA,
    )
    feed(
        producer,
        *make_responses(r4="NaN", r5="bad", r6="1"),
        schema=schemas.QUOTE_RESPONSE_SCHEMA,
    )
    sent = collect_sorted_rows(producer.table.read(), "response_id", "reason")
    assert sent == [(1, "new"), (3, "revised"), (6, "revised")]
    closes = [str(json.loads(row.value)["close"]) for row in topic.read().collect()]
    assert sorted(closes) == ["1.0", "1.0", "nan"]


def test_responses_from_few_files_are_parsed_on_all_cores(
    spark, tmp_path, feed, monkeypatch
):
    producer = ChangeProducer(
        spark, tmp_path / "sent", FolderTopic(spark, tmp_path / "topic")
    )
    original_record_changes = producer.memory.record_changes
    partition_ids = set()

    def record_changes_spy(bars, load):
        partition_ids.update(collect_sorted_rows(bars.select(F.spark_partition_id())))
        return original_record_changes(bars, load)

    monkeypatch.setattr(producer.memory, "record_changes", record_changes_spy)
    num_cores = spark.sparkContext.defaultParallelism
    response_rows = [
        response(
            n, make_response_body("AAA", {str(time_after_open(n)): make_series_entry()})
        )
        for n in range(20 * num_cores)
    ]
    feed(producer, *response_rows, schema=schemas.QUOTE_RESPONSE_SCHEMA)
    assert len(partition_ids) == num_cores
    assert producer.table.read().count() == len(response_rows)
