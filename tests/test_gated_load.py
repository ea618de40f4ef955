"""Tests for the gated streaming load: batching, restarts, replays and sinks."""

import logging
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    time_after_open,
    make_bar,
    make_response_body,
    connect_duckdb,
    make_series_entry,
    create_df,
    message,
    response,
    collect_sorted_rows,
    staged,
    create_stocks_df,
)
from tests.odd_data import write_tables
from tickgate import schemas
from tickgate.catalog.history import latest_status
from tickgate.catalog.registry import Catalog
from tickgate.pipeline import Pipeline
from tickgate.plans.loading import stream_load_live_triggers, stream_resume_after_stop
from tickgate.plans.run import PlanRun
from tickgate.plans.shared_sql import DECODED
from tickgate.quality.backlog import QUARANTINED_BAR_SCHEMA
from tickgate.quality.gate import QualityGate
from tickgate.sources.tables import Table
from tickgate.sources.topics import FolderTopic
from tickgate.store.folder import FolderStore
from tickgate.streaming import outputs
from tickgate.streaming.drill import load_with_injected_failure
from tickgate.streaming.gated_load import GatedLoad

BLOCKED_BY = (
    "stock_analytics.avg_open_positive,stocks.prices_positive,stocks.valid_symbols"
)


class ConsumerHarness:
    """Test harness that connects a topic, a quality gate and the target tables."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.checkpoint = base_dir / "checkpoint"
        self.topic = FolderTopic(spark, base_dir / "topic")
        self.store = FolderStore(spark, base_dir)
        self.folder = base_dir
        self.gate = QualityGate(["AAA", "BBB"])
        self.load = self.load_into(outputs.build_store_sinks(self.store))
        self.history = self.load.history

    def load_into(self, sinks, gate=None):
        return GatedLoad(
            self.spark, self.folder, gate or self.gate, sinks, partitions=1
        )

    def messages(self, *records, **changes):
        rows = [
            message(n, value, batch_id, **changes)
            for n, (batch_id, value) in enumerate(records)
        ]
        return create_df(self.spark, rows, schemas.SIZED_MESSAGE_SCHEMA)

    def take(self, *records, **changes):
        """Run one micro-batch of (batch ID, message value) pairs."""
        if records:
            self.topic.deliver(self.messages(*records, **changes))
        self.load.job(self.topic.stream()).drain(self.checkpoint)

    def stocks(self):
        return collect_sorted_rows(self.store.stocks.read(), "batch_id", "symbol")

    def snapshot(self):
        return collect_sorted_rows(self.store.analytics.read(), "symbol", "avg_close")


@pytest.fixture
def consumer(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def fail(judged):
    raise InterruptedError


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_passing_micro_batches_are_loaded(consumer, caplog):
    caplog.set_level(logging.INFO, "tickgate")
    consumer.take(
        (None, make_bar(price=10.0)), (None, make_bar(price=11.0)), (None, b"not json")
    )
    assert sum("failed for 0 of" in line for line in caplog.messages) == 10
    consumer.take((None, make_bar("BBB")), (None, make_bar("ZZZ")))
    consumer.take((None, b"not json"), (None, None))
    assert consumer.snapshot() == [("AAA", 10.5)]
    consumer.take((None, make_bar("BBB", price=3.0)))
    assert consumer.stocks() == [(0, "AAA"), (0, "AAA"), (3, "BBB")]
    assert consumer.snapshot() == [("BBB", 3.0)]
    assert consumer.history.read().count() == 30


def test_replay_is_idempotent_even_if_allowlist_changes(spark, tmp_path, consumer):
    catalog = Catalog(spark, tmp_path / "catalog")
    quarantine = Table(spark, tmp_path / "quarantine", QUARANTINED_BAR_SCHEMA)
    running_averages = outputs.RunningAverages(spark, tmp_path / "running")
    latest_averages = outputs.LatestAverages(spark, tmp_path / "latest")

    def configure_load(gate, *extra_sinks):
        running_averages.start_from(
            create_stocks_df(spark, [make_bar(price=30.0, high=None)])
        )
        sinks = [
            *outputs.build_store_sinks(consumer.store),
            running_averages,
            latest_averages,
        ]
        sinks += [outputs.publish_results(catalog, gate)]
        sinks += [outputs.quarantine_blocked(quarantine, gate), *extra_sinks]
        consumer.load = consumer.load_into(sinks, gate)

    configure_load(consumer.gate, fail)
    batches = (
        (5, make_bar(price=10.0)),
        (6, make_bar("BBB", price=2.0)),
        (7, make_bar("ZZZ")),
    )
    with pytest.raises(StreamingQueryException):
        consumer.take(*batches, batch_size=1)
    configure_load(QualityGate(["ZZZ"]))
    consumer.take()

    assert consumer.stocks() == [(5, "AAA"), (6, "BBB")]
    assert consumer.snapshot() == [("BBB", 2.0)]
    aggregates = collect_sorted_rows(
        running_averages.table.read(), "symbol", "bars", "avg_close", "avg_high"
    )
    assert aggregates == [("AAA", 2, 20.0, 20.0), ("BBB", 1, 2.0, 4.0)]
    assert (
        collect_sorted_rows(latest_averages.table.read(), "batch_id", "symbol")
        == consumer.stocks()
    )
    assert collect_sorted_rows(quarantine.read(), "batch_id", "failed_checks") == [
        (7, "valid_symbols")
    ]
    suites = collect_sorted_rows(catalog.suites.read(), "suite_name")
    assert suites == [("stock_analytics_quality_suite",), ("stocks_quality_suite",)]
    status_df = latest_status(catalog.cases.read(), catalog.results.read())
    assert collect_sorted_rows(status_df, "results", "failures") == [(3, 0)] * 9 + [
        (3, 1)
    ]


def test_running_averages_initialized_after_failure_count_replayed_load_once(
    spark, tmp_path, consumer
):
    pipeline = Pipeline(spark, tmp_path, consumer.gate)
    consumer.load = pipeline.consumer(fail)
    with pytest.raises(StreamingQueryException):
        consumer.take((1, make_bar(price=10.0)), batch_size=1)
    running_averages = pipeline.running_averages()
    consumer.load = pipeline.consumer(running_averages)
    consumer.take((2, make_bar(price=20.0)), batch_size=1)
    assert collect_sorted_rows(running_averages.table.read(), "bars", "avg_close") == [
        (2, 15.0)
    ]


def test_running_averages_read_new_bars_once_and_skip_replays(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    running_averages = outputs.RunningAverages(spark, tmp_path)
    running_averages.start_from(create_stocks_df(spark, [make_bar()]))
    bars_df = staged(spark, [make_bar(), make_bar("BBB")]).mapInArrow(
        count_rows, schemas.BATCHED_BAR_SCHEMA
    )
    for load_id in ("first", "second", "second"):
        running_averages.add(bars_df, load_id)
    assert rows_read.value == 4
    assert collect_sorted_rows(running_averages.table.read(), "symbol", "bars") == [
        ("AAA", 3),
        ("BBB", 2),
    ]


def test_running_averages_count_duplicates_skip_null_prices_and_keep_null_symbol(
    spark, tmp_path
):
    running_averages = outputs.RunningAverages(spark, tmp_path)
    running_averages.start_from(
        create_stocks_df(spark, [make_bar(price=40.0), make_bar(None)])
    )
    running_averages.add(
        staged(
            spark,
            [make_bar(high=None), make_bar(high=None), make_bar("BBB", high=None)],
        ),
        "odd",
    )
    running_averages.add(staged(spark), "empty")
    assert collect_sorted_rows(
        running_averages.table.read(), "symbol", "bars", "avg_close", "avg_high"
    ) == [
        (None, 1, 10.0, 20.0),
        ("AAA", 3, 20.0, 80.0),
        ("BBB", 1, 10.0, None),
    ]


def test_micro_batch_is_read_once_for_all_checks_and_sinks(consumer):
    consumer.topic.deliver(
        consumer.messages((1, make_bar()), (1, make_bar()), (2, make_bar("ZZZ")))
    )
    with consumer.load.job(consumer.topic.stream()).running(
        consumer.checkpoint
    ) as query:
        pass
    assert consumer.stocks() == [(1, "AAA")] * 2
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_complete_batches_are_not_scanned_for_pending_messages(consumer, monkeypatch):
    consumer.take((1, make_bar()), (1, make_bar()), batch_size=2)
    buffer_table = consumer.load.held
    assert buffer_table.read().count() == 2
    monkeypatch.setattr(buffer_table, "replace", Mock(wraps=buffer_table.replace))
    consumer.take(
        (1, make_bar(None)),
        (1, None),
        (2, make_bar("ZZZ")),
        (2, make_bar()),
        batch_size=2,
    )
    pending_df, _ = buffer_table.replace.call_args.args
    assert get_optimized_plan(pending_df).startswith("LocalRelation <empty>")
    assert buffer_table.read().isEmpty() and consumer.stocks() == [(1, "AAA")] * 2


def test_duplicate_trigger_does_not_drop_pending_message(spark, consumer):
    consumer.load.triggers = create_df(
        spark, [(1, time_after_open(0))] * 2, schemas.TRIGGER_SCHEMA
    )
    consumer.take((1, make_bar()), (2, None))
    assert collect_sorted_rows(consumer.load.held.read(), "batch_id", "symbol") == [
        (2, None)
    ]


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, consumer):
    consumer.take((None, make_bar()))
    consumer.topic, consumer.checkpoint = (
        FolderTopic(spark, tmp_path / "other"),
        tmp_path / "new",
    )
    consumer.take((None, make_bar("BBB")))
    assert consumer.stocks() == [(0, "AAA"), (0, "BBB")]


def test_batch_split_across_micro_batches_is_validated_as_a_unit(consumer):
    consumer.take((1, make_bar()), (2, make_bar()))
    consumer.take((2, make_bar("ZZZ")), (3, make_bar("BBB", price=0.004)))
    consumer.take((3, make_bar("BBB", price=1.996)))
    assert consumer.stocks() == [(1, "AAA")]

    consumer.load.outputs.insert(1, fail)
    with pytest.raises(InterruptedError):
        consumer.load.finish()
    consumer.load.outputs.remove(fail)
    consumer.take((4, make_bar()))
    assert consumer.stocks() == [(1, "AAA"), (3, "BBB"), (3, "BBB")]
    assert consumer.snapshot() == [("BBB", 1.0)]


def test_batch_waits_for_lagging_or_unstarted_partition(consumer):
    consumer.load.partitions = 2
    consumer.take((1, make_bar()), (2, make_bar()), (3, make_bar()))
    consumer.take((1, make_bar("ZZZ")), partition_id=1)
    assert consumer.load.ledger.read().isEmpty()
    consumer.take((2, make_bar("BBB")), (3, make_bar("ZZZ")), partition_id=1)
    assert consumer.stocks() == [(2, "AAA"), (2, "BBB")]
    for _ in range(2):
        consumer.load.finish()
    assert consumer.snapshot() == [("AAA", 10.0), ("BBB", 10.0)]
    assert collect_sorted_rows(consumer.history.read(), "batch_id") == sorted(
        [(1,), (2,), (3,)] * 10
    )


def test_sized_batch_waits_for_all_distinct_ids_and_does_not_overwrite_newer_snapshot(
    consumer,
):
    consumer.take(
        (1, make_bar()),
        (1, make_bar()),
        (2, make_bar("BBB")),
        (2, make_bar("BBB", 5)),
        batch_size=2,
    )
    assert consumer.stocks() == [(2, "BBB")] * 2
    consumer.take((1, make_bar(minute=5)), batch_size=2)
    assert consumer.stocks() == [(1, "AAA")] * 3 + [(2, "BBB")] * 2
    assert consumer.snapshot() == [("BBB", 10.0)]


def test_ledger_counts_every_message_and_no_batch_is_validated_twice(
    spark, tmp_path, consumer, caplog
):
    caplog.set_level(logging.INFO, "tickgate")
    pipeline = Pipeline(spark, tmp_path, consumer.gate)
    consumer.load = pipeline.consumer(fail, partitions=1)
    messages = [
        (1, make_bar()),
        (1, make_bar(None)),
        (2, None),
        (3, make_bar("ZZZ", open=-1.0)),
        (4, make_bar()),
    ]
    with pytest.raises(StreamingQueryException):
        consumer.take(*messages)
    consumer.load = pipeline.consumer(partitions=1)
    consumer.take((1, make_bar("BBB")))
    assert collect_sorted_rows(
        consumer.load.ledger.read().drop("timestamp_ms", "overtaken", "results")
    ) == [
        (1, 1, 0, 1, 0, "late", ""),
        (1, 2, 1, 1, 1, "loaded", ""),
        (2, 1, 1, 0, 0, "no_bars", ""),
        (3, 1, 0, 1, 0, "blocked", BLOCKED_BY),
    ]
    assert "Batch 3: 1 received, 0 dropped, 1 parsed; blocked" in caplog.messages
    assert consumer.stocks() == [(1, "AAA")] and consumer.history.read().count() == 20
    assert collect_sorted_rows(pipeline.quarantine.read(), "batch_id", "symbol") == [
        (1, "BBB"),
        (3, "ZZZ"),
    ]


def test_pipeline_with_one_file_per_trigger_validates_complete_runs_chronologically(
    spark, tmp_path
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    symbols = ["AAA", "ZZZ", "AAA", "ZZZ", "AAA", "BBB"]
    series = {str(time_after_open(0)): make_series_entry()}
    responses = [
        response(n, make_response_body(symbol, series), run_id=n // 2)
        for n, symbol in enumerate(symbols)
    ]
    topic = FolderTopic(spark, tmp_path / "topic", {"maxFilesPerTrigger": "1"})
    pipeline = Pipeline(spark, tmp_path, QualityGate(["AAA", "BBB"]), topic)
    pipeline.run(create_df(spark, responses, schemas.QUOTE_RESPONSE_SCHEMA).coalesce(1))
    assert len(pipeline.ledger.loads()) == 2
    assert collect_sorted_rows(pipeline.store.stocks.read(), "batch_id", "symbol") == [
        (2, "AAA"),
        (2, "BBB"),
    ]
    cases_df = pipeline.catalog.cases.read()
    results_df = pipeline.catalog.results.read()
    assert (
        results_df.select("case_fqn", "timestamp_ms").distinct().count()
        == results_df.count()
        == 30
    )
    assert (
        collect_sorted_rows(latest_status(cases_df, results_df), "latest_status")
        == [("Success",)] * 10
    )


def test_injected_failure_after_checkpoint_loses_no_data(consumer):
    deliveries = [
        consumer.messages((n, make_bar(price=n)), (n, make_bar(price=n)))
        for n in (1, 2, 3, 4)
    ]
    load_args = consumer.topic, consumer.load_into, consumer.store, consumer.checkpoint
    assert load_with_injected_failure(
        map(consumer.topic.deliver, deliveries), *load_args
    )
    assert consumer.stocks() == [(n, "AAA") for n in (1, 1, 2, 2, 3, 3, 4, 4)]
    assert consumer.snapshot() == [("AAA", 4.0)]
    assert [load_id[36:] for load_id in consumer.store.analytics.loads()] == [
        "-1",
        "-2",
        "-2-end",
    ]


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_live_triggers_validate_each_bar_once_and_load_all_or_nothing(
    spark, folders, data
):
    batches = stream_load_live_triggers(spark, folders[data]).collect()
    bars = connect_duckdb(folders[data]).sql(
        f"WITH {DECODED} SELECT 1 FROM decoded WHERE symbol NOT NULL"
    )
    assert sum(batch.bars for batch in batches) == len(bars)
    for batch in batches:
        assert batch.loaded_rows == (batch.bars if batch.passed else 0)
        assert batch.passed == (batch.failed_checks == "")


def test_live_triggers_block_only_micro_batch_with_invalid_bar(spark, tmp_path):
    messages = [
        message(n, make_bar(symbol), n)
        for n, symbol in enumerate(["AAA", "ZZZ", "AAA"])
    ]
    data_dir = write_tables(
        tmp_path, {"topic_messages": messages, "allowed_symbols": [{"symbol": "AAA"}]}
    )
    assert collect_sorted_rows(stream_load_live_triggers(spark, data_dir)) == [
        (0, 1, True, "", 1),
        (1, 1, False, "valid_symbols", 0),
        (2, 1, True, "", 1),
    ]


def test_recorded_topic_splits_batches_across_deliveries_and_triggers_injected_failure(
    spark, folders, caplog
):
    deliveries = PlanRun(spark, folders["sample"]).deliveries("topic_messages")
    batch_id_sets = [
        set(collect_sorted_rows(delivery_df, "batch_id")) for delivery_df in deliveries
    ]
    assert sum(map(len, batch_id_sets)) > len(set().union(*batch_id_sets))
    stream_resume_after_stop(spark, folders["sample"])
    assert (
        "Stopped between an append and saving its progress; restarting"
        in caplog.messages
    )
