"""Tests that reruns match a fresh run and read only the data affected by their changes."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    time_after_open,
    make_bar,
    create_df,
    message,
    collect_sorted_rows,
    staged,
    create_stocks_df,
)
from tests.odd_data import generate_edge_case_tables, write_tables
from tickgate import schemas
from tickgate.analytics.averages import average_prices_with_count
from tickgate.cli.options import DERIVED_TABLES
from tickgate.pipeline import Pipeline
from tickgate.plans.checks import repair_store
from tickgate.quality.backlog import BATCH_ID_REUSED
from tickgate.quality.gate import QualityGate
from tickgate.store.daily import DailyAverages
from tickgate.store.merges import KeyedBars
from tickgate.streaming.boards import HourlyCandles
from tickgate.streaming.check_alerts import CheckAlerts
from tickgate.streaming.jobs import MicroBatch
from tickgate.streaming.monitors import FeedSessions
from tickgate.streaming.outputs import RunningAverages

DAY_MINUTES = 24 * 60


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory):
    """Write an earlier edge-case snapshot with half the stock rows and fewer, renamed listings."""
    tables = generate_edge_case_tables()
    stocks = sorted(tables["stocks"], key=lambda row: row["loaded_at"])
    tables["stocks"] = stocks[: len(stocks) // 2]
    tables["listings"] = [
        row | {"company": "Old name"} for row in tables["listings"][3:]
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


def corrupt_files(root_dir, unless):
    """Corrupt every Parquet file whose path does not contain ``unless``, so reading it fails."""
    files = [file for file in root_dir.rglob("*.parquet") if unless not in str(file)]
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def get_written_partitions(root_dir, load_id):
    return {file.parent.name for file in root_dir.rglob(f"*.{load_id}/*/*.parquet")}


def run_micro_batch(spark, processor, load_id, rows, schema=schemas.MESSAGE_SCHEMA):
    job = processor.job(create_df(spark, rows, schema))
    job.handle(job.rows, MicroBatch(0, load_id))


@pytest.mark.parametrize("table", DERIVED_TABLES)
def test_refreshed_table_matches_full_rebuild(spark, tmp_path, folders, earlier, table):
    refresh_table = DERIVED_TABLES[table]
    refresh_table(spark, earlier, str(tmp_path))
    assert_rows_equal(
        refresh_table(spark, folders["odd"], str(tmp_path)),
        refresh_table(spark, folders["odd"]),
    )


def test_bars_with_same_load_timestamp_are_counted_across_refreshes(spark, tmp_path):
    daily = DailyAverages(spark, tmp_path)
    daily.refresh(create_stocks_df(spark, [make_bar(price=10.0)]))
    daily.refresh(create_stocks_df(spark, [make_bar(minute=5, price=20.0)]))
    assert collect_sorted_rows(daily.averages.read(), "bars", "avg_close") == [
        (2, 15.0)
    ]


def test_every_job_updates_running_averages_and_reused_batch_id_is_reported(
    spark, tmp_path
):
    pipeline = Pipeline(spark, tmp_path, QualityGate(["AAA"]))
    pipeline.store.append_bars(staged(spark, [make_bar(price=10.0)]))
    running_averages = pipeline.running_averages()
    batches = [make_bar(price=30.0)], [make_bar("BBB"), make_bar(price=50.0)]
    for job in (
        lambda: pipeline.backfill(staged(spark, *batches)),
        lambda: pipeline.recover(QualityGate(["AAA", "BBB"])),
    ):
        job()
        expected = average_prices_with_count(pipeline.store.stocks.read())
        assert_rows_equal(
            running_averages.table.read().select(*expected.columns), expected
        )
    assert pipeline.backfill(staged(spark, [make_bar(price=31.0)], batches[1])) == 1
    rejected_df = pipeline.verdicts.read().filter("passed IS NULL")
    assert collect_sorted_rows(rejected_df, "batch_id", "failed_checks") == [
        (1, BATCH_ID_REUSED)
    ]
    assert pipeline.store.stocks.read().count() == 4


def test_repair_resumed_after_interruption_matches_uninterrupted_run(
    spark, tmp_path, folders, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningAverages, "add", simulate_failure)
        repair_store(spark, folders["odd"], str(tmp_path))
    expected = collect_sorted_rows(repair_store(spark, folders["odd"]))
    for _ in range(2):
        assert_rows_equal(repair_store(spark, folders["odd"], str(tmp_path)), expected)


def test_merging_one_bar_accesses_only_its_day_partition(spark, tmp_path):
    keyed_bars = KeyedBars(spark, tmp_path)
    keyed_bars.fill(create_stocks_df(spark, [make_bar(), make_bar(minute=DAY_MINUTES)]))
    corrupt_files(tmp_path, unless="part=20094")
    keyed_bars.merge(staged(spark, [make_bar(price=11.0)]))
    load_id = keyed_bars.table.loads()[-1]
    assert collect_sorted_rows(keyed_bars.table.read_load(load_id), "action") == [
        ("updated",)
    ]
    assert get_written_partitions(tmp_path, load_id) == {"part=20094"}


def test_session_update_accesses_only_affected_partition(spark, tmp_path):
    sessions = FeedSessions(spark, tmp_path)
    run_micro_batch(
        spark,
        sessions,
        "old",
        [
            message(-DAY_MINUTES, make_bar()),
            message(0, make_bar()),
            message(1, make_bar("BBB")),
        ],
    )
    corrupt_files(tmp_path, unless="part=20094")
    run_micro_batch(spark, sessions, "new", [message(5, make_bar())])
    assert collect_sorted_rows(sessions.table.read_load("new").drop("part")) == [
        ("AAA", time_after_open(0), time_after_open(5), 2)
    ]


def test_candle_update_accesses_only_affected_partition(spark, tmp_path):
    candles = HourlyCandles(spark, tmp_path)
    run_micro_batch(
        spark,
        candles,
        "old",
        [message(0, make_bar(minute=-DAY_MINUTES)), message(1, make_bar())],
    )
    corrupt_files(tmp_path, unless="bar_day=2025-01-06")
    run_micro_batch(spark, candles, "new", [message(2, make_bar(minute=5))])
    assert collect_sorted_rows(
        candles.table.read_load("new"), "hour_start", "bars"
    ) == [(time_after_open(-30), 2)]


def test_late_check_outcome_accesses_only_its_bucket(spark, tmp_path):
    alerts = CheckAlerts(spark, tmp_path)
    failures = [
        (n, "table", "suite", f"check{n}", False, None, time_after_open(5))
        for n in range(20)
    ]
    run_micro_batch(spark, alerts, "old", failures, schemas.CHECK_OUTCOME_SCHEMA)
    bucket = alerts.outcomes.read().filter("outcome_id = 0").first().part
    corrupt_files(tmp_path, unless=f"part={bucket}/")
    run_micro_batch(
        spark,
        alerts,
        "new",
        [(99, *failures[0][1:-1], time_after_open(-DAY_MINUTES))],
        schemas.CHECK_OUTCOME_SCHEMA,
    )
    changes = collect_sorted_rows(alerts.table.read_load("new"), "outcome_id", "alert")
    assert changes == [(0, None), (99, "opened")]
    assert get_written_partitions(tmp_path, "new") == {f"part={bucket}"}
