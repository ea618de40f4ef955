"""End-to-end CLI tests, from argument parsing to output tables."""

import json

import pytest

from tests.helpers import (
    time_after_open,
    make_bar,
    make_response_body,
    make_series_entry,
    create_df,
    message,
    response,
    collect_sorted_rows,
    staged,
)
from tickgate import schemas
from tickgate.cli import COMMANDS, build_parser, main
from tickgate.cli.options import Options
from tickgate.pipeline import Pipeline
from tickgate.quality.gate import QualityGate
from tickgate.sources.topics import FolderTopic
from tickgate.sources.web import HttpClient
from tickgate.store.daily import DailyAverages
from tickgate.store.folder import FolderStore
from tickgate.streaming.boards import LatestQuotes
from tickgate.streaming.check_alerts import CheckAlerts


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*map(str, args), "--path", str(tmp_path / "home")])


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, tmp_path / "home")


@pytest.fixture
def landed(spark, tmp_path):
    rows = [
        response(
            n, make_response_body(s, {str(time_after_open(0)): make_series_entry()})
        )
        for n, s in enumerate(["MSFT", "NEW"])
    ]
    create_df(spark, rows, schemas.QUOTE_RESPONSE_SCHEMA).write.parquet(
        str(tmp_path / "landed")
    )
    return tmp_path / "landed"


def test_produce_load_recover_and_report(spark, tmp_path, run, store, landed, capsys):
    run("produce", "--input", landed)
    assert capsys.readouterr().out == "Sent 2 messages\n"
    run("load")
    assert store.stocks.read().isEmpty()
    run("recover", "--symbols", "MSFT,NEW")
    run("follow", "quote-board")
    assert LatestQuotes(spark, tmp_path / "home/quote-board").table.read().count() == 2
    main(
        [
            "plan",
            "daily_candles",
            "--input",
            f"{tmp_path}/home",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "symbol") == [
        ("MSFT",),
        ("NEW",),
    ]


def test_batch_stays_open_across_bounded_loads_until_end_of_input(
    spark, tmp_path, run, store
):
    topic = FolderTopic(spark, tmp_path / "home/topic")
    messages = [
        message(0, make_bar("MSFT"), 1),
        message(1, make_bar("ZZZ"), 1),
        message(2, make_bar("MSFT"), 2),
    ]
    topic.deliver(create_df(spark, messages[:1], schemas.MESSAGE_SCHEMA))
    run("load", "--partitions", 1)
    topic.deliver(create_df(spark, messages[1:], schemas.MESSAGE_SCHEMA))
    run("load", "--partitions", 1, "--end-of-input")
    assert collect_sorted_rows(store.stocks.read(), "batch_id", "symbol") == [
        (2, "MSFT")
    ]


def test_repair_loads_once_and_backfill_rejects_reused_batch_id(
    spark, tmp_path, run, store, landed
):
    staged(spark, [make_bar("MSFT")], [make_bar("NEW")]).write.parquet(
        str(tmp_path / "staged")
    )
    staged(spark, [make_bar("MSFT", 5)]).write.parquet(str(tmp_path / "other"))
    source_args = ["--responses", landed, "--listings", tmp_path / "staged"]
    run("repair", "--input", tmp_path / "staged", *source_args)
    with pytest.raises(SystemExit, match="1 batches reuse a batch_id"):
        run("backfill", "--input", tmp_path / "other")
    assert collect_sorted_rows(store.stocks.read(), "batch_id", "symbol") == [
        (1, "MSFT"),
        (2, "NEW"),
    ]


def test_named_pipeline_run_is_idempotent(run, store, landed):
    for _ in range(2):
        run("pipeline", "--input", landed, "--load", "monday")
    assert collect_sorted_rows(store.stocks.read(), "batch_id", "symbol") == [
        (0, "MSFT")
    ]
    assert collect_sorted_rows(store.analytics.read(), "symbol", "avg_close") == [
        ("MSFT", 10.0)
    ]


def test_publish_reports_added_and_skipped_counts(spark, tmp_path, run, capsys):
    rows = [
        (1, "t", "s", "c", True, "OK", time_after_open(0)),
        (2, None, "s", "c", True, "OK", time_after_open(0)),
    ]
    create_df(spark, rows, schemas.CHECK_OUTCOME_SCHEMA).write.parquet(
        str(tmp_path / "outcomes")
    )
    run("publish", "--input", tmp_path / "outcomes")
    assert capsys.readouterr().out == "1 suites, 1 cases, 1 results, 1 skipped\n"


def test_produce_changes_only_skips_previously_sent_bars(run, landed, capsys):
    for _ in range(2):
        run("produce", "--input", landed, "--changes-only")
    assert capsys.readouterr().out == "Sent 2 messages\nSent 0 messages\n"


def test_load_updates_optional_averages_and_uses_given_namespace(
    spark, tmp_path, run, landed
):
    common_args = ["--symbols", "MSFT,NEW", "--namespace", "desk"]
    run("pipeline", "--input", landed, *common_args)
    run("produce", "--input", landed)
    run("load", *common_args, "--also", "running-averages", "--also", "latest-averages")
    pipeline = Pipeline(spark, tmp_path / "home", QualityGate([]))
    running = pipeline.running_averages()
    latest = pipeline.latest_averages()
    assert collect_sorted_rows(running.table.read(), "symbol", "bars") == [
        ("MSFT", 2),
        ("NEW", 2),
    ]
    assert collect_sorted_rows(latest.table.read(), "symbol", "avg_low") == [
        ("MSFT", 10.0),
        ("NEW", 10.0),
    ]
    tables = collect_sorted_rows(pipeline.catalog.suites.read(), "table_fqn")
    assert tables == [("desk.stock_analytics",), ("desk.stocks",)]


def test_maintain_resumes_from_previous_run(spark, tmp_path, run, store, capsys):
    for symbol in ("AAA", "BBB"):
        store.append_bars(staged(spark, [make_bar(symbol)]))
        run("maintain", "daily-averages", "--input", tmp_path / "home")
    assert capsys.readouterr().out.splitlines()[-1] == "daily-averages has 2 rows"
    assert (
        DailyAverages(spark, tmp_path / "home/daily-averages").versions.read().count()
        == 2
    )


def test_alert_processes_appended_outcomes_incrementally(spark, tmp_path, run):
    for outcome_id, passed in enumerate([False, True]):
        outcome_df = create_df(
            spark,
            [(outcome_id, "t", "s", "c", passed, "", time_after_open(0))],
            schemas.CHECK_OUTCOME_SCHEMA,
        )
        outcome_df.write.parquet(str(tmp_path / "outcomes"), mode="append")
        run("alert", "--input", tmp_path / "outcomes")
    alerts_df = CheckAlerts(spark, tmp_path / "home/check-alerts").standing()
    assert collect_sorted_rows(alerts_df, "outcome_id", "alert") == [
        (0, "opened"),
        (1, "resolved"),
    ]


def test_sync_catalog_fails_while_requests_are_rejected(
    run, landed, capsys, monkeypatch
):
    def sync_catalog(status):
        # Fake service that passes the readiness check and returns the same status for every record.
        def transport(url, headers, timeout, body):
            return status if body else 200, json.dumps({"fullyQualifiedName": body})

        service = HttpClient("", transport=transport)
        monkeypatch.setattr(Options, "service", lambda *_: service)
        run("sync-catalog", "--url", "https://catalogue.invalid")

    run("pipeline", "--input", landed)
    with pytest.raises(SystemExit, match="refusals"):
        sync_catalog(403)
    sync_catalog(201)
    assert capsys.readouterr().out.splitlines()[1:] == [
        "Sent 12 requests, 0 of them accepted",
        "Sent 32 requests, 32 of them accepted",
    ]


def test_deliver_reports_outcome_counts_by_state(
    spark, tmp_path, run, capsys, monkeypatch
):
    # Fake service that accepts every request.
    service = HttpClient(
        "", transport=lambda *request: (200, '{"fullyQualifiedName": "c"}')
    )
    monkeypatch.setattr(Options, "service", lambda *_: service)
    rows = [
        (1, "t", "s", "c", True, "OK", time_after_open(0)),
        (2, None, "s", "c", True, "OK", time_after_open(0)),
    ]
    create_df(spark, rows, schemas.CHECK_OUTCOME_SCHEMA).write.parquet(
        str(tmp_path / "outcomes")
    )
    run(
        "deliver",
        "--input",
        tmp_path / "outcomes",
        "--url",
        "https://catalogue.invalid",
    )
    assert capsys.readouterr().out == "1 published, 1 skipped\n"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_supports_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert ("A candle per symbol and day" in capsys.readouterr().out) == (
        command == "plan"
    )


def test_reads_secrets_from_environment_variables(monkeypatch):
    # The URL and API key are fake.
    monkeypatch.setenv("QUOTE_KEY", "made-up")
    args = ["poll", "--path", "p", "--url", "https://quotes.invalid", "--header"]
    assert build_parser().parse_args([*args, "key=env:QUOTE_KEY"]).header == [
        ("key", "made-up")
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args([*args, "key=env:UNSET_KEY"])
