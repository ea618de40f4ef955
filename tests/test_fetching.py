"""Tests for quote fetching. The URL, API key and responses are fake; no connection is opened."""

import io
import subprocess
import sys
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlparse

import pytest
from pyspark import cloudpickle

from tests.helpers import (
    assert_rows_equal,
    make_response_body,
    connect_duckdb,
    make_series_entry,
    create_df,
    response,
    collect_sorted_rows,
)
from tickgate import schemas
from tickgate.ingest.fetching import REQUEST_PARAMETERS, fetch
from tickgate.ingest.messages import decode
from tickgate.ingest.producer import WITHHELD_SCHEMA
from tickgate.plans.producer import poll_quotes_continuously
from tickgate.plans.shared_sql import FLATTENED
from tickgate.sources.quote_service import HttpQuoteService, RecordedQuoteService
from tickgate.sources.tables import Table
from tickgate.sources.topics import FolderTopic
from tickgate.sources.web import HttpClient, http_request
from tickgate.streaming.producers import build_polling_job

URL = "https://quotes.invalid/query"


@pytest.fixture
def landing(spark, tmp_path):
    return Table(spark, tmp_path / "landing", schemas.QUOTE_RESPONSE_SCHEMA)


def symbols(spark, names):
    return create_df(spark, [(name,) for name in names], schemas.SYMBOL_SCHEMA)


def test_fetch_records_one_response_or_error_per_symbol(spark, landing):
    throttled = []

    def fake_transport(url, headers, timeout, body):
        assert body is None
        parameters = dict(parse_qsl(urlparse(url).query))
        symbol = parameters.pop("symbol")
        if (
            parameters != REQUEST_PARAMETERS
            or headers != {"x-key": "made-up"}
            or symbol == "GONE"
        ):
            return 404, "{}"
        if symbol == "DOWN":
            raise TimeoutError
        if symbol == "BUSY" and not throttled:
            throttled.append(symbol)
            return 429, "{}"
        return 200, "<html>" if symbol == "HTML" else "{}"

    expected = [
        (" A&B", 200, None),
        ("BUSY", 200, None),
        ("DOWN", None, "no_connection"),
        ("GONE", 404, "http_error"),
        ("HTML", 200, "bad_json"),
    ]
    service = HttpQuoteService(
        HttpClient(URL, {"x-key": "made-up"}, fake_transport, pause_seconds=0)
    )
    responses_df = fetch(
        symbols(spark, [row[0] for row in expected] * 2), service, landing, run_id=1
    )
    assert_rows_equal(
        responses_df.select("requested_symbol", "http_status", "error"), expected
    )
    assert "made-up" not in repr(service)


def test_pickled_client_sends_requests_without_package_installed(tmp_path):
    client = HttpClient(URL, transport=lambda url, *_: (200, url))
    script = "import pickle, sys; sys.modules['tickgate'] = None; "
    script += "print(*pickle.load(sys.stdin.buffer).ask('?a'))"
    pickled_client = cloudpickle.dumps(client)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_client, cwd=tmp_path
    )
    assert output.decode().strip() == f"200 {URL}?a"


def test_restarted_run_fetches_only_missing_symbols(spark, landing):
    symbols_df = symbols(spark, "ABCDEFGHIJ")
    request_batches = []
    recorded_service = RecordedQuoteService(
        create_df(spark, [], schemas.QUOTE_RESPONSE_SCHEMA)
    )

    def flaky_service(requests_df):
        request_batches.append(
            [symbol for (symbol,) in collect_sorted_rows(requests_df, "symbol")]
        )
        if len(request_batches) == 2:
            raise InterruptedError
        return recorded_service(requests_df)

    with pytest.raises(InterruptedError):
        fetch(symbols_df, flaky_service, landing, run_id=1, waves=2)
    assert fetch(symbols_df, flaky_service, landing, run_id=1).count() == 10
    assert request_batches[0] and sorted(
        request_batches[0] + request_batches[2]
    ) == list("ABCDEFGHIJ")
    assert (
        fetch(symbols_df, flaky_service, landing, run_id=11).count()
        == len(request_batches[3])
        == 10
    )


def test_http_request_returns_error_status_without_raising(monkeypatch):
    def raise_forbidden(request, timeout):
        assert request.unredirected_hdrs == {"X-key": "made-up"}
        raise urllib.error.HTTPError(
            request.full_url, 403, "No", {}, io.BytesIO(b"denied\xff")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    assert http_request(URL, {"x-key": "made-up"}, 1.0) == (403, "denied�")


def test_each_poll_starts_new_run_and_publishes_bars(spark, tmp_path, landing):
    topic = FolderTopic(spark, tmp_path / "topic")
    withheld_table = Table(spark, tmp_path / "w", WITHHELD_SCHEMA)
    for price in ("1", "2"):
        responses = [
            response(1, make_response_body("AAA", {"now": make_series_entry(price)}))
        ]
        service = RecordedQuoteService(
            create_df(spark, responses, schemas.QUOTE_RESPONSE_SCHEMA)
        )
        job = build_polling_job(
            symbols(spark, ["AAA", "GONE"]), service, landing, topic, withheld_table
        )
        job.drain(tmp_path / "checkpoint")
    assert collect_sorted_rows(decode(topic.read()), "symbol", "close") == [
        ("AAA", 1.0),
        ("AAA", 2.0),
    ]
    assert collect_sorted_rows(withheld_table.read(), "error") == [("http_error",)] * 2
    assert len(set(collect_sorted_rows(landing.read(), "run_id"))) == 2


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_polling_publishes_latest_recorded_bars_for_tracked_symbols_only(
    spark, folders, data
):
    def query_available_bars(qualify_clause=""):
        return (
            connect_duckdb(folders[data])
            .sql(f"""WITH {FLATTENED} SELECT symbol, date FROM sendable SEMI JOIN (
                FROM answers WHERE requested_symbol IN (FROM allowed_symbols) {qualify_clause}
            ) USING (response_id)""")
            .fetchall()
        )

    latest_bars = query_available_bars(
        """QUALIFY row_number() OVER (
            PARTITION BY requested_symbol ORDER BY fetched_at DESC, response_id DESC) = 1"""
    )
    assert_rows_equal(
        poll_quotes_continuously(spark, folders[data], 1).select("symbol", "date"),
        latest_bars,
    )
    published_bars = poll_quotes_continuously(spark, folders[data]).collect()
    assert (
        set(latest_bars)
        < {(bar.symbol, bar.date) for bar in published_bars}
        <= set(query_available_bars())
    )
    assert len({bar.id for bar in published_bars}) == len(published_bars)
