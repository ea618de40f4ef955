"""Tests for catalog export. The URL, token and responses are fake; no network calls are made."""

import http.client
import io
import json
import urllib.request
import urllib.response
import uuid

import pytest

from tests.helpers import (
    time_after_open,
    make_response_body,
    make_series_entry,
    create_df,
    response,
    collect_sorted_rows,
)
from tickgate import schemas
from tickgate.catalog import export
from tickgate.catalog.registry import Catalog
from tickgate.pipeline import Pipeline
from tickgate.quality.gate import QualityGate
from tickgate.sources.catalog_service import HttpCatalogService, RecordedCatalogService
from tickgate.sources.web import HttpClient, http_request

URL = "https://catalogue.invalid/api"
NAME = export.NAME_FIELD
AUTH_HEADERS = {"Authorization": "Bearer made-up"}


@pytest.fixture
def catalog(spark, tmp_path):
    outcomes = [
        (1, "db.t", "daily_suite", "old", True, "OK", time_after_open(0)),
        (2, "db.t", "daily_suite", "new/é 1", False, None, time_after_open(1)),
        (3, "db.t", "daily_suite", "new/é 1", False, None, time_after_open(1)),
    ]
    catalog = Catalog(spark, tmp_path / "catalog")
    catalog.publish(create_df(spark, outcomes, schemas.CHECK_OUTCOME_SCHEMA))
    return catalog


@pytest.fixture
def deliver(spark, tmp_path, catalog):
    """Return a function that runs the export against a fake service.

    It takes HTTP status overrides by entity name and returns the receipts and captured requests.
    """

    def run_export(status_by_name=(), readiness_status=200):
        requests_dir = tmp_path / uuid.uuid4().hex
        requests_dir.mkdir()

        def transport(url, headers, timeout, body):
            if body is None or headers != AUTH_HEADERS:
                return readiness_status, json.dumps(
                    {NAME: f"found {url.rpartition('/')[2]}"}
                )
            request = [url.removeprefix(URL), json.loads(body)]
            (requests_dir / uuid.uuid4().hex).write_text(json.dumps(request))
            name = request[1].get("name")
            if name in dict(status_by_name):
                return dict(status_by_name)[name], "an answer"
            return 201, json.dumps({NAME: f"db.t.{name}"})

        service = HttpCatalogService(
            HttpClient(URL, AUTH_HEADERS, transport, attempts=1)
        )
        receipts_df = export.CatalogExport(spark, tmp_path, service).run(
            catalog.suites.read(), catalog.cases.read(), catalog.results.read()
        )
        requests = [json.loads(file.read_text()) for file in requests_dir.iterdir()]
        return (
            collect_sorted_rows(receipts_df, "kind", "subject", "accepted", "refusal"),
            requests,
        )

    return run_export


def test_sends_each_record_once_and_treats_existing_case_as_accepted(deliver):
    receipts, requests = deliver({"old": 409})
    assert len(receipts) == len(requests) == 5 and all(
        receipt[2] for receipt in receipts
    )
    expected_suite = {
        "name": "daily_suite",
        "displayName": "Daily Suite",
        "description": "Data quality checks for db.t",
        "basicEntityReference": "db.t",
    }
    expected_result = {
        "timestamp": 1_736_155_860_000,
        "testCaseStatus": "Failed",
        "result": None,
        "testResultValue": [],
    }
    assert [export.SUITES_PATH, expected_suite] in requests
    assert [export.RESULTS_PATH + "db.t.new%2F%C3%A9%201", expected_result] in requests
    assert export.RESULTS_PATH + "found%20db.t.old" in [path for path, _ in requests]
    assert deliver() == ([], [])


def test_result_conflict_is_treated_as_failure(deliver):
    receipts, _ = deliver({None: 409})
    assert [accepted for kind, _, accepted, _ in receipts if kind == "result"] == [
        False,
        False,
    ]
    assert [(kind, accepted) for kind, _, accepted, _ in deliver()[0]] == [
        ("result", True)
    ] * 2


def test_exports_all_pipeline_results_when_service_requires_unique_case_and_timestamp(
    spark, tmp_path
):
    results_dir = tmp_path / "kept"
    results_dir.mkdir()

    def transport(url, headers, timeout, body):
        record = json.loads(body or "{}")
        if "timestamp" in record:
            marker_file = (
                results_dir / f"{url.rpartition('/')[2]}-{record['timestamp']}"
            )
            if marker_file.exists():
                return 409, "{}"
            marker_file.touch()
        return 200, json.dumps(
            {NAME: f"{record.get('entityLink')}{record.get('name')}"}
        )

    pipeline = Pipeline(spark, tmp_path / "home", QualityGate(["AAA"]))
    responses = [
        response(
            n, make_response_body("AAA", {str(time_after_open(0)): make_series_entry()})
        )
        for n in range(3)
    ]
    pipeline.run(create_df(spark, responses, schemas.QUOTE_RESPONSE_SCHEMA))
    tables = pipeline.catalog.suites, pipeline.catalog.cases, pipeline.catalog.results
    service = HttpCatalogService(HttpClient(URL, transport=transport, connections=1))
    export.CatalogExport(spark, tmp_path, service).run(
        *[table.read() for table in tables]
    )
    assert len(list(results_dir.iterdir())) == 30


def test_rerun_retries_failed_outcomes_and_skips_published(spark, tmp_path):
    rows = [
        (1, "t", "s", "a"),
        (2, "t", "s", "b"),
        (3, "t", "other", "a"),
        (4, None, "s", "a"),
    ]
    rows = [(*row, True, "OK", time_after_open(row[0])) for row in rows]
    outcomes_df = create_df(spark, rows * 2, schemas.CHECK_OUTCOME_SCHEMA)

    def publish(*responses):
        responses = [
            (n, *fields, '{"fullyQualifiedName": "Kept"}')
            for n, fields in enumerate(responses)
        ]
        service = RecordedCatalogService(
            create_df(spark, responses, schemas.CATALOG_RESPONSE_SCHEMA)
        )
        publisher = export.CatalogExport(spark, tmp_path, service)
        assert publisher.publish(outcomes_df) == 1
        return collect_sorted_rows(
            publisher.deliveries.read(), "outcome_id", "state", "http_status"
        )

    initial_responses = [
        ("create_suite", "s", 201),
        ("create_case", "t.a", 201),
        ("create_case", "t.b", 409),
    ]
    states = publish(*initial_responses, ("post_result", "Kept", 200))
    assert states == [
        (1, "published", 200),
        (2, "case_failed", 404),
        (3, "suite_failed", 404),
    ]
    states = publish(
        initial_responses[2], ("get_case", "t.b", 200), ("post_result", "Kept", 201)
    )
    assert states == [
        (1, "published", 200),
        (2, "published", 201),
        (3, "suite_failed", 404),
    ]


def test_rejected_case_defers_only_its_own_results_to_next_run(deliver):
    receipts, _ = deliver({"old": 400})
    assert receipts == [
        ("case", "db.t.new/é 1", True, None),
        ("case", "db.t.old", False, "an answer"),
        ("result", "db.t.new/é 1", True, None),
        ("suite", "daily_suite", True, None),
    ]
    receipts, _ = deliver()
    assert receipts == [
        ("case", "db.t.old", True, None),
        ("result", "db.t.old", True, None),
    ]


def test_export_aborts_when_readiness_check_fails(deliver, tmp_path):
    with pytest.raises(ConnectionError, match="status 503"):
        deliver(readiness_status=503)
    assert not (tmp_path / "receipts").exists()


def test_http_request_posts_json_and_raises_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data) == ("POST", '"é"'.encode())
        assert request.get_header("Content-type") == "application/json"
        return urllib.response.addinfourl(io.BytesIO(b"{}"), {}, URL, 201)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_request(URL, AUTH_HEADERS, 1.0, '"é"') == (201, "{}")
    with pytest.raises(http.client.HTTPException, match="redirect"):
        http_request(f"{URL}/moved", AUTH_HEADERS, 1.0, '"é"')
