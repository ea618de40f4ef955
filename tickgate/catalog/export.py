"""Export test suites, cases and results to a metadata catalog's REST API.

Spark builds a request for each record, sends those the service hasn't accepted yet, and stores a
receipt for each. A rejected request blocks only its dependents and is retried on the next run.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.catalog.registry import (
    find_unregistered_cases,
    find_unregistered_suites,
    outcomes_to_results,
    case_fqn,
    has_required_names,
)
from tickgate.functions.text import content_uuid, parse_object, url_escaped
from tickgate.functions.times import utc_now
from tickgate.operators.rows import join_lookup, empty_dataframe, with_computed
from tickgate.sources.catalog_service import CatalogService
from tickgate.sources.tables import KeyedTable, Table, resolve_load_name
from tickgate.workspace import materialized

log = logging.getLogger(__name__)

# API endpoints, and mappings from request body fields to SQL expressions.
SUITES_PATH = "/v1/dataQuality/testSuites"
CASES_PATH = "/v1/dataQuality/testCases"
RESULTS_PATH = "/v1/dataQuality/testCases/testCaseResults/"
BY_NAME_PATH = "/name/"
SUITE_BODY = {
    "name": "suite_name",
    "displayName": "display_name",
    "description": "description",
    "basicEntityReference": "table_fqn",
}
CASE_BODY = {
    "name": "check_name",
    "displayName": "display_name",
    "description": "description",
    "entityLink": "entity_link",
    "testDefinition": "test_definition",
    "parameterValues": "parameter_values",
}
RESULT_BODY = {
    "timestamp": "timestamp_ms",
    "testCaseStatus": "status",
    "result": "message",
    "testResultValue": "array()",
}
NAME_FIELD = "fullyQualifiedName"

HTTP_CONFLICT = 409
PUBLISHED = "published"

RECEIPT_SCHEMA = (
    "request_id string, kind string, subject string, http_status int, accepted boolean, "
    "service_name string, refusal string, sent_at timestamp_ntz"
)
DELIVERY_SCHEMA = "outcome_id bigint, case_fqn string, service_name string, state string, http_status int"


def build_suite_requests(suites: DataFrame) -> DataFrame:
    """Build a create request (``kind``, ``subject``, ``path``, ``body``) for each suite."""
    return suites.select(
        *_request_columns("suite", "suite_name", F.lit(SUITES_PATH), SUITE_BODY)
    )


def build_case_requests(cases: DataFrame) -> DataFrame:
    """Build a create request for each case."""
    return cases.select(
        *_request_columns("case", "case_fqn", F.lit(CASES_PATH), CASE_BODY)
    )


def build_result_requests(
    results: DataFrame, case_name_col: str = "case_fqn"
) -> DataFrame:
    """Build a request to record each result, with the case name as its ``subject``."""
    return results.select(*_result_request_columns(case_name_col))


def _result_request_columns(case_name_col: str) -> list[Column]:
    path = F.concat(F.lit(RESULTS_PATH), url_escaped(F.col(case_name_col)))
    return _request_columns("result", case_name_col, path, RESULT_BODY)


def _request_columns(
    kind: str, subject_col: str, path: Column, body_fields: dict[str, str]
) -> list[Column]:
    body = F.struct(*[F.expr(expr).alias(name) for name, expr in body_fields.items()])
    return [
        F.lit(kind).alias("kind"),
        F.col(subject_col).alias("subject"),
        path.alias("path"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    ]


class CatalogExport:
    """Export to a catalog service, tracking requests in ``receipts``, outcomes in ``deliveries``.

    A request is accepted if the response has a status below 400 and a JSON object body, which for
    a case must include its name. Suites and cases that already exist are looked up instead.
    Results are posted under the case name returned by the service, and a conflict on a result
    counts as a rejection.
    """

    def __init__(self, spark: SparkSession, path: str, service: CatalogService):
        self.spark = spark
        self.receipts = Table(spark, f"{path}/receipts", RECEIPT_SCHEMA)
        self.deliveries = KeyedTable(
            spark, f"{path}/deliveries", DELIVERY_SCHEMA, ["outcome_id"]
        )
        self.service = service

    def run(self, suites: DataFrame, cases: DataFrame, results: DataFrame) -> DataFrame:
        """Export pending suites, cases and results, and return this run's receipts."""
        run_id = self._begin()
        self._send(build_suite_requests(suites), f"{run_id}-suites")
        accepted_cases = self._send(
            build_case_requests(cases), f"{run_id}-cases"
        ).filter("accepted")
        case_names = accepted_cases.select(
            F.col("subject").alias("case_fqn"), "service_name"
        ).distinct()
        resolved_results = join_lookup(results, case_names, "case_fqn", "inner")
        self._send(
            build_result_requests(resolved_results, "service_name"),
            f"{run_id}-results",
            look_up=False,
        )
        receipts = self.receipts.read_loads(run_id)
        if rejected_count := receipts.filter("NOT accepted").count():
            log.warning("%d requests weren't accepted and stay due", rejected_count)
        return receipts

    def publish(self, outcomes: DataFrame) -> int:
        """Send each unpublished outcome's suite, case and result, and upsert its delivery state.

        Returns the number of outcomes skipped because of a missing table, suite or check name.
        """
        run_id = self._begin()
        if (
            skipped_count := outcomes.filter(~has_required_names())
            .select("outcome_id")
            .distinct()
            .count()
        ):
            log.warning(
                "Skipped %d outcomes without a table, suite or check name",
                skipped_count,
            )
        published = self.deliveries.read().filter(F.col("state") == PUBLISHED)
        pending = outcomes.filter(has_required_names()).dropDuplicates(["outcome_id"])
        pending = materialized(pending.join(published, "outcome_id", "left_anti"))

        suites = find_unregistered_suites(
            pending, empty_dataframe(self.spark, schemas.SUITE_SCHEMA)
        )
        receipts = self._send(build_suite_requests(suites), f"{run_id}-suites")
        suite_responses = _join_receipts(
            pending, receipts, "subject", F.col("suite_name")
        )

        pending = suite_responses.filter("answer.accepted")
        cases = find_unregistered_cases(
            pending, empty_dataframe(self.spark, schemas.CASE_SCHEMA)
        )
        receipts = self._send(build_case_requests(cases), f"{run_id}-cases")
        case_responses = _join_receipts(pending, receipts, "subject", case_fqn())

        pending = outcomes_to_results(
            case_responses.filter("answer.accepted"), "answer.service_name"
        )
        request_cols = _result_request_columns("service_name")
        receipts = self._send(
            pending.select(*request_cols), f"{run_id}-results", look_up=False
        )
        result_responses = _join_receipts(
            pending, receipts, "request_id", content_uuid(*request_cols)
        )

        states = _to_delivery_states(result_responses, "result_failed")
        for responses, failure_state in (
            (suite_responses, "suite_failed"),
            (case_responses, "case_failed"),
        ):
            unresolved = responses.select(
                "*", case_fqn(), F.lit(None).alias("service_name")
            )
            states = states.union(
                _to_delivery_states(
                    unresolved.filter("NOT answer.accepted"), failure_state
                )
            )
        self.deliveries.upsert(states, run_id)
        return skipped_count

    def _begin(self) -> str:
        status = self.service.status()
        if status is None or status >= 400:
            raise ConnectionError(
                f"The catalogue service isn't ready (status {status})"
            )
        return resolve_load_name(None)

    def _send(
        self, requests: DataFrame, load_name: str, look_up: bool = True
    ) -> DataFrame:
        """Send requests not yet accepted, and return the latest receipt for every input request."""
        request_id = content_uuid(*map(F.col, requests.columns))
        requests = materialized(
            requests.withColumn("request_id", request_id).distinct()
        )
        accepted = (
            self.receipts.read()
            .filter("accepted")
            .join(requests, "request_id", "left_semi")
        )
        responses = self.service.exchange(
            requests.join(accepted, "request_id", "left_anti")
        )
        if look_up:
            responses = materialized(responses)
            is_conflict = F.col("http_status").eqNullSafe(HTTP_CONFLICT)
            lookup_cols = {
                "path": F.concat(
                    "path", F.lit(BY_NAME_PATH), url_escaped(F.col("subject"))
                ),
                "body": F.lit(None).cast("string"),
            }
            lookup_requests = (
                responses.filter(is_conflict)
                .select(*requests.columns)
                .withColumns(lookup_cols)
            )
            responses = responses.filter(~is_conflict).unionByName(
                self.service.exchange(lookup_requests)
            )
        self.receipts.append(_to_receipts(responses), load_name)
        return self.receipts.read_load(load_name).unionByName(accepted)


def _join_receipts(
    outcomes: DataFrame, receipts: DataFrame, join_key: str, key_expr: Column
) -> DataFrame:
    """Set each outcome's ``answer`` from the receipt whose ``join_key`` matches ``key_expr``."""
    responses = receipts.select(
        join_key, F.struct("accepted", "http_status", "service_name")
    )
    keyed = outcomes.drop("answer").withColumn(join_key, key_expr)
    return join_lookup(keyed, responses.toDF(join_key, "answer"), join_key).drop(
        join_key
    )


def _to_delivery_states(responses: DataFrame, failure_state: str) -> DataFrame:
    state = (
        F.when(F.col("answer.accepted"), PUBLISHED)
        .otherwise(failure_state)
        .alias("state")
    )
    return responses.select(
        "outcome_id", "case_fqn", "service_name", state, "answer.http_status"
    )


def _to_receipts(responses: DataFrame) -> DataFrame:
    parsed_body = parse_object(F.col("payload"), f"{NAME_FIELD} variant")
    name_variant = F.col("reply")[NAME_FIELD]
    name = F.when(
        F.schema_of_variant(name_variant) == "STRING", name_variant.cast("string")
    )
    is_valid_response = (F.col("http_status") < 400) & F.col("reply").isNotNull()
    is_accepted = (
        is_valid_response & (name.isNotNull() | (F.col("kind") != "case"))
    ).eqNullSafe(True)
    return with_computed(responses, "reply", parsed_body).withColumns(
        {
            "accepted": is_accepted,
            "service_name": F.when(is_accepted, name),
            "refusal": F.when(~is_accepted, F.col("payload")),
            "sent_at": utc_now(),
        }
    )
