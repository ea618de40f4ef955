"""DuckDB reference queries for the catalog plans."""

from tickgate.plans.shared_sql import epoch_millis, json_object

_NAMED_OUTCOMES = """
named AS (
    SELECT DISTINCT *, table_fqn || '.' || check_name AS case_fqn FROM check_outcomes
    WHERE table_fqn IS NOT NULL AND suite_name IS NOT NULL AND check_name IS NOT NULL
)"""

_FLAGGED_RESULTS = """
judged AS (SELECT DISTINCT *, status <> 'Success' AS failed FROM catalog_results)"""


def _display_name(column: str) -> str:
    tokens = rf"regexp_extract_all(replace({column}, '_', ' '), '\pL+|\PL+')"
    return f"coalesce(array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN {tokens}], ''), '')"


PUBLISHED_HISTORY = f"""
WITH {_NAMED_OUTCOMES}
SELECT case_fqn, {epoch_millis("checked_at")} AS timestamp_ms,
       CASE WHEN passed THEN 'Success' ELSE 'Failed' END AS status, message, outcome_id
FROM named
UNION ALL BY NAME SELECT * FROM catalog_results
"""

SUITE_REGISTRY = f"""
WITH {_NAMED_OUTCOMES}
SELECT *, false AS is_new FROM catalog_suites
UNION ALL
SELECT suite_name, {_display_name("suite_name")}, 'Data quality checks for ' || table_fqn,
       table_fqn, true
FROM named ANTI JOIN catalog_suites USING (suite_name)
QUALIFY row_number() OVER (PARTITION BY suite_name ORDER BY checked_at, outcome_id) = 1
"""

CASE_REGISTRY = f"""
WITH {_NAMED_OUTCOMES}
SELECT *, false AS is_new FROM catalog_cases
UNION ALL
SELECT case_fqn, table_fqn, check_name, {_display_name("check_name")}, message,
       '<#E::table::' || table_fqn || '>', 'tableCustomSQLQuery',
       [struct_pack(name := 'sqlExpression', value := 'SELECT 1')], true
FROM named ANTI JOIN catalog_cases USING (case_fqn)
QUALIFY row_number() OVER (PARTITION BY case_fqn ORDER BY checked_at, outcome_id) = 1
"""

SERVICE_REQUESTS = f"""
SELECT 'suite' AS kind, suite_name AS subject, '/v1/dataQuality/testSuites' AS path,
       json_object('name', suite_name, 'displayName', display_name, 'description', description,
                   'basicEntityReference', table_fqn)::VARCHAR AS body
FROM ({SUITE_REGISTRY}) WHERE is_new
UNION ALL
SELECT 'case', case_fqn, '/v1/dataQuality/testCases',
       json_object('name', check_name, 'displayName', display_name, 'description', description,
                   'entityLink', entity_link, 'testDefinition', test_definition,
                   'parameterValues', parameter_values)::VARCHAR
FROM ({CASE_REGISTRY}) WHERE is_new
UNION ALL
SELECT 'result', case_fqn, '/v1/dataQuality/testCases/testCaseResults/' || url_encode(case_fqn),
       json_object('timestamp', timestamp_ms, 'testCaseStatus', status, 'result', message,
                   'testResultValue', json_array())::VARCHAR
FROM ({PUBLISHED_HISTORY}) WHERE outcome_id IS NOT NULL
"""


def _latest_response(kind: str, entity: str) -> str:
    """Build SQL for a request's latest recorded response as a struct, defaulting to a 404."""
    return f"""coalesce(
        (SELECT reply FROM replies WHERE request_kind = '{kind}' AND entity_name = {entity}),
        struct_pack(status := 404, ok := false, name := NULL::VARCHAR))"""


def _create_or_get_response(kind: str, entity: str) -> str:
    create_response = _latest_response(f"create_{kind}", entity)
    return f"if({create_response}.status = 409, {_latest_response(f'get_{kind}', entity)}, {create_response})"


DELIVERY_STATES = f"""
WITH {_NAMED_OUTCOMES},
bodies AS (SELECT *, {json_object("payload")} AS body FROM catalog_responses),
replies AS (
    SELECT request_kind, entity_name, struct_pack(
        status := http_status, ok := (http_status < 400 AND body IS NOT NULL) IS TRUE,
        name := CASE WHEN json_type(body, '$.fullyQualifiedName') = 'VARCHAR'
                     THEN body ->> '$.fullyQualifiedName' END) AS reply
    FROM bodies
    QUALIFY response_id = max(response_id) OVER (PARTITION BY request_kind, entity_name)
),
registered AS (
    SELECT *, {_create_or_get_response("suite", "suite_name")} AS suite,
           {_create_or_get_response("case", "case_fqn")} AS test_case
    FROM named
),
addressed AS (
    SELECT *, CASE WHEN suite.ok AND test_case.ok THEN test_case.name END AS service_name
    FROM registered
),
posted AS (SELECT *, {_latest_response("post_result", "service_name")} AS result FROM addressed)
SELECT outcome_id, case_fqn, service_name,
       CASE WHEN NOT suite.ok THEN 'suite_failed' WHEN service_name IS NULL THEN 'case_failed'
            WHEN result.ok THEN 'published' ELSE 'result_failed' END AS state,
       CASE state WHEN 'suite_failed' THEN suite.status WHEN 'case_failed' THEN test_case.status
            ELSE result.status END AS http_status
FROM posted
"""

LATEST_STATUSES = f"""
WITH {_FLAGGED_RESULTS}
SELECT case_fqn, table_fqn, check_name, count(status) AS results,
       count(*) FILTER (failed) AS failures, max(timestamp_ms) AS last_run_ms,
       max(timestamp_ms) FILTER (failed) AS last_failure_ms,
       CASE WHEN results = 0 THEN 'NotRun'
            WHEN first(failed ORDER BY timestamp_ms DESC, failed DESC) THEN 'Failed'
            ELSE 'Success' END AS latest_status
FROM catalog_cases LEFT JOIN judged USING (case_fqn) GROUP BY case_fqn, table_fqn, check_name
"""

DAILY_PASS_RATES = f"""
WITH {_FLAGGED_RESULTS},
per_check AS (
    SELECT table_fqn, epoch_ms(timestamp_ms)::DATE AS result_day, check_name, count(*) AS runs,
           count(*) FILTER (failed) AS fails
    FROM judged JOIN catalog_cases USING (case_fqn) GROUP BY ALL
)
SELECT table_fqn, result_day, sum(runs)::BIGINT AS results, sum(fails)::BIGINT AS failures,
       1 - failures / results AS pass_rate,
       1 - sum(failures) OVER week / sum(results) OVER week AS pass_rate_7d,
       first(check_name ORDER BY fails DESC, check_name) FILTER (fails > 0) AS worst_check
FROM per_check GROUP BY table_fqn, result_day
WINDOW week AS (PARTITION BY table_fqn ORDER BY result_day RANGE INTERVAL 6 DAYS PRECEDING)
"""

INCIDENTS = f"""
WITH {_FLAGGED_RESULTS},
runs AS (SELECT case_fqn, timestamp_ms, bool_or(failed) AS failed FROM judged GROUP BY ALL),
followed AS (
    SELECT *, min(timestamp_ms) FILTER (NOT failed) OVER (
        PARTITION BY case_fqn ORDER BY timestamp_ms DESC) AS resolved_ms
    FROM runs
)
SELECT case_fqn, min(timestamp_ms) AS started_ms, max(timestamp_ms) AS last_failed_ms,
       count(*) AS failed_runs, resolved_ms, resolved_ms - started_ms AS recovery_ms
FROM followed WHERE failed GROUP BY case_fqn, resolved_ms
"""

STATE_CHANGES = f"""
WITH {_NAMED_OUTCOMES}
SELECT outcome_id, table_fqn, check_name, checked_at,
       CASE WHEN passed THEN 'resolved' ELSE 'opened' END AS alert
FROM named
QUALIFY (passed IS TRUE) <> lag(passed IS TRUE, 1, true) OVER (
    PARTITION BY table_fqn, check_name ORDER BY checked_at, outcome_id)
"""
