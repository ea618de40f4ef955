"""DuckDB reference queries for the gated load plans."""

from tickgate.plans.shared_sql import (
    AVERAGE_LIST,
    BAR_LIST,
    FAILED_CHECKS,
    FLATTENED,
    GATED_MESSAGES,
    ALL_CHECKS,
    epoch_millis,
    gate_ctes,
)

ADMITTED_AVERAGES = f"""
WITH {GATED_MESSAGES}
SELECT symbol, count(*) AS bars, {AVERAGE_LIST} FROM admitted GROUP BY symbol
"""

PIPELINE_SUMMARY = f"""
WITH {FLATTENED},
narrowed AS (
    SELECT run_id AS batch_id, symbol, date, COLUMNS('^(open|high|low|close)$')::FLOAT
    FROM sendable
),
{gate_ctes("narrowed")}
SELECT symbol, count(*) AS bars,
       max(batch_id) = (SELECT max(batch_id) FROM admitted) AS in_snapshot, {AVERAGE_LIST}
FROM admitted GROUP BY symbol
"""

LOADED_BARS = f"WITH {GATED_MESSAGES} SELECT {BAR_LIST}, batch_id FROM admitted"

BLOCKED_BARS = f"""
WITH {GATED_MESSAGES}
SELECT batch_id, {BAR_LIST}, {FAILED_CHECKS} AS failed_checks FROM refused
"""

FINAL_SNAPSHOT = f"""
WITH {GATED_MESSAGES}
SELECT symbol, {AVERAGE_LIST} FROM admitted
WHERE batch_id = (SELECT max(batch_id) FROM admitted) GROUP BY symbol
"""

LOADED_BATCHES = f"""
WITH {GATED_MESSAGES}
SELECT batch_id, count(*) AS bars, count(DISTINCT symbol) AS symbols, count(DISTINCT id) AS ids,
       batch_id = max(batch_id) OVER () AS in_snapshot
FROM admitted GROUP BY batch_id
"""

CHECK_HISTORY = f"""
WITH {GATED_MESSAGES}, {ALL_CHECKS}
SELECT batch_id, table_name, check_name, total_rows, failed_rows,
       CASE WHEN failed_rows = 0 THEN 'Success' ELSE 'Failed' END AS status,
       {epoch_millis("triggered_at")} AS timestamp_ms
FROM checks LEFT JOIN micro_batches USING (batch_id)
"""

BATCH_LEDGER = f"""
WITH {GATED_MESSAGES}, {ALL_CHECKS},
failures AS (
    SELECT batch_id, array_to_string(list_sort(list(table_name || '.' || check_name)), ',') AS names
    FROM checks WHERE failed_rows > 0 GROUP BY batch_id
)
SELECT batch_id, count(*) AS received, count(*) - count(symbol) AS dropped, count(symbol) AS parsed,
       CASE WHEN names IS NULL THEN parsed ELSE 0 END AS loaded_rows,
       CASE WHEN parsed = 0 THEN 'no_bars' WHEN names IS NULL THEN 'loaded' ELSE 'blocked' END
           AS outcome,
       coalesce(names, '') AS failed_checks
FROM decoded LEFT JOIN failures USING (batch_id) GROUP BY batch_id, names
"""

ALL_TIME_AVERAGES = f"""
WITH {GATED_MESSAGES}
SELECT symbol, count(*) AS bars, {AVERAGE_LIST}
FROM (SELECT {BAR_LIST} FROM stocks UNION ALL SELECT {BAR_LIST} FROM admitted) GROUP BY symbol
"""

LATEST_BATCH_AVERAGES = f"""
WITH {GATED_MESSAGES}
SELECT symbol, batch_id, {AVERAGE_LIST} FROM admitted GROUP BY symbol, batch_id
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY symbol)
"""
