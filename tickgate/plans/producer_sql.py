"""DuckDB SQL queries for the results of the producer plans."""

from tickgate.plans.shared_sql import (
    BAR_LIST,
    DECODED,
    FLATTENED,
    PRICE_LIST,
    json_object,
)

LANDED_RESPONSES = f"""
WITH newest AS (
    SELECT requested_symbol AS symbol, response_id, http_status AS status, payload
    FROM quote_responses
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT symbol, CASE WHEN response_id IS NULL THEN 404 ELSE status END AS http_status, payload,
       CASE WHEN http_status IS NULL THEN 'no_connection'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN {json_object("payload")} IS NULL THEN 'bad_json' END AS error
FROM (SELECT DISTINCT symbol FROM allowed_symbols) LEFT JOIN newest USING (symbol)
"""

FLAT_BARS = f"""
WITH {FLATTENED}
SELECT response_id, date, symbol, {PRICE_LIST}, bad_price FROM flattened
"""

RESPONSE_OUTCOMES = f"""
WITH {FLATTENED},
counted AS (
    SELECT response_id, count(*) AS entries, count(*) FILTER (bad_price) AS bad_entries
    FROM flattened GROUP BY response_id
)
SELECT response_id,
       CASE WHEN http_status IS NULL THEN 'no_connection'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'bad_json'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN series IS NULL THEN 'no_series'
            WHEN entries IS NULL THEN 'empty_series' ELSE 'ok' END AS outcome,
       coalesce(entries, 0) AS bars, coalesce(bad_entries, 0) AS bad_bars,
       CASE WHEN outcome = 'ok' THEN symbol <> requested_symbol END AS symbol_differs
FROM opened LEFT JOIN counted USING (response_id)
"""

DECODED_MESSAGES = f"""
WITH {DECODED}
SELECT partition_id, message_offset, {BAR_LIST}, symbol IS NOT NULL AS kept FROM decoded
"""

NEW_AND_REVISED_BARS = f"""
WITH {FLATTENED},
compared AS (
    SELECT *, lag([{PRICE_LIST}]) OVER (
        PARTITION BY symbol, date ORDER BY fetched_at, response_id) AS earlier
    FROM sendable
)
SELECT response_id, date, symbol, {PRICE_LIST},
       CASE WHEN earlier IS NULL THEN 'new' ELSE 'revised' END AS reason
FROM compared WHERE earlier IS DISTINCT FROM [{PRICE_LIST}]
"""
