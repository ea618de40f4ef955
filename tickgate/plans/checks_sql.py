"""DuckDB reference queries for the staged batch plans."""

from tickgate.plans.shared_sql import (
    AVERAGE_LIST,
    BAR_LIST,
    BAR_TIME,
    AVERAGE_FAILURE_CONDITIONS,
    DATED,
    FAILED_CHECKS,
    FLATTENED,
    ALL_CHECKS,
    rule_failure_conditions,
    failure_counts,
    gate_ctes,
    mean_in_cents,
)

BAR_REPORT = f"""
SELECT batch_id, check_name, total_rows, failed_rows, failed_rows = 0 AS passed,
       CASE WHEN passed THEN 'OK' ELSE failed_rows || CASE check_name
            WHEN 'prices_positive' THEN ' rows with non-positive prices found'
            WHEN 'high_gte_low' THEN ' rows where high < low (invalid price range)'
            WHEN 'valid_symbols' THEN ' rows with unexpected stock symbols'
            ELSE ' null values found in ''' || split_part(check_name, '_', 1) || '''' END
       END AS message
FROM ({failure_counts("staged_bars", rule_failure_conditions())})
"""

NULL_REPORT = f"{BAR_REPORT} WHERE ends_with(check_name, '_not_null')"
POSITIVE_PRICE_REPORT = f"{BAR_REPORT} WHERE check_name = 'prices_positive'"
PRICE_ORDER_REPORT = f"{BAR_REPORT} WHERE check_name = 'high_gte_low'"
ALLOW_LIST_REPORT = f"{BAR_REPORT} WHERE check_name = 'valid_symbols'"

ANALYTICS_REPORT = f"""
WITH averaged AS (
    SELECT batch_id, symbol, {AVERAGE_LIST} FROM staged_bars GROUP BY batch_id, symbol
)
SELECT batch_id, check_name, total_rows, failed_rows, failed_rows = 0 AS passed,
       CASE WHEN passed THEN 'OK'
            WHEN place = 0 THEN failed_rows || ' null values found in ''symbol'''
            ELSE failed_rows || ' symbols with ' || replace(check_name, '_positive', ' <= 0')
       END AS message
FROM ({failure_counts("averaged", AVERAGE_FAILURE_CONDITIONS)})
"""

BATCH_VERDICTS = f"""
WITH {gate_ctes("staged_bars")}, {ALL_CHECKS}
SELECT batch_id, max(total_rows) AS bars, batch_id NOT IN (FROM blocked) AS passed,
       coalesce(string_agg(check_name, ',' ORDER BY table_name DESC, place)
                FILTER (failed_rows > 0), '') AS failed_checks
FROM checks GROUP BY batch_id
"""

BACKFILLED_STORE = f"""
WITH {gate_ctes("staged_bars")}
SELECT {BAR_LIST}, batch_id FROM admitted UNION ALL SELECT {BAR_LIST}, NULL FROM stocks
"""

QUARANTINED_BARS = f"""
WITH {gate_ctes("staged_bars")}
SELECT batch_id, {BAR_LIST}, {FAILED_CHECKS} AS failed_checks FROM refused
"""

RECOVERED_BARS = f"""
WITH {gate_ctes("staged_bars")},
widened AS (SELECT symbol FROM allowed_symbols UNION SELECT symbol FROM listings),
blameless AS (
    SELECT * FROM refused WHERE ({" OR ".join(rule_failure_conditions("widened").values())}) IS NOT TRUE
),
worthless AS (
    SELECT batch_id, symbol FROM blameless GROUP BY batch_id, symbol
    HAVING {mean_in_cents("open")} = 0 OR {mean_in_cents("close")} = 0
)
SELECT batch_id, {BAR_LIST} FROM blameless ANTI JOIN worthless USING (batch_id, symbol)
"""

GAP_FILL_BARS = f"""
WITH {FLATTENED}, {DATED},
days AS (
    SELECT symbol, bar_time::DATE AS day, min(bar_time) AS opening, max(bar_time) AS closing
    FROM dated WHERE epoch(bar_time) % 300 = 0 GROUP BY ALL
),
offered AS (
    SELECT *, {BAR_TIME} AS bar_time, bar_time::DATE AS day
    FROM sendable ANTI JOIN stocks USING (symbol, date)
),
fillers AS (
    SELECT response_id AS batch_id, symbol, date, open::FLOAT AS open, high::FLOAT AS high,
           low::FLOAT AS low, close::FLOAT AS close
    FROM offered JOIN days USING (symbol, day)
    WHERE bar_time BETWEEN opening AND closing AND epoch(bar_time) % 300 = 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) = 1
), {gate_ctes("fillers")}
SELECT batch_id AS response_id, symbol, date, open, high, low, close FROM admitted
"""

REPAIRED_STORE = f"""
WITH loaded AS (
    SELECT {BAR_LIST}, if(batch_id IS NULL, 'stored', 'backfilled') AS origin
    FROM ({BACKFILLED_STORE})
    UNION ALL SELECT {BAR_LIST}, 'recovered' FROM ({RECOVERED_BARS})
),
filled AS (WITH stocks AS (FROM loaded) SELECT *, 'filled' AS origin FROM ({GAP_FILL_BARS}))
SELECT symbol, count(*) FILTER (origin = 'stored') AS stored_bars,
       count(*) FILTER (origin = 'backfilled') AS backfilled_bars,
       count(*) FILTER (origin = 'recovered') AS recovered_bars,
       count(*) FILTER (origin = 'filled') AS filled_bars, {AVERAGE_LIST}
FROM (FROM loaded UNION ALL BY NAME FROM filled) GROUP BY symbol
"""
