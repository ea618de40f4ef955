"""DuckDB SQL queries for the warehouse tables derived from the store."""

from tickgate.plans.shared_sql import (
    AVERAGE_LIST,
    CLEAN,
    DATED,
    PRICES_DESC,
    PRICE_LIST,
    gate_ctes,
)
from tickgate.schemas import PRICES

CURRENT_ROWS = f"""
WITH {DATED}
SELECT symbol, bar_time, id, {PRICE_LIST}, loaded_at,
       count(*) OVER (PARTITION BY symbol, bar_time) AS copies
FROM dated WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_time ORDER BY loaded_at DESC, {PRICES_DESC}, id DESC NULLS LAST
) = 1
"""

CLOSE_VERSIONS = """
WITH starts AS (
    SELECT symbol, date, loaded_at, max(close) AS known FROM stocks WHERE isfinite(close)
    GROUP BY symbol, date, loaded_at
    QUALIFY known IS DISTINCT FROM lag(known) OVER (PARTITION BY symbol, date ORDER BY loaded_at)
)
SELECT symbol, date, (row_number() OVER bar)::INT AS version_no, known AS close,
       loaded_at AS valid_from, lead(loaded_at) OVER bar AS valid_to
FROM starts WINDOW bar AS (PARTITION BY symbol, date ORDER BY loaded_at)
"""

MERGED_BARS_SQL = f"""
WITH {gate_ctes("staged_bars")},
incoming AS (
    SELECT symbol, date,
           first(struct_pack({PRICE_LIST}) ORDER BY batch_id DESC, {PRICES_DESC}) AS offered
    FROM admitted GROUP BY symbol, date
),
existing AS (
    SELECT symbol, date,
           first(struct_pack({PRICE_LIST}) ORDER BY loaded_at DESC, {PRICES_DESC}) AS held
    FROM stocks GROUP BY symbol, date
)
SELECT symbol, date, unnest(coalesce(offered, held)),
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN coalesce(offered, held) IS DISTINCT FROM held THEN 'updated'
            ELSE 'unchanged' END AS action
FROM existing FULL JOIN incoming USING (symbol, date)
"""

STOCK_DIMENSION_SQL = f"""
WITH {DATED},
everyone AS (
    SELECT symbol FROM listings UNION SELECT symbol FROM allowed_symbols
    UNION SELECT symbol FROM stocks
),
spans AS (
    SELECT symbol, min(bar_time)::DATE AS first_day, max(bar_time)::DATE AS last_day
    FROM dated GROUP BY symbol
)
SELECT symbol, company, venue, sector, industry_id, listings.symbol IS NULL AS inferred,
       symbol IN (FROM allowed_symbols) AS tracked, first_day, last_day
FROM everyone LEFT JOIN listings USING (symbol) LEFT JOIN spans USING (symbol)
"""

PRICE_FACTS_SQL = f"""
WITH {CLEAN}
SELECT symbol, bar_day, strftime(bar_time, '%H:%M:%S') AS time_of_day, {PRICE_LIST},
       company, sector, isoyear(bar_day)::INT AS iso_year, week(bar_day)::INT AS iso_week,
       isodow(bar_day)::INT AS iso_weekday, strftime(bar_day, '%Y%m%d')::BIGINT AS date_id,
       date_diff('second', bar_day, bar_time) AS time_id
FROM clean LEFT JOIN listings USING (symbol)
"""

DAILY_AVERAGES_SQL = f"""
WITH {CLEAN}
SELECT symbol, bar_day, count(*) AS bars, {AVERAGE_LIST} FROM clean GROUP BY symbol, bar_day
"""

DATABASE_SUMMARY_SQL = f"""
WITH {DATED}
SELECT symbol, count(*) AS bars, min(bar_time) AS first_time, max(bar_time) AS last_time,
       {AVERAGE_LIST}
FROM dated
WHERE coalesce(length(id), 0) <= 36 AND length(symbol) <= 10 AND bar_time IS NOT NULL
  AND {" AND ".join(f"isfinite(coalesce({price}, 0))" for price in PRICES)}
GROUP BY symbol
"""
