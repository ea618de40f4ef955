"""DuckDB reference queries for the audit plans."""

from tickgate.plans.shared_sql import (
    CLEAN,
    DATED,
    DECODED,
    FLATTENED,
    GATED_MESSAGES,
    PRICE_LIST,
)
from tickgate.schemas import BAR_FIELDS, PRICES

BATCH_COUNTS = f"""
WITH {GATED_MESSAGES}
SELECT batch_id, count(partition_id) AS received, count(symbol) AS parsed,
       CASE WHEN batch_id IN (FROM blocked) THEN 0 ELSE parsed END AS loaded_rows,
       CASE WHEN received = 0 THEN 'empty' WHEN parsed = 0 THEN 'no_bars'
            WHEN batch_id IN (FROM blocked) THEN 'blocked' ELSE 'loaded' END AS outcome
FROM (SELECT * FROM micro_batches FULL JOIN decoded USING (batch_id)) GROUP BY batch_id
"""

OFFSET_RANGES = """
WITH linked AS (
    SELECT *, lag(message_offset) OVER log AS offset_before, lag(sent_at) OVER log AS sent_before
    FROM topic_messages WINDOW log AS (PARTITION BY partition_id ORDER BY message_offset)
)
SELECT partition_id, batch_id, count(*) AS messages,
       min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       coalesce(sum(message_offset - offset_before - 1), 0)::BIGINT AS skipped_offsets,
       count(*) FILTER (sent_at < sent_before) AS out_of_order
FROM linked GROUP BY partition_id, batch_id
"""

SCHEMA_DRIFT = f"""
WITH {DECODED},
members AS (
    SELECT DISTINCT partition_id, message_offset, batch_id, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM bodies, json_each(body) AS member
)
SELECT field_name, json_type, count(*) AS messages,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       field_name IN ('id', 'symbol', 'date') AND json_type = 'string'
           OR field_name IN ('open', 'high', 'low', 'close') AND json_type = 'number' AS expected
FROM members GROUP BY field_name, json_type
"""

STRICT_REPORT = f"""
WITH {DATED},
counted AS (
    SELECT count(*) AS total_rows,
           count(*) - count(id) AS id_not_null,
           count(*) - count(high) AS high_not_null,
           count(*) - count(low) AS low_not_null,
           count(id) - count(DISTINCT id) AS id_unique,
           count(*) FILTER ({" OR ".join(f"NOT isfinite({p})" for p in PRICES)}) AS prices_finite,
           count(*) - count(bar_time) AS date_valid,
           count(*) FILTER (second(bar_time) <> 0 OR minute(bar_time) % 5 <> 0) AS date_on_grid,
           count(*) FILTER (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)
               AS open_close_in_range
    FROM dated
)
SELECT check_name, total_rows, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
"""


def _profile_column(column: str) -> str:
    length = "NULL" if column in PRICES else f"length({column})"
    value = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if column in PRICES
        else "NULL"
    )
    return f"""
SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count(DISTINCT {column}) AS distinct_values,
       min({length})::INT AS min_length, max({length})::INT AS max_length,
       min({value})::FLOAT AS min_value, max({value})::FLOAT AS max_value
FROM stocks
"""


COLUMN_PROFILES = "UNION ALL".join(map(_profile_column, BAR_FIELDS))

DUPLICATES_PER_SYMBOL = f"""
WITH per_bar AS (
    SELECT symbol, count(*) AS copies, count(id) - count(DISTINCT id) AS replays,
           count(DISTINCT [{PRICE_LIST}]) AS versions
    FROM stocks GROUP BY symbol, date
)
SELECT symbol, sum(copies)::BIGINT AS total_rows, count(*) AS bars,
       sum(replays)::BIGINT AS replayed_rows, total_rows - bars - replayed_rows AS refetched_rows,
       count(*) FILTER (versions > 1) AS conflicting_bars, max(copies) AS max_copies
FROM per_bar GROUP BY symbol
"""

RECONCILIATION = f"""
WITH {FLATTENED},
fetched AS (
    SELECT symbol, date, first(close ORDER BY fetched_at DESC, response_id DESC)::FLOAT AS sent
    FROM sendable GROUP BY symbol, date
),
held AS (
    SELECT symbol, date, first(close ORDER BY loaded_at DESC, close DESC) AS kept
    FROM stocks GROUP BY symbol, date
)
SELECT symbol, count(*) FILTER (sent = kept) AS matching,
       count(*) FILTER (sent <> kept) AS differing,
       count(*) - count(kept) AS only_fetched, count(*) - count(sent) AS only_stored
FROM fetched FULL JOIN held USING (symbol, date) GROUP BY symbol
"""

UNEXPECTED_SYMBOLS = """
WITH strangers AS (
    SELECT batch_id, symbol, count(*) AS copies, count(*) OVER (PARTITION BY batch_id) AS company
    FROM staged_bars ANTI JOIN allowed_symbols USING (symbol)
    WHERE symbol IS NOT NULL GROUP BY batch_id, symbol
),
totals AS (
    SELECT symbol, sum(copies)::BIGINT AS bars, count(*) AS batches,
           count(*) FILTER (company = 1) AS sole_batches,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM strangers GROUP BY symbol
)
SELECT * EXCLUDE tidied, CASE WHEN tidied IN (FROM allowed_symbols) THEN tidied END AS suggestion,
       symbol IN (SELECT symbol FROM listings) AS listed
FROM totals
"""

BAR_GAPS = f"""
WITH {DATED},
marks AS (SELECT DISTINCT symbol, bar_time FROM dated WHERE epoch(bar_time) % 300 = 0)
SELECT symbol, bar_time + INTERVAL 5 MINUTE AS gap_start,
       lead(bar_time) OVER (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time)
           - INTERVAL 5 MINUTE AS gap_end,
       date_diff('minute', gap_start, gap_end) // 5 + 1 AS missing_bars
FROM marks QUALIFY missing_bars > 0
"""

FRESHNESS = f"""
WITH {DATED}
SELECT symbol, max(bar_time) AS last_bar_time, max(loaded_at) AS last_loaded_at,
       date_diff('second', last_bar_time, any_value(newest)) AS seconds_behind,
       CASE WHEN last_bar_time IS NULL THEN 'never'
            WHEN seconds_behind > 3600 THEN 'stale' ELSE 'fresh' END AS status
FROM allowed_symbols
LEFT JOIN (SELECT *, max(bar_time) OVER () AS newest FROM dated) USING (symbol)
GROUP BY symbol
"""

FROZEN_RUNS = f"""
WITH {CLEAN},
islands AS (
    SELECT symbol, bar_time, close,
           place - row_number() OVER (PARTITION BY symbol, close ORDER BY bar_time) AS island
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS place FROM clean)
    WHERE open = close AND high = close AND low = close
)
SELECT symbol, min(bar_time) AS start_time, max(bar_time) AS end_time, count(*) AS bars,
       close AS price
FROM islands GROUP BY symbol, close, island HAVING bars >= 4
"""
