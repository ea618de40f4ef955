"""DuckDB SQL queries for the final results of the streaming jobs without a quality gate."""

from tickgate.plans.shared_sql import (
    BAR_LIST,
    DECODED,
    PRICE_LIST,
    VALID_PRICES,
    TIMED_MESSAGES,
)

_ARRIVAL_ORDER = "batch_id, partition_id, message_offset"
_LATEST_SENT_ORDER = "sent_at DESC, partition_id DESC, message_offset DESC"

DEAD_LETTERS = f"""
WITH {DECODED}
SELECT partition_id, message_offset, batch_id,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object' ELSE 'no_symbol' END AS reason,
       coalesce(octet_length(value), 0) AS value_bytes
FROM decoded WHERE symbol IS NULL
"""

UNIQUE_BARS = f"""
WITH {DECODED}
SELECT partition_id, message_offset, {BAR_LIST} FROM decoded WHERE symbol IS NOT NULL
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {_ARRIVAL_ORDER}) = 1
"""

LIVE_SPIKES = f"""
WITH {TIMED_MESSAGES},
firsts AS (
    SELECT symbol, bar_time, first(close ORDER BY {_ARRIVAL_ORDER}) AS close
    FROM timed WHERE {VALID_PRICES} GROUP BY symbol, bar_time
)
SELECT later.symbol, later.bar_time, earlier.close AS previous_close, later.close,
       later.close::DOUBLE / earlier.close - 1 AS bar_return
FROM firsts AS later JOIN firsts AS earlier
  ON later.symbol = earlier.symbol AND later.bar_time = earlier.bar_time + INTERVAL 5 MINUTE
WHERE abs(bar_return) >= 0.02
"""

LATEST_QUOTES = f"""
WITH {TIMED_MESSAGES}
SELECT symbol, bar_time, {PRICE_LIST}, sent_at FROM timed WHERE {VALID_PRICES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, {_LATEST_SENT_ORDER}) = 1
"""

HOURLY_CANDLES = f"""
WITH {TIMED_MESSAGES},
standing AS (
    SELECT * FROM timed WHERE {VALID_PRICES}
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY {_LATEST_SENT_ORDER}) = 1
)
SELECT symbol, date_trunc('hour', bar_time) AS hour_start, arg_min(open, bar_time) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, bar_time) AS close, count(*) AS bars
FROM standing GROUP BY symbol, hour_start
"""

LATENESS_TOTALS = f"""
WITH {TIMED_MESSAGES},
measured AS (
    SELECT symbol, greatest(0, date_diff('second', bar_time, max(bar_time) OVER earlier)) AS delay
    FROM timed
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, count(*) AS bars, count(*) FILTER (delay > 0) AS late_bars,
       count(*) FILTER (delay > 3600) AS very_late_bars, max(delay) AS max_late_seconds
FROM measured GROUP BY symbol
"""

LOAD_PER_PERIOD = f"""
WITH {DECODED},
filed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(unnest([0, 5, 10])) AS period_start
    FROM decoded
)
SELECT period_start, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) - count(symbol) AS dropped
FROM filed GROUP BY period_start
"""

FEED_SESSIONS = f"""
WITH {DECODED},
spaced AS (
    SELECT symbol, sent_at,
           sent_at - lag(sent_at) OVER (PARTITION BY symbol ORDER BY sent_at) AS silence
    FROM decoded WHERE symbol IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 90 MINUTE) OVER (
        PARTITION BY symbol ORDER BY sent_at) AS session_no
    FROM spaced
)
SELECT symbol, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages
FROM numbered GROUP BY symbol, session_no
"""
