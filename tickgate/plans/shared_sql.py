"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

from tickgate.schemas import PRICES

PRICE_LIST = ", ".join(PRICES)
BAR_LIST = f"id, symbol, date, {PRICE_LIST}"

BAR_TIME = r"""
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND date >= '0001'
         THEN try_cast(date AS TIMESTAMP) END"""
VALID_PRICES = " AND ".join(f"isfinite({price}) AND {price} > 0" for price in PRICES)
PRICES_DESC = ", ".join(
    f"{p} DESC NULLS LAST" for p in ("close", "open", "high", "low")
)
BAR_RANGE = "(high::DOUBLE - low::DOUBLE) / close::DOUBLE"


def mean_in_cents(price: str) -> str:
    """Return SQL for the mean price, rounded half up to two decimal places.

    The mean is cast to a decimal first, because DuckDB would otherwise round its binary value.
    """
    decimal_mean = f"try_cast(avg({price})::VARCHAR AS DECIMAL(38, 20))"
    return f"coalesce(round({decimal_mean}, 2)::DOUBLE, avg({price}))"


AVERAGE_LIST = ", ".join(f"{mean_in_cents(price)} AS avg_{price}" for price in PRICES)


def epoch_millis(timestamp: str) -> str:
    """Return SQL for epoch milliseconds, rounded down even for timestamps before 1970."""
    return f"floor(epoch_us({timestamp}) / 1000)::BIGINT"


def json_object(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def rule_failure_conditions(allowed_table: str = "allowed_symbols") -> dict[str, str]:
    """Return the SQL failure condition for each of the seven bar rules, keyed by rule name."""
    return {
        **{
            f"{name}_not_null": f"{name} IS NULL"
            for name in ("symbol", "date", "open", "close")
        },
        "prices_positive": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
        "high_gte_low": "high < low",
        "valid_symbols": f"symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM {allowed_table})",
    }


FAILED_CHECKS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in rule_failure_conditions().items()
    )
)
AVERAGE_FAILURE_CONDITIONS = {
    "symbol_not_null": "symbol IS NULL",
    "avg_close_positive": "avg_close <= 0",
    "avg_open_positive": "avg_open <= 0",
}


def failure_counts(source: str, conditions: dict[str, str]) -> str:
    """Build a query that counts the rows matching each named condition per batch of ``source``."""
    return " UNION ALL ".join(
        f"""
    SELECT batch_id, {index} AS place, '{name}' AS check_name, count(*) AS total_rows,
           count(CASE WHEN {condition} THEN 1 END) AS failed_rows
    FROM {source} GROUP BY batch_id"""
        for index, (name, condition) in enumerate(conditions.items())
    )


def gate_ctes(source: str) -> str:
    """Build CTEs over ``source``: ``blocked`` batch ids, and ``admitted`` and ``refused`` bars."""
    return f"""
keyed AS (SELECT * FROM {source} WHERE symbol IS NOT NULL),
blocked AS (
    SELECT batch_id FROM keyed WHERE {" OR ".join(rule_failure_conditions().values())}
    UNION
    SELECT batch_id FROM keyed GROUP BY batch_id, symbol
    HAVING {mean_in_cents("open")} = 0 OR {mean_in_cents("close")} = 0
),
admitted AS (SELECT * FROM keyed ANTI JOIN blocked USING (batch_id)),
refused AS (SELECT * FROM keyed SEMI JOIN blocked USING (batch_id))"""


def _parse_message_price(name: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN
        coalesce(try_cast(body ->> '$.{name}' AS FLOAT), (body ->> '$.{name}')::DOUBLE * 1e999)
        END::FLOAT AS {name}"""


def _parse_quote_price(number: int, name: str) -> str:
    return f"""try_cast(trim(entry.value ->> '$."{number}. {name}"') AS DOUBLE) AS {name}"""


DECODED = f"""
bodies AS (SELECT *, {json_object("try(decode(value))")} AS body FROM topic_messages),
decoded AS (
    SELECT *, body ->> '$.id' AS id, body ->> '$.symbol' AS symbol, body ->> '$.date' AS date,
           {", ".join(map(_parse_message_price, PRICES))}
    FROM bodies
)"""

GATED_MESSAGES = f"{DECODED}, {gate_ctes('decoded')}"

ALL_CHECKS = f"""
averaged AS (SELECT batch_id, symbol, {AVERAGE_LIST} FROM keyed GROUP BY batch_id, symbol),
checks AS (
    SELECT 'stocks' AS table_name, * FROM ({failure_counts("keyed", rule_failure_conditions())})
    UNION ALL
    SELECT 'stock_analytics', * FROM ({failure_counts("averaged", AVERAGE_FAILURE_CONDITIONS)})
)"""

TIMED_MESSAGES = f"""{DECODED},
timed AS (
    SELECT *, {BAR_TIME} AS bar_time FROM decoded WHERE symbol IS NOT NULL AND bar_time IS NOT NULL
)"""

FLATTENED = f"""
answers AS (SELECT *, {json_object("payload")} AS body FROM quote_responses),
opened AS (
    SELECT *, json_extract_string(body, '$."Meta Data".*')[2] AS symbol,
           {json_object('''json_extract(body, '$."Time Series (5min)"')''')} AS series
    FROM answers
),
flattened AS (
    SELECT response_id, run_id, fetched_at, symbol, entry.key AS date,
           {", ".join(_parse_quote_price(number, name) for number, name in enumerate(PRICES, 1))},
           (open + high + low + close) IS NULL AS bad_price
    FROM opened, json_each(series) AS entry
    WHERE http_status < 400 AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, entry.key ORDER BY entry.id DESC) = 1
),
sendable AS (SELECT * FROM flattened WHERE NOT bad_price)"""

DATED = f"dated AS (SELECT *, {BAR_TIME} AS bar_time FROM stocks)"

CLEAN = f"""{DATED},
clean AS (
    SELECT symbol, bar_time, bar_time::DATE AS bar_day, {PRICE_LIST} FROM dated
    WHERE bar_time IS NOT NULL AND {VALID_PRICES}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_time ORDER BY loaded_at DESC, {PRICES_DESC}) = 1
)"""

RETURNS = f"""{CLEAN},
moves AS (
    SELECT later.symbol, later.bar_time,
           later.close::DOUBLE / earlier.close::DOUBLE - 1 AS bar_return
    FROM clean AS later JOIN clean AS earlier
      ON later.symbol = earlier.symbol AND later.bar_time = earlier.bar_time + INTERVAL 5 MINUTE
)"""
