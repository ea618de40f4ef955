"""Flatten nested quote API responses into typed OHLC bars.

Invalid responses and prices are flagged per row and never fail the rest of the batch.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.prices import parse_price
from tickgate.functions.text import parse_json, parse_object
from tickgate.operators.rows import with_computed
from tickgate.schemas import PRICES

# JSON field names in the quote API response.
HEADER_FIELD = "Meta Data"
SERIES_FIELD = "Time Series (5min)"
PRICE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}

LINEAGE_COLUMNS = ("response_id", "run_id", "fetched_at")
FETCH_ORDER = ("fetched_at", "response_id")

_METRICS_SCHEMA = ", ".join(f"`{field}` string" for field in PRICE_FIELDS.values())
_BODY_SCHEMA = f"`{HEADER_FIELD}` map<string, string>, `{SERIES_FIELD}` map<string, struct<{_METRICS_SCHEMA}>>"
_QUOTE_IN_PRICE = rf'"(?:{"|".join(PRICE_FIELDS.values())})"\s*:\s*"(?=\\"|\\u0022)'


def response_error(is_object: Column) -> Column:
    """Return an error code based on ``http_status`` and whether the body is a JSON object."""
    return (
        F.when(F.col("http_status").isNull(), "no_connection")
        .when(F.col("http_status") >= 400, "http_error")
        .when(~is_object, "bad_json")
    )


def unpack_responses(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per bar with lineage. A response without bars keeps one row.

    ``error`` is null for a valid bar, 'bad_price' for a bar with a missing or unparseable price,
    and the response's outcome when there are no bars.
    """
    bars_df = (
        _parse_responses(responses_df)
        .select("*", F.inline_outer("entries"))
        .select("*", F.inline(F.array(_parse_prices(F.col("value")))))
    )
    error = F.when(F.col("outcome") != "ok", F.col("outcome")).when(
        _any_null([F.col(price) for price in PRICES]), "bad_price"
    )
    return bars_df.select(
        *LINEAGE_COLUMNS,
        "symbol",
        F.col("key").alias("date"),
        *PRICES,
        error.alias("error"),
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Return all bars from valid responses, with ``bad_price`` set if any price is null."""
    bars_df = unpack_responses(responses_df).filter(F.col("date").isNotNull())
    return bars_df.select(
        "response_id",
        "date",
        "symbol",
        *PRICES,
        F.col("error").isNotNull().alias("bad_price"),
    )


def sendable_bars(responses_df: DataFrame) -> DataFrame:
    """Return the bars whose four prices are all valid, with their lineage columns."""
    return unpack_responses(responses_df).filter(F.col("error").isNull()).drop("error")


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Return each response's outcome and its total and invalid bar counts, without a shuffle."""

    def has_bad_price(entry: Column) -> Column:
        return _any_null(
            [parse_price(entry["value"][field]) for field in PRICE_FIELDS.values()]
        )

    def size_or_zero(items: Column) -> Column:
        return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")

    symbol_differs = F.col("symbol") != F.col("requested_symbol")
    return _parse_responses(responses_df).select(
        "response_id",
        "outcome",
        size_or_zero(F.col("entries")).alias("bars"),
        size_or_zero(F.filter("entries", has_bad_price)).alias("bad_bars"),
        F.when(F.col("outcome") == "ok", symbol_differs).alias("symbol_differs"),
    )


def _parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``symbol``, ``outcome`` and ``entries`` (null unless the outcome is 'ok')."""
    parsed_df = with_computed(
        responses_df, "body", parse_object(_escape_payload(), _BODY_SCHEMA)
    )
    body, series = F.col("body"), F.col("series")
    outcome = (
        response_error(body.isNotNull())
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(series.isNull(), "no_series")
        .when(F.size(series) == 0, "empty_series")
        .otherwise("ok")
    )
    return (
        with_computed(
            parsed_df,
            "series",
            F.coalesce(body[SERIES_FIELD], _parse_series_fallback()),
        )
        .withColumn("symbol", _second_value(body[HEADER_FIELD]))
        .withColumn("outcome", outcome)
        .withColumn(
            "entries", F.when(F.col("outcome") == "ok", _last_entry_per_key(series))
        )
    )


def _escape_payload() -> Column:
    """Return the payload with a marker prepended to price strings that start with a quote mark.

    Spark parses a bare NaN as the word in quotes, so such a string could be mistaken for one.
    """
    payload = F.col("payload")
    escaped = F.regexp_replace(payload, _QUOTE_IN_PRICE, "$0?")
    return F.when(payload.contains("\\"), escaped).otherwise(payload)


def _parse_series_fallback() -> Column:
    """Parse the series entry by entry. Slow path for when a non-object entry nulls the map."""
    raw = parse_json(_escape_payload(), f"`{SERIES_FIELD}` map<string, string>")[
        SERIES_FIELD
    ]
    return F.transform_values(raw, lambda _, text: parse_json(text, _METRICS_SCHEMA))


def _second_value(map_col: Column) -> Column:
    """Return the second key's value. Header field names vary, but the symbol is always second."""
    second_key = F.get(F.array_distinct(F.map_keys(map_col)), 1)
    matches = F.filter(F.map_entries(map_col), lambda entry: entry["key"] == second_key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def _last_entry_per_key(map_col: Column) -> Column:
    """Deduplicate map entries, keeping the last per key. ``from_json`` preserves duplicate keys."""
    entries = F.map_entries(map_col)
    sorted_entries = F.sort_array(
        F.transform(
            entries, lambda e, i: F.struct(e["key"].alias("key"), i, e.alias("entry"))
        )
    )
    last_entries = F.zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, F.size(map_col)),
        lambda curr, nxt: F.when(~curr["key"].eqNullSafe(nxt["key"]), curr["entry"]),
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(map_col))) < F.size(map_col)
    return F.when(has_duplicates, F.array_compact(last_entries)).otherwise(entries)


def _parse_prices(metrics: Column) -> Column:
    return F.struct(
        *[parse_price(metrics[key]).alias(name) for name, key in PRICE_FIELDS.items()]
    )


def _any_null(columns: list[Column]) -> Column:
    return reduce(operator.or_, [column.isNull() for column in columns])
