"""Assertion helpers and test data builders."""

import json
import math
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgate import schemas
from tickgate.sources.datasets import DATASET_SCHEMAS

MARKET_OPEN = datetime(2025, 1, 6, 9, 30)
NAN = math.nan
INF = math.inf


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns):
    """Collect a DataFrame into a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows):
    """Sort rows by a key that tolerates nulls, NaN and floating-point rounding errors."""

    def sort_key(row):
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return repr(exact_values), [
            f"{value + 0.0:+.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def same_value(actual, expected):
    """Compare two values, using a tolerance for floats and treating NaNs as equal."""
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, including duplicates. Either input may be a DataFrame."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sort_rows(map(tuple, rows))
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir):
    """Assert that the table's columns, types and rows match the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples, using Arrow so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def to_float32(price):
    """Round a price to float32 precision."""
    with np.errstate(over="ignore"):
        return float(np.float32(price))


def time_after_open(minutes, seconds=0):
    """Return the timestamp at the given offset from ``MARKET_OPEN``."""
    return MARKET_OPEN + timedelta(minutes=minutes, seconds=seconds)


def make_bar(symbol="AAA", minute=0, price=10.0, **changes):
    """Build a valid synthetic OHLC bar around ``price``, with optional field overrides."""
    prices = {"open": price, "high": price * 2, "low": price / 2, "close": price}
    string_fields = {
        "id": f"{symbol}-{minute}",
        "symbol": symbol,
        "date": str(time_after_open(minute)),
    }
    return string_fields | prices | changes


def staged(spark, *batches):
    """Create a DataFrame of staged bars, assigning each list a batch ID starting at 1."""
    rows = [
        bar | {"batch_id": batch_id}
        for batch_id, batch in enumerate(batches, 1)
        for bar in batch
    ]
    return create_df(spark, rows, schemas.BATCHED_BAR_SCHEMA)


def create_stocks_df(spark, bars):
    """Create a DataFrame of stored bars, defaulting ``loaded_at`` to a fixed timestamp."""
    rows = [{"loaded_at": time_after_open(600)} | bar for bar in bars]
    return create_df(spark, rows, schemas.STORED_BAR_SCHEMA)


def message(offset, value, batch_id=None, **changes):
    """Build a topic message, serializing ``value`` as JSON if it is a dict."""
    encoded = json.dumps(value).encode() if isinstance(value, dict) else value
    metadata = {"partition_id": 0, "message_offset": offset, "batch_id": batch_id}
    return metadata | {"sent_at": time_after_open(offset), "value": encoded} | changes


def make_series_entry(price="10.0", **changes):
    """Build a synthetic time series entry, with optional price overrides by field name."""
    prices = dict.fromkeys(schemas.PRICES, price) | changes
    return {f"{n}. {name}": value for n, (name, value) in enumerate(prices.items(), 1)}


def make_response_body(symbol, series):
    """Build the JSON body of a synthetic quote response."""
    metadata = {"1. Information": "intraday", "2. Symbol": symbol}
    return json.dumps({"Meta Data": metadata, "Time Series (5min)": series})


def response(response_id, payload, **changes):
    """Build a landed API response record, with optional field overrides."""
    metadata = {
        "response_id": response_id,
        "run_id": response_id,
        "fetched_at": time_after_open(response_id),
    }
    return (
        metadata
        | {"requested_symbol": "AAA", "http_status": 200, "payload": payload}
        | changes
    )
