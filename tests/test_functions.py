"""Tests for the time, price and text column expressions."""

import string
import uuid
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.sql import functions as F

from tests.helpers import INF, NAN, assert_rows_equal, create_df
from tests.odd_data import MALFORMED_DATES
from tickgate.functions import prices, text, times


def assert_maps(spark, column_fn, expected, input_type="string"):
    input_df = create_df(spark, [(key,) for key in expected], f"x {input_type}")
    assert_rows_equal(input_df.select("x", column_fn(F.col("x"))), expected.items())


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2025-03-09 02:30:00", "1969-12-31 23:59:59"]
    invalid = [
        *MALFORMED_DATES,
        "2025-01-06 10:00:00.0",
        "２０２５-01-06 10:00:00",
        None,
    ]
    expected = {date: datetime.fromisoformat(date) for date in valid} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, times.parse_time, expected)


def test_epoch_millis_rounds_down_in_utc(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 1, 999): 1000,
        datetime(1969, 12, 31, 23, 59, 59, 999_500): -1,
        datetime(2025, 3, 9, 2, 30): 1_741_487_400_000,
    }
    assert_maps(spark, times.epoch_millis, expected, "timestamp_ntz")


def test_utc_now_ignores_session_time_zone(spark):
    now = spark.range(1).select(times.utc_now()).first()[0]
    assert abs(now - datetime.now(UTC).replace(tzinfo=None)) < timedelta(minutes=5)


def test_parse_price_accepts_only_supported_formats(spark):
    valid = {"21.19": 21.19, " +2e1\t": 20.0, "-.5": -0.5, "5.": 5.0, "1e999": INF}
    non_finite = {"NaN": NAN, "-nan": NAN, "-Infinity": -INF, "inf": INF}
    invalid = dict.fromkeys(
        ["21,19", "", "-", ".", "1e", "n/a", "12f", "12d", "0x1p3", None]
    )
    assert_maps(spark, prices.parse_price, valid | non_finite | invalid)


def test_to_cents_rounds_half_up(spark):
    assert_maps(
        spark,
        prices.to_cents,
        {1.005: 1.01, 0.125: 0.13, 0.004: 0.0, INF: INF},
        "double",
    )


def test_display_name_converts_to_title_case(spark):
    expected = {
        "no_5min_GAPS": "No 5Min Gaps",
        "écart_limité": "Écart Limité",
        "row-count__ok": "Row-Count  Ok",
        "": "",
        None: None,
    }
    assert_maps(spark, text.display_name, expected)


def test_url_escaping_matches_standard_library(spark):
    values = [string.printable, "é 😀", "%7E+*~", ""]
    assert_maps(
        spark, text.url_escaped, {value: quote(value, safe="") for value in values}
    )


def test_content_uuid_is_valid_and_unique_per_input_pair(spark):
    pairs = [
        ("AB", "C"),
        ("A", "BC"),
        ("ab", "C"),
        ("AB ", "C"),
        ("", "ABC"),
        ("1:A", ""),
    ]
    pairs += [("", "1:A"), ("", "")]
    input_df = create_df(
        spark, pairs * 2 + [(None, "C"), ("AB", None)], "a string, b string"
    )
    id_rows = (
        input_df.select("a", "b", text.content_uuid(F.col("a"), F.col("b")))
        .distinct()
        .collect()
    )
    assert len(id_rows) == len(pairs) + 2
    assert all((value is None) == (None in (a, b)) for a, b, value in id_rows)
    unique_ids = {value for _, _, value in id_rows if value}
    assert len(unique_ids) == len(pairs)
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 8
        for value in unique_ids
    )
