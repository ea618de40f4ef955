"""Test reports against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tests.helpers import assert_rows_equal, time_after_open, make_bar
from tests.odd_data import write_tables
from tickgate.plans import audits, catalog, market

DAY_MINUTES = 24 * 60


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    bars = [
        make_bar("AAA", 0, 10.0),
        make_bar("AAA", 7, 12.0),
        make_bar("AAA", 16, 14.0, high=14.0, low=7.0),
        make_bar("BBB", 7 * DAY_MINUTES, 8.0),
    ]
    runs = [
        ("a", 0, "Failed"),
        ("b", 0, "Failed"),
        ("b", 1, "Success"),
        ("b", 2, "Failed"),
    ]
    runs += [("a", 6 * 86_400_000, "Success"), ("a", 7 * 86_400_000, "success")]
    staged = [(1, " aaa"), (1, " aaa"), (1, "AAA"), (2, " aaa"), (2, "NEW")]
    tables = {
        "stocks": [row | {"loaded_at": time_after_open(0)} for row in bars],
        "staged_bars": [
            make_bar(symbol) | {"batch_id": batch_id} for batch_id, symbol in staged
        ],
        "allowed_symbols": [{"symbol": "AAA"}] * 2,
        "listings": [{"symbol": "AAA", "sector": "Energy"}, {"symbol": "NEW"}],
        "catalog_cases": [
            {"case_fqn": c, "table_fqn": "t", "check_name": c} for c in "ab"
        ],
        "catalog_results": [
            dict(zip(["case_fqn", "timestamp_ms", "status"], run)) for run in runs
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_table_quality_daily_computes_daily_and_rolling_pass_rates(spark, folder):
    assert_rows_equal(
        catalog.table_quality_daily(spark, folder),
        [
            ("t", date(1970, 1, 1), 4, 3, 1 / 4, 1 / 4, "b"),
            ("t", date(1970, 1, 7), 1, 0, 1.0, 2 / 5, None),
            ("t", date(1970, 1, 8), 1, 1, 0.0, 1 / 2, "a"),
        ],
    )


def test_unexpected_symbols_reports_batch_counts_and_suggestions(spark, folder):
    expected = [(" aaa", 3, 2, 1, "AAA", False), ("NEW", 1, 1, 0, None, True)]
    assert_rows_equal(audits.unexpected_symbols(spark, folder), expected)


def test_price_grid_forward_fills_closes_including_off_grid_bars(spark, folder):
    grid_points = [(0, 10.0, 0), (5, 10.0, 300), (10, 12.0, 180), (15, 12.0, 480)]
    expected = [
        ("AAA", time_after_open(minute), close, age)
        for minute, close, age in grid_points
    ]
    assert_rows_equal(
        market.filled_price_grid(spark, folder),
        [*expected, ("BBB", time_after_open(7 * DAY_MINUTES), 8.0, 0)],
    )


def test_rollup_computes_sector_and_week_totals(spark, folder):
    assert_rows_equal(
        market.sector_calendar_rollup(spark, folder),
        [
            ("sector_week", "Energy", "2025-01-06", 3, 1, 3.5 / 3),
            ("sector_week", "Unknown", "2025-01-13", 1, 1, 1.5),
            ("sector", "Energy", "ALL", 3, 1, 3.5 / 3),
            ("sector", "Unknown", "ALL", 1, 1, 1.5),
            ("week", "ALL", "2025-01-06", 3, 1, 3.5 / 3),
            ("week", "ALL", "2025-01-13", 1, 1, 1.5),
            ("total", "ALL", "ALL", 4, 2, 1.25),
        ],
    )
