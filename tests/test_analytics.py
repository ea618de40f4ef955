"""Edge-case tests for market analytics, with expected values that can be verified by hand."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    time_after_open,
    make_bar,
    create_df,
    create_stocks_df,
)
from tickgate import schemas
from tickgate.analytics import indicators, peers, risk
from tickgate.analytics.bars import bar_returns, clean_bars

WEEK_MINUTES = 7 * 24 * 60
# Minutes from the test market open to a time-series chunk boundary (midnight).
CHUNK_END = 2 * 24 * 60 + 870


@pytest.fixture
def closes(spark):
    """Return a factory that builds evenly spaced, cleaned bars from each symbol's close prices."""

    def build_bars(interval_minutes=5, start=0, **closes_by_symbol):
        rows = [
            make_bar(symbol, start + n * interval_minutes, float(price))
            for symbol, prices in closes_by_symbol.items()
            for n, price in enumerate(prices)
        ]
        return clean_bars(create_stocks_df(spark, rows))

    return build_bars


@pytest.mark.parametrize("by_symbol", [False, True])
@pytest.mark.parametrize("prices", [schemas.PRICES, ["close"], ["high"]])
def test_bar_deduplication_is_independent_of_selected_price_columns(
    spark, prices, by_symbol
):
    rows = [
        make_bar("A", price=8.0, loaded_at=None),
        make_bar("A", price=1.0, open=9.0),
        make_bar("A", price=2.0, open=1.0, high=9.0),
        *[make_bar("A", price=2.0, open=3.0)] * 2,
        make_bar("A", low=None, loaded_at=time_after_open(900)),
        make_bar("A", date=None),
        make_bar("", price=4.0, loaded_at=None),
        make_bar(None, price=8.0),
        make_bar(None, price=6.0, loaded_at=time_after_open(900)),
    ]
    latest_bars = [
        make_bar("A", price=2.0, open=3.0),
        make_bar("", price=4.0),
        make_bar(None, price=6.0),
    ]
    expected = [
        (row["symbol"], time_after_open(0), *[row[column] for column in prices])
        for row in latest_bars
    ]
    assert_rows_equal(
        clean_bars(create_stocks_df(spark, rows), prices, by_symbol), expected
    )
    assert_rows_equal(clean_bars(create_stocks_df(spark, []), prices, by_symbol), [])


def test_returns_use_exact_five_minute_lookback_across_week_boundary(closes):
    returns_df = bar_returns(
        closes(interval_minutes=2.5, start=CHUNK_END - 5, A=[8, 20, 10, 10])
    )
    expected = [
        (time_after_open(CHUNK_END), 0.25),
        (time_after_open(CHUNK_END + 2.5), -0.5),
    ]
    assert_rows_equal(returns_df.select("bar_time", "bar_return"), expected)


def test_max_drawdown_spans_weeks_and_reports_earliest_trough(closes):
    summary_df = risk.risk_summary(
        closes(interval_minutes=WEEK_MINUTES / 2, A=[4, 16, 8, 4, 8, 4], UP=[1, 2])
    )
    expected = [
        ("A", 6, 0.0, None, 0.75, time_after_open(1.5 * WEEK_MINUTES)),
        ("UP", 2, 1.0, None, 0.0, None),
    ]
    assert_rows_equal(summary_df, expected)


def test_constant_closes_produce_zero_width_bands_and_zero_spike_baseline(closes):
    bars_df = closes(start=CHUNK_END - 50, A=[0.1] * 21 + [0.2])
    zero_width_df = indicators.bollinger_bands(bars_df).filter(
        "upper_band = close AND lower_band = close"
    )
    assert zero_width_df.count() == 2
    assert_rows_equal(
        indicators.detect_price_spikes(bars_df),
        [("A", time_after_open(CHUNK_END + 55), 1.0, 0.0, "up")],
    )


def test_spike_detection_ignores_duplicate_and_invalid_rows_but_keeps_null_symbol(
    spark,
):
    rows = [
        make_bar(symbol, start + 5 * n, price)
        for symbol, start in (("A", 0), (None, CHUNK_END - 100))
        for n, price in enumerate([2.0] * 22 + [1.0] * 25)
    ]
    rows += [
        *rows,
        make_bar("A", 110, close=None, loaded_at=time_after_open(900)),
        make_bar("A", date=None),
    ]
    expected = [
        ("A", time_after_open(110), -0.5, 0.0, "down"),
        (None, time_after_open(CHUNK_END + 10), -0.5, 0.0, "down"),
    ]
    assert_rows_equal(
        indicators.detect_price_spikes(clean_bars(create_stocks_df(spark, rows))),
        expected,
    )


def test_beta_is_null_when_market_returns_are_constant(closes):
    doubling_prices = [2**n for n in range(31)]
    betas_df = risk.market_betas(
        closes(A=doubling_prices, B=doubling_prices, C=[1, 2] * 15 + [1], SHORT=[1, 2])
    )
    assert_rows_equal(betas_df, [(symbol, 30, None, None) for symbol in "ABC"])


def test_clusters_only_correlated_symbols_in_same_industry(spark, closes):
    prices = [1, 2] * 16
    bars_df = closes(
        A=prices, B=prices, AGAINST=prices[::-1], FLAT=[1] * 32, C=prices, D=prices
    )
    industries = {"A": 1, "B": 1, "AGAINST": 1, "FLAT": 1, "C": 2}
    rows = [
        {"symbol": symbol, "industry_id": industry_id}
        for symbol, industry_id in industries.items()
    ]
    clusters_df = peers.cluster_correlated_symbols(
        bars_df, create_df(spark, rows, schemas.LISTING_SCHEMA)
    )
    singletons = [(symbol, symbol, 1) for symbol in ("AGAINST", "FLAT", "C", "D")]
    assert_rows_equal(clusters_df, [("A", "A", 2), ("B", "A", 2), *singletons])
