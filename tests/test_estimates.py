"""Check that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import (
    time_after_open,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)
from tickgate.analytics.estimates import find_heavy_hitters
from tickgate.plans import estimates
from tickgate.plans.shared_sql import DECODED, TIMED_MESSAGES

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


def index_by_first_column(rows):
    return {row[0]: tuple(row[1:]) for row in rows}


def assert_quantiles(sorted_values, estimates_by_quantile):
    for quantile, estimate in estimates_by_quantile.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.01 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


@parametrize_datasets
def test_distinct_counts(spark, folders, data):
    actual = index_by_first_column(
        estimates.approx_distinct_bars(spark, folders[data]).collect()
    )
    exact = connect_duckdb(folders[data]).sql(
        """SELECT coalesce(day, 'ALL'), count(*), count(DISTINCT id),
                  count(DISTINCT (symbol, date)), count(DISTINCT symbol)
           FROM (SELECT *, loaded_at::DATE::VARCHAR AS day FROM stocks) GROUP BY ROLLUP (day)"""
    )
    assert len(actual) == len(exact)
    for day, total, *distinct_counts in exact.fetchall():
        assert actual[day][0] == total
        assert actual[day][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


@parametrize_datasets
def test_close_quantiles(spark, folders, data):
    actual = index_by_first_column(
        estimates.approx_price_quantiles(spark, folders[data]).collect()
    )
    exact = connect_duckdb(folders[data]).sql(
        "SELECT symbol, list(close ORDER BY close) FROM stocks WHERE isfinite(close) GROUP BY 1"
    )
    assert len(actual) == len(exact)
    for symbol, closes in exact.fetchall():
        assert actual[symbol][0] == len(closes)
        assert_quantiles(closes, dict(zip((0.05, 0.5, 0.95), actual[symbol][1:])))


@parametrize_datasets
def test_latency_quantiles(spark, folders, data):
    actual = index_by_first_column(
        estimates.approx_ingest_latency(spark, folders[data]).collect()
    )
    exact = connect_duckdb(folders[data]).sql(f"""WITH {TIMED_MESSAGES}, firsts AS (
                SELECT min(triggered_at) AS seen, floor(epoch(seen - bar_time)) AS delay
                FROM timed JOIN micro_batches USING (batch_id) GROUP BY symbol, bar_time)
            SELECT seen::DATE, list(delay ORDER BY delay) FROM firsts GROUP BY 1""")
    assert len(actual) == len(exact)
    for day, latencies in exact.fetchall():
        assert actual[day][:2] == (len(latencies), latencies[-1])
        assert_quantiles(latencies, dict(zip((0.5, 0.95, 0.99), actual[day][2:])))


@parametrize_datasets
def test_heavy_hitters(spark, folders, data):
    rows = estimates.approx_heavy_symbols(spark, folders[data]).collect()
    actual = {row[:2]: row for row in rows}
    exact = connect_duckdb(folders[data]).sql(f"""WITH {DECODED}
            SELECT sent_at::DATE AS day, symbol, count(*) AS n, sum(n) OVER (PARTITION BY day)
            FROM decoded WHERE symbol IS NOT NULL GROUP BY day, symbol""")
    for day, symbol, message_count, total in exact.fetchall():
        if heavy_hitter := actual.pop((day, symbol), None):
            assert heavy_hitter.day_messages == total and message_count >= 0.005 * total
            assert abs(heavy_hitter.approx_messages - message_count) <= 0.005 * total
        else:
            assert message_count < 0.01 * total
    assert not actual


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    symbols = [
        "HEAVY" if n % 100 == 0 else "LIGHT" if n % 250 == 1 else n
        for n in range(40_000)
    ]
    bars_df = create_df(
        spark,
        [(str(s), time_after_open(0)) for s in symbols],
        "symbol string, sent_at timestamp_ntz",
    )
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(bars_df), "symbol", "approx_messages"
    )
    assert heavy_hitters == [("HEAVY", pytest.approx(400, abs=40))]
