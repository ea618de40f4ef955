"""Tests for derived table and catalog maintenance: reruns, failure recovery and side outputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NAN,
    assert_matches_sql,
    time_after_open,
    make_bar,
    create_df,
    collect_sorted_rows,
    staged,
    create_stocks_df,
)
from tickgate import schemas
from tickgate.analytics.bars import clean_bars
from tickgate.catalog.registry import Catalog
from tickgate.plans.warehouse_sql import CLOSE_VERSIONS
from tickgate.sources.datasets import read_dataset
from tickgate.store.daily import DailyAverages
from tickgate.store.merges import KeyedBars, StockDimension
from tickgate.store.star import StarSchema
from tickgate.store.versions import CompactedStore, build_version_history

DAY_MINUTES = 24 * 60


def read_last_load(table):
    return table.read_load(table.loads()[-1])


def create_listings_df(spark, *symbols):
    return create_df(
        spark, [(symbol, f"{symbol} Ltd") for symbol in symbols], schemas.LISTING_SCHEMA
    )


def test_compaction_accounts_for_every_row(spark, tmp_path, folders):
    stocks = read_dataset(spark, folders["odd"], "stocks")
    compacted = CompactedStore(spark, tmp_path)
    for _ in range(2):
        compacted.rebuild(stocks)
    undated_count = compacted.undated.read().count()
    assert undated_count > 0
    assert (
        compacted.bars.read().agg(F.sum("copies")).first()[0] + undated_count
        == stocks.count()
    )


def test_version_history_matches_sql_when_bars_are_split_into_ranges(spark, folders):
    versions = build_version_history(
        read_dataset(spark, folders["odd"], "stocks"), copies_per_task=2
    )
    assert_matches_sql(versions.toArrow(), CLOSE_VERSIONS, folders["odd"])


def test_bar_merge_is_idempotent(spark, tmp_path):
    keyed_bars = KeyedBars(spark, tmp_path)
    stocks = create_stocks_df(
        spark, [make_bar("SAME", open=NAN, low=None), make_bar("FIX"), make_bar("OLD")]
    )
    changes = staged(
        spark,
        [make_bar("SAME", open=NAN, low=None), make_bar("NEW")],
        [make_bar("FIX", high=None)],
    )
    for expected_count in (2, 0):
        keyed_bars.fill(stocks)
        keyed_bars.merge(changes)
        assert read_last_load(keyed_bars.table).count() == expected_count
    assert collect_sorted_rows(keyed_bars.table.read(), "symbol", "high", "action") == [
        ("FIX", None, "updated"),
        ("NEW", 20.0, "inserted"),
        ("OLD", 20.0, "unchanged"),
        ("SAME", 20.0, "unchanged"),
    ]


def test_dimension_merge_tracks_allowlist_without_deleting_rows(spark, tmp_path):
    dimension = StockDimension(spark, tmp_path)
    dimension.fill(create_listings_df(spark, "AAA"))
    dimension.merge(
        create_listings_df(spark, "AAA"), create_stocks_df(spark, [make_bar("NEW")])
    )
    for expected_count in (2, 0):
        dimension.merge(
            create_listings_df(spark, "NEW"),
            create_stocks_df(spark, [make_bar("NEW", DAY_MINUTES)]),
        )
        assert read_last_load(dimension.table).count() == expected_count
    assert collect_sorted_rows(
        dimension.table.read().drop("venue", "sector", "industry_id")
    ) == [
        ("AAA", "AAA Ltd", False, False, None, None),
        ("NEW", None, True, True, date(2025, 1, 6), date(2025, 1, 7)),
    ]


def test_star_schema_keeps_keys_stable_and_detects_duplicate_dimension_rows(
    spark, tmp_path
):
    star, ids = StarSchema(spark, tmp_path), []
    for bars in ([make_bar()], [make_bar(), make_bar("UNLISTED", -DAY_MINUTES - 5)]):
        star.rebuild(
            clean_bars(create_stocks_df(spark, bars)), create_listings_df(spark, "AAA")
        )
        assert star.read().count() == star.averages.read().count() == len(bars)
        ids.append(
            collect_sorted_rows(
                star.read().filter("symbol = 'AAA'"), "date_id", "time_id"
            )
        )
    assert ids == [[(20250106, 34_200)]] * 2
    star.dimensions["symbol"].append(create_listings_df(spark, "AAA"))
    with pytest.raises(ValueError, match="symbol AAA"):
        star.verify()


def test_refresh_updates_only_affected_days_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(df, load):
        raise InterruptedError

    daily = DailyAverages(spark, tmp_path)
    initial_bars = [
        make_bar(minute=0),
        make_bar(minute=5),
        make_bar(minute=DAY_MINUTES),
        make_bar("BBB"),
    ]
    daily.refresh(create_stocks_df(spark, initial_bars))
    corrected_df = create_stocks_df(
        spark,
        [
            *initial_bars,
            make_bar(minute=5, price=20.0, loaded_at=time_after_open(600, 0.000001)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily.progress, "replace", simulate_failure)
        daily.refresh(corrected_df)
    for _ in range(2):
        daily.refresh(corrected_df)
    assert len(daily.averages.loads()) == 2 and daily.averages.read().count() == 3
    updated_rows = collect_sorted_rows(
        read_last_load(daily.averages), "symbol", "bar_day", "bars", "avg_close"
    )
    assert updated_rows == [("AAA", date(2025, 1, 6), 2, 15.0)]
    assert collect_sorted_rows(daily.progress.read()) == [
        (time_after_open(600, 0.000001),)
    ]


def test_publish_reports_skipped_outcomes_and_is_idempotent(spark, tmp_path):
    rows = [
        (1, "db.t", "suite", "check", True, "OK", time_after_open(0)),
        (2, "db.t", "suite", "check", True, "OK", time_after_open(0)),
        (3, "db.t", None, "check", False, "nameless", time_after_open(1)),
    ]
    outcomes = create_df(spark, rows * 2, schemas.CHECK_OUTCOME_SCHEMA)
    catalog = Catalog(spark, tmp_path)
    assert [df.count() for df in catalog.publish(outcomes)] == [1, 1, 2, 1]
    assert [df.count() for df in catalog.publish(outcomes)] == [0, 0, 0, 0]
    assert collect_sorted_rows(catalog.skipped.read()) == [rows[2]]
    assert collect_sorted_rows(catalog.results.read(), "outcome_id") == [(1,), (2,)]
