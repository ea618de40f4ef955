"""Tests for the models, including evaluation on held-out days and checks for look-ahead bias."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    make_bar,
    connect_duckdb,
    collect_sorted_rows,
    create_stocks_df,
)
from tickgate.analytics.bars import clean_bars
from tickgate.models import anomalies, next_bar
from tickgate.models.segments import FEATURES, cluster_symbols, compute_symbol_features
from tickgate.plans import loading, models
from tickgate.plans.shared_sql import BAR_RANGE, CLEAN, DECODED, GATED_MESSAGES, RETURNS
from tickgate.sources.datasets import read_dataset

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])

LAST_DAYS = "SELECT DISTINCT bar_day FROM clean ORDER BY bar_day DESC LIMIT 3"
IS_TEST = f"bar_time::DATE IN ({LAST_DAYS}) AS is_test"


@parametrize_datasets
def test_range_forecast_outperforms_naive_baseline(spark, folders, data):
    result = models.range_forecast(spark, folders[data]).toArrow()
    expected_sql = f"""
        WITH {CLEAN}, earlier AS (
            SELECT symbol, bar_time + INTERVAL 5 MINUTE AS bar_time, {BAR_RANGE} AS previous_range
            FROM clean)
        SELECT symbol, bar_time, {IS_TEST}, {BAR_RANGE} AS actual_range, previous_range
        FROM clean JOIN earlier USING (symbol, bar_time)"""
    assert_matches_sql(
        result.drop_columns("predicted_range"), expected_sql, folders[data]
    )
    result_pdf = result.to_pandas()
    assert result_pdf.predicted_range.between(0, np.inf, "left").all()
    if data == "sample":
        test_pdf = result_pdf[result_pdf.is_test]
        abs_errors = (
            test_pdf[["predicted_range", "previous_range"]]
            .sub(test_pdf.actual_range, axis=0)
            .abs()
        )
        assert (
            abs_errors.predicted_range.mean() <= 0.9 * abs_errors.previous_range.mean()
        )


@parametrize_datasets
def test_spike_probabilities_meet_auc_and_calibration_thresholds(spark, folders, data):
    result = models.spike_risk_model(spark, folders[data]).toArrow()
    expected_sql = f"""WITH {RETURNS}
        SELECT symbol, bar_time, {IS_TEST}, abs(bar_return) >= 0.01 AS is_spike FROM moves"""
    assert_matches_sql(
        result.drop_columns("spike_probability"), expected_sql, folders[data]
    )
    result_pdf = result.to_pandas()
    assert result_pdf.spike_probability.between(0, 1).all()
    if data == "sample":
        test_pdf = result_pdf[result_pdf.is_test]
        ranks = test_pdf.spike_probability.rank()
        spike_count = test_pdf.is_spike.sum()
        assert (ranks[test_pdf.is_spike].mean() - (spike_count + 1) / 2) / (
            len(test_pdf) - spike_count
        ) >= 0.8
        assert 0.5 <= test_pdf.spike_probability.mean() / test_pdf.is_spike.mean() <= 2


@pytest.mark.parametrize(
    ("fit", "predict"),
    [
        (next_bar.fit_range_model, next_bar.forecast_ranges),
        (next_bar.fit_spike_model, next_bar.spike_risks),
    ],
)
def test_predictions_have_no_look_ahead_bias(spark, folders, fit, predict):
    cutoff = F.expr("TIMESTAMP_NTZ '2025-03-09 02:00:00'")
    bars_df = clean_bars(read_dataset(spark, folders["odd"], "stocks"))
    factor = F.when(F.col("bar_time") >= cutoff, 3).otherwise(1)
    perturbed_df = bars_df.withColumns(
        {p: (F.col(p) * factor).cast("float") for p in ("high", "close")}
    )

    def fit_and_predict(source_df):
        examples_df = next_bar.build_training_examples(source_df)
        scored_df = predict(examples_df, fit(examples_df)).where(
            F.col("bar_time") <= cutoff
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                scored_df, "symbol", "bar_time", scored_df.columns[-1]
            )
        ]

    assert fit_and_predict(perturbed_df) == pytest.approx(
        fit_and_predict(bars_df), rel=1e-5
    )


@parametrize_datasets
def test_clusters_are_compact_and_converged(spark, folders, data):
    result = models.symbol_clusters(spark, folders[data]).toArrow()
    expected_sql = f"""WITH {CLEAN}
        SELECT symbol, ln(avg(close)) AS log_price, avg({BAR_RANGE}) AS avg_range,
               count(*) / count(DISTINCT bar_day) AS bars_per_day
        FROM clean GROUP BY symbol"""
    assert_matches_sql(result.drop_columns("cluster_no"), expected_sql, folders[data])
    if data != "empty":
        result_pdf = result.to_pandas()
        points = result_pdf[list(FEATURES)].apply(
            lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
        )
        centroids = points.groupby(result_pdf.cluster_no).mean()
        assigned_sq_dist = np.square(
            points.values - centroids.loc[result_pdf.cluster_no].values
        ).sum(axis=1)
        nearest_sq_dist = (
            np.square(points.values[:, None] - centroids.values).sum(axis=2).min(axis=1)
        )
        assert (
            set(centroids.index) == {0, 1, 2, 3}
            and np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95
        )
        assert assigned_sq_dist.sum() <= 0.65 * np.square(points.values).sum()


@pytest.mark.parametrize("prices", [[5.0, 5.0], [5.0, 5.0, 80.0]])
def test_symbols_with_identical_features_share_cluster_in_small_datasets(spark, prices):
    stocks_df = create_stocks_df(
        spark, [make_bar(f"S{n}", price=price) for n, price in enumerate(prices)]
    )
    features_df = compute_symbol_features(clean_bars(stocks_df))
    clusters = collect_sorted_rows(
        cluster_symbols(features_df), "log_price", "cluster_no"
    )
    assert (
        len(set(clusters))
        == len({cluster_no for _, cluster_no in clusters})
        == len(set(prices))
    )


def test_flags_anomalies_that_pass_quality_checks_despite_outliers_in_history(spark):
    rng = random.Random(1)

    def make_typical_bar(minute, price=100.0, **overrides):
        close = price * rng.uniform(0.998, 1.002)
        prices = {
            "high": price * rng.uniform(1.002, 1.005),
            "low": price * 0.997,
            "close": close,
        }
        return make_bar("AAA", minute, price, **prices) | overrides

    history = [
        make_typical_bar(5 * n, price=1_000.0 if n % 50 == 0 else 100.0)
        for n in range(200)
    ]
    history.append(make_typical_bar(0, symbol="YOUNG"))
    incoming_bars = [
        make_typical_bar(0, price=103.0, id="ordinary"),
        make_typical_bar(0, price=1_000.0, id="level"),
        make_typical_bar(0, high=130.0, id="range"),
        make_typical_bar(0, open=101.0, close=101.0, id="overshoot"),
        make_typical_bar(0, open=NAN, id="bad_prices"),
        make_typical_bar(0, price=5.0, symbol="NEW", id="ordinary"),
        make_typical_bar(0, high=130.0, symbol="NEW", id="range"),
        make_typical_bar(0, price=1_000.0, symbol="YOUNG", id="level"),
    ]
    baselines = anomalies.fit_baselines(clean_bars(create_stocks_df(spark, history)))
    scored_rows = anomalies.score_bars(
        create_stocks_df(spark, incoming_bars), baselines
    ).collect()
    assert all(row.reason == row.id for row in scored_rows if row.id != "ordinary")
    assert all(row.is_anomaly == (row.id != "ordinary") for row in scored_rows)
    empty_baselines = anomalies.fit_baselines(clean_bars(create_stocks_df(spark, [])))
    unscored_df = anomalies.score_bars(
        create_stocks_df(spark, incoming_bars[:1]), empty_baselines
    )
    assert unscored_df.first()[-3:] == (None, "no_history", False)


def test_range_model_trains_on_small_non_constant_dataset(spark):
    bars = [make_bar(minute=5 * n, high=11.0 + n) for n in range(5)]
    examples_df = next_bar.build_training_examples(
        clean_bars(create_stocks_df(spark, bars)), test_days=0
    )
    assert len(next_bar.fit_range_model(examples_df).weights) == len(next_bar.FEATURES)


@parametrize_datasets
def test_all_incoming_bars_are_scored_with_low_anomaly_rate(spark, folders, data):
    scored_df = models.bar_anomaly_scores(spark, folders[data])
    partition_offsets = scored_df.select("partition_id", "message_offset").toArrow()
    expected_sql = f"WITH {DECODED} SELECT partition_id, message_offset FROM decoded WHERE symbol NOT NULL"
    assert_matches_sql(partition_offsets, expected_sql, folders[data])
    if data == "sample":
        anomaly_count = scored_df.where(
            "is_anomaly AND anomaly_score IS NOT NULL"
        ).count()
        assert 0 < anomaly_count < 0.01 * len(partition_offsets)


@parametrize_datasets
def test_streaming_load_flags_anomalies_in_passing_batches(spark, folders, data):
    loaded_offsets_sql = (
        f"WITH {GATED_MESSAGES} SELECT partition_id, message_offset FROM admitted"
    )
    loaded_offsets = set(
        connect_duckdb(folders[data]).sql(loaded_offsets_sql).fetchall()
    )
    anomaly_rows = (
        models.bar_anomaly_scores(spark, folders[data]).where("is_anomaly").collect()
    )
    expected = [
        (r.symbol, r.date, r.close, r.reason)
        for r in anomaly_rows
        if r[:2] in loaded_offsets
    ]
    alerts_df = loading.stream_anomaly_alerts(spark, folders[data])
    assert_rows_equal(alerts_df.select("symbol", "date", "close", "reason"), expected)
    assert expected or data == "empty"
