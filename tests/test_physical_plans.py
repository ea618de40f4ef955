"""Physical plan properties that matter at scale but do not show up in small test results."""

import re

import pytest
from pyspark.sql import functions as F

from tickgate.analytics.indicators import detect_price_spikes
from tickgate.operators.rows import join_lookup
from tickgate.plans import audits, checks, estimates, market
from tickgate.plans.run import PlanRun
from tickgate.sources.tables import Table


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "plan",
    [
        audits.frozen_price_runs,
        audits.stocks_column_profile,
        audits.strict_stocks_audit,
        audits.topic_offset_audit,
        estimates.approx_distinct_bars,
        market.moving_average_bands,
        market.smoothed_price_trend,
        market.symbol_risk_summary,
    ],
)
def test_input_is_scanned_once(spark, folders, plan):
    assert get_executed_plan(plan(spark, folders["odd"])).count("FileScan") == 1


def test_all_ten_checks_share_one_scan_and_one_parse(spark, folders):
    gate_plan = get_executed_plan(checks.quality_gate(spark, folders["odd"]))
    assert len(re.findall(r"FileScan.*open#", gate_plan)) == 1
    assert (
        get_executed_plan(audits.batch_counts(spark, folders["odd"])).count("from_json")
        == 1
    )


def test_price_filters_are_pushed_down_and_unused_columns_are_pruned(spark, folders):
    (scan,) = re.findall(
        r"FileScan.*", get_executed_plan(market.daily_candles(spark, folders["odd"]))
    )
    assert "PushedFilters: [IsNotNull(open)" in scan and "id#" not in scan


def test_spike_detection_reads_each_shuffle_once(spark, folders):
    plan = get_executed_plan(
        detect_price_spikes(PlanRun(spark, folders["sample"]).clean_bars())
    )
    assert "ReusedExchange" not in plan and plan.count("Exchange hashpartitioning") == 3


def test_spike_alerts_shuffle_only_close_prices_sorted_by_symbol_and_time(
    spark, folders, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "replace", lambda _, alerts: plans.append(get_executed_plan(alerts))
    )
    market.price_spike_alerts(spark, folders["sample"])
    first_stage = plans[0].split("Exchange hashpartitioning")[-1]
    (partial_agg,) = re.findall(r"partial_max\(.*?\)", first_stage)
    assert set(re.findall(r"(\w+)#", partial_agg)) == {"loaded_at", "close"}
    assert re.search(r"Sort \[symbol#\d+ ASC NULLS FIRST, bar_time#", first_stage)


def test_top_movers_apply_window_group_limit_before_shuffle(spark, folders):
    plan = get_executed_plan(market.daily_top_movers(spark, folders["odd"]))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = session.range(20_000, numPartitions=8).select(skewed_key, F.rand(1))
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())
