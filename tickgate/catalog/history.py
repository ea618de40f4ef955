"""Reports on check result history: latest status, daily trends and incidents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgate.catalog.registry import FAILED, SUCCESS
from tickgate.functions.times import DAY_SECONDS, round_down
from tickgate.operators.series import Series

NOT_RUN = "NotRun"
TREND_DAYS = 7

_DAY_MILLIS = DAY_SECONDS * 1000


def latest_status(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Return the result count, failure count and latest status of every registered check.

    A failure takes precedence when timestamps tie.
    """
    case_stats = (
        _deduplicate_results(results)
        .groupBy("case_fqn")
        .agg(
            *_count_columns(),
            F.max("timestamp_ms").alias("last_run_ms"),
            F.max(F.when(_is_failed(), F.col("timestamp_ms"))).alias("last_failure_ms"),
        )
    )
    status = (
        F.when(F.col("last_run_ms").isNull(), NOT_RUN)
        .when(F.col("last_failure_ms") == F.col("last_run_ms"), FAILED)
        .otherwise(SUCCESS)
    )
    return (
        cases.select("case_fqn", "table_fqn", "check_name")
        .join(case_stats, "case_fqn", "left")
        .fillna(0, ["results", "failures"])
        .withColumn("latest_status", status)
    )


def daily_quality(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the pass rate, rolling seven-day rate and most-failed check per table and UTC day."""
    epoch_day = (round_down(F.col("timestamp_ms"), _DAY_MILLIS) / _DAY_MILLIS).cast(
        "int"
    )
    per_case = (
        _deduplicate_results(results)
        .groupBy("case_fqn", epoch_day.alias("day_no"))
        .agg(*_count_columns())
    )
    failure_sort_key = F.when(
        F.col("failures") > 0, F.struct(-F.col("failures"), "check_name")
    )
    sums = [F.sum(name).alias(name) for name in ("results", "failures")]
    per_table = (
        per_case.join(cases, "case_fqn")
        .groupBy("table_fqn", "day_no", "check_name")
        .agg(*sums)
        .groupBy("table_fqn", "day_no")
        .agg(*sums, F.min(failure_sort_key)["check_name"].alias("worst_check"))
    )
    pass_count = F.col("results") - F.col("failures")
    trend_window = (
        Window.partitionBy("table_fqn")
        .orderBy("day_no")
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return per_table.select(
        "table_fqn",
        F.date_from_unix_date("day_no").alias("result_day"),
        "results",
        "failures",
        (pass_count / F.col("results")).alias("pass_rate"),
        (
            F.sum(pass_count).over(trend_window) / F.sum("results").over(trend_window)
        ).alias("pass_rate_7d"),
        "worst_check",
    )


def find_incidents(results: DataFrame) -> DataFrame:
    """Group each check's consecutive failed runs into incidents and compute time to recovery.

    A check's results in the same millisecond count as one run, which fails if any result fails.
    """
    runs = results.groupBy("case_fqn", "timestamp_ms").agg(
        F.bool_or(_is_failed()).alias("failed")
    )
    series = Series(["case_fqn"], ["timestamp_ms"], "chunk")
    streaks = series.runs(series.cut_into_ranges(runs), "failed")
    return streaks.filter("failed").select(
        "case_fqn",
        F.col("run_first").alias("started_ms"),
        F.col("run_last").alias("last_failed_ms"),
        F.col("run_rows").alias("failed_runs"),
        F.col("next_first").alias("resolved_ms"),
        (F.col("next_first") - F.col("run_first")).alias("recovery_ms"),
    )


def _deduplicate_results(results: DataFrame) -> DataFrame:
    return results.select("case_fqn", "timestamp_ms", "status", "message").distinct()


def _is_failed() -> Column:
    return ~F.col("status").eqNullSafe(SUCCESS)


def _count_columns() -> list[Column]:
    return [F.count("*").alias("results"), F.count_if(_is_failed()).alias("failures")]
