"""Plans that validate staged batches and backfill, quarantine or recover their bars."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.analytics.averages import average_prices
from tickgate.pipeline import REFILL_PREFIX, Pipeline
from tickgate.plans.run import PlanRun
from tickgate.quality import suites
from tickgate.quality.backlog import (
    BACKFILL,
    QUARANTINED_BAR_SCHEMA,
    RECOVERY,
    BatchBacklog,
    recover,
)
from tickgate.quality.gate import VERDICT_SCHEMA, QualityGate
from tickgate.quality.refill import get_backfill_bars
from tickgate.quality.rules import Rule, run_suite
from tickgate.schemas import AVERAGE_FIELDS, BAR_FIELDS, BAR_KEY, PRICES
from tickgate.sources.tables import Table
from tickgate.store.folder import FolderStore

_EXISTING = "existing"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars with a null symbol, date, open or close in each staged batch."""
    return _check_batches(PlanRun(spark, data_dir), *suites.required_columns())


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars with a non-positive price in each staged batch."""
    return _check_batches(PlanRun(spark, data_dir), suites.prices_positive())


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars where high < low in each staged batch."""
    return _check_batches(PlanRun(spark, data_dir), suites.high_gte_low())


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars whose symbol is not on the allowlist in each staged batch."""
    run = PlanRun(spark, data_dir)
    return _check_batches(run, suites.valid_symbols(run.read("allowed_symbols")))


def bar_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven bar checks on every staged batch in a single pass."""
    run = PlanRun(spark, data_dir)
    return _check_batches(run, *suites.bar_rules(run.read("allowed_symbols")))


def analytics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three analytics checks on each staged batch's average prices."""
    averages = average_prices(
        PlanRun(spark, data_dir).read("staged_bars"), ["batch_id", "symbol"]
    )
    return run_suite(averages, suites.analytics_rules(), by=["batch_id"])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and failed checks for each staged batch."""
    run = PlanRun(spark, data_dir)
    return run.gate().verdicts(run.read("staged_bars"))


def backfill_gated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append passing staged batches to a copy of the store and return all its bars."""
    run = PlanRun(spark, data_dir)
    store = _copy_store(run)
    _evaluate_backlog(run).load_passing(store)
    return store.stocks.read().select(*BAR_FIELDS, "batch_id")


def quarantine_blocked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine blocked staged batches and return their bars with row-level check failures."""
    return (
        _build_quarantine(PlanRun(spark, data_dir))
        .read()
        .select("batch_id", *BAR_FIELDS, "failed_checks")
    )


def recover_blocked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all listed symbols to the allowlist and return the quarantined bars that now pass."""
    run = PlanRun(spark, data_dir)
    store = FolderStore(spark, run.folder)
    recover(_build_quarantine(run), _build_extended_gate(run), store)
    return store.stocks.read().select("batch_id", *BAR_FIELDS)


def fill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed bars that fill gaps in the stored time series and pass the quality gate."""
    run = PlanRun(spark, data_dir)
    backfill_bars = get_backfill_bars(run.responses(), run.read("stocks"), run.gate())
    return backfill_bars.selectExpr("batch_id AS response_id", *BAR_KEY, *PRICES)


def repair_store(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Backfill, recover and gap-fill a copy of the store, then count bars by symbol and origin."""
    run = PlanRun(spark, data_dir, home)
    store = _copy_store(run)
    pipeline = Pipeline(spark, run.folder, run.gate(), store=store)
    pipeline.repair(run.read("staged_bars"), run.responses(), _build_extended_gate(run))
    load_prefixes = {
        "stored_bars": _EXISTING,
        "backfilled_bars": BACKFILL,
        "recovered_bars": RECOVERY,
        "filled_bars": REFILL_PREFIX,
    }
    bar_dfs = [
        store.stocks.read_loads(prefix).select("symbol", F.lit(origin).alias("origin"))
        for origin, prefix in load_prefixes.items()
    ]
    counts = [
        F.count_if(F.col("origin") == origin).alias(origin) for origin in load_prefixes
    ]
    averages = (
        pipeline.running_averages().table.read().select("symbol", *AVERAGE_FIELDS)
    )
    return (
        reduce(DataFrame.union, bar_dfs)
        .groupBy("symbol")
        .agg(*counts)
        .join(averages, "symbol")
    )


def _copy_store(run: PlanRun) -> FolderStore:
    store = FolderStore(run.spark, run.folder)
    store.stocks.append(
        run.read("stocks").withColumn("batch_id", F.lit(None)), _EXISTING
    )
    return store


def _build_extended_gate(run: PlanRun) -> QualityGate:
    return QualityGate(
        run.read("allowed_symbols").union(run.read("listings").select("symbol"))
    )


def _check_batches(run: PlanRun, *rules: Rule) -> DataFrame:
    return run_suite(run.read("staged_bars"), rules, by=["batch_id"])


def _evaluate_backlog(run: PlanRun) -> BatchBacklog:
    backlog = BatchBacklog(
        run.read("staged_bars"), run.gate(), run.table("verdicts", VERDICT_SCHEMA)
    )
    backlog.judge()
    return backlog


def _build_quarantine(run: PlanRun) -> Table:
    quarantine = run.table("quarantine", QUARANTINED_BAR_SCHEMA)
    _evaluate_backlog(run).quarantine_blocked(quarantine)
    return quarantine
