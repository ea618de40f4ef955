"""Audits of the topic, the store and each symbol's feed."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.plans.run import PlanRun
from tickgate.quality import feed_audits, store_audits, topic_audits
from tickgate.quality.rules import run_suite
from tickgate.quality.suites import strict_rules


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trigger's received and parsed counts and status (skipped, blocked or loaded)."""
    run = PlanRun(spark, data_dir)
    return topic_audits.build_batch_ledger(
        run.messages(), run.read("micro_batches"), run.gate()
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets consumed per batch and partition to detect lost and out-of-order messages."""
    return topic_audits.summarize_offset_ranges(
        PlanRun(spark, data_dir).read("topic_messages")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types that producers send with the expected bar schema."""
    return topic_audits.detect_schema_drift(PlanRun(spark, data_dir).messages())


def strict_stocks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight additional rules to measure invalid stored data that passed the standard checks."""
    return run_suite(PlanRun(spark, data_dir).read("stocks"), strict_rules()).drop(
        "message"
    )


def stocks_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bar column's nulls, distinct values, lengths and ranges for the catalogue."""
    return store_audits.profile_columns(PlanRun(spark, data_dir).read("stocks"))


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replays, refetches and conflicting versions in each symbol's stored rows."""
    return store_audits.count_duplicate_loads(PlanRun(spark, data_dir).read("stocks"))


def reconcile_quotes_to_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quote service's responses with the stored bars for each symbol."""
    run = PlanRun(spark, data_dir)
    return store_audits.reconcile(run.responses(), run.read("stocks"))


def unexpected_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged symbols not on the allow-list as misspellings to fix or listings to add."""
    run = PlanRun(spark, data_dir)
    return feed_audits.find_disallowed_symbols(
        run.read("staged_bars"), run.read("allowed_symbols"), run.read("listings")
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each symbol's five-minute series so they can be refetched."""
    return feed_audits.find_bar_gaps(PlanRun(spark, data_dir).read("stocks"))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each allowed symbol is fresh, stale or missing from the store."""
    run = PlanRun(spark, data_dir)
    return feed_audits.compute_freshness(
        run.read("stocks"), run.read("allowed_symbols")
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more bars at the same flat price, which indicate a stuck feed."""
    return feed_audits.find_flat_price_runs(PlanRun(spark, data_dir).clean_bars())
