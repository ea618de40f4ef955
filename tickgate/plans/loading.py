"""Plans that load topic messages into the store through the quality gate."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.analytics.averages import (
    average_prices,
    average_prices_with_count,
    with_averages,
)
from tickgate.catalog.registry import Catalog
from tickgate.ingest.messages import decode_bars
from tickgate.models.anomalies import fit_baselines
from tickgate.pipeline import Pipeline
from tickgate.plans.run import PlanRun
from tickgate.quality.backlog import QUARANTINED_BAR_SCHEMA
from tickgate.schemas import AVERAGE_FIELDS, BAR_FIELDS
from tickgate.sources.topics import FolderTopic
from tickgate.store.folder import FolderStore
from tickgate.streaming import outputs
from tickgate.streaming.drill import load_with_injected_failure
from tickgate.streaming.gated_load import GatedLoad, Sink

log = logging.getLogger(__name__)

# Number of bursts used to replay the recorded messages to the live topic.
LIVE_BURSTS = 8


def gated_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average prices per symbol over the topic batches that pass all ten checks."""
    run = PlanRun(spark, data_dir)
    totals = run.gate().admitted_totals(decode_bars(run.messages()))
    return with_averages(totals).select("symbol", "bars", *AVERAGE_FIELDS)


def quotes_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and summarize each stored symbol, flagging those in the snapshot."""
    run = PlanRun(spark, data_dir)
    pipeline = Pipeline(spark, run.folder, run.gate())
    pipeline.run(run.responses())
    snapshot = pipeline.store.analytics.read().select(
        "symbol", F.lit(True).alias("in_snapshot")
    )
    return (
        average_prices_with_count(pipeline.store.stocks.read())
        .join(snapshot, "symbol", "left")
        .fillna({"in_snapshot": False})
        .select("symbol", "bars", "in_snapshot", *AVERAGE_FIELDS)
    )


def stream_load_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the quality gate and return the stored bars."""
    return (
        _load_store(PlanRun(spark, data_dir))
        .stocks.read()
        .select(*BAR_FIELDS, "batch_id")
    )


def stream_refresh_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the quality gate and return the latest passing batch's snapshot."""
    return _load_store(PlanRun(spark, data_dir)).analytics.read()


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a mid-write failure into the load, resume it and return stored counts per batch."""
    run = PlanRun(spark, data_dir)
    topic = FolderTopic(spark, run.path("topic"))
    store = FolderStore(spark, run.folder)
    replay = run.play("topic_messages", topic)
    if not load_with_injected_failure(
        replay, topic, run.gated_load, store, run.path("checkpoint")
    ):
        log.warning(
            "No batch passed after the first progress was saved, so there was no stop"
        )
    stocks = store.stocks.read()
    snapshot = store.analytics.read()
    latest_batch_id = stocks.select(F.max("batch_id")).scalar()
    expected = average_prices(stocks.filter(F.col("batch_id") == latest_batch_id))
    snapshot_matches = (
        expected.exceptAll(snapshot).union(snapshot.exceptAll(expected)).isEmpty()
    )
    batch_counts = stocks.groupBy("batch_id").agg(
        F.count("*").alias("bars"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("id").alias("ids"),
    )
    return batch_counts.withColumn(
        "in_snapshot", (F.col("batch_id") == latest_batch_id) & F.lit(snapshot_matches)
    )


def stream_publish_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, publish each batch's ten check results and return the result history."""
    run = PlanRun(spark, data_dir)
    sinks = [
        outputs.publish_results(Catalog(spark, run.path("catalog")), run.gate()),
        *outputs.build_store_sinks(FolderStore(spark, run.folder)),
    ]
    load = _stream_to(run, *sinks, triggers=run.read("micro_batches"))
    return load.history.read().drop("message", "batch_passed")


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and return the audit log of row counts and outcomes per batch."""
    run = PlanRun(spark, data_dir)
    load = _stream_to(run, *outputs.build_store_sinks(FolderStore(spark, run.folder)))
    return load.ledger.read().drop("timestamp_ms", "overtaken", "results")


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed all-time averages from the store and update them incrementally per passing batch."""
    run = PlanRun(spark, data_dir)
    running_averages = outputs.RunningAverages(spark, run.path("running_averages"))
    running_averages.start_from(run.read("stocks"))
    _stream_to(run, running_averages)
    return running_averages.table.read().select("symbol", "bars", *AVERAGE_FIELDS)


def stream_upsert_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each passing batch's averages by symbol, leaving absent symbols unchanged."""
    run = PlanRun(spark, data_dir)
    latest_averages = outputs.LatestAverages(spark, run.path("stock_analytics"))
    _stream_to(run, latest_averages)
    return latest_averages.table.read()


def stream_quarantine_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine blocked stream batches and return their bars with row-level check failures."""
    run = PlanRun(spark, data_dir)
    quarantine = run.table("quarantine", QUARANTINED_BAR_SCHEMA)
    _stream_to(run, outputs.quarantine_blocked(quarantine, run.gate()))
    return quarantine.read().select("batch_id", *BAR_FIELDS, "failed_checks")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that pass the quality gate but deviate from baselines fitted on stored bars."""
    run = PlanRun(spark, data_dir)
    alerts = run.table("anomaly_alerts", outputs.ANOMALY_SCHEMA)
    _stream_to(run, outputs.flag_anomalies(alerts, fit_baselines(run.clean_bars())))
    return alerts.read()


def stream_load_live_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the gated load running as messages arrive and return one row per micro-batch.

    Batch boundaries come from live triggers rather than the recorded batch IDs.
    """
    run = PlanRun(spark, data_dir)
    topic = FolderTopic(spark, run.path("topic"))
    store = FolderStore(spark, run.folder)
    load = GatedLoad(spark, run.folder, run.gate(), outputs.build_store_sinks(store))
    with load.job(topic.stream(), batch_by_trigger=True).running(
        run.path("checkpoint")
    ) as query:
        for _ in run.play("topic_messages", topic, LIVE_BURSTS):
            query.processAllAvailable()
    failed_check = F.when(F.col("failed_rows") > 0, F.col("check_name"))
    results = load.history.read()
    batch_results = results.groupBy("batch_id").agg(
        F.max("total_rows").alias("bars"),
        F.bool_and("batch_passed").alias("passed"),
        F.array_join(F.sort_array(F.collect_set(failed_check)), ",").alias(
            "failed_checks"
        ),
    )
    loaded_counts = (
        store.stocks.read().groupBy("batch_id").agg(F.count("*").alias("loaded_rows"))
    )
    return batch_results.join(loaded_counts, "batch_id", "left").fillna(
        {"loaded_rows": 0}
    )


def _load_store(run: PlanRun) -> FolderStore:
    store = FolderStore(run.spark, run.folder)
    _stream_to(run, *outputs.build_store_sinks(store))
    return store


def _stream_to(
    run: PlanRun, *sinks: Sink, triggers: DataFrame | None = None
) -> GatedLoad:
    load = run.gated_load(sinks, triggers)
    run.stream("topic_messages", load.job)
    load.finish()
    return load
