"""End-to-end pipeline: publish quote responses, validate them, and load the store and catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.analytics.averages import price_totals, with_averages
from tickgate.catalog.registry import Catalog
from tickgate.functions.prices import has_valid_prices
from tickgate.ingest.producer import WITHHELD_SCHEMA, produce
from tickgate.models.anomalies import fit_baselines
from tickgate.quality.backlog import QUARANTINED_BAR_SCHEMA, BatchBacklog, recover
from tickgate.quality.gate import VERDICT_SCHEMA, QualityGate
from tickgate.quality.refill import get_backfill_bars
from tickgate.sources.tables import Table, resolve_load_name
from tickgate.sources.topics import FolderTopic, Topic
from tickgate.store.folder import FolderStore, Store
from tickgate.streaming import outputs
from tickgate.streaming.gated_load import (
    CHECK_RESULT_SCHEMA,
    LEDGER_ENTRY_SCHEMA,
    GatedLoad,
    Sink,
)
from tickgate.workspace import run_concurrently

# Name prefix for loads that fill gaps in the store.
REFILL_PREFIX = "refill-"


class Pipeline:
    """A producer and consumer for one topic. Components not passed in are stored under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gate: QualityGate,
        topic: Topic | None = None,
        store: Store | None = None,
        namespace: str = outputs.NAMESPACE,
    ):
        self.spark = spark
        self.path = path
        self.gate = gate
        self.namespace = namespace
        self.topic = topic or FolderTopic(spark, f"{path}/topic")
        self.store = store or FolderStore(spark, path)
        self.catalog = Catalog(spark, f"{path}/catalog")
        self.withheld = Table(spark, f"{path}/withheld", WITHHELD_SCHEMA)
        self.history = Table(spark, f"{path}/check_results", CHECK_RESULT_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINED_BAR_SCHEMA)
        self.ledger = Table(spark, f"{path}/batch_ledger", LEDGER_ENTRY_SCHEMA)
        self.verdicts = Table(spark, f"{path}/verdicts", VERDICT_SCHEMA)
        self.checkpoint = f"{path}/checkpoints/load"
        self._running = outputs.RunningAverages(spark, f"{path}/running_averages")

    def run(self, responses: DataFrame, load_name: str | None = None) -> int:
        """Publish the bars in ``responses``, then load all new topic messages, one batch per run.

        Returns the number of messages sent. Pass a ``load_name`` to make the run idempotent.
        """
        sent_count = produce(
            responses, self.topic, self.withheld, load_name, batch_by_run=True
        )
        self.consumer().job(self.topic.stream()).drain(self.checkpoint)
        self._keep_averages_in_step()
        return sent_count

    def consumer(self, *extra_sinks: Sink, partitions: int | None = None) -> GatedLoad:
        """Build the gated load into the catalogue, quarantine, store and any ``extra_sinks``."""
        append_sink = outputs.parallel_sink(
            outputs.publish_results(self.catalog, self.gate, self.namespace),
            outputs.quarantine_blocked(self.quarantine, self.gate),
            outputs.append_bars(self.store),
        )
        sinks = [append_sink, outputs.replace_snapshot(self.store), *extra_sinks]
        return GatedLoad(self.spark, self.path, self.gate, sinks, partitions=partitions)

    def running_averages(self) -> outputs.RunningAverages:
        """Sync the all-time averages with the store and return them as an optional sink."""
        stocks = self.store.stocks
        if isinstance(stocks, Table):
            self._running.catch_up(stocks)
        else:
            # A database doesn't store loads separately, so recompute the totals. If the consumer
            # stopped right after an append, that load will be replayed and must not count twice.
            totals = self._running.table
            last_stored = [
                load for load in self.ledger.loads()[-1:] if stocks.has(load)
            ]
            pending_load = next(
                (load for load in last_stored if not totals.has(load)), None
            )
            totals.replace(with_averages(price_totals(stocks.read())), pending_load)
        return self._running

    def latest_averages(self) -> outputs.LatestAverages:
        """Return an optional sink for each symbol's averages from its most recent batch."""
        return outputs.LatestAverages(self.spark, f"{self.path}/latest_averages")

    def anomaly_alerts(self) -> Sink:
        """Return an optional sink that flags anomalous bars against the store's current data."""
        baselines = fit_baselines(self.store.stocks.read().filter(has_valid_prices()))
        alerts = Table(
            self.spark, f"{self.path}/anomaly_alerts", outputs.ANOMALY_SCHEMA
        )
        return outputs.flag_anomalies(alerts, baselines)

    def backfill(self, staged_df: DataFrame) -> int:
        """Load the staged batches that pass the quality gate, and quarantine the rest.

        Returns the number of batches rejected for reusing a ``batch_id``.
        """
        backlog = BatchBacklog(staged_df, self.gate, self.verdicts)
        reused_id_count = backlog.judge()
        run_concurrently(
            self.spark,
            lambda: backlog.load_passing(self.store),
            lambda: backlog.quarantine_blocked(self.quarantine),
        )
        self._keep_averages_in_step()
        return reused_id_count

    def recover(self, gate: QualityGate | None = None) -> None:
        """Load the quarantined bars that now pass ``gate`` (by default, the pipeline's gate)."""
        recover(self.quarantine, gate or self.gate, self.store)
        self._keep_averages_in_step()

    def refill(self, responses: DataFrame) -> int:
        """Load the bars in ``responses`` that fill gaps in the store, and return their count."""
        stored_keys = self.store.stocks.read().selectExpr(
            "symbol", "CAST(date AS string)"
        )
        missing_bars = get_backfill_bars(responses, stored_keys, self.gate)
        self.store.append_bars(missing_bars, REFILL_PREFIX + resolve_load_name(None))
        self._keep_averages_in_step()
        return missing_bars.count()

    def repair(
        self, staged_df: DataFrame, responses: DataFrame, recovery_gate: QualityGate
    ) -> int:
        """Backfill, recover and refill after an outage, keeping the all-time averages in sync.

        Safe to interrupt at any point and rerun. Returns the result of :meth:`backfill`.
        """
        self.running_averages()
        reused_id_count = self.backfill(staged_df)
        self.recover(recovery_gate)
        self.refill(responses)
        return reused_id_count

    def _keep_averages_in_step(self) -> None:
        if self._running.table.exists():
            self.running_averages()
