"""Sinks for micro-batches validated by the gated load. Every sink is idempotent on replay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.averages import (
    PRICE_TOTALS_SCHEMA,
    average_prices,
    price_totals,
    merge_price_totals,
    with_averages,
)
from tickgate.catalog.registry import Catalog, case_fqn
from tickgate.functions.times import utc_now
from tickgate.models.anomalies import Baselines, score_bars
from tickgate.operators.rows import keep_max_per_key
from tickgate.quality.backlog import to_quarantine_rows
from tickgate.quality.gate import QualityGate
from tickgate.sources.tables import KeyedTable, Table, TargetTable
from tickgate.store.folder import Store
from tickgate.streaming.gated_load import Judged, Sink
from tickgate.workspace import materialized, short_lived, run_concurrently

NAMESPACE = "tickgate.prices.main"

ANOMALY_SCHEMA = f"{schemas.BATCHED_BAR_SCHEMA}, anomaly_score double, reason string"
BATCH_AVERAGES_SCHEMA = f"symbol string, batch_id bigint, {schemas.AVERAGE_COLUMNS_DDL}"
RUNNING_AVERAGES_SCHEMA = f"{PRICE_TOTALS_SCHEMA}, {schemas.AVERAGE_COLUMNS_DDL}"


def append_bars(store: Store) -> Sink:
    """Return a sink that appends the bars from passing batches unchanged."""

    def sink(result: Judged) -> None:
        if result.any_passed:
            store.append_bars(result.admitted, result.load)

    return sink


def replace_snapshot(store: Store) -> Sink:
    """Return a sink that overwrites the snapshot with the latest passing batch's averages.

    Symbols missing from that batch are dropped from the snapshot.
    """

    def sink(result: Judged) -> None:
        if result.newest_passing is not None:
            latest_bars = result.bars.filter(F.col("batch_id") == result.newest_passing)
            store.replace_averages(
                average_prices(latest_bars.dropna(subset="symbol")), result.load
            )

    return sink


def build_store_sinks(store: Store) -> list[Sink]:
    """Return the default sinks: append the bars, then overwrite the snapshot."""
    return [append_bars(store), replace_snapshot(store)]


def parallel_sink(*sinks: Sink) -> Sink:
    """Return a sink that runs independent sinks concurrently to reduce micro-batch latency."""

    def run_sinks(result: Judged) -> None:
        run_concurrently(
            result.bars.sparkSession, *[partial(sink, result) for sink in sinks]
        )

    return run_sinks


def quarantine_blocked(quarantine: TargetTable, gate: QualityGate) -> Sink:
    """Return a sink that quarantines blocked and late bars, so they aren't lost on offset commit."""

    def sink(result: Judged) -> None:
        if result.any_blocked:
            quarantine.append(to_quarantine_rows(result.blocked, gate), result.load)

    return sink


def flag_anomalies(alerts: TargetTable, baselines: Baselines) -> Sink:
    """Return a sink that records bars that pass validation but are anomalous for their symbol."""

    def sink(result: Judged) -> None:
        if result.any_passed:
            alerts.append(
                score_bars(result.admitted, baselines).filter("is_anomaly"), result.load
            )

    return sink


def publish_results(
    catalog: Catalog, gate: QualityGate, namespace: str = NAMESPACE
) -> Sink:
    """Register the gate's suites and cases, and return a sink that publishes check results.

    The validated tables are registered in the catalog as ``<namespace>.<table name>``.
    """
    table_fqn = F.concat(F.lit(f"{namespace}."), "table_name")
    checks = [
        F.struct(
            F.lit(index).alias("outcome_id"),
            F.lit(table).alias("table_name"),
            F.lit(f"{table}_quality_suite").alias("suite_name"),
            F.lit(rule.name).alias("check_name"),
            F.lit(f"No {rule.problem}").alias("message"),
        )
        for index, (table, rule) in enumerate(gate.checks)
    ]
    definitions = catalog.spark.tvf.inline(F.array(*checks)).withColumns(
        {"table_fqn": table_fqn, "checked_at": utc_now()}
    )
    catalog.register(definitions)

    message = F.format_string("Batch %d: %s", "batch_id", "message")
    columns = {"table_fqn": table_fqn, "message": message, "outcome_id": F.lit(None)}

    def sink(result: Judged) -> None:
        check_results = result.results.withColumns(columns)
        catalog.results.append(check_results.select("*", case_fqn()), result.load)

    return sink


class LatestAverages:
    """A sink that upserts each symbol's averages from the latest passing batch that contains it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, BATCH_AVERAGES_SCHEMA, ["symbol"], version=["batch_id"]
        )

    def __call__(self, result: Judged) -> None:
        if result.any_passed:
            averages = average_prices(result.admitted, ["symbol", "batch_id"])
            self.table.upsert(
                keep_max_per_key(averages, ["symbol"], ["batch_id"]), result.load
            )


class RunningAverages:
    """A sink that incrementally updates all-time averages from each symbol's running totals."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, RUNNING_AVERAGES_SCHEMA, ["symbol"])

    def start_from(
        self, historical_bars: DataFrame, last_load_id: str | None = None
    ) -> None:
        """Initialize the totals from historical bars. This is a no-op if the table already exists.

        Pass the ``last_load_id`` of those bars if the stream might replay that load.
        """
        if not self.table.exists():
            self.table.replace(
                with_averages(price_totals(historical_bars)), last_load_id
            )

    def catch_up(self, stocks: Table) -> None:
        """Backfill the stored loads missing from the totals, regardless of which job wrote them."""
        load_ids = stocks.loads()
        self.start_from(stocks.read(), *load_ids[-1:])
        initial, *added = self.table.loads()
        applied = {
            *added,
            *(load_ids[: load_ids.index(initial) + 1] if initial in load_ids else ()),
        }
        for load_id in load_ids:
            if load_id not in applied:
                self.add(stocks.read_load(load_id), load_id)

    def add(self, bars: DataFrame, load_id: str) -> None:
        """Add bars to the per-symbol totals, unless this load has already been applied."""
        if self.table.has(load_id):
            return
        with short_lived(bars.sparkSession):
            # Materialize to avoid rescanning the bars: the merge uses these totals up to three times.
            new_totals = materialized(price_totals(bars))
            existing = self.table.read_groups(new_totals, ["symbol"]).select(
                *new_totals.columns
            )
            self.table.upsert(
                with_averages(merge_price_totals(existing.union(new_totals))), load_id
            )

    def __call__(self, result: Judged) -> None:
        if result.any_passed:
            self.add(result.admitted, result.load)
