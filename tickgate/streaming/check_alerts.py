"""Alert when a check starts failing and when it recovers, rather than on every failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.catalog.registry import has_required_names
from tickgate.operators.rows import keep_max_per_key, join_lookup
from tickgate.operators.series import Series
from tickgate.sources.tables import KeyedTable, Table
from tickgate.streaming.jobs import StreamJob, MicroBatch
from tickgate.workspace import materialized

CHECK_KEY = ("table_fqn", "check_name")
CHECK_ORDER = ("checked_at", "outcome_id")

_OUTCOME_COLUMNS_DDL = (
    "outcome_id bigint, table_fqn string, check_name string, checked_at timestamp_ntz"
)
CHECK_ALERT_SCHEMA = f"{_OUTCOME_COLUMNS_DDL}, alert string"
EVALUATED_OUTCOME_SCHEMA = f"{_OUTCOME_COLUMNS_DDL}, failed boolean, part bigint"


def with_alerts(outcomes: DataFrame) -> DataFrame:
    """Add ``alert`` to deduplicated outcomes: 'opened' or 'resolved' where ``failed`` changes."""
    series = Series(CHECK_KEY, CHECK_ORDER, "chunk")
    lagged = series.with_previous(series.cut_into_ranges(outcomes), "failed")
    failed = F.col("failed")
    was_failing = F.coalesce("previous.failed", F.lit(False))
    alert = F.when(failed & ~was_failing, "opened").when(
        was_failing & ~failed, "resolved"
    )
    return lagged.withColumn("alert", alert)


class CheckAlerts:
    """Maintains the alerts for all checks and the outcome history they are derived from.

    A late-arriving outcome can add, move or retract a past alert, so each micro-batch recomputes a
    check's alerts from its earliest new outcome onward and upserts the changes. The check's initial
    state comes from its last alert before that point. A retracted alert stays in the table as a
    tombstone with a null ``alert``, for consumers that have already acted on it.

    Both tables are hash-partitioned by check into ``num_buckets``, which must not change later. A
    micro-batch reads only the affected partitions and skips outcome files before its time range.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 16):
        self.bucket = F.pmod(F.xxhash64(*CHECK_KEY), F.lit(num_buckets))
        self.table = KeyedTable(
            spark,
            f"{path}/alerts",
            CHECK_ALERT_SCHEMA,
            ["outcome_id"],
            part=self.bucket,
        )
        self.outcomes = Table(
            spark, f"{path}/outcomes", EVALUATED_OUTCOME_SCHEMA, partition_by=["part"]
        )

    def job(self, outcomes: DataFrame) -> StreamJob:
        """Build the job for a stream of check outcomes, which may arrive out of order."""
        evaluated = outcomes.filter(has_required_names()).withColumns(
            {"failed": F.expr("passed IS NOT TRUE"), "part": self.bucket}
        )
        return StreamJob(evaluated.select(*self.outcomes.schema.names), self._handle)

    def standing(self) -> DataFrame:
        """Return the alerts that haven't been retracted."""
        return self.table.read().filter(F.col("alert").isNotNull())

    def _handle(self, outcomes: DataFrame, micro_batch: MicroBatch) -> None:
        incoming = self.outcomes.read_load(
            self.outcomes.append(outcomes, micro_batch.load)
        )
        if earliest := incoming.agg(F.min("checked_at").cast("string")).first()[0]:
            partition_filter = self.outcomes.partitions_of(incoming)
            time_filter = F.col("checked_at") >= F.lit(earliest).cast("timestamp_ntz")
            recent = self.outcomes.read(where=partition_filter & time_filter)
            alerts = self.table.read(where=partition_filter).dropna(subset="alert")
            self.table.upsert(self._changes(incoming, recent, alerts), micro_batch.load)

    def _changes(
        self, incoming: DataFrame, recent: DataFrame, alerts: DataFrame
    ) -> DataFrame:
        cutoffs = incoming.groupBy(*CHECK_KEY).agg(F.min("checked_at").alias("since"))
        in_range = F.col("checked_at") >= F.col("since")
        columns = [*CHECK_KEY, *CHECK_ORDER, "since", "failed"]
        existing = materialized(join_lookup(alerts, cutoffs, CHECK_KEY, "inner"))
        prior_alerts = existing.filter(~in_range).withColumn(
            "failed", F.col("alert") == "opened"
        )
        initial_states = keep_max_per_key(
            prior_alerts.select(*columns), CHECK_KEY, CHECK_ORDER
        )
        outcomes = (
            join_lookup(recent, cutoffs, CHECK_KEY, "inner")
            .filter(in_range)
            .select(*columns)
        )
        return (
            with_alerts(outcomes.distinct().unionByName(initial_states))
            .filter(in_range)
            .join(
                existing.selectExpr("outcome_id", "alert AS held"), "outcome_id", "left"
            )
            .filter("alert IS DISTINCT FROM held")
        )
