"""Streaming consumer: buffer each batch until it is complete, validate it once, then write it."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.catalog.registry import status
from tickgate.functions.times import epoch_millis
from tickgate.ingest.messages import decode
from tickgate.quality.gate import QualityGate, filter_bars_by_batch
from tickgate.sources.tables import Table
from tickgate.streaming.jobs import StreamJob, MicroBatch
from tickgate.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

LOADED = "loaded"
BLOCKED = "blocked"
NO_BARS = "no_bars"
LATE = "late"

CHECK_RESULT_SCHEMA = (
    "batch_id bigint, table_name string, check_name string, total_rows bigint, failed_rows bigint, "
    "status string, message string, timestamp_ms bigint, batch_passed boolean"
)
LEDGER_ENTRY_SCHEMA = (
    "batch_id bigint, received bigint, dropped bigint, parsed bigint, loaded_rows bigint, "
    "outcome string, failed_checks string, timestamp_ms bigint, overtaken boolean, "
    "results array<struct<check_name: string, total_rows: bigint, failed_rows: bigint, "
    "passed: boolean, message: string, table_name: string>>"
)
BUFFERED_MESSAGE_SCHEMA = (
    f"{schemas.BATCHED_BAR_SCHEMA}, partition_id bigint, batch_size bigint"
)

# Sentinel size for messages without a batch_id. Their batch is one micro-batch, so always complete.
_UNLABELLED = 0
_END_SUFFIX = "-end"


@dataclass(frozen=True)
class Judged:
    """The decoded messages of one load, and the ledger ``entries`` for its complete batches.

    ``newest_passing`` is the highest batch ID that has passed so far, if it belongs to this load.
    ``nothing_waits`` is true if the entries are known to cover every message.
    """

    load: str
    bars: DataFrame
    entries: DataFrame
    outcomes: frozenset[str]
    newest_passing: int | None
    nothing_waits: bool

    @property
    def any_passed(self) -> bool:
        """Whether any batch passed validation."""
        return LOADED in self.outcomes

    @property
    def any_blocked(self) -> bool:
        """Whether any batch failed validation or has late messages."""
        return not self.outcomes.isdisjoint([BLOCKED, LATE])

    @property
    def admitted(self) -> DataFrame:
        """Bars from batches that passed validation."""
        return filter_bars_by_batch(
            self.bars, self.entries.filter(F.col("outcome") == LOADED)
        )

    @property
    def blocked(self) -> DataFrame:
        """Bars from failed batches, and bars that arrived after their batch was validated."""
        return filter_bars_by_batch(
            self.bars, self.entries.filter(F.col("outcome").isin(BLOCKED, LATE))
        )

    @property
    def waiting(self) -> DataFrame:
        """Messages from batches that are still incomplete."""
        if self.nothing_waits:
            return self.bars.limit(0)
        return self.bars.join(self.entries, "batch_id", "left_anti")

    @property
    def results(self) -> DataFrame:
        """Check results, with one row per check for each validated batch that has bars."""
        passed = (F.col("outcome") == LOADED).alias("batch_passed")
        results = self.entries.select(
            "batch_id", "timestamp_ms", passed, F.inline("results")
        )
        return results.select("*", status())


Sink = Callable[[Judged], None]


class GatedLoad:
    """Applies the quality gate to a message stream and passes each result to ``sinks`` in order.

    Messages that share a ``batch_id`` form a batch, regardless of micro-batch boundaries. They are
    buffered in the ``held`` table until the batch is complete, which is when

    - its distinct ID count reaches the ``batch_size`` declared by the producer,
    - it has no size and all topic ``partitions``, if given, have reached a higher batch ID, or
    - :meth:`finish` signals the end of input.

    Messages without a ``batch_id`` form one batch per micro-batch and take the micro-batch ID. A
    topic should therefore not mix messages with and without batch IDs.

    Every batch gets one entry in the ``ledger``, the source of truth for all other writes. A
    replayed micro-batch thus keeps its outcomes even if the allow-list has changed. Messages for an
    already validated batch are not loaded, and get a separate 'late' entry.

    Check results go to ``history``, timestamped from the ``triggers`` table if it is given.
    Otherwise they use wall-clock time, incremented as needed to give each batch a unique millisecond.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gate: QualityGate,
        sinks: Sequence[Sink],
        triggers: DataFrame | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.gate = gate
        self.outputs = sinks
        self.triggers = triggers
        self.partitions = partitions
        self.ledger = Table(spark, f"{path}/batch_ledger", LEDGER_ENTRY_SCHEMA)
        self.history = Table(spark, f"{path}/check_results", CHECK_RESULT_SCHEMA)
        self.held = Table(spark, f"{path}/held_messages", BUFFERED_MESSAGE_SCHEMA)

    def job(self, messages: DataFrame, batch_by_trigger: bool = False) -> StreamJob:
        """Build the job for a message stream, which is read and decoded only once.

        With ``batch_by_trigger``, each micro-batch is one batch and message batch IDs are ignored.
        """
        if (final_load_id := self._closing_load()) and self.ledger.has(final_load_id):
            self.finish()
        batch_id = F.lit(None) if batch_by_trigger else F.col("batch_id")
        size = F.col("batch_size") if "batch_size" in messages.columns else F.lit(None)
        batch_columns = {
            "batch_id": batch_id.cast("bigint"),
            "batch_size": F.when(batch_id.isNull(), _UNLABELLED)
            .otherwise(size)
            .cast("bigint"),
        }
        decoded = decode(messages).withColumns(batch_columns)
        return StreamJob(decoded.select(*self.held.schema.names), self._handle)

    def finish(self) -> None:
        """Validate and flush the buffer at end of input. If interrupted, the next job resumes it."""
        if load_id := self._closing_load():
            self._settle(self.held.read(before=load_id), load_id, ended=True)

    def judge(self, bars: DataFrame, load_id: str) -> None:
        """Validate complete batches of bars, record and log the outcomes, and run the sinks."""
        null_columns = dict.fromkeys(
            ["partition_id", "batch_size"], F.lit(None).cast("bigint")
        )
        self._carry_out(
            self._recorded(bars.withColumns(null_columns), load_id, ended=True)
        )

    def _handle(self, incoming: DataFrame, micro_batch: MicroBatch) -> None:
        messages = micro_batch.label(incoming).unionByName(
            self.held.read(before=micro_batch.load)
        )
        with cached(messages) as messages:
            self._settle(messages, micro_batch.load, ended=False)

    def _settle(self, messages: DataFrame, load_id: str, ended: bool) -> None:
        result = self._recorded(messages, load_id, ended)
        if ended:
            # Clear the buffer last: it is the only commit marker, as no checkpoint replays a flush.
            self._carry_out(result)
            self.held.replace(messages.limit(0), load_id)
        else:
            self._carry_out(result, lambda: self.held.replace(result.waiting, load_id))

    def _carry_out(self, result: Judged, *extra_jobs: Callable[[], object]) -> None:
        def run_sinks() -> None:
            for sink in self.outputs if result.outcomes - {NO_BARS} else ():
                sink(result)

        def append_history() -> None:
            if result.outcomes & {LOADED, BLOCKED}:
                self.history.append(result.results, result.load)

        run_concurrently(self.spark, run_sinks, append_history, *extra_jobs)

    def _recorded(self, messages: DataFrame, load_id: str, ended: bool) -> Judged:
        """Record complete batches in the ledger once per load, then log and return the result."""
        message_count = None
        if not self.ledger.has(load_id):
            stats = _collect_partition_stats(messages)
            message_count = sum(partition.messages for partition in stats)
            self.ledger.append(self._entries(messages, stats, ended), load_id)
        entries = self.ledger.read_load(load_id)
        outcomes, latest_id, received = set(), None, 0
        for entry in entries.toLocalIterator():
            _log_entry(entry)
            outcomes.add(entry.outcome)
            received += entry.received
            if entry.outcome == LOADED and not entry.overtaken:
                latest_id = (
                    entry.batch_id
                    if latest_id is None
                    else max(latest_id, entry.batch_id)
                )
        # Duplicate batch IDs in the triggers table fan out the entries, making the sum unreliable.
        all_complete = self.triggers is None and received == message_count
        return Judged(
            load_id, messages, entries, frozenset(outcomes), latest_id, all_complete
        )

    def _whole_batches(
        self, messages: DataFrame, stats: list[Row], ended: bool
    ) -> DataFrame:
        """Return the validation results for complete batches."""
        size = F.col("batch_size")
        declared_size = F.max(size).alias("batch_size")
        batches = self.gate.judge(
            self.gate.tally(messages, declared_size), declared_size
        )
        if ended:
            return batches
        is_complete = size == _UNLABELLED
        if self.partitions and len(stats) >= self.partitions:
            below_watermark = F.col("batch_id") < min(
                partition.last for partition in stats
            )
            is_complete |= size.isNull() & below_watermark
        if any(partition.size for partition in stats):
            counts = messages.groupBy("batch_id").agg(
                F.count_distinct("id").alias("ids")
            )
            batches = batches.join(counts, "batch_id")
            is_complete = is_complete | (F.col("ids") >= size)
        return batches.filter(is_complete)

    def _entries(self, messages: DataFrame, stats: list[Row], ended: bool) -> DataFrame:
        batch_id = F.col("batch_id")
        size = F.col("batch_size")
        batches = self._whole_batches(messages, stats, ended)

        # Ledger files are ordered by batch ID and time, so data skipping prunes nearly all of them.
        now_ms = time.time_ns() // 1_000_000
        min_id = F.lit(min((partition.first for partition in stats), default=None))
        existing = self.ledger.read(
            where=(batch_id >= min_id) | (F.col("timestamp_ms") >= now_ms)
        )
        is_late = is_superseded = F.lit(False)
        if not existing.coalesce(1).isEmpty():
            loaded_id = F.when(F.col("outcome") == LOADED, batch_id)
            latest_ms, max_loaded_id = existing.agg(
                F.max("timestamp_ms"), F.max(loaded_id)
            ).first()
            now_ms = max(now_ms, (latest_ms or 0) + 1)
            recorded_ids = existing.select(
                "batch_id", F.lit(True).alias("decided")
            ).distinct()
            batches = batches.join(recorded_ids, "batch_id", "left")
            has_explicit_id = ~size.eqNullSafe(_UNLABELLED)
            is_late = has_explicit_id & F.col("decided")
            is_superseded = has_explicit_id & (batch_id < F.lit(max_loaded_id))

        if self.triggers is None:
            window = Window.partitionBy(F.col("bars") > 0).orderBy("batch_id")
            timestamp_ms = F.row_number().over(window) + (now_ms - 1)
        else:
            batches = batches.join(self.triggers, "batch_id", "left")
            timestamp_ms = epoch_millis(F.col("triggered_at"))
        flagged = batches.withColumns({"late": is_late, "overtaken": is_superseded})
        return flagged.select(timestamp_ms.alias("timestamp_ms"), *self._account)

    @cached_property
    def _account(self) -> list[Column]:
        """Ledger columns other than the timestamp, for validated batches with a ``late`` flag."""
        bar_count = F.col("bars")
        outcome = (
            F.when(F.col("late"), LATE)
            .when(bar_count == 0, NO_BARS)
            .when(F.col("passed"), LOADED)
            .otherwise(BLOCKED)
        )
        is_validated = outcome.isin(LOADED, BLOCKED)
        checks = sorted(
            (f"{t}.{rule.name}", i) for i, (t, rule) in enumerate(self.gate.checks)
        )
        failed = F.concat_ws(
            ",", *[F.when(F.col("failed")[i] > 0, name) for name, i in checks]
        )
        columns = {
            **{name: F.col(name) for name in ("batch_id", "received", "overtaken")},
            "dropped": F.col("received") - bar_count,
            "parsed": bar_count,
            "loaded_rows": F.when(outcome == LOADED, bar_count).otherwise(0),
            "outcome": outcome,
            "failed_checks": F.when(is_validated, failed).otherwise(""),
            "results": F.when(is_validated, self.gate.results),
        }
        return [expr.alias(name) for name, expr in columns.items()]

    def _closing_load(self) -> str | None:
        """Return the load ID for the final buffer flush, or None if no flush is pending."""
        pending = [
            load_id
            for load_id in self.held.loads()[-1:]
            if not load_id.endswith(_END_SUFFIX)
        ]
        return pending[0] + _END_SUFFIX if pending else None


def _collect_partition_stats(messages: DataFrame) -> list[Row]:
    """Collect the message count, batch ID range and maximum batch size per topic partition."""
    stats = messages.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min("batch_id").alias("first"),
        F.max("batch_id").alias("last"),
        F.max("batch_size").alias("size"),
    )
    return stats.collect()


def _log_entry(entry: Row) -> None:
    for result in entry.results or ():
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "Batch %d: %s.%s failed for %d of %d",
            entry.batch_id,
            result.table_name,
            result.check_name,
            result.failed_rows,
            result.total_rows,
        )
    log.log(
        logging.INFO if entry.outcome == LOADED else logging.WARNING,
        "Batch %d: %d received, %d dropped, %d parsed; %s",
        entry.batch_id,
        entry.received,
        entry.dropped,
        entry.parsed,
        entry.outcome,
    )
