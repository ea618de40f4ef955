"""Process staged batches: load those that pass, quarantine the rest and recover valid bars.

Each job is idempotent: it can be interrupted at any point and rerun without writing a batch twice.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.averages import average_prices
from tickgate.operators.rows import join_lookup
from tickgate.quality.gate import QualityGate, filter_bars_by_batch
from tickgate.quality.rules import with_failed_checks
from tickgate.sources.tables import Table, TargetTable, resolve_load_name
from tickgate.store.folder import Store
from tickgate.workspace import materialized

log = logging.getLogger(__name__)

QUARANTINED_BAR_SCHEMA = (
    f"{schemas.BATCHED_BAR_SCHEMA}, failed_checks string, released boolean"
)

# Load name prefixes for these jobs.
BACKFILL, RECOVERY = "backfill-", "recovery-"
BATCH_ID_REUSED = "batch_id_reused"

_RELEASE_MARKED_SUFFIX = "-marked"
_RELEASE_CLEARED_SUFFIX = "-cleared"


class BatchBacklog:
    """Validates complete staged batches and records each result in a ``ledger`` table.

    A batch is validated once. Each ledger load is then applied to the target tables under the
    same load name, so that loads a target already contains can be skipped.
    """

    def __init__(self, staged: DataFrame, gate: QualityGate, ledger: Table):
        self.staged = staged
        self.gate = gate
        self.ledger = ledger

    def judge(self) -> int:
        """Validate each new batch and record the result. A batch with no symbols passes.

        Returns the number of batches that reuse a validated ``batch_id`` for different bars. Those
        are neither loaded nor quarantined, and the ledger lists them with a null ``passed``.
        """
        hash_inputs = [
            F.struct(F.col(name).isNull(), name) for name in schemas.BAR_FIELDS
        ]
        metrics = self.gate.tally(
            self.staged, F.sum(F.hash(*hash_inputs)).alias("digest")
        )
        results = self.gate.judge(metrics, F.sum("digest").alias("digest"))
        results = results.select(
            "batch_id", "bars", "passed", self.gate.failed_checks, "digest"
        )
        existing, conflict_count = self.ledger.read(), 0
        if self.ledger.exists():
            first_digests = existing.dropna(subset="passed").selectExpr(
                "batch_id", "digest AS first_digest"
            )
            results = materialized(results.join(first_digests, "batch_id", "left"))
            is_reused = F.col("digest") != F.col("first_digest")
            if conflict_count := results.filter(is_reused).count():
                log.warning(
                    "%d batches reuse a judged batch_id for other bars", conflict_count
                )
            results = results.join(
                existing, ["batch_id", "digest"], "left_anti"
            ).withColumns(
                {
                    "passed": F.when(is_reused, None).otherwise(F.col("passed")),
                    "failed_checks": F.when(is_reused, BATCH_ID_REUSED).otherwise(
                        F.col("failed_checks")
                    ),
                }
            )
        self.ledger.append(results, BACKFILL + resolve_load_name(None))
        return conflict_count

    def load_passing(self, store: Store) -> None:
        """Append the bars of the batches that passed."""
        for load_name, bars in self._owed_to(store.stocks, passed=True):
            store.append_bars(bars, load_name)

    def quarantine_blocked(self, quarantine: TargetTable) -> None:
        """Quarantine the bars of the blocked batches, each with its own failed checks."""
        for load_name, bars in self._owed_to(quarantine, passed=False):
            quarantine.append(to_quarantine_rows(bars, self.gate), load_name)

    def _owed_to(
        self, target: TargetTable, passed: bool
    ) -> Iterator[tuple[str, DataFrame]]:
        for load_name in self.ledger.loads():
            if not target.has(load_name):
                results = self.ledger.read_load(load_name)
                yield load_name, filter_bars_by_batch(
                    self.staged, results.filter(F.col("passed") == passed)
                )


def to_quarantine_rows(bars: DataFrame, gate: QualityGate) -> DataFrame:
    """Convert blocked bars to rows of the quarantine table."""
    return with_failed_checks(bars, gate.bar_rules).withColumn("released", F.lit(False))


def mark_releasable_bars(quarantined: DataFrame, gate: QualityGate) -> DataFrame:
    """Mark the bars in each batch that pass ``gate`` as ``released``.

    Bars that fail a rule stay quarantined. So do all of a symbol's bars in a batch if the averages
    of its valid bars in that batch fail the analytics rules.
    """
    keys = ["batch_id", "symbol"]
    checked = with_failed_checks(quarantined, gate.bar_rules)
    is_valid = F.col("failed_checks") == ""
    averages = average_prices(checked.filter(is_valid), keys)
    invalid_averages = with_failed_checks(averages, gate.analytics_rules).filter(
        ~is_valid
    )
    flagged = join_lookup(
        checked, invalid_averages.select(*keys, F.lit(True).alias("worthless")), keys
    )
    return flagged.withColumn("released", is_valid & F.col("worthless").isNull()).drop(
        "worthless"
    )


def recover(quarantine: Table, gate: QualityGate, store: Store) -> None:
    """Move the bars that ``gate`` now accepts from the quarantine to the store.

    The ``released`` flags are persisted in the quarantine before any bars are moved. An interrupted
    release resumes from those flags, even if the gate's rules have since changed.
    """
    for load_name in quarantine.loads():
        if load_name.endswith(_RELEASE_MARKED_SUFFIX):
            _finish_release(
                quarantine, store, load_name.removesuffix(_RELEASE_MARKED_SUFFIX)
            )
    release_name = RECOVERY + resolve_load_name(None)
    quarantine.replace(
        mark_releasable_bars(quarantine.read(), gate),
        release_name + _RELEASE_MARKED_SUFFIX,
    )
    _finish_release(quarantine, store, release_name)


def _finish_release(quarantine: Table, store: Store, release_name: str) -> None:
    if not quarantine.has(release_name + _RELEASE_CLEARED_SUFFIX):
        bars = quarantine.read()
        store.append_bars(bars.filter("released"), release_name)
        quarantine.replace(
            bars.filter("NOT released"), release_name + _RELEASE_CLEARED_SUFFIX
        )
