"""Tests for data quality rules, the quality gate and the staged batch backlog."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NAN,
    assert_rows_equal,
    make_bar,
    create_df,
    collect_sorted_rows,
    staged,
)
from tickgate import schemas
from tickgate.quality import rules, suites
from tickgate.quality.backlog import QUARANTINED_BAR_SCHEMA, BatchBacklog, recover
from tickgate.quality.gate import VERDICT_SCHEMA, QualityGate
from tickgate.sources.tables import Table
from tickgate.store.folder import FolderStore

ALLOWED_SYMBOLS = ["AAA", "BBB"]

# Each case pairs field overrides for a valid bar with the checks expected to fail.
FAULTS = [
    ({}, []),
    ({"symbol": None}, ["symbol_not_null"]),
    ({"symbol": "ZZZ"}, ["valid_symbols"]),
    ({"symbol": "aaa"}, ["valid_symbols"]),
    ({"symbol": ""}, ["valid_symbols"]),
    ({"date": None}, ["date_not_null"]),
    ({"date": "junk", "id": None}, []),
    ({"open": 0.0}, ["prices_positive"]),
    ({"open": -10.0, "close": -1.0}, ["prices_positive"]),
    ({"open": None, "close": -1.0}, ["open_not_null", "prices_positive"]),
    ({"open": NAN}, []),
    ({"close": None}, ["close_not_null"]),
    ({"high": 1.0}, ["high_gte_low"]),
    ({"high": 5.0}, []),
    ({"high": None}, []),
    ({"low": NAN}, ["high_gte_low"]),
]


@pytest.mark.parametrize("as_table", [False, True])
def test_each_fault_fails_only_expected_checks(spark, as_table):
    allowed = (
        create_df(spark, zip([*ALLOWED_SYMBOLS * 2, None]), schemas.SYMBOL_SCHEMA)
        if as_table
        else ALLOWED_SYMBOLS
    )
    bars = staged(
        spark, *[[make_bar(**overrides), make_bar("BBB")] for overrides, _ in FAULTS]
    )
    report = rules.run_suite(bars, suites.bar_rules(allowed), by=["batch_id"]).collect()
    assert len(report) == 7 * len(FAULTS)
    assert all(row.passed == (row.message == "OK") for row in report)
    assert_rows_equal(
        [row[:4] for row in report if not row.passed],
        [
            (batch_id, check, 2, 1)
            for batch_id, (_, failed_checks) in enumerate(FAULTS, 1)
            for check in failed_checks
        ],
    )


def test_failure_messages_include_failed_row_count(spark):
    bars = staged(spark, [make_bar("ZZZ", date=None, high=-1.0)] * 2)
    report = rules.run_suite(bars, suites.bar_rules(suites.DEFAULT_SYMBOLS))
    assert {row.message for row in report.collect()} == {
        "OK",
        "2 null values found in 'date'",
        "2 rows with non-positive prices found",
        "2 rows where high < low (invalid price range)",
        "2 rows with unexpected stock symbols",
    }


def test_empty_input_passes_all_checks(spark):
    report = rules.run_suite(
        staged(spark), suites.bar_rules([]) + suites.strict_rules()
    )
    assert (
        collect_sorted_rows(report, "total_rows", "failed_rows", "passed")
        == [(0, 0, True)] * 15
    )


def test_valid_symbols_rejects_string_allowlist(spark):
    with pytest.raises(TypeError):
        suites.valid_symbols("AAA,BBB")


def test_gate_blocks_whole_batches_and_validates_each_independently(spark):
    bars = staged(
        spark,
        [make_bar(), make_bar(None, price=-1.0)],
        [make_bar(), make_bar("BBB", low=99.0)],
        [make_bar(), make_bar("BBB", price=0.004)],
        [make_bar("BBB", price=0.004), make_bar("BBB", price=0.007)],
        [make_bar(None)],
        [make_bar(id=None)],
    )
    gate = QualityGate(ALLOWED_SYMBOLS, extra_rules=[rules.not_null("id")])
    assert collect_sorted_rows(gate.verdicts(bars)) == [
        (1, 1, True, ""),
        (2, 2, False, "high_gte_low"),
        (3, 2, False, "avg_close_positive,avg_open_positive"),
        (4, 2, True, ""),
        (6, 1, False, "id_not_null"),
    ]
    assert collect_sorted_rows(gate.admitted(bars), "batch_id") == [(1,), (4,), (4,)]


class TestBacklog:
    @pytest.fixture(autouse=True)
    def tables(self, spark, tmp_path):
        self.ledger = Table(spark, tmp_path / "verdicts", VERDICT_SCHEMA)
        self.quarantine = Table(spark, tmp_path / "quarantine", QUARANTINED_BAR_SCHEMA)
        self.store = FolderStore(spark, tmp_path)
        self.bars = staged(
            spark,
            [make_bar(id="good")] * 2,
            [
                make_bar(id="bystander"),
                make_bar("NEW", id="new"),
                make_bar(id="broken", open=None),
            ],
            [
                make_bar("NEW", id="penny", price=0.001),
                make_bar("NEW", id="dear", low=-1.0),
            ],
            [make_bar(id="later")],
            [make_bar(None, id="nameless")],
        )

    def work_off(self, bars, allowed=ALLOWED_SYMBOLS):
        backlog = BatchBacklog(bars, QualityGate(allowed), self.ledger)
        backlog.judge()
        backlog.load_passing(self.store)
        backlog.quarantine_blocked(self.quarantine)

    def ids(self, table):
        return " ".join(bar_id for (bar_id,) in collect_sorted_rows(table.read(), "id"))

    def test_reruns_with_growing_backlog_write_each_batch_once(self):
        BatchBacklog(
            self.bars.filter(F.col("batch_id") <= 2),
            QualityGate(ALLOWED_SYMBOLS),
            self.ledger,
        ).judge()
        self.work_off(self.bars)
        self.work_off(self.bars, allowed=[])
        assert self.ids(self.store.stocks) == "good good later"
        assert self.ids(self.quarantine) == "broken bystander dear new penny"
        assert self.ledger.read().count() == 5

    def test_batches_are_not_reprocessed_after_compaction(self):
        self.work_off(self.bars)
        for table in (self.ledger, self.quarantine, self.store.stocks):
            table.compact()
        self.work_off(self.bars)
        assert self.ids(self.store.stocks) == "good good later"
        assert self.ids(self.quarantine) == "broken bystander dear new penny"

    def test_recovery_resumes_after_failure_between_table_writes(self, monkeypatch):
        self.work_off(self.bars)
        original_append = self.store.append_bars

        def append_and_fail(bars, load):
            original_append(bars, load)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(self.store, "append_bars", append_and_fail)
            recover(self.quarantine, QualityGate(ALLOWED_SYMBOLS), self.store)
        for _ in range(2):
            recover(self.quarantine, QualityGate([*ALLOWED_SYMBOLS, "NEW"]), self.store)
        self.work_off(self.bars)
        assert self.ids(self.store.stocks) == "bystander good good later new"
        assert self.ids(self.quarantine) == "broken dear penny"
