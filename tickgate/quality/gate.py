"""Batch-level quality gate: a failing row rejects its entire batch without affecting others.

Any number of batches can be validated in one pass, so the same gate handles both a single
micro-batch and a backlog of millions.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.analytics.averages import (
    average_columns,
    merge_price_totals,
    total_columns,
)
from tickgate.quality import suites
from tickgate.quality.rules import AllowList, Rule, prepare_rows
from tickgate.workspace import materialized

BARS_TABLE = "stocks"
ANALYTICS_TABLE = "stock_analytics"

VERDICT_SCHEMA = (
    "batch_id bigint, bars bigint, passed boolean, failed_checks string, digest bigint"
)


class QualityGate:
    """Validates each ``batch_id`` against seven bar checks and three checks on its averages.

    Bars with a null symbol are dropped first. ``extra_rules`` are additional row-level rules.
    """

    def __init__(self, allowed: AllowList, extra_rules: Sequence[Rule] = ()):
        if any(rule.broken is None for rule in extra_rules):
            raise ValueError("The gate takes only rules that single bars can break")
        self.field_rules = [*suites.field_rules(), *extra_rules]
        self.symbol_rule = suites.valid_symbols(allowed)
        self.analytics_rules = suites.analytics_rules()

    @property
    def bar_rules(self) -> list[Rule]:
        """All row-level rules for bars."""
        return [*self.field_rules, self.symbol_rule]

    @property
    def checks(self) -> list[tuple[str, Rule]]:
        """All checks as ``(table name, rule)`` pairs."""
        return [(BARS_TABLE, rule) for rule in self.bar_rules] + [
            (ANALYTICS_TABLE, rule) for rule in self.analytics_rules
        ]

    def tally(self, bars: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute bar counts, failure counts and averages per batch and symbol, including null.

        This pre-aggregation distributes a large batch across tasks and leaves few rows for the
        allow-list lookup. ``extra_aggs`` are computed in the same pass to avoid another scan.
        """
        grouped = prepare_rows(bars, self.field_rules).groupBy("batch_id", "symbol")
        return grouped.agg(*self._per_symbol, *extra_aggs)

    def judge(self, symbol_stats: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute ``received``, ``bars`` and ``symbols`` counts and a ``passed`` flag per batch.

        ``failed`` holds each check's failure count. ``extra_aggs`` aggregate ``symbol_stats``.
        """
        grouped = prepare_rows(symbol_stats, [self.symbol_rule]).groupBy("batch_id")
        batch_stats = grouped.agg(*self._per_batch, *extra_aggs)
        return batch_stats.withColumn("passed", F.array_max("failed") == 0)

    @cached_property
    def results(self) -> Column:
        """Array of all check results for an evaluated batch, each with its ``table_name``."""
        totals = {BARS_TABLE: F.col("bars"), ANALYTICS_TABLE: F.col("symbols")}
        results = [
            rule.result(totals[table], F.col("failed")[i]).withField(
                "table_name", F.lit(table)
            )
            for i, (table, rule) in enumerate(self.checks)
        ]
        return F.array(*results)

    @cached_property
    def failed_checks(self) -> Column:
        """Comma-separated names of the checks that an evaluated batch failed."""
        failed = [
            F.when(F.col("failed")[i] > 0, r.name)
            for i, (_, r) in enumerate(self.checks)
        ]
        return F.concat_ws(",", *failed).alias("failed_checks")

    def verdicts(self, bars: DataFrame) -> DataFrame:
        """Return the bar count, pass status and failed checks for each batch that has bars."""
        batch_stats = self.judge(self.tally(bars.filter(F.col("symbol").isNotNull())))
        return batch_stats.select("batch_id", "bars", "passed", self.failed_checks)

    def admitted(self, bars: DataFrame) -> DataFrame:
        """Return the bars from batches that pass validation."""
        return filter_bars_by_batch(
            bars, materialized(self.verdicts(bars).filter("passed").select("batch_id"))
        )

    def admitted_totals(self, bars: DataFrame) -> DataFrame:
        """Compute per-symbol price totals over valid batches, scanning the bars only once."""
        symbol_stats = materialized(self.tally(bars, *total_columns()))
        return merge_price_totals(
            filter_bars_by_batch(
                symbol_stats, self.judge(symbol_stats).filter("passed")
            )
        )

    @cached_property
    def _per_symbol(self) -> list[Column]:
        failure_counts = F.array(*[rule.failures for rule in self.field_rules])
        return [
            F.count("*").alias("bars"),
            failure_counts.alias("failed"),
            *average_columns(),
        ]

    @cached_property
    def _per_batch(self) -> list[Column]:
        has_symbol = F.col("symbol").isNotNull()

        def sum_if(count: Column, condition: Column = has_symbol) -> Column:
            return F.sum(F.when(condition, count).otherwise(0))

        failure_counts = [
            *[sum_if(F.col("failed")[i]) for i in range(len(self.field_rules))],
            sum_if(F.col("bars"), has_symbol & self.symbol_rule.broken),
            *[F.count_if(has_symbol & rule.broken) for rule in self.analytics_rules],
        ]
        return [
            F.sum("bars").alias("received"),
            sum_if(F.col("bars")).alias("bars"),
            F.count("symbol").alias("symbols"),
            F.array(*failure_counts).alias("failed"),
        ]


def filter_bars_by_batch(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the bars that have a non-null symbol and a ``batch_id`` present in ``batches``."""
    bars_with_symbol = bars.filter(F.col("symbol").isNotNull())
    return bars_with_symbol.join(batches, "batch_id", "left_semi").select(*bars.columns)
