"""Data quality rules and a runner that evaluates them in a single aggregation.

A row violates a rule only when the rule's predicate is true, so a comparison with null passes.
Following Spark semantics, NaN is greater than any other number.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.operators.rows import join_lookup

AllowList = DataFrame | Iterable[str]


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check.

    ``failures`` is the aggregate that counts failing rows, and ``problem`` is the text after that
    count in the failure message. ``broken`` is the violation predicate, set only for row-level
    rules. ``prepare`` adds any lookup columns that the rule needs from another table.
    """

    name: str
    failures: Column
    problem: str
    broken: Column | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def result(self, total_rows: Column, failed_rows: Column) -> Column:
        """Build the rule's report row as a struct."""
        failure_message = F.concat(
            failed_rows.cast("string"), F.lit(f" {self.problem}")
        )
        return F.struct(
            F.lit(self.name).alias("check_name"),
            total_rows.alias("total_rows"),
            failed_rows.alias("failed_rows"),
            (failed_rows == 0).alias("passed"),
            F.when(failed_rows == 0, "OK").otherwise(failure_message).alias("message"),
        )


def row_rule(
    name: str,
    violation: Column,
    message: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Rule:
    """Create a rule that fails for each row where ``violation`` is true."""
    return Rule(name, F.count_if(violation), message, violation, prepare)


def not_null(column: str) -> Rule:
    """Require ``column`` to be non-null. NaN and empty strings do not count as null."""
    message = f"null values found in '{column}'"
    return row_rule(f"{column}_not_null", F.col(column).isNull(), message)


def positive(name: str, columns: Sequence[str], message: str) -> Rule:
    """Require all ``columns`` to be positive. A row counts once even if several columns fail."""
    return row_rule(
        name, reduce(operator.or_, [F.col(c) <= 0 for c in columns]), message
    )


def ordered(name: str, lower_column: str, upper_column: str, message: str) -> Rule:
    """Require ``upper_column`` to be greater than or equal to ``lower_column``."""
    return row_rule(name, F.col(upper_column) < F.col(lower_column), message)


def allowed_values(name: str, column: str, allowed: AllowList, message: str) -> Rule:
    """Require each non-null value of ``column`` to exactly match a value in ``allowed``.

    A short list is inlined in the predicate. Pass a long list as a DataFrame with a column of
    the same name, so that it is joined instead.
    """
    if isinstance(allowed, str):
        raise TypeError(
            "Pass the allowed values as a list or a DataFrame, not as one string"
        )
    is_not_null = F.col(column).isNotNull()
    if not isinstance(allowed, DataFrame):
        is_allowed = F.col(column).isin(
            [value for value in allowed if value is not None]
        )
        return row_rule(name, is_not_null & ~is_allowed, message)
    flag = f"_{name}_listed"
    lookup_df = allowed.select(column).distinct().withColumn(flag, F.lit(True))
    return row_rule(
        name,
        is_not_null & F.col(flag).isNull(),
        message,
        lambda df: join_lookup(df, lookup_df, column),
    )


def unique(column: str) -> Rule:
    """Require unique non-null values in ``column``. Each occurrence after the first fails."""
    duplicate_count = F.count(column) - F.count_distinct(column)
    return Rule(
        f"{column}_unique", duplicate_count, f"repeated values found in '{column}'"
    )


def prepare_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the lookup columns required by ``rules`` to ``df``."""
    for rule in rules:
        df = rule.prepare(df) if rule.prepare else df
    return df


def run_suite(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in one pass, returning a report row per rule and optional ``by`` group."""
    counts = (
        prepare_rows(df, rules)
        .groupBy(*by)
        .agg(
            F.count("*").alias("_total"),
            F.array(*[r.failures for r in rules]).alias("_failed"),
        )
    )
    results = [
        rule.result(F.col("_total"), F.col("_failed")[i])
        for i, rule in enumerate(rules)
    ]
    return counts.select(*by, F.inline(F.array(*results)))


def with_failed_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``failed_checks`` to the comma-separated names of the rules that each row violates."""
    names = [
        F.when(rule.broken, rule.name) for rule in rules if rule.broken is not None
    ]
    columns = [name for name in df.columns if name != "failed_checks"]
    return prepare_rows(df, rules).select(
        *columns, F.concat_ws(",", *names).alias("failed_checks")
    )
