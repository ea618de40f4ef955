"""Publish check outcomes to the catalog using idempotent, insert-only writes."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.functions.text import display_name
from tickgate.functions.times import epoch_millis
from tickgate.sources.tables import Table
from tickgate.workspace import run_concurrently

log = logging.getLogger(__name__)

# Values the catalog expects for statuses, suite descriptions and test case definitions.
SUCCESS = "Success"
FAILED = "Failed"
SUITE_DESCRIPTION = "Data quality checks for %s"
ENTITY_LINK = "<#E::table::%s>"
TEST_DEFINITION = "tableCustomSQLQuery"
TEST_PARAMETERS = {"sqlExpression": "SELECT 1"}

PUBLISHED_RESULT_SCHEMA = f"{schemas.RESULT_SCHEMA}, outcome_id bigint"


def has_required_names() -> Column:
    """Return whether an outcome's table, suite and check names are all non-null."""
    return F.expr(
        "table_fqn IS NOT NULL AND suite_name IS NOT NULL AND check_name IS NOT NULL"
    )


def case_fqn() -> Column:
    """Return the fully qualified name of a test case."""
    return F.concat("table_fqn", F.lit("."), "check_name").alias("case_fqn")


def status() -> Column:
    """Map ``passed`` to a catalog status, treating null as a failure."""
    return F.when(F.col("passed"), SUCCESS).otherwise(FAILED).alias("status")


def find_unregistered_suites(outcomes: DataFrame, suites: DataFrame) -> DataFrame:
    """Return a registry row for each suite not in ``suites``, using its earliest outcome."""
    return _get_earliest_unregistered(
        outcomes, suites, "suite_name", "table_fqn"
    ).select(
        "suite_name",
        display_name(F.col("suite_name")).alias("display_name"),
        F.format_string(SUITE_DESCRIPTION, "table_fqn").alias("description"),
        "table_fqn",
    )


def find_unregistered_cases(outcomes: DataFrame, cases: DataFrame) -> DataFrame:
    """Return a registry row for each test case not in ``cases``, using its earliest outcome."""
    parameters = [
        F.struct(F.lit(name).alias("name"), F.lit(value).alias("value"))
        for name, value in TEST_PARAMETERS.items()
    ]
    with_fqn = outcomes.select("*", case_fqn())
    return _get_earliest_unregistered(
        with_fqn, cases, "case_fqn", "table_fqn", "check_name", "message"
    ).select(
        "case_fqn",
        "table_fqn",
        "check_name",
        display_name(F.col("check_name")).alias("display_name"),
        F.col("message").alias("description"),
        F.format_string(ENTITY_LINK, "table_fqn").alias("entity_link"),
        F.lit(TEST_DEFINITION).alias("test_definition"),
        F.array(*parameters).alias("parameter_values"),
    )


def outcomes_to_results(outcomes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert outcomes that have all required names to result rows, including ``extra_cols``."""
    timestamp_ms = epoch_millis(F.col("checked_at")).alias("timestamp_ms")
    valid_outcomes = outcomes.filter(has_required_names())
    return valid_outcomes.select(
        case_fqn(), timestamp_ms, status(), "message", "outcome_id", *extra_cols
    )


def _get_earliest_unregistered(
    outcomes: DataFrame, registry: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    earliest = F.min(F.struct("checked_at", "outcome_id", *extra_cols)).alias(
        "earliest"
    )
    earliest_per_key = outcomes.filter(has_required_names()).groupBy(key).agg(earliest)
    return earliest_per_key.join(registry.select(key), key, "left_anti").select(
        key, "earliest.*"
    )


class Publication(NamedTuple):
    """The rows inserted into each catalog table by one publish call."""

    suites: DataFrame
    cases: DataFrame
    results: DataFrame
    skipped: DataFrame


class Catalog:
    """Tables of suites, test cases, results and skipped outcomes, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.suites = Table(spark, f"{path}/suites", schemas.SUITE_SCHEMA)
        self.cases = Table(spark, f"{path}/cases", schemas.CASE_SCHEMA)
        self.results = Table(spark, f"{path}/results", PUBLISHED_RESULT_SCHEMA)
        self.skipped = Table(spark, f"{path}/skipped", schemas.CHECK_OUTCOME_SCHEMA)

    def register_suites(self, outcomes: DataFrame) -> DataFrame:
        """Insert and return the unregistered suites referenced by ``outcomes``."""
        return _insert(
            self.suites, find_unregistered_suites(outcomes, self.suites.read())
        )

    def register_cases(self, outcomes: DataFrame) -> DataFrame:
        """Insert and return the unregistered test cases referenced by ``outcomes``."""
        return _insert(self.cases, find_unregistered_cases(outcomes, self.cases.read()))

    def register(self, outcomes: DataFrame) -> list[DataFrame]:
        """Register new suites and test cases concurrently, and return the inserted rows."""
        return run_concurrently(
            self.spark,
            lambda: self.register_suites(outcomes),
            lambda: self.register_cases(outcomes),
        )

    def publish(self, outcomes: DataFrame) -> Publication:
        """Idempotently register suites and test cases, then append one result per outcome.

        Outcomes missing a table, suite or check name go to ``skipped`` without blocking the rest.
        """
        registered = self.register(outcomes)
        recorded = run_concurrently(
            self.spark,
            lambda: _insert_if_absent(self.results, outcomes_to_results(outcomes)),
            lambda: _insert_if_absent(
                self.skipped, outcomes.filter(~has_required_names())
            ),
        )
        publication = Publication(*registered, *recorded)
        if skipped_count := publication.skipped.count():
            log.warning(
                "Skipped %d outcomes without a table, suite or check name",
                skipped_count,
            )
        return publication


def _insert(table: Table, df: DataFrame) -> DataFrame:
    return table.read_load(table.append(df))


def _insert_if_absent(table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate on ``outcome_id`` and insert the rows not already in the table.

    IDs increase over time, so filtering on the incoming ID range skips most of the table's files.
    """
    id_col = F.col("outcome_id")
    existing = table.read(
        where=id_col.between(*map(F.lit, df.agg(F.min(id_col), F.max(id_col)).first()))
    )
    return _insert(
        table,
        df.dropDuplicates(["outcome_id"]).join(existing, "outcome_id", "left_anti"),
    )
