"""Plans that publish check outcomes to the catalog and query its result history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.catalog import export, history
from tickgate.catalog.registry import (
    Catalog,
    find_unregistered_cases,
    find_unregistered_suites,
    outcomes_to_results,
)
from tickgate.plans.run import PlanRun
from tickgate.sources.catalog_service import CatalogService, RecordedCatalogService
from tickgate.sources.tables import Table
from tickgate.streaming.check_alerts import CheckAlerts
from tickgate.workspace import run_concurrently

_EXISTING = "existing"


def publish_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish check outcomes to a copy of the catalog and return its full result history."""
    run = PlanRun(spark, data_dir)
    catalog = Catalog(spark, run.folder)
    results = run.read("catalog_results").withColumn("outcome_id", F.lit(None))
    run_concurrently(
        spark,
        lambda: catalog.suites.append(run.read("catalog_suites"), _EXISTING),
        lambda: catalog.cases.append(run.read("catalog_cases"), _EXISTING),
        lambda: catalog.results.append(results, _EXISTING),
    )
    catalog.publish(run.read("check_outcomes"))
    return catalog.results.read()


def register_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unregistered test suites into a copy of the registry and return all suites."""
    run = PlanRun(spark, data_dir)
    catalog = Catalog(spark, run.folder)
    catalog.suites.append(run.read("catalog_suites"), _EXISTING)
    return _union_existing_and_inserted(
        catalog.suites, catalog.register_suites(run.read("check_outcomes"))
    )


def register_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unregistered test cases into a copy of the registry and return all cases."""
    run = PlanRun(spark, data_dir)
    catalog = Catalog(spark, run.folder)
    catalog.cases.append(run.read("catalog_cases"), _EXISTING)
    return _union_existing_and_inserted(
        catalog.cases, catalog.register_cases(run.read("check_outcomes"))
    )


def catalog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the REST requests needed to sync check outcomes to a catalog service."""
    run = PlanRun(spark, data_dir)
    outcomes = run.read("check_outcomes")
    return (
        export.build_suite_requests(
            find_unregistered_suites(outcomes, run.read("catalog_suites"))
        )
        .unionByName(
            export.build_case_requests(
                find_unregistered_cases(outcomes, run.read("catalog_cases"))
            )
        )
        .unionByName(
            export.build_result_requests(outcomes_to_results(outcomes).distinct())
        )
    )


def publish_to_catalog_service(
    spark: SparkSession, data_dir: str, service: CatalogService | None = None
) -> DataFrame:
    """Publish outcomes to a catalog service (recorded by default) and return delivery states."""
    run = PlanRun(spark, data_dir)
    service = service or RecordedCatalogService(run.read("catalog_responses"))
    publisher = export.CatalogExport(spark, run.folder, service)
    publisher.publish(run.read("check_outcomes"))
    return publisher.deliveries.read()


def latest_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status, result count and failure count for each registered check."""
    run = PlanRun(spark, data_dir)
    return history.latest_status(run.read("catalog_cases"), run.read("catalog_results"))


def table_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate, rolling 7-day pass rate and top failing check per table and day."""
    run = PlanRun(spark, data_dir)
    return history.daily_quality(run.read("catalog_cases"), run.read("catalog_results"))


def check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents, with time to recovery."""
    return history.find_incidents(PlanRun(spark, data_dir).read("catalog_results"))


def stream_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream check outcomes and return alerts for checks that started failing or recovered."""
    run = PlanRun(spark, data_dir)
    alerts = CheckAlerts(spark, run.folder)
    run.stream("check_outcomes", alerts.job)
    return alerts.standing()


def _union_existing_and_inserted(registry: Table, inserted: DataFrame) -> DataFrame:
    existing = registry.read_load(_EXISTING).withColumn("is_new", F.lit(False))
    return existing.unionByName(inserted.withColumn("is_new", F.lit(True)))
