"""Subcommand handlers. Their docstrings are used as the CLI help text."""

from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.catalog.export import PUBLISHED, CatalogExport
from tickgate.cli.options import DERIVED_TABLES, EXTRA_OUTPUTS, FOLLOWERS, Options
from tickgate.ingest.fetching import fetch
from tickgate.ingest.producer import produce, republish
from tickgate.plans.index import PLANS
from tickgate.quality.gate import QualityGate
from tickgate.sources.catalog_service import HttpCatalogService
from tickgate.sources.datasets import read_rows
from tickgate.sources.quote_service import HttpQuoteService
from tickgate.streaming.check_alerts import CheckAlerts
from tickgate.streaming.producers import build_polling_job


def run_fetch(options: Options) -> None:
    """Fetch each symbol from the quote service once and write responses to the landing table."""
    service = HttpQuoteService(options.service())
    responses = fetch(
        options.tracked(), service, options.landing(), options.run_id, options.waves
    )
    response_count, error_count = responses.agg(F.count("*"), F.count("error")).first()
    print(f"Landed {response_count} answers, {error_count} of them errors")


def run_produce(options: Options) -> None:
    """Send the bars from raw quote responses to a topic."""
    responses = options.read_input(schemas.QUOTE_RESPONSE_SCHEMA)
    topic = options.open_topic()
    sent_count = produce(
        responses, topic, options.withheld(), options.load, memory=options.memory()
    )
    print(f"Sent {sent_count} messages")


def run_poll(options: Options) -> None:
    """Fetch every symbol on a schedule and send its bars to a topic."""
    targets = (
        options.landing(),
        options.open_topic(),
        options.withheld(),
        options.memory(),
    )
    job = build_polling_job(
        options.tracked(), HttpQuoteService(options.service()), *targets
    )
    options.run_stream(job, f"{options.path}/checkpoints/poll")


def run_republish(options: Options) -> None:
    """Republish stored bars to a topic."""
    sent_count = republish(
        options.read_input(schemas.BAR_SCHEMA), options.open_topic(), options.load
    )
    print(f"Sent {sent_count} messages")


def run_load(options: Options) -> None:
    """Stream a topic through the quality gate into the store, quarantining rejected batches."""
    pipeline = options.pipeline(options.open_topic(), options.namespace)
    extra_outputs = [EXTRA_OUTPUTS[name](pipeline) for name in options.also]
    consumer = pipeline.consumer(*extra_outputs, partitions=options.partitions)
    job = consumer.job(pipeline.topic.stream(), options.batch_by_trigger)
    options.run_stream(job, pipeline.checkpoint)
    if options.end_of_input:
        consumer.finish()
    if buffered_count := consumer.held.read().count():
        print(f"{buffered_count} messages wait for the rest of their batches")


def run_follow(options: Options) -> None:
    """Update a streaming table from a topic, bypassing the quality gate."""
    streaming_table = FOLLOWERS[options.table](
        options.spark, f"{options.path}/{options.table}"
    )
    job = streaming_table.job(options.open_topic().stream())
    options.run_stream(job, f"{options.path}/checkpoints/{options.table}")


def run_pipeline(options: Options) -> None:
    """Run the pipeline end to end, from raw quote responses to the store and the catalog."""
    pipeline = options.pipeline(options.open_topic(), options.namespace)
    sent_count = pipeline.run(
        options.read_input(schemas.QUOTE_RESPONSE_SCHEMA), options.load
    )
    print(f"Sent {sent_count} messages")


def run_backfill(options: Options) -> None:
    """Load the staged batches that pass the quality gate and quarantine the rest."""
    _fail_on_reused_batch_ids(
        options,
        options.pipeline().backfill(options.read_input(schemas.BATCHED_BAR_SCHEMA)),
    )


def run_recover(options: Options) -> None:
    """Revalidate quarantined bars with the given allowed symbols and load those that pass."""
    options.pipeline().recover()


def run_refill(options: Options) -> None:
    """Fill gaps in the store with bars from raw quote responses."""
    filled_count = options.pipeline().refill(
        options.read_input(schemas.QUOTE_RESPONSE_SCHEMA)
    )
    print(f"Filled in {filled_count} bars")


def run_repair(options: Options) -> None:
    """Run backfill, recover and refill after an outage, keeping the all-time averages in sync."""
    spark = options.spark
    allowed_symbols = options.tracked()
    if options.listings:
        allowed_symbols = allowed_symbols.union(
            read_rows(spark, options.listings, schemas.SYMBOL_SCHEMA)
        )
    staged_bars = options.read_input(schemas.BATCHED_BAR_SCHEMA)
    responses = read_rows(spark, options.responses, schemas.QUOTE_RESPONSE_SCHEMA)
    _fail_on_reused_batch_ids(
        options,
        options.pipeline().repair(staged_bars, responses, QualityGate(allowed_symbols)),
    )


def run_publish(options: Options) -> None:
    """Publish check outcomes to the catalog."""
    publication = options.catalog().publish(
        options.read_input(schemas.CHECK_OUTCOME_SCHEMA)
    )
    print(
        ", ".join(f"{df.count()} {name}" for name, df in publication._asdict().items())
    )


def run_sync_catalog(options: Options) -> None:
    """Incrementally sync suites, test cases and results to a catalog service."""
    catalog = options.catalog()
    path = f"{options.path}/catalog"
    export = CatalogExport(options.spark, path, HttpCatalogService(options.service()))
    receipts = export.run(
        catalog.suites.read(), catalog.cases.read(), catalog.results.read()
    )
    sent_count, accepted_count = receipts.agg(
        F.count("*"), F.count_if("accepted")
    ).first()
    print(f"Sent {sent_count} requests, {accepted_count} of them accepted")
    if accepted_count < sent_count:
        raise SystemExit(f"The refusals are in {path}/receipts")


def run_deliver(options: Options) -> None:
    """Publish check outcomes directly to a catalog service and record their delivery state."""
    path = f"{options.path}/catalog"
    export = CatalogExport(options.spark, path, HttpCatalogService(options.service()))
    skipped_count = export.publish(options.read_input(schemas.CHECK_OUTCOME_SCHEMA))
    state_counts = dict(
        sorted(export.deliveries.read().groupBy("state").count().collect())
    )
    print(
        ", ".join(
            f"{count} {state}"
            for state, count in {**state_counts, "skipped": skipped_count}.items()
        )
    )
    if set(state_counts) - {PUBLISHED}:
        raise SystemExit(f"The outcomes that stay due are in {path}/deliveries")


def run_alert(options: Options) -> None:
    """Monitor a directory of check outcomes and alert when a check starts failing or recovers."""
    alerts = CheckAlerts(options.spark, f"{options.path}/check-alerts")
    outcomes = options.spark.readStream.schema(schemas.CHECK_OUTCOME_SCHEMA).parquet(
        options.input
    )
    options.run_stream(alerts.job(outcomes), f"{options.path}/checkpoints/check-alerts")


def run_maintain(options: Options) -> None:
    """Refresh a derived table from the store in a data directory."""
    refresh = DERIVED_TABLES[options.table]
    df = refresh(options.spark, options.input, f"{options.path}/{options.table}")
    print(f"{options.table} has {df.count()} rows")


def run_export(options: Options) -> None:
    """Append stored bars to a database and overwrite its averages."""
    if not (store := options.database_store()):
        raise SystemExit("export needs --jdbc-url")
    store.load(options.read_input(schemas.BAR_SCHEMA), options.load)


def run_plan(options: Options) -> None:
    """Run a predefined plan on a data directory."""
    result = PLANS[options.name](options.spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _fail_on_reused_batch_ids(options: Options, reused_count: int) -> None:
    if reused_count:
        raise SystemExit(
            f"{reused_count} batches reuse a batch_id; see {options.path}/verdicts"
        )
