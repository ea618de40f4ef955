"""Readers for the input tables in a data directory, stored as ``<name>.parquet`` or ``<name>``."""

from pyspark.sql import DataFrame, SparkSession

from tickgate import schemas
from tickgate.sources.files import Folder
from tickgate.sources.tables import Table

DATASET_SCHEMAS = {
    "allowed_symbols": schemas.SYMBOL_SCHEMA,
    "catalog_cases": schemas.CASE_SCHEMA,
    "catalog_responses": schemas.CATALOG_RESPONSE_SCHEMA,
    "catalog_results": schemas.RESULT_SCHEMA,
    "catalog_suites": schemas.SUITE_SCHEMA,
    "check_outcomes": schemas.CHECK_OUTCOME_SCHEMA,
    "listings": schemas.LISTING_SCHEMA,
    "micro_batches": schemas.TRIGGER_SCHEMA,
    "quote_responses": schemas.QUOTE_RESPONSE_SCHEMA,
    "staged_bars": schemas.BATCHED_BAR_SCHEMA,
    "stocks": schemas.STORED_BAR_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
}


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, a plain Parquet directory, or a table maintained by one of the jobs."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    folder = Folder(spark, data_dir)
    if folder.holds(f"{name}.parquet"):
        return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
            folder / f"{name}.parquet"
        )
    return read_rows(spark, folder / name, DATASET_SCHEMAS[name])
