"""The target store for the quality-gated load: all loaded bars and a snapshot of averages."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickgate import schemas
from tickgate.functions.times import utc_now
from tickgate.sources.tables import Table, TargetTable


class Store(Protocol):
    """The ``stocks`` and ``stock_analytics`` tables. Writes are idempotent per load name."""

    stocks: TargetTable
    analytics: TargetTable

    def append_bars(self, bars: DataFrame, load_name: str | None = None) -> None:
        """Append validated bars."""

    def replace_averages(
        self, averages: DataFrame, load_name: str | None = None
    ) -> None:
        """Overwrite the snapshot with ``averages``."""


class FolderStore:
    """A Parquet store in one directory. Bars keep their batch id and get a load timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.stocks = Table(spark, f"{path}/stocks", schemas.LOADED_BAR_SCHEMA)
        self.analytics = Table(
            spark, f"{path}/stock_analytics", schemas.ANALYTICS_SCHEMA
        )

    def append_bars(self, bars: DataFrame, load_name: str | None = None) -> None:
        self.stocks.append(bars.withColumn("loaded_at", utc_now()), load_name)

    def replace_averages(
        self, averages: DataFrame, load_name: str | None = None
    ) -> None:
        self.analytics.replace(averages, load_name)
