"""Incrementally maintained daily averages."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.averages import average_prices_with_count
from tickgate.analytics.bars import bar_day, get_latest_versions, filter_valid_bars
from tickgate.sources.tables import KeyedTable, Table

DAY_KEY = ("symbol", "bar_day")
DAILY_AVERAGES_SCHEMA = (
    f"symbol string, bar_day date, bars bigint, {schemas.AVERAGE_COLUMNS_DDL}"
)
BAR_VERSION_SCHEMA = (
    f"symbol string, bar_time timestamp_ntz, {schemas.PRICE_COLUMNS_DDL}, loaded_at timestamp_ntz, "
    "bar_day date"
)


class DailyAverages:
    """Averages of clean bars per symbol and day, with a high-water mark to track progress.

    Corrections replace earlier versions, so running sums are not enough. Instead, bar versions are
    stored partitioned by day, and a refresh recomputes only the affected days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.averages = KeyedTable(
            spark, f"{path}/averages", DAILY_AVERAGES_SCHEMA, DAY_KEY
        )
        self.versions = Table(
            spark, f"{path}/versions", BAR_VERSION_SCHEMA, partition_by=["bar_day"]
        )
        self.progress = Table(spark, f"{path}/progress", "loaded_through timestamp_ntz")

    def refresh(self, stocks: DataFrame) -> None:
        """Update the averages from unprocessed rows loaded at or after the high-water mark.

        The bound is inclusive because more rows may arrive with the same timestamp.
        """
        start = _max_timestamp_string(self.progress.read(), "loaded_through")
        in_range = (
            F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")
            if start
            else F.lit(True)
        )
        if not (end := _max_timestamp_string(stocks.filter(in_range), "loaded_at")):
            return
        incoming = filter_valid_bars(stocks.filter(in_range)).select("*", bar_day())
        existing = self.versions.read(where=in_range)
        new_rows = incoming.select(*existing.columns).join(
            existing, existing.columns, "left_anti"
        )
        if not new_rows.isEmpty():
            self.versions.append(new_rows)
        processed_loads = set(self.averages.loads())
        for load_name in self.versions.loads():
            if load_name not in processed_loads:
                affected = self.versions.read_groups(
                    self.versions.read_load(load_name), DAY_KEY
                )
                latest = get_latest_versions(affected).select("*", bar_day())
                self.averages.upsert(
                    average_prices_with_count(latest, DAY_KEY), load_name
                )
        if end != start:
            high_water_mark = F.lit(end).cast("timestamp_ntz").alias("loaded_through")
            progress_df = stocks.sparkSession.range(1, numPartitions=1).select(
                high_water_mark
            )
            self.progress.replace(progress_df, "through-" + re.sub(r"\D", "-", end))


def _max_timestamp_string(df: DataFrame, timestamp_col: str) -> str | None:
    """Return the maximum timestamp as a string to avoid Python's local time zone conversion."""
    return df.agg(F.max(timestamp_col).cast("string")).first()[0]
