"""Deduplicate stored bars to their latest version, or build their version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.bars import LOAD_ORDER, bar_day, parse_bar_times
from tickgate.functions.prices import is_finite
from tickgate.functions.times import parse_time
from tickgate.operators.rows import keep_max_per_key, split_by_size
from tickgate.operators.series import Series
from tickgate.schemas import BAR_KEY
from tickgate.sources.tables import Table
from tickgate.workspace import materialized

COPIES_PER_TASK = 10_000

COMPACTED_BAR_SCHEMA = (
    f"symbol string, bar_time timestamp_ntz, id string, {schemas.PRICE_COLUMNS_DDL}, "
    "loaded_at timestamp_ntz, copies bigint, bar_day date"
)


class CompactedStore:
    """A typed copy of the store partitioned by day, plus a table of rows with unparseable dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.bars = Table(
            spark, f"{path}/bars", COMPACTED_BAR_SCHEMA, partition_by=["bar_day"]
        )
        self.undated = Table(spark, f"{path}/undated", schemas.STORED_BAR_SCHEMA)

    def rebuild(self, stocks: DataFrame) -> None:
        """Keep the latest row per symbol and time, with the source row count in ``copies``."""
        latest = keep_max_per_key(
            parse_bar_times(stocks).select("symbol", "bar_time", "id", *LOAD_ORDER),
            ["symbol", "bar_time"],
            [*LOAD_ORDER, "id"],
            F.count("*").alias("copies"),
        )
        self.undated.replace(stocks.filter(parse_time(F.col("date")).isNull()))
        self.bars.replace(latest.select("*", bar_day()))


def build_version_history(
    stocks: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history of each bar's finite close prices, with validity intervals.

    Most bars have only a few rows and need a single window. Skewed keys with more than
    ``copies_per_task`` rows are range-partitioned by load time.
    """
    closes = stocks.filter(is_finite(F.col("close"))).select(
        *BAR_KEY, "loaded_at", "close"
    )
    regular_df, skewed_df = split_by_size(
        closes, BAR_KEY, F.count("*"), copies_per_task
    )
    versions = _versions_by_bar(regular_df)
    if skewed_df is not None:
        versions = versions.unionByName(_versions_by_range(skewed_df))
    return versions.select(
        *BAR_KEY,
        F.col("row_no").cast("int").alias("version_no"),
        "close",
        F.col("loaded_at").alias("valid_from"),
        F.col("following.loaded_at").alias("valid_to"),
    )


def _versions_by_bar(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*BAR_KEY).orderBy("loaded_at", F.desc("close"))

    def filter_changes(input_df: DataFrame, column: str) -> DataFrame:
        is_changed = ~F.col(column).eqNullSafe(F.lag(column).over(window))
        return input_df.withColumn("is_new", is_changed).filter("is_new").drop("is_new")

    return filter_changes(filter_changes(df, "loaded_at"), "close").withColumns(
        {
            "row_no": F.row_number().over(window),
            "following": F.lead(F.struct("loaded_at")).over(window),
        }
    )


def _versions_by_range(df: DataFrame) -> DataFrame:
    series = Series(BAR_KEY, ["loaded_at"], "chunk")
    closes = df.groupBy(*BAR_KEY, "loaded_at").agg(F.max("close").alias("close"))
    lagged = series.with_previous(series.cut_into_ranges(closes), "close")
    changes = lagged.filter("close IS DISTINCT FROM previous.close").drop("previous")
    return series.numbered(materialized(changes)).drop("chunk")
