"""Keyed tables maintained by upserts. Only new or changed rows are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.bars import LOAD_ORDER, PRICE_ORDER
from tickgate.functions.times import parse_time
from tickgate.operators.rows import keep_max_per_key
from tickgate.schemas import BAR_KEY, PRICES
from tickgate.sources.tables import KeyedTable
from tickgate.workspace import materialized

KEYED_BAR_SCHEMA = (
    f"symbol string, date string, {schemas.PRICE_COLUMNS_DDL}, action string, "
    f"stored struct<{schemas.PRICE_COLUMNS_DDL}>"
)
STOCK_DIMENSION_SCHEMA = f"{schemas.LISTING_SCHEMA}, inferred boolean, tracked boolean, first_day date, last_day date"

_MASTER_DATA_COLUMNS = ("company", "venue", "sector", "industry_id")


class KeyedBars:
    """Bars keyed by symbol and date. A refetched bar updates its row instead of duplicating it.

    ``stored`` holds the prices of the bar's latest version in the store. ``action`` is 'inserted'
    if there is no stored version, 'updated' if the prices differ, and 'unchanged' otherwise. The
    table is partitioned by day, and a merge reads and writes only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        epoch_day = F.zeroifnull(F.unix_date(parse_time(F.col("date")).cast("date")))
        self.table = KeyedTable(spark, path, KEYED_BAR_SCHEMA, BAR_KEY, part=epoch_day)

    def fill(self, stocks: DataFrame) -> None:
        """Upsert each bar's latest stored version, unless it has already been synced."""
        latest = keep_max_per_key(
            stocks.select(*BAR_KEY, *LOAD_ORDER), BAR_KEY, LOAD_ORDER
        )
        latest = latest.withColumns(
            {"stored": F.struct(*PRICES), "action": F.lit("unchanged")}
        )
        self.table.upsert(
            latest.join(self.table.read(), [*BAR_KEY, "stored"], "left_anti")
        )

    def merge(self, bars: DataFrame) -> None:
        """Upsert each bar's prices from its latest batch, including nulls."""
        order_by = ["batch_id", *PRICE_ORDER]
        changes = materialized(
            keep_max_per_key(bars.select(*BAR_KEY, *order_by), BAR_KEY, order_by)
        )
        # Filter to the changed keys first so that a small merge doesn't shuffle entire partitions.
        existing = self.table.read_groups(changes, BAR_KEY)
        existing = existing.select(*BAR_KEY, "stored", F.struct(*PRICES).alias("held"))
        action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("stored") == F.struct(*PRICES), "unchanged")
            .otherwise("updated")
        )
        self.table.upsert(
            changes.join(existing, list(BAR_KEY), "left")
            .filter(~F.col("held").eqNullSafe(F.struct(*PRICES)))
            .withColumn("action", action)
        )


class StockDimension:
    """Master data for every listed, tracked or stored symbol.

    A symbol that appears only in the allow-list or the store gets an ``inferred`` row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, STOCK_DIMENSION_SCHEMA, ["symbol"])

    def fill(self, listings: DataFrame) -> None:
        """Upsert new or changed listings. Rows for delisted symbols are retained."""
        existing = (
            self.table.read()
            .withColumn("held", F.struct(*_MASTER_DATA_COLUMNS))
            .drop(*_MASTER_DATA_COLUMNS)
        )
        self.table.upsert(
            listings.join(existing, "symbol", "left")
            .filter(
                F.col("inferred")
                | ~F.col("held").eqNullSafe(F.struct(*_MASTER_DATA_COLUMNS))
            )
            .withColumn("inferred", F.lit(False))
            .fillna({"tracked": False})
        )

    def merge(self, allow_list: DataFrame, stocks: DataFrame) -> None:
        """Sync ``tracked`` with the full allow-list and extend date ranges to cover ``stocks``."""
        day = parse_time(F.col("date")).cast("date").alias("day")
        occurrences = stocks.select("symbol", day).unionByName(
            allow_list.select("symbol", F.lit(True).alias("allowed")),
            allowMissingColumns=True,
        )
        symbol_summary = occurrences.groupBy("symbol").agg(
            F.bool_or("allowed").alias("allowed"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
        updates = {
            "inferred": F.coalesce("inferred", F.lit(True)),
            "tracked": F.col("allowed").isNotNull(),
            "first_day": F.least("first_day", "earliest"),
            "last_day": F.greatest("last_day", "latest"),
        }
        new_values = F.struct(*[value.alias(name) for name, value in updates.items()])
        self.table.upsert(
            self.table.read()
            .join(symbol_summary, "symbol", "full")
            .filter(~new_values.eqNullSafe(F.struct(*updates)))
            .withColumns(updates)
        )
