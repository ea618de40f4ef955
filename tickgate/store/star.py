"""A star schema with price and average fact tables and stock, date and time dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate import schemas
from tickgate.analytics.averages import average_prices
from tickgate.analytics.bars import bar_day
from tickgate.functions.times import format_time_of_day, second_of_day
from tickgate.schemas import PRICES
from tickgate.sources.tables import Table
from tickgate.workspace import run_concurrently

PRICE_FACT_SCHEMA = (
    f"symbol string, time_id bigint, {schemas.PRICE_COLUMNS_DDL}, date_id bigint"
)
DATE_DIMENSION_SCHEMA = (
    "date_id bigint, bar_day date, iso_year int, iso_week int, iso_weekday int"
)
TIME_DIMENSION_SCHEMA = "time_id bigint, time_of_day string"


class StarSchema:
    """Two fact tables and three dimension tables stored under one directory.

    Keys are deterministic: ``date_id`` is yyyyMMdd and ``time_id`` is the second of the day. They
    are therefore stable across runs, and loading facts requires no dimension lookup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.prices = Table(
            spark, f"{path}/fact_stock_prices", PRICE_FACT_SCHEMA, ["date_id"]
        )
        self.averages = Table(
            spark, f"{path}/fact_stock_analytics", schemas.ANALYTICS_SCHEMA
        )
        self.dimensions = {
            "symbol": Table(spark, f"{path}/dim_stock", schemas.LISTING_SCHEMA),
            "date_id": Table(spark, f"{path}/dim_date", DATE_DIMENSION_SCHEMA),
            "time_id": Table(spark, f"{path}/dim_time", TIME_DIMENSION_SCHEMA),
        }

    def rebuild(self, bars: DataFrame, listings: DataFrame) -> None:
        """Rebuild and verify all tables from clean bars. Unlisted symbols get null attributes."""
        day = bar_day()
        date_id = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
        time_id = second_of_day(F.col("bar_time"))
        self.prices.replace(bars.withColumns({"date_id": date_id, "time_id": time_id}))
        facts = self.prices.read()
        run_concurrently(
            facts.sparkSession,
            lambda: self.averages.replace(average_prices(facts)),
            lambda: self.dimensions["date_id"].replace(_build_date_dimension(facts)),
            lambda: self.dimensions["time_id"].replace(_build_time_dimension(facts)),
        )
        traded_symbols = self.averages.read().select("symbol")
        self.dimensions["symbol"].replace(
            listings.join(traded_symbols, "symbol", "full")
        )
        self.verify()

    def verify(self) -> None:
        """Raise unless every price fact matches exactly one row in each dimension."""
        facts, violations = self.prices.read(), []
        for key, dimension in self.dimensions.items():
            keys_df = facts.select(key, F.lit(True).alias("is_fact")).unionByName(
                dimension.read().select(key, F.lit(False).alias("is_fact"))
            )
            is_invalid = F.bool_or("is_fact") & (F.count_if(~F.col("is_fact")) != 1)
            invalid_df = (
                keys_df.groupBy(key).agg(is_invalid.alias("faulty")).filter("faulty")
            )
            violations.append(invalid_df.select(F.format_string(f"{key} %s", key)))
        if violation := reduce(DataFrame.union, violations).first():
            raise ValueError(
                f"Facts with {violation[0]} don't find exactly one dimension row"
            )

    def read(self) -> DataFrame:
        """Return the price facts joined with their dimension attributes."""
        facts = self.prices.read()
        for key, dimension in self.dimensions.items():
            facts = facts.join(dimension.read(), key)
        calendar_columns = ("iso_year", "iso_week", "iso_weekday", "date_id", "time_id")
        return facts.select(
            "symbol",
            "bar_day",
            "time_of_day",
            *PRICES,
            "company",
            "sector",
            *calendar_columns,
        )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    day = F.expr("make_date(date_id div 10000, date_id div 100 % 100, date_id % 100)")
    date_ids = facts.select("date_id").distinct()
    return date_ids.withColumns(
        {
            "bar_day": day,
            "iso_year": F.extract(F.lit("YEAROFWEEK"), day),
            "iso_week": F.weekofyear(day),
            "iso_weekday": F.weekday(day) + 1,
        }
    )


def _build_time_dimension(facts: DataFrame) -> DataFrame:
    time_ids = facts.select("time_id").distinct()
    return time_ids.withColumn("time_of_day", format_time_of_day(F.col("time_id")))
