"""Audits of the append-only store: column profiling, duplicates and source reconciliation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgate.functions.prices import is_finite
from tickgate.ingest.quotes import FETCH_ORDER, sendable_bars
from tickgate.operators.rows import keep_max_per_key
from tickgate.schemas import BAR_FIELDS, BAR_KEY, PRICES

# Replaces null in price comparisons. It is too small to collide with any 32-bit price.
_MISSING_PRICE_SENTINEL = 1e-300


def profile_columns(bars: DataFrame) -> DataFrame:
    """Profile bar columns in one scan: nulls, exact distinct counts, lengths and finite ranges."""

    def to_column_struct(name: str) -> Column:
        text, price = (
            (F.lit(None), F.col(name)) if name in PRICES else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            price.cast("float").alias("price"),
        )

    value_counts = (
        bars.select(F.inline(F.array(*map(to_column_struct, BAR_FIELDS))))
        .groupBy("column_name", "text", "price")
        .agg(F.count("*").alias("rows"))
    )
    is_null = F.col("text").isNull() & F.col("price").isNull()
    finite_price = F.when(is_finite(F.col("price")), F.col("price"))
    profiles = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
        F.min(finite_price).alias("min_value"),
        F.max(finite_price).alias("max_value"),
    )
    # Report every column even when the table is empty.
    columns = bars.sparkSession.tvf.explode(F.lit(list(BAR_FIELDS))).toDF("column_name")
    return columns.join(profiles, "column_name", "left").fillna(
        0, ["total_rows", "null_rows", "distinct_values"]
    )


def count_duplicate_loads(stocks: DataFrame) -> DataFrame:
    """Count replayed rows (same id), refetched rows (new id) and conflicting bars per symbol."""
    null_safe_prices = {
        p: F.coalesce(F.col(p).cast("double"), F.lit(_MISSING_PRICE_SENTINEL))
        for p in PRICES
    }
    per_id = stocks.groupBy(*BAR_KEY, "id").agg(
        F.count("*").alias("rows"),
        *[
            F.min(value).alias(f"min_{price}")
            for price, value in null_safe_prices.items()
        ],
        *[
            F.max(value).alias(f"max_{price}")
            for price, value in null_safe_prices.items()
        ],
    )
    price_conflicts = [
        F.min(f"min_{price}") != F.max(f"max_{price}") for price in PRICES
    ]
    per_bar = per_id.groupBy(*BAR_KEY).agg(
        F.sum("rows").alias("copies"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("rows") - 1).otherwise(0)).alias(
            "replays"
        ),
        reduce(operator.or_, price_conflicts).alias("conflicting"),
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("copies").alias("total_rows"),
        F.count("*").alias("bars"),
        F.sum("replays").alias("replayed_rows"),
        F.sum(F.col("copies") - 1 - F.col("replays")).alias("refetched_rows"),
        F.count_if("conflicting").alias("conflicting_bars"),
        F.max("copies").alias("max_copies"),
    )


def reconcile(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count dates per symbol whose latest fetched and stored closes match, differ or are absent."""
    fetched = sendable_bars(responses).select(
        *BAR_KEY, *FETCH_ORDER, F.col("close").cast("float").alias("fetched")
    )
    stored = stocks.select(*BAR_KEY, "loaded_at", F.col("close").alias("stored"))
    joined = keep_max_per_key(fetched, BAR_KEY, FETCH_ORDER).join(
        keep_max_per_key(stored, BAR_KEY, ["loaded_at", "stored"]),
        list(BAR_KEY),
        "full",
    )
    return joined.groupBy("symbol").agg(
        F.count_if(F.col("fetched") == F.col("stored")).alias("matching"),
        F.count_if(F.col("fetched") != F.col("stored")).alias("differing"),
        F.count_if(F.col("stored").isNull()).alias("only_fetched"),
        F.count_if(F.col("fetched").isNull()).alias("only_stored"),
    )
