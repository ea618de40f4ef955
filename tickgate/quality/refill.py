"""Backfill gaps in the stored time series from landed quote responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.functions.times import BAR_SECONDS, epoch_seconds, from_epoch_seconds
from tickgate.ingest.messages import delivery_id
from tickgate.ingest.quotes import FETCH_ORDER, sendable_bars
from tickgate.operators.rows import keep_max_per_key, join_lookup
from tickgate.quality.feed_audits import find_bar_gaps
from tickgate.quality.gate import QualityGate
from tickgate.schemas import BAR_KEY, PRICES
from tickgate.workspace import materialized


def find_missing_bars(stocks: DataFrame) -> DataFrame:
    """Return the ``symbol`` and ``date`` of each five-minute timestamp within a gap."""
    start, end = (epoch_seconds(F.col(bound)) for bound in ("gap_start", "gap_end"))
    timestamps = F.sequence(start, end, F.lit(BAR_SECONDS).cast("bigint"))
    missing = find_bar_gaps(stocks).select(
        "symbol", F.explode(timestamps).alias("mark")
    )
    return missing.select(
        "symbol", from_epoch_seconds(F.col("mark")).cast("string").alias("date")
    )


def get_backfill_bars(
    responses: DataFrame, stocks: DataFrame, gate: QualityGate
) -> DataFrame:
    """Return the latest fetched version of each bar missing from ``stocks``, ready to append.

    Backfill bars from the same response form a batch and must pass ``gate`` together. Stored bars
    are excluded, so the backfill is idempotent: rerunning it after the append returns no rows.
    """
    candidates = join_lookup(
        sendable_bars(responses), find_missing_bars(stocks), BAR_KEY, "left_semi"
    )
    backfill_bars = keep_max_per_key(candidates, BAR_KEY, FETCH_ORDER).select(
        delivery_id().alias("id"),
        *BAR_KEY,
        *[F.col(price).cast("float") for price in PRICES],
        F.col("response_id").alias("batch_id"),
    )
    return gate.admitted(materialized(backfill_bars))
