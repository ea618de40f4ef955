"""Return correlations and clustering of symbols within each industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.analytics.bars import bar_returns
from tickgate.functions.times import BAR_SECONDS, epoch_seconds
from tickgate.operators.components import connected_components
from tickgate.operators.correlation import compute_correlation_matrices
from tickgate.operators.rows import join_lookup


def industry_correlations(
    bars: DataFrame, listings: DataFrame, min_overlap: int = 30
) -> DataFrame:
    """Correlate returns of same-industry symbols that share at least ``min_overlap`` timestamps."""
    second = epoch_seconds(F.col("bar_time"))
    # Off-grid bars form separate segments, which caps each segment at one week's 2,016 points.
    phase = F.pmod(second, F.lit(BAR_SECONDS)).alias("phase")
    point = F.struct(second.alias("time"), F.col("bar_return").alias("value"))
    segments = (
        bar_returns(bars)
        .groupBy(F.col("symbol").alias("member"), "week", phase)
        .agg(F.collect_list(point).alias("points"))
        .withColumn("stretch", F.col("week") + F.col("phase"))
    )
    members = listings.selectExpr(
        "symbol AS member", "industry_id AS group_id"
    ).dropna()
    return (
        compute_correlation_matrices(segments, members)
        .filter(F.col("shared") >= min_overlap)
        .selectExpr(
            "member_a AS symbol_a",
            "member_b AS symbol_b",
            "group_id AS industry_id",
            "shared AS shared_returns",
            "correlation",
        )
    )


def cluster_correlated_symbols(
    bars: DataFrame, listings: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Return each symbol's connected component in the correlation graph, and the component's size.

    Each component is labelled with its minimum symbol. Symbols with no edges are singletons.
    """
    edges = industry_correlations(bars, listings).filter(
        F.col("correlation") >= min_correlation
    )
    components = connected_components(edges, "symbol_a", "symbol_b")
    with_sizes = join_lookup(
        components, components.groupBy("root").count(), "root", "inner"
    )
    symbols = bars.select("symbol").distinct()
    return symbols.join(
        with_sizes.withColumnRenamed("node", "symbol"), "symbol", "left"
    ).select(
        "symbol",
        F.coalesce("root", "symbol").alias("group_symbol"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
    )
