"""Cluster symbols by trading behaviour, so that similar ones can share dashboards and settings."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.analytics.bars import bar_day
from tickgate.functions.prices import bar_range
from tickgate.workspace import materialized, run_concurrently

FEATURES = ("log_price", "avg_range", "bars_per_day")


def compute_symbol_features(bars: DataFrame) -> DataFrame:
    """Compute each symbol's price level, average range and trading activity from clean bars."""
    return bars.groupBy("symbol").agg(
        F.log(F.avg("close")).alias("log_price"),
        F.avg(bar_range()).alias("avg_range"),
        (F.count("*") / F.count_distinct(bar_day())).alias("bars_per_day"),
    )


def cluster_symbols(
    features_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised, non-constant features.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used.
    """
    features_df = materialized(features_df)
    feature_stats = features_df.agg(
        *[
            F.when(F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name)))
            for name in FEATURES
        ]
    ).first()
    scaled_cols = [
        (F.col(name) - stats[0]) / stats[1]
        for name, stats in zip(FEATURES, feature_stats)
        if stats
    ]
    if not scaled_cols:
        return features_df.withColumn("cluster_no", F.lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    params = {
        "k": n_clusters,
        "maxIter": 100,
        "tol": 1e-3,
        "predictionCol": "cluster_no",
    }
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, vectors_df) for seed in range(n_init)
    ]
    models = run_concurrently(features_df.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")
