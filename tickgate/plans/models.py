"""Plans that train models on the stored bars and apply them."""

from pyspark.sql import DataFrame, SparkSession

from tickgate.ingest.messages import decode_bars
from tickgate.models import anomalies, next_bar, segments
from tickgate.plans.run import PlanRun
from tickgate.schemas import BAR_KEY, PRICES


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bar's price range, holding out the last three days from training."""
    examples = next_bar.build_training_examples(PlanRun(spark, data_dir).clean_bars())
    return next_bar.forecast_ranges(examples, next_bar.fit_range_model(examples))


def spike_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bar's risk of a 1% move, holding out the last three days from training."""
    examples = next_bar.build_training_examples(PlanRun(spark, data_dir).clean_bars())
    return next_bar.spike_risks(examples, next_bar.fit_spike_model(examples))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by price level, price range and trading activity."""
    return segments.cluster_symbols(
        segments.compute_symbol_features(PlanRun(spark, data_dir).clean_bars())
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bar in the topic against a per-symbol baseline fitted on the stored bars."""
    run = PlanRun(spark, data_dir)
    bars = decode_bars(run.messages())
    incoming_bars = bars.select("partition_id", "message_offset", *BAR_KEY, *PRICES)
    return anomalies.score_bars(
        incoming_bars, anomalies.fit_baselines(run.clean_bars())
    )
