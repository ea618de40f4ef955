"""Predict the range and spike probability of a symbol's next bar from its earlier bars.

Volatility clusters and has intraday seasonality, so both models are linear in the logs of recent
ranges and moves, and in time-of-day features. Each model is shared by all symbols, since the
features capture each symbol's level. The last days are held out to measure generalisation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgate.analytics.bars import BAR_SERIES, bar_day, with_previous_bar
from tickgate.functions.prices import bar_range, relative_change
from tickgate.functions.times import DAY_SECONDS, second_of_day
from tickgate.workspace import materialized

TEST_DAYS = 3
SPIKE_MOVE = 0.01

# Rolling means over a symbol's earlier bars: name -> (source column, window size in bars).
ROLLING_MEANS = {
    "range_1": ("log_range", 1),
    "range_4": ("log_range", 4),
    "range_12": ("log_range", 12),
    "range_36": ("log_range", 36),
    "move_4": ("log_move", 4),
    "move_36": ("log_move", 36),
}

# Use differences because overlapping means are nearly collinear, which slows down training.
# The Fourier terms model the peaks at market open and close.
FEATURES = (
    "range_36",
    "range_12 - range_36",
    "range_4 - range_12",
    "range_1 - range_4",
    "move_36 - range_36",
    "move_4 - range_4",
    *[
        f"{trig_fn}({frequency} * clock_angle)"
        for frequency in (3, 7)
        for trig_fn in ("sin", "cos")
    ],
)

# Added to avoid log(0), so that a flat bar is treated as having very low volatility.
_LOG_EPSILON = 2e-4
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights, applied as a plain column expression."""

    intercept: float
    weights: Sequence[float] = ()

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of ``FEATURES``."""
        terms = [
            F.expr(feature) * weight for feature, weight in zip(FEATURES, self.weights)
        ]
        return sum(terms, F.lit(self.intercept))


def build_training_examples(
    bars: DataFrame, test_days: int = TEST_DAYS, spike_threshold: float = SPIKE_MOVE
) -> DataFrame:
    """Return clean bars that have a bar five minutes earlier, with features and ``is_test``.

    The features include ``ROLLING_MEANS``. To avoid leakage, none uses a price from the bar's own
    time or later.
    """

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        def cumulative_sum(name: str, lag: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, -lag)
            return F.coalesce(F.sum(name).over(frame), F.lit(0.0))

        def rolling_mean(name: str, window_size: int) -> Column:
            # Unlike a sliding frame, subtracting cumulative sums costs the same at any window size.
            count = F.least(F.row_number().over(window) - 1, F.lit(window_size))
            return F.try_divide(
                cumulative_sum(name, 1) - cumulative_sum(name, window_size + 1), count
            ).cast("float")

        return {
            name: rolling_mean(*definition)
            for name, definition in ROLLING_MEANS.items()
        }

    metrics_df = bars.select(
        "symbol",
        "bar_time",
        "close",
        bar_range().alias("range"),
        _log_magnitude(bar_range()).alias("log_range"),
        _log_magnitude(relative_change(F.col("open"), F.col("close"))).alias(
            "log_move"
        ),
    )
    lagged_df = with_previous_bar(metrics_df, "close", "range")
    max_lookback = max(window_size for _, window_size in ROLLING_MEANS.values())
    features_df = materialized(
        BAR_SERIES.look_back(lagged_df, max_lookback, build_rolling_means).drop(
            "week", "log_range", "log_move"
        )
    )
    day_no = F.unix_date(bar_day()).alias("day_no")
    holdout_days = (
        features_df.select(day_no).distinct().orderBy(F.desc("day_no")).take(test_days)
    )
    return features_df.filter(F.col("previous_close").isNotNull()).withColumns(
        {
            "is_spike": F.abs(relative_change(F.col("previous_close"), F.col("close")))
            >= spike_threshold,
            "is_test": day_no.isin([row.day_no for row in holdout_days]),
            "clock_angle": second_of_day(F.col("bar_time")) * (math.tau / DAY_SECONDS),
        }
    )


def fit_range_model(examples: DataFrame) -> LinearModel:
    """Fit a linear regression for the log range on the training split.

    This targets the median range, which minimises absolute error and is robust to bad prints.
    If the ranges don't vary, fall back to the first feature, the recent typical range.
    """
    training_df = _select_training_set(examples, _log_magnitude(F.col("range")))
    if not training_df.agg(F.min("label") < F.max("label")).first()[0]:
        return LinearModel(0.0, [1.0])
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def fit_spike_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression for the log odds of a spike on the training split.

    If either class is missing, return an intercept-only model of the smoothed base rate.
    """
    training_df = _select_training_set(examples, F.col("is_spike").cast("double"))
    n_positive, n_negative = training_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_positive or not n_negative:
        return LinearModel(math.log((n_positive + 0.5) / (n_negative + 0.5)))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=40, tol=1e-4).fit(
        training_df
    )
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())


def forecast_ranges(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's ``predicted_range`` along with its actual and previous range."""
    return examples.select(
        "symbol",
        "bar_time",
        "is_test",
        F.col("range").alias("actual_range"),
        "previous_range",
        F.greatest(_finite_exp(model.score()) - _LOG_EPSILON, F.lit(0.0)).alias(
            "predicted_range"
        ),
    )


def spike_risks(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each example's ``spike_probability`` along with its ``is_spike`` label."""
    probability = 1 / (1 + _finite_exp(-model.score()))
    return examples.select(
        "symbol",
        "bar_time",
        "is_test",
        "is_spike",
        probability.alias("spike_probability"),
    )


def _select_training_set(examples: DataFrame, label: Column) -> DataFrame:
    features = array_to_vector(F.array(*map(F.expr, FEATURES))).alias("features")
    return examples.filter("NOT is_test").select(features, label.alias("label"))


def _log_magnitude(ratio: Column) -> Column:
    return F.log(F.abs(ratio) + _LOG_EPSILON)


def _finite_exp(exponent: Column) -> Column:
    return F.exp(F.least(exponent, F.lit(700.0)))
