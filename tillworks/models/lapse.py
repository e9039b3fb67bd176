"""Lapse (churn) prediction: which members will make no purchase in the coming weeks.

The model is a logistic regression trained only on data before the cutoff. It uses point-in-time
member snapshots from a few earlier dates, whose outcome windows are complete by the cutoff.
"""

import warnings
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tillworks.functions import times
from tillworks.plans.tiers import filter_attributable_rows
from tillworks.session import materialize
from tillworks.sources.dataset import read_table

# Round for reproducibility: the last bits of floating-point sums depend on task completion order.
_ROUNDING_DIGITS = 6
_RECENT_DAYS = 56


def predict_lapse_probabilities(
    tier_df: DataFrame, cutoff: date, window_days: int = 28
) -> DataFrame:
    """Predict each party's probability of no purchase in the ``window_days`` from ``cutoff`` (UTC).

    ``lapsed`` is the actual outcome, included for evaluation and never used in training.
    """
    probability = _fit_lapse_model(tier_df, cutoff, window_days)
    return _build_snapshots(tier_df, cutoff, [0], window_days).select(
        "party_id", "days_idle", "lapsed", probability.alias("lapse_probability")
    )


def _build_snapshots(
    tier_df: DataFrame, cutoff: date, lookback_days: list[int], window_days: int
) -> DataFrame:
    """Build each party's features and label as of each of ``lookback_days`` before the cutoff."""
    age = datediff(lit(cutoff), "day") - col("days_back")
    past_age = when(age > 0, age)
    return (
        filter_attributable_rows(tier_df)
        .select("party_id", times.utc_date("loyalty_event_time").alias("day"))
        .distinct()
        .withColumn("days_back", explode(lit(lookback_days)))
        .groupBy("party_id", "days_back")
        .agg(
            F.min(past_age).alias("days_idle"),
            F.max(past_age).alias("days_known"),
            count(past_age).alias("visits"),
            count_if(past_age <= _RECENT_DAYS).alias("recent_visits"),
            (count_if(age.between(1 - window_days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("visits") > 0)
    )


def _fit_lapse_model(tier_df: DataFrame, cutoff: date, window_days: int) -> Column:
    """Fit the model and return the lapse probability as an expression over snapshot columns.

    If the history is too short to contain both classes over full windows, the window is halved
    until it does, and a lapse is modelled as consecutive lapses over the shorter window. If even a
    one-day window lacks a class, this warns and returns the smoothed base rate for every party.
    """
    days = window_days
    while True:
        lookback_days = sorted({days, days * 3 // 2, days * 2})
        examples = materialize(_build_snapshots(tier_df, cutoff, lookback_days, days))
        num_lapsed, num_examples = examples.select(
            count_if("lapsed"), count("*")
        ).first()
        if 0 < num_lapsed < num_examples:
            return _fit_logistic_regression(examples) ** (window_days / days)
        if days == 1:
            warnings.warn(
                "the history shows only one outcome, so no lapse model can be fitted"
            )
            return lit((num_lapsed + 1) / (num_examples + 2))
        days //= 2


def _fit_logistic_regression(examples: DataFrame) -> Column:
    features = [
        log1p(name) for name in ("days_idle", "days_known", "visits", "recent_visits")
    ]
    train_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
    weights = model.coefficients.toArray().round(_ROUNDING_DIGITS).tolist()
    log_odds = round(model.intercept, _ROUNDING_DIGITS) + sum(
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-log_odds))


def member_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 5)
) -> DataFrame:
    """Predict each member's probability of no purchase in the four weeks from the cutoff."""
    return predict_lapse_probabilities(
        read_table(spark, data_dir, "tier_archive"), cutoff
    )
