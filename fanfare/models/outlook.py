"""Customer churn and spend predictions for the 90 days after a cutoff.

Both models train on earlier cutoffs whose 90-day horizon is fully observed. The training set has
one example per customer at each of the latest `training_cutoffs` such dates, 30 days apart, with
features computed from all history up to that date. Activity after the prediction cutoff is used
only to report actual outcomes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel, is_purchase
from fanfare.functions.times import MICROS_PER_DAY, floor_divide, instant, to_micros
from fanfare.models.regression import (
    fit_probability,
    fit_expected_value,
    fit_least_squares,
)
from fanfare.plans.currency import with_usd
from fanfare.plans.revenue import total_usd
from fanfare.plans.scores import activity_measures, customer_activity_as_of, with_scores
from fanfare.sources.storage import materialize

# History is aggregated into 30-day periods, counted back from the cutoff.
_PERIOD_DAYS = 30
_HORIZON_PERIODS = 3
HORIZON = timedelta(days=_PERIOD_DAYS * _HORIZON_PERIODS)
TRAINING_CUTOFFS = 4
_LOOKBACK_PERIODS = (1, 3, 6, 12)

_FEATURE_COLUMNS = [
    *(
        f"{measure}_{periods}"
        for measure in ("activities", "purchases")
        for periods in _LOOKBACK_PERIODS
    ),
    "active_periods",
    "silence",
    "log_silence",
    "log_tenure",
    "has_bought",
    "typical_purchase",
]
# Cap predicted ln(1 + USD) so the prediction stays finite for any feature values.
_MAX_LOG_USD = 40.0


def predict_churn_risk(
    activity: DataFrame,
    rates: DataFrame,
    cutoff: datetime,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Return each recently active customer's churn `risk` and actual outcome (`lapsed`)."""
    active = _build_examples(activity, rates, cutoff, training_cutoffs).filter(
        "is_active"
    )
    risk = fit_probability(
        active.filter("periods_ago > 0"),
        _FEATURE_COLUMNS,
        F.col("later_activities") == 0,
    )
    return (
        active.filter("periods_ago = 0")
        .join(_compute_outcomes(activity, rates, cutoff), "customer_id", "left")
        .select("customer_id", risk.alias("risk"), F.isnull("usd").alias("lapsed"))
    )


def predict_future_spend(
    activity: DataFrame,
    rates: DataFrame,
    cutoff: datetime,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Return each existing customer's predicted and actual spend over the next 90 days.

    Uses a two-part model on a log scale: the probability of any spend, multiplied by the expected
    ln(1 + USD) among customers who spend.
    """
    examples = _build_examples(activity, rates, cutoff, training_cutoffs)
    train_df = examples.filter("periods_ago > 0")
    has_spend = F.col("later_usd") > 0
    conditional_log_usd = fit_expected_value(
        train_df.filter(has_spend), _FEATURE_COLUMNS, F.log1p("later_usd")
    )
    expected_log_usd = (
        fit_probability(train_df, _FEATURE_COLUMNS, has_spend) * conditional_log_usd
    )
    predicted = F.expm1(
        F.least(F.greatest(expected_log_usd, F.lit(0.0)), F.lit(_MAX_LOG_USD))
    )
    return (
        examples.filter("periods_ago = 0")
        .join(_compute_outcomes(activity, rates, cutoff), "customer_id", "left")
        .select(
            "customer_id",
            predicted.alias("predicted_usd"),
            F.coalesce("usd", F.lit(0)).alias("actual_usd"),
        )
    )


def learned_score_weights(
    activity: DataFrame,
    rates: DataFrame,
    cutoff: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Fit score component weights to a target of 100 for a purchase in the horizon, else 0."""
    scored = with_scores(
        activity_measures(activity, rates, cutoff, model), cutoff, model
    )
    with_outcomes = scored.join(
        _compute_outcomes(activity, rates, cutoff), "customer_id", "left"
    )
    train_df = with_outcomes.withColumn(
        "target", F.when(F.col("purchases") > 0, 100.0).otherwise(0.0)
    )
    learned, count = fit_least_squares(train_df, list(model.weights), "target")
    terms = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(weight).alias("learned_weight"),
            F.lit(current).alias("current_weight"),
            F.lit(count).cast("long").alias("examples"),
        )
        for (term, current), weight in zip(
            {**model.weights, "intercept": 0}.items(), learned
        )
    )
    return activity.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*terms))
    )


def _compute_outcomes(
    activity: DataFrame, rates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate `purchases` and `usd` for each customer with any activity in the horizon."""
    horizon_activity = customer_activity_as_of(activity, cutoff + HORIZON).filter(
        F.col("order_ts") > instant(cutoff)
    )
    return (
        with_usd(horizon_activity, rates)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_purchase()).alias("purchases"),
            total_usd(F.when(is_purchase(), F.col("usd"))),
        )
    )


def _build_examples(
    activity: DataFrame, rates: DataFrame, cutoff: datetime, training_cutoffs: int
) -> DataFrame:
    """Build features and `later_*` labels per customer and cutoff, indexed by `periods_ago`."""
    age_micros = to_micros(cutoff) - F.unix_micros("order_ts")
    cutoff_offsets = [0, *range(_HORIZON_PERIODS, _HORIZON_PERIODS + training_cutoffs)]
    usd = F.when(is_purchase(), F.greatest("usd", F.lit(0)))
    period_totals = (
        with_usd(customer_activity_as_of(activity, cutoff), rates)
        .groupBy(
            "customer_id",
            floor_divide(age_micros, _PERIOD_DAYS * MICROS_PER_DAY).alias("period"),
        )
        .agg(
            F.count("*").alias("activities"),
            F.count(usd).alias("purchases"),
            F.sum(usd).alias("usd"),
            # Sum integer thousandths so the result does not depend on row order.
            F.sum((F.log1p(usd) * 1000).cast("long")).alias("log_usd"),
            F.min(age_micros).alias("newest"),
            F.max(age_micros).alias("oldest"),
        )
        .withColumn("periods_ago", F.explode(F.lit(cutoff_offsets)))
    )
    period_lag = F.col("period") - F.col("periods_ago")
    in_history = period_lag >= 0
    in_horizon = period_lag.between(-_HORIZON_PERIODS, -1)

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    def micros_since(name: str) -> Column:
        return F.when(
            in_history,
            F.col(name) - F.col("periods_ago") * (_PERIOD_DAYS * MICROS_PER_DAY),
        )

    recency = F.min(micros_since("newest"))
    purchases = sum_if("purchases", in_history)
    mean_log_usd = (
        sum_if("log_usd", in_history) / F.greatest(purchases, F.lit(1)) / 1000
    )
    examples = period_totals.groupBy("customer_id", "periods_ago").agg(
        *(
            F.log1p(sum_if(measure, period_lag.between(0, lookback - 1))).alias(
                f"{measure}_{lookback}"
            )
            for measure in ("activities", "purchases")
            for lookback in _LOOKBACK_PERIODS
        ),
        F.count_if(period_lag.between(0, 5)).alias("active_periods"),
        (recency / to_micros(HORIZON)).alias("silence"),
        F.log1p(recency / MICROS_PER_DAY).alias("log_silence"),
        F.log1p(F.max(micros_since("oldest")) / MICROS_PER_DAY).alias("log_tenure"),
        F.signum(purchases).alias("has_bought"),
        mean_log_usd.alias("typical_purchase"),
        (recency <= to_micros(HORIZON)).alias("is_active"),
        sum_if("activities", in_horizon).alias("later_activities"),
        sum_if("usd", in_horizon).cast("double").alias("later_usd"),
    )
    return materialize(examples.filter(F.col("silence").isNotNull()))
