"""Sensitivity of fan scores to exchange rates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import (
    DEFAULT_SCORE_MODEL,
    USD_TYPE,
    ScoreModel,
    as_columns,
    is_purchase,
)
from fanfare.functions.times import instant, add_duration, to_micros
from fanfare.plans.currency import with_usd
from fanfare.plans.scores import activity_measures, customer_activity_as_of, with_scores


def rate_change_impact(
    activity: DataFrame,
    old_rates: DataFrame,
    new_rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Compute old and new scores, in one scan, for customers whose spend changes at `new_rates`."""
    at_new_rates = with_usd(customer_activity_as_of(activity, as_of), new_rates)
    at_both_rates = with_usd(
        at_new_rates.withColumnRenamed("usd", "new_usd").drop("rate_to_usd"), old_rates
    )
    new_spend = F.sum(F.when(_counts_as_spend(as_of, model), F.col("new_usd")))
    measures = at_both_rates.groupBy("customer_id").agg(
        *as_columns(model.measures(to_micros(as_of))), new_spend.alias("new_usd")
    )
    was_fan = model.is_fan("old_score")
    is_fan = model.is_fan("new_score")
    fan_change = (
        F.when(is_fan & ~was_fan, "gained")
        .when(was_fan & ~is_fan, "lost")
        .otherwise("none")
    )
    return _rescore(
        measures.filter("monetary_usd_180 != new_usd"), as_of, model
    ).select(
        "customer_id",
        "old_usd",
        "new_usd",
        "old_score",
        "new_score",
        fan_change.alias("fan_change"),
    )


def unrated_exposure(
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """For each currency with no rate, report scored spend and fans whose status depends on it."""
    purchases = customer_activity_as_of(activity, as_of).filter(
        _counts_as_spend(as_of, model)
    )
    exposures = (
        with_usd(purchases, rates)
        .filter(F.isnull("rate_to_usd"))
        .groupBy("customer_id", "currency")
        .agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("amount"))
        .join(activity_measures(activity, rates, as_of, model), "customer_id")
        .withColumn(
            "new_usd", (F.col("monetary_usd_180") - F.col("amount")).cast(USD_TYPE)
        )
    )
    is_fan = model.is_fan("old_score")
    return (
        _rescore(exposures, as_of, model)
        .groupBy("currency")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("customers"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.count_if(is_fan).alias("fans"),
            F.count_if(is_fan & ~model.is_fan("new_score")).alias("dependent_fans"),
        )
    )


def _counts_as_spend(as_of: datetime, model: ScoreModel) -> Column:
    window_start = add_duration(instant(as_of), -timedelta(days=model.spend_days))
    return is_purchase() & (F.col("order_ts") >= window_start)


def _rescore(measures: DataFrame, as_of: datetime, model: ScoreModel) -> DataFrame:
    """Add the baseline `old_usd` and `old_score`, and a `new_score` using `new_usd` as spend."""
    old_scores = with_scores(measures, as_of, model).withColumnsRenamed(
        {"monetary_usd_180": "old_usd", "fan_score": "old_score"}
    )
    new_scores = with_scores(
        old_scores.withColumn("monetary_usd_180", F.col("new_usd")), as_of, model
    )
    return new_scores.withColumnRenamed("fan_score", "new_score")
