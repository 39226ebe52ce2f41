"""Compute customer fan scores from recency, frequency, spend and engagement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel, as_columns
from fanfare.functions.times import instant, to_micros
from fanfare.plans.currency import with_usd

IDENTITY_COLUMNS = ("customer_id", "first_name", "last_name", "email", "country")
# The score and its input measures, excluding the four component scores.
SCORE_COLUMNS = (
    "recency_days",
    "freq_90d",
    "monetary_usd_180",
    "engage_90d",
    "fan_score",
)


def customer_activity_as_of(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return the activity at or before `as_of`, excluding guest activity."""
    return activity.filter(
        F.col("customer_id").isNotNull() & (F.col("order_ts") <= instant(as_of))
    )


def activity_measures(
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Aggregate last activity time, frequency, engagement and spend per customer with activity.

    All four are computed in one scan. Partial aggregation reduces each customer to one row per
    task before the shuffle, so hot keys do not cause skew. `activity` may be a streaming DataFrame.
    """
    activity_usd = with_usd(customer_activity_as_of(activity, as_of), rates)
    return activity_usd.groupBy("customer_id").agg(
        *as_columns(model.measures(to_micros(as_of)))
    )


def with_scores(
    measures: DataFrame, as_of: datetime | str, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Add the score and its components. `as_of` is a datetime or the name of a timestamp column."""
    as_of_micros = (
        f"unix_micros({as_of})" if isinstance(as_of, str) else to_micros(as_of)
    )
    return measures.withColumns(
        {name: F.expr(sql) for name, sql in model.scores(as_of_micros).items()}
    )


def score_customers(
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Add scores and `last_activity` (null if there is no activity) to `customers`."""
    measures = activity_measures(activity, rates, as_of, model)
    return with_scores(customers.join(measures, "customer_id", "left"), as_of, model)


def fan_scores(
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Return each customer's published score row: identity, measures, components and score."""
    scored = score_customers(customers, activity, rates, as_of, model)
    return scored.select(*IDENTITY_COLUMNS, *model.scores(0))
