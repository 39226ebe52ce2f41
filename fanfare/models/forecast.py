"""Forecast daily activity per country from its trend and weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.times import instant, midnight, utc_day
from fanfare.sources.storage import materialize


def forecast_activity(
    customers: DataFrame,
    activity: DataFrame,
    start_date: date,
    days: int = 28,
    half_life_weeks: float = 7,
    pooling: int = 2500,
) -> DataFrame:
    """Return the `forecast` and `actual` activity count per country and day from `start_date`.

    A linear trend is fitted to all historical weekly totals, with weights that halve every
    `half_life_weeks`, and each weekly forecast is allocated by weekday share. Trend and seasonality
    estimates are noisy for small countries, so both are shrunk towards the global estimates with a
    prior weight of `pooling` activities.
    """
    if min(days, half_life_weeks, pooling) < 1:
        raise ValueError("days, half_life_weeks and pooling must be at least 1")
    daily_df = materialize(
        _count_daily_activity(customers, activity, start_date + timedelta(days=days))
    )
    day_offset = F.date_diff("day", F.lit(start_date))
    age_weeks = -1 - F.floor(day_offset / 7)
    ages = np.arange(max(daily_df.agg(F.max(age_weeks)).first()[0] or 0, 0) + 1)
    weights = 0.5 ** (ages / half_life_weeks)
    mean_age = float(np.average(ages, weights=weights))
    variance = float(np.average((ages - mean_age) ** 2, weights=weights))
    # Centre the weeks on their weighted mean, where the trend line equals the mean weekly total.
    centred_week = mean_age - age_weeks
    recent = F.col("recent")
    moments = {
        "total": recent,
        "tilt": recent * centred_week,
        **{
            f"weekday_{d}": F.when(F.weekday("day") == d, recent).otherwise(0)
            for d in range(7)
        },
    }
    moment_aggs = [F.sum(value).alias(name) for name, value in moments.items()]
    weighted_count = _cap_outliers(F.col("actual")) * F.pow(
        0.5, age_weeks / half_life_weeks
    )
    history_df = daily_df.filter(day_offset < 0).withColumn("recent", weighted_count)
    global_moments = history_df.agg(*moment_aggs).first()

    def pooled_ratio(name: str) -> Column:
        prior = (
            global_moments[name] / global_moments.total if global_moments.total else 0.0
        )
        return (F.col(name) + pooling * prior) / (F.col("total") + pooling)

    growth = pooled_ratio("tilt") / (variance or 1.0)
    weekly_total = (
        F.col("total")
        / float(weights.sum())
        * F.greatest(1 + growth * centred_week, F.lit(0.0))
    )
    weekday_share = F.array(*(pooled_ratio(f"weekday_{d}") for d in range(7)))[
        F.weekday("day")
    ]
    return (
        history_df.groupBy("country")
        .agg(*moment_aggs)
        .withColumn(
            "day",
            F.explode(F.lit([start_date + timedelta(days=d) for d in range(days)])),
        )
        .join(daily_df, ["country", "day"], "left")
        .select(
            "country",
            F.col("day").alias("forecast_day"),
            (weekly_total * weekday_share).alias("forecast"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
        )
    )


def _cap_outliers(count: Column) -> Column:
    """Cap counts at about twice the weekday's rolling median, so outliers cannot skew the trend."""
    weekday_window = Window.partitionBy("country", F.weekday("day")).orderBy("day")
    rolling_median = F.percentile(count, 0.5).over(weekday_window.rowsBetween(-4, 4))
    # Small counts can double by chance, so allow three extra Poisson standard deviations.
    return F.least(count, F.ceil(2 * rolling_median + 3 * F.sqrt(rolling_median)))


def _count_daily_activity(
    customers: DataFrame, activity: DataFrame, end_date: date
) -> DataFrame:
    country_df = customers.filter(F.col("country").isNotNull()).select(
        "customer_id", "country"
    )
    return (
        activity.filter(F.col("order_ts") < instant(midnight(end_date)))
        .groupBy("customer_id", utc_day(F.col("order_ts")).alias("day"))
        .count()
        .join(country_df, "customer_id")
        .groupBy("country", "day")
        .agg(F.sum("count").alias("actual"))
    )
