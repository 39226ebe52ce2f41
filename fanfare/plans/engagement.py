"""Reports on activity over time: retention, conversion, active customers and load delays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.score import (
    DEFAULT_SCORE_MODEL,
    ScoreModel,
    is_engagement,
    is_purchase,
)
from fanfare.functions.times import (
    MICROS_PER_SECOND,
    instant,
    midnight,
    month_starts,
    ceil_to_utc_day,
    to_micros,
    utc_day,
    utc_month,
)
from fanfare.operators.ordered import max_before, with_window_measures
from fanfare.operators.quantiles import exact_quantiles
from fanfare.plans.currency import with_usd
from fanfare.plans.revenue import total_usd
from fanfare.plans.scores import customer_activity_as_of


def cohort_retention(
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute monthly retention by customer creation month, including months with no activity."""
    months = month_starts(first_month, last_month)
    cohort_month = F.col("cohort_month")
    activity_month = F.col("activity_month")
    customer_cohorts = customers.select(
        "customer_id", utc_month(F.col("created_at")).alias("cohort_month")
    )
    month_spine = (
        customer_cohorts.groupBy(cohort_month)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("activity_month", F.explode(F.lit(months)))
        .filter(activity_month >= cohort_month)
    )
    cohort_activity = (
        with_usd(activity, rates)
        .groupBy("customer_id", utc_month(F.col("order_ts")).alias("activity_month"))
        .agg(F.sum(F.when(is_purchase(), F.col("usd"))).alias("usd"))
        .filter(activity_month.between(months[0], months[-1]))
        .join(customer_cohorts, "customer_id")
        .groupBy(cohort_month, activity_month)
        .agg(
            F.count("*").alias("active_customers"),
            F.count("usd").alias("buyers"),
            total_usd(),
        )
    )
    measures = ["active_customers", "buyers", "usd"]
    months_since = (
        (F.year(activity_month) - F.year(cohort_month)) * 12
        + F.month(activity_month)
        - F.month(cohort_month)
    )
    return (
        month_spine.join(cohort_activity, ["cohort_month", "activity_month"], "left")
        .fillna(0, measures)
        .select(
            cohort_month,
            activity_month,
            months_since.alias("months_since"),
            "cohort_size",
            *measures,
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def engagement_conversion(
    activity: DataFrame, conversion_window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count engagements followed by a purchase within `conversion_window`, with the mean delay."""
    events = activity.select(
        "customer_id",
        "order_ts",
        "activity_type",
        "channel",
        F.hash("order_id").alias("tie_break"),
    )
    # In reverse time order, the next purchase is the closest preceding one. Purchases with the
    # same timestamp sort after the engagement, so they are excluded.
    negated_ts = -F.unix_micros("order_ts")
    events_with_next_purchase = with_window_measures(
        events.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        [negated_ts, is_purchase(), "tie_break"],
        keys_like=events,
        next_purchase=max_before(F.when(is_purchase(), negated_ts)),
    )
    wait_micros = negated_ts - F.col("next_purchase")
    is_converted = wait_micros <= to_micros(conversion_window)
    return (
        events_with_next_purchase.filter(is_engagement())
        .groupBy(
            utc_month(F.col("order_ts")).alias("month"), "activity_type", "channel"
        )
        .agg(
            F.count("*").alias("engagements"),
            F.count_if(is_converted).alias("converted"),
            (F.avg(F.when(is_converted, wait_micros)) / MICROS_PER_SECOND).alias(
                "mean_wait_seconds"
            ),
        )
    )


def rolling_active_customers(
    customers: DataFrame,
    activity: DataFrame,
    first_day: date,
    last_day: date,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Compute exact rolling counts of active, engaged and buying customers per day and country.

    Each activity counts its customer for an interval of days. With overlaps removed, an interval
    adds +1 on its first day and -1 after its last, and a running sum gives the distinct counts.
    """
    lookback_days = {
        "active_90d": F.lit(model.activity_days),
        "engaged_90d": F.when(is_engagement(), model.activity_days),
        "buyers_180d": F.when(is_purchase(), model.spend_days),
    }
    lookback_start = first_day - timedelta(
        days=max(model.activity_days, model.spend_days)
    )
    activity_in_range = customer_activity_as_of(activity, midnight(last_day)).filter(
        F.col("order_ts") >= instant(midnight(lookback_start))
    )
    customer_countries = customers.filter(F.col("country").isNotNull()).select(
        "customer_id", "country"
    )
    start, stop = (F.greatest(bound, F.lit(first_day)) for bound in ("start", "stop"))
    boundary_deltas = F.stack(F.lit(2), start, F.lit(1), stop, F.lit(-1))
    deltas = (
        _active_intervals(activity_in_range, lookback_days)
        .join(customer_countries, "customer_id")
        .select("country", "measure", boundary_deltas.alias("as_of_day", "step"))
        .filter(F.col("as_of_day") <= last_day)
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit((last_day - first_day).days)))
    date_spine = (
        customer_countries.select("country")
        .distinct()
        .select("country", day_offsets.alias("offset"))
        .select("country", F.date_add(F.lit(first_day), "offset").alias("as_of_day"))
    )
    cumulative_window = Window.partitionBy("country").orderBy("as_of_day")
    delta_by_measure = {
        name: F.when(F.col("measure") == name, F.col("step")).otherwise(0)
        for name in lookback_days
    }
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of_day", "country")
        .agg(*(F.sum(delta).alias(name) for name, delta in delta_by_measure.items()))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in lookback_days}
        )
    )


def late_arrivals(
    activity: DataFrame, late_threshold: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compute late-arrival counts and exact load delay quantiles (seconds) per month and channel."""
    group_cols = ["month", "channel"]
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    delays = activity.select(
        "order_id",
        utc_month(F.col("order_ts")).alias("month"),
        "channel",
        (F.unix_micros("created_at") - F.unix_micros("order_ts")).alias("delay"),
    )
    is_late = F.col("delay") > to_micros(late_threshold)
    return exact_quantiles(
        delays, group_cols, "delay", "order_id", percentiles, late=is_late
    ).select(
        *group_cols,
        F.col("size").alias("activities"),
        "late",
        *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
    )


def _active_intervals(
    activity: DataFrame, lookback_days: dict[str, Column]
) -> DataFrame:
    """Return the [`start`, `stop`) day intervals in which each customer counts toward a measure."""
    measures = (
        F.struct(F.lit(name).alias("measure"), days.alias("days"))
        for name, days in lookback_days.items()
    )
    order_ts, days = F.col("order_ts"), F.col("days")
    # Intervals that start within one lookback period all overlap, so merge them before the
    # shuffle. This leaves only a few rows per customer per year.
    merged_intervals = (
        activity.select("customer_id", order_ts, F.inline(F.array(*measures)))
        .filter(days.isNotNull())
        .groupBy(
            "customer_id",
            "measure",
            F.floor(F.unix_date(utc_day(order_ts)) / days).alias("block"),
        )
        .agg(
            ceil_to_utc_day(F.min(order_ts)).alias("start"),
            F.date_add(utc_day(F.max(order_ts)), F.max(days) + 1).alias("stop"),
        )
    )
    interval_window = Window.partitionBy("customer_id", "measure").orderBy("block")
    return merged_intervals.withColumn(
        "start", F.greatest("start", F.lag("stop").over(interval_window))
    )
