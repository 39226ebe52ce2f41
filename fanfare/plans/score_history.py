"""Compute point-in-time scores for many timestamps in one pass over the activity.

An activity changes its customer's measures at most three times: when it occurs, when it expires
from the activity window, and when it expires from the spend window. The measures at any time are
the cumulative sum of these deltas, so no range join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.score import (
    DEFAULT_SCORE_MODEL,
    USD_TYPE,
    ScoreModel,
    is_engagement,
    is_purchase,
)
from fanfare.functions.times import (
    MICROS_PER_DAY,
    instant,
    midnight,
    ceil_to_utc_day,
    add_duration,
    to_micros,
    utc_day,
)
from fanfare.operators.ordered import max_before, running_sum, with_window_measures
from fanfare.plans.currency import with_usd
from fanfare.plans.scores import SCORE_COLUMNS, customer_activity_as_of, with_scores

# Measures computed by summing deltas, with their SQL types.
ADDITIVE_MEASURE_TYPES = {
    "freq_90d": "BIGINT",
    "monetary_usd_180": USD_TYPE,
    "engage_90d": "BIGINT",
}


def measure_deltas(
    activity: DataFrame, rates: DataFrame, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Expand each activity into measure deltas that apply from `effective_at` onward.

    `last_activity` is set only on the delta for the activity itself, not on its expiry deltas.
    """
    order_ts = F.col("order_ts")
    engagement = is_engagement().cast("int")
    usd = F.col("usd")
    spend = F.when(is_purchase(), usd)
    null = F.lit(None)

    def build_delta(
        effective_at: Column, last_activity: Column, *amounts: Column
    ) -> Column:
        fields = (
            amount.alias(name) for name, amount in zip(ADDITIVE_MEASURE_TYPES, amounts)
        )
        return F.struct(
            effective_at.alias("effective_at"),
            last_activity.alias("last_activity"),
            *fields,
        )

    def get_expiry(days: int) -> Column:
        return add_duration(order_ts, timedelta(days=days, microseconds=1))

    deltas = F.array(
        build_delta(order_ts, order_ts, F.lit(1), spend, engagement),
        build_delta(
            get_expiry(model.activity_days), null, F.lit(-1), null, -engagement
        ),
        build_delta(
            F.when(is_purchase(), get_expiry(model.spend_days)), null, null, -usd, null
        ),
    )
    return (
        with_usd(activity.filter(F.col("customer_id").isNotNull()), rates)
        .select("customer_id", "order_id", F.inline(deltas))
        .filter(F.col("effective_at").isNotNull())
    )


def aggregate_measures(
    measures: DataFrame, *group_keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate measures or their deltas by `group_keys`, along with any `extra_aggs`."""
    aggs = _measure_aggregates() | extra_aggs
    return measures.groupBy(*group_keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def score_accumulated(
    totals: DataFrame, as_of_column: str, model: ScoreModel
) -> DataFrame:
    """Score cumulative deltas. Measures are null before the first activity, then default to 0."""
    has_activity = F.col("last_activity").isNotNull()
    measures = {
        name: F.when(has_activity, F.coalesce(name, F.lit(0)))
        for name in ADDITIVE_MEASURE_TYPES
    }
    return with_scores(totals.withColumns(measures), as_of_column, model)


def score_snapshots(
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    days: Sequence[date],
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Compute scores at the start of each day in `days` for the customers created by then."""
    if not days:
        raise ValueError("give at least one day")
    snapshot_times = [instant(midnight(day)) for day in sorted(set(days))]
    first_affected_snapshot = F.coalesce(
        *(F.when(F.col("effective_at") <= ts, ts) for ts in snapshot_times)
    )
    deltas = (
        measure_deltas(
            customer_activity_as_of(activity, midnight(max(days))), rates, model
        )
        .filter(F.col("effective_at") <= snapshot_times[-1])
        .withColumn("as_of", first_affected_snapshot)
    )
    date_spine = (
        customers.select(
            "customer_id",
            "created_at",
            F.explode(F.array(*snapshot_times)).alias("as_of"),
        )
        .filter(F.col("created_at") <= F.col("as_of"))
        .withColumn("is_wanted", F.lit(True))
    )
    events = deltas.unionByName(date_spine, allowMissingColumns=True)
    totals = _running_totals(
        aggregate_measures(events, "customer_id", "as_of", is_wanted=F.max("is_wanted"))
    )
    scored = score_accumulated(totals.filter("is_wanted"), "as_of", model)
    return scored.select(
        utc_day(F.col("as_of")).alias("score_date"), "customer_id", *SCORE_COLUMNS
    )


def fan_movement(
    snapshots: DataFrame,
    customers: DataFrame,
    first_day: date,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Break down each country's change in fans between consecutive snapshots, after `first_day`."""
    is_fan = model.is_fan()
    was_fan = F.col("was_fan")
    customer_window = Window.partitionBy("customer_id").orderBy("score_date")
    countries = customers.filter(F.col("country").isNotNull()).select(
        "customer_id", "country"
    )
    return (
        snapshots.withColumn("was_fan", F.lag(is_fan).over(customer_window))
        .filter(F.col("score_date") > first_day)
        .join(countries, "customer_id")
        .groupBy("score_date", "country")
        .agg(
            F.count_if(was_fan).alias("fans_before"),
            F.count_if(is_fan & was_fan.isNull()).alias("joined"),
            F.count_if(is_fan & ~was_fan).alias("gained"),
            F.count_if(was_fan & ~is_fan).alias("lost"),
            F.count_if(is_fan).alias("fans_after"),
        )
    )


def fan_expiry(
    activity: DataFrame,
    rates: DataFrame,
    day: date,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Project when each active fan at the start of `day` loses fan status without new activity.

    An inactive customer's score can only decrease. It is evaluated on each day that an activity
    expires from a lookback window. Between those days only recency changes, and it decays linearly,
    which gives the day the threshold is crossed to within rounding error.
    """
    as_of = midnight(day)
    lookback_days = max(model.activity_days, model.spend_days, model.recency_days) + 1
    recent_activity = customer_activity_as_of(activity, as_of).filter(
        F.col("order_ts") >= instant(as_of - timedelta(days=lookback_days))
    )
    days_ahead = F.greatest(
        F.date_diff(ceil_to_utc_day(F.col("effective_at")), F.lit(day)), F.lit(0)
    )
    daily_deltas = aggregate_measures(
        measure_deltas(recent_activity, rates, model),
        "customer_id",
        days_ahead.alias("days_left"),
    )
    days_left = F.col("days_left")
    is_fan = model.is_fan()
    projected_ts = F.timestamp_micros(days_left * MICROS_PER_DAY + to_micros(as_of))
    state = F.struct("days_left", "fan_score", "last_activity", *ADDITIVE_MEASURE_TYPES)
    last_fan_states = (
        score_accumulated(
            _running_totals(daily_deltas.withColumn("as_of", projected_ts)),
            "as_of",
            model,
        )
        .groupBy("customer_id")
        .agg(
            F.min_by("fan_score", days_left).alias("score_now"),
            F.max(F.when(is_fan, state)).alias("still_a_fan"),
            F.min(F.when(~is_fan, days_left)).alias("next_step"),
        )
        .filter(model.is_fan("score_now"))
        .select("customer_id", "score_now", "next_step", "still_a_fan.*")
    )

    days_per_point = model.recency_days / (model.recency_weight or math.inf)
    days_to_threshold = F.floor(
        (F.col("fan_score") - model.fan_threshold) * days_per_point
    ).cast("int")
    candidate_offsets = F.sequence(
        days_to_threshold, days_to_threshold + math.ceil(days_per_point / 100) + 2
    )
    candidates = last_fan_states.withColumn(
        "wait", F.explode(candidate_offsets)
    ).withColumn("days_left", days_left + F.col("wait"))
    return (
        with_scores(candidates.withColumn("as_of", projected_ts), "as_of", model)
        .groupBy("customer_id", "score_now")
        .agg(F.min(F.least("next_step", F.when(~is_fan, days_left))).alias("days_left"))
        .withColumnRenamed("score_now", "fan_score")
        .withColumn("expires_on", F.date_add(F.lit(day), "days_left"))
    )


def score_at_purchase(
    activity: DataFrame, rates: DataFrame, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Return each purchase with the customer's score immediately before it."""
    is_activity = F.col("last_activity").isNotNull()
    is_lookup = F.col("asks")
    is_purchase_event = is_activity & F.col("monetary_usd_180").isNotNull()
    lookup_flags = F.when(is_purchase_event, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    # Within a timestamp, sort expiries first, then score lookups for purchases, then new activity.
    sort_priority = F.when(is_lookup, 1).when(is_activity, 2).otherwise(0)
    tie_break = F.hash("order_id").alias("tie_break")
    delta_columns = {
        name: F.when(~is_lookup, F.col(name))
        for name in ("last_activity", *ADDITIVE_MEASURE_TYPES)
    }
    timeline = (
        measure_deltas(activity, rates, model)
        .select("*", tie_break, F.explode(lookup_flags).alias("asks"))
        .withColumns(
            {
                "turn": sort_priority,
                "order_id": F.when(is_lookup, F.col("order_id")),
                **delta_columns,
            }
        )
    )
    sort_keys = (
        F.struct(
            add_duration(
                F.col("order_ts"), timedelta(days=days, microseconds=days > 0)
            ).alias("at"),
            F.lit(priority).alias("turn"),
        )
        for days, priority in (
            (0, 1),
            (0, 2),
            (model.activity_days, 0),
            (model.spend_days, 0),
        )
    )
    approx_keys = activity.select(
        "customer_id", tie_break, F.inline(F.array(*sort_keys))
    )
    totals = with_window_measures(
        timeline,
        ["customer_id"],
        ["effective_at", "turn", "tie_break"],
        keys_like=approx_keys.withColumnRenamed("at", "effective_at"),
        last_activity=max_before(F.col("last_activity")),
        **{
            name: running_sum(F.col(name), data_type)
            for name, data_type in ADDITIVE_MEASURE_TYPES.items()
        },
    )
    purchase_measures = totals.filter("asks").withColumnRenamed(
        "effective_at", "order_ts"
    )
    scored = score_accumulated(purchase_measures, "order_ts", model)
    return scored.select("order_id", "customer_id", "order_ts", *SCORE_COLUMNS)


def _measure_aggregates() -> dict[str, Column]:
    return {
        "last_activity": F.max("last_activity"),
        **{name: F.sum(name) for name in ADDITIVE_MEASURE_TYPES},
    }


def _running_totals(daily_deltas: DataFrame) -> DataFrame:
    """Compute running totals per customer, ordered by `as_of`.

    A plain window is sufficient because each customer has at most one row per day.
    """
    running_window = Window.partitionBy("customer_id").orderBy("as_of")
    return daily_deltas.withColumns(
        {name: agg.over(running_window) for name, agg in _measure_aggregates().items()}
    )
