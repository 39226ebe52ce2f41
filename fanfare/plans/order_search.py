"""Search for the latest activity by customer, time range and activity type."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.times import MICROS_PER_DAY, floor_divide, from_micros, instant
from fanfare.operators.ordered import running_sum, with_window_measures
from fanfare.operators.skew import lookup_join, prefilter
from fanfare.plans.lookups import activity_fields, newest_first
from fanfare.sources.schemas import ACTIVITY_ATTRIBUTES
from fanfare.sources.storage import materialize

MAX_RESULTS = 1000

# A search is scoped by customer and activity type. An empty string matches any value.
_SCOPE_COLUMNS = ["scope_customer", "scope_type"]
_WILDCARD = ""
_UNBOUNDED = 2**62
_MAX_PUSHDOWN_RANGES = 8


def filter_orders(
    activity: DataFrame,
    customer_id: str | None = None,
    from_ts: datetime | None = None,
    to_ts: datetime | None = None,
    activity_type: str | None = None,
) -> DataFrame:
    """Return the activity matching all given filters. Both time bounds are inclusive."""
    for name, value in (("customer_id", customer_id), ("activity_type", activity_type)):
        if value:
            activity = activity.filter(F.col(name) == value)
    order_ts = F.col("order_ts")
    return activity.filter(
        order_ts.between(
            instant(from_ts) if from_ts else order_ts,
            instant(to_ts) if to_ts else order_ts,
        )
    )


def latest_orders(activity: DataFrame, limit: int = MAX_RESULTS) -> DataFrame:
    """Return the latest `limit` activity rows, newest first, in the public output schema."""
    return activity.orderBy(*newest_first()).limit(limit).select(*activity_fields())


def run_order_searches(
    searches: DataFrame, activity: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the latest `limit` matches for each search, with a 1-based `position`.

    Joining searches to all their matches would multiply the busiest customer's rows by the number
    of searches for that customer. Instead, rows are numbered once per scope, newest first. Each
    search finds its offset in that order from the end of its time range, then joins to the two
    blocks of `limit` rows that contain its results.
    """
    requests = searches.select(
        "request_id",
        F.coalesce("customer_id", F.lit(_WILDCARD)).alias("scope_customer"),
        F.coalesce("activity_type", F.lit(_WILDCARD)).alias("scope_type"),
        F.coalesce(F.unix_micros("from_ts"), F.lit(-_UNBOUNDED)).alias("earliest"),
        F.coalesce(F.unix_micros("to_ts"), F.lit(_UNBOUNDED)).alias("time"),
    ).filter(F.col("earliest") <= F.col("time"))
    candidates = _rows_in_scope(activity, requests, limit)
    timeline = materialize(candidates.unionByName(requests, allowMissingColumns=True))
    is_activity = F.col("order_id").isNotNull()
    numbered = materialize(
        with_window_measures(
            timeline,
            _SCOPE_COLUMNS,
            [-F.col("time"), "order_id", "request_id"],
            number=running_sum(is_activity.cast("int")),
        )
    )
    activity_rows = numbered.filter(is_activity).drop("request_id", "earliest")
    request_offsets = numbered.filter(~is_activity).selectExpr(
        "request_id",
        *_SCOPE_COLUMNS,
        "earliest",
        "number AS skipped",
        f"explode(array(number DIV {limit}, number DIV {limit} + 1)) AS block",
    )
    blocks = activity_rows.withColumn("block", floor_divide(F.col("number") - 1, limit))
    return (
        lookup_join(
            request_offsets, blocks, [*_SCOPE_COLUMNS, "block"], spread_by="request_id"
        )
        .withColumn("position", (F.col("number") - F.col("skipped")).cast("int"))
        .filter(
            F.col("position").between(1, limit) & (F.col("time") >= F.col("earliest"))
        )
        .select("request_id", "position", *activity_fields())
    )


def _rows_in_scope(activity: DataFrame, requests: DataFrame, limit: int) -> DataFrame:
    """Return the candidate activity rows, repeated once for each search scope they match."""
    is_any_customer = F.col("scope_customer") == _WILDCARD
    requested_customers = requests.filter(~is_any_customer).selectExpr(
        "scope_customer AS customer_id"
    )
    customer_activity = prefilter(
        activity.filter(F.col("customer_id") != _WILDCARD), requested_customers
    )
    wildcard_activity = activity.filter(
        _day_filter(
            _find_days_to_scan(activity, requests.filter(is_any_customer), limit)
        )
    )
    scoped = customer_activity.withColumn(
        "scope_customer", F.col("customer_id")
    ).unionByName(wildcard_activity.withColumn("scope_customer", F.lit(_WILDCARD)))
    candidates = scoped.select(
        "order_id",
        *ACTIVITY_ATTRIBUTES,
        F.unix_micros("order_ts").alias("time"),
        "scope_customer",
        _explode_scope_types(),
    )
    return prefilter(candidates, requests.select(*_SCOPE_COLUMNS))


def _find_days_to_scan(
    activity: DataFrame, requests: DataFrame, limit: int
) -> list[int]:
    """Return the epoch days that all-customer searches must scan for their latest `limit` matches.

    Without this pruning, a single such search would sort the whole table. The collected list is
    bounded by the number of calendar days.
    """
    daily_counts = (
        activity.groupBy(
            "activity_type", _epoch_day(F.unix_micros("order_ts")).alias("day")
        )
        .count()
        .select("day", "count", _explode_scope_types())
        .groupBy("scope_type", "day")
        .agg(F.sum("count").alias("count"))
    )
    first_day, last_day = (_epoch_day(F.col(name)) for name in ("earliest", "time"))
    periods = requests.select(
        "scope_type", first_day.alias("first"), last_day.alias("last")
    ).distinct()
    later_days_window = (
        Window.partitionBy(*periods.columns)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The last day may be partly outside the time range, so its rows are not guaranteed to match.
    guaranteed_matches = F.sum(
        F.when(F.col("day") < F.col("last"), F.col("count"))
    ).over(later_days_window)
    days_to_scan = (
        periods.join(daily_counts, "scope_type")
        .filter("day BETWEEN first AND last")
        .withColumn("newer", F.coalesce(guaranteed_matches, F.lit(0)))
        .filter(F.col("newer") < limit)
    )
    return sorted(days_to_scan.agg(F.collect_set("day")).first()[0])


def _day_filter(days: list[int]) -> Column:
    """Build a filter for the given epoch days, with a few covering ranges for predicate pushdown."""
    if not days:
        return F.lit(False)
    largest_gaps = nlargest(
        _MAX_PUSHDOWN_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0]
    )
    bounds = [days[0], *chain.from_iterable(sorted(largest_gaps)), days[-1]]
    range_filters = (
        F.col("order_ts").between(
            from_micros(first_day * MICROS_PER_DAY),
            from_micros((last_day + 1) * MICROS_PER_DAY - 1),
        )
        for first_day, last_day in batched(bounds, 2)
    )
    return reduce(or_, range_filters) & _epoch_day(F.unix_micros("order_ts")).isin(days)


def _explode_scope_types() -> Column:
    return F.explode(F.array("activity_type", F.lit(_WILDCARD))).alias("scope_type")


def _epoch_day(micros: Column) -> Column:
    return floor_divide(micros, MICROS_PER_DAY)
