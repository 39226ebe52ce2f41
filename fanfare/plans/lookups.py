"""Point and batch lookups of customer profiles and scores by customer id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel
from fanfare.functions.times import format_iso_timestamp
from fanfare.operators.ordered import top_per_group
from fanfare.operators.skew import lookup_join, prefilter
from fanfare.plans.scores import fan_scores
from fanfare.sources.schemas import ACTIVITY_ATTRIBUTES, CUSTOMER_ATTRIBUTES

PROFILE_ACTIVITIES = 5

# The error response for an unknown customer, by lookup kind.
NOT_FOUND_STATUS = 404
NOT_FOUND_DETAILS = {"profile": "customer not found", "score": "fan score not found"}


class NotFound(LookupError):
    """Raised when a point lookup references an unknown customer."""


def customer_fields() -> list[Column]:
    """Return the customer response columns: no audit timestamps, and `dob` as a string."""
    formatted = {"dob": F.col("dob").cast("string")}
    return [
        formatted.get(n, F.col(n)).alias(n)
        for n in ("customer_id", *CUSTOMER_ATTRIBUTES)
    ]


def activity_fields() -> list[Column]:
    """Return the activity response columns: no load time, an ISO timestamp and the amount as a double."""
    formatted = {
        "order_ts": format_iso_timestamp(F.col("order_ts")),
        "total_amount": F.col("total_amount").cast("double"),
    }
    return [
        formatted.get(n, F.col(n)).alias(n) for n in ("order_id", *ACTIVITY_ATTRIBUTES)
    ]


def newest_first() -> list[Column]:
    return [F.desc("order_ts"), F.asc("order_id")]


def filter_by_customer(df: DataFrame, customer_id: str) -> DataFrame:
    """Filter to one customer. For scores and profiles, the predicate is pushed down to the scans."""
    return df.filter(F.col("customer_id") == customer_id)


def last_activities(activity: DataFrame, limit: int = PROFILE_ACTIVITIES) -> DataFrame:
    """Return each customer's latest `limit` activities, with a 1-based `position`."""
    customer_activity = activity.filter(F.col("customer_id").isNotNull())
    return top_per_group(
        customer_activity, ["customer_id"], newest_first(), limit, "position"
    )


def customer_profiles(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each `customer_id` with its `profile` struct and `last_5_activities` array."""
    entry = F.struct("position", F.struct(*activity_fields()).alias("activity"))
    recent_activity = (
        last_activities(activity)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(entry))["activity"].alias("recent"))
    )
    return customers.join(recent_activity, "customer_id", "left").select(
        "customer_id",
        F.struct(*customer_fields()).alias("profile"),
        F.coalesce("recent", F.array()).alias("last_5_activities"),
    )


def find_profile(
    customer_id: str | None, customers: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one customer's profile, or raise `NotFound`."""
    _require_customer(customers, customer_id, "profile")
    return filter_by_customer(customer_profiles(customers, activity), customer_id).drop(
        "customer_id"
    )


def find_score(
    customer_id: str | None,
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Return one customer's score row, or raise `NotFound`."""
    _require_customer(customers, customer_id, "score")
    return filter_by_customer(
        fan_scores(customers, activity, rates, as_of, model), customer_id
    )


def not_found_responses(lookups: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a not-found response of each `kind` for every request with no matching customer."""
    (known_ids,) = _prefilter_by_lookups(lookups, customers.select("customer_id"))
    unmatched = lookup_join(
        lookups, known_ids, "customer_id", "left_anti", spread_by="request_id"
    )
    details = F.create_map(
        *(F.lit(text) for entry in NOT_FOUND_DETAILS.items() for text in entry)
    )
    return unmatched.select("*", F.explode(details).alias("kind", "detail")).select(
        "request_id",
        "kind",
        "customer_id",
        F.lit(NOT_FOUND_STATUS).alias("status"),
        "detail",
    )


def run_profile_lookups(
    lookups: DataFrame, customers: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the profile for each request that matches a stored customer."""
    profiles = customer_profiles(*_prefilter_by_lookups(lookups, customers, activity))
    return _join_lookup_results(lookups, profiles).drop("customer_id")


def run_score_lookups(
    lookups: DataFrame,
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Return the score row for each request that matches a stored customer."""
    return _join_lookup_results(
        lookups,
        fan_scores(
            *_prefilter_by_lookups(lookups, customers, activity), rates, as_of, model
        ),
    )


def _require_customer(customers: DataFrame, customer_id: str | None, kind: str) -> None:
    if filter_by_customer(customers, customer_id).isEmpty():
        raise NotFound(NOT_FOUND_DETAILS[kind])


def _prefilter_by_lookups(lookups: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    return [prefilter(table, lookups.select("customer_id")) for table in tables]


def _join_lookup_results(lookups: DataFrame, results: DataFrame) -> DataFrame:
    matched = lookup_join(lookups, results, "customer_id", spread_by="request_id")
    return matched.select("request_id", *results.columns)
