"""Approximate aggregations using mergeable sketches, for metrics that are costly to compute exactly."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.score import is_purchase
from fanfare.functions.times import utc_month
from fanfare.operators.skew import lookup_join
from fanfare.plans.currency import with_usd

# A theta sketch keeps the 2^13 smallest hashes: at most 64 kB, with a standard error of 1.1%.
# Unlike HyperLogLog, its estimate does not depend on row order.
SKETCH_BITS = 13
SKETCH_SCHEMA = "country STRING, month DATE, activities BIGINT, sketch BINARY"

# The maximum error of a frequent-items sketch is this factor * row count / items tracked.
_SKETCH_ERROR_FACTOR = 3.5


def monthly_customer_sketches(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the activity count and a theta sketch of customer ids per country and month."""
    customer_countries = customers.filter(F.col("country").isNotNull()).select(
        "customer_id", "country"
    )
    return (
        activity.groupBy("customer_id", utc_month(F.col("order_ts")).alias("month"))
        .count()
        .join(customer_countries, "customer_id")
        .groupBy("country", "month")
        .agg(
            F.sum("count").alias("activities"),
            F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
    )


def active_customer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customers from the sketches."""
    month_window = Window.partitionBy("country").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    frame_starts = {
        "customers_month": 0,
        "customers_3_months": -2,
        "customers_to_date": Window.unboundedPreceding,
    }
    sketch_union = F.theta_union_agg("sketch", SKETCH_BITS)
    estimates = (
        F.theta_sketch_estimate(
            sketch_union.over(month_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return sketches.select("country", "month", "activities", *estimates)


def purchase_quantiles(
    customers: DataFrame, activity: DataFrame, rates: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate USD purchase percentiles per country and channel, with rank error 1/`accuracy`."""
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    purchases = activity.filter(is_purchase())
    with_country = lookup_join(
        with_usd(purchases, rates),
        customers.select("customer_id", "country"),
        "customer_id",
        "left",
        spread_by="order_id",
        keys_like=purchases,
    )
    values = F.percentile_approx(
        F.col("usd").cast("double"), list(quantiles.values()), accuracy
    )
    return with_country.groupBy("country", "channel").agg(
        F.count("*").alias("purchases"),
        *(values[index].alias(name) for index, name in enumerate(quantiles)),
    )


def heavy_hitter_customers(
    activity: DataFrame, share: float = 0.005, error: float = 0.002
) -> DataFrame:
    """Return customers with at least `share` of a month's activity, and none below `share - error`.

    Each task keeps one frequent-items sketch per month, whose size depends only on `error`. The
    sketch never undercounts, and overcounts by at most `error` times the month's activity count.
    """
    if not 0 < error < share:
        raise ValueError("the error must be above 0 and below the share")
    max_items_tracked = ceil(_SKETCH_ERROR_FACTOR / min(error, share - error))
    top_k_sql = (
        f"approx_top_k(customer_id, {ceil(1 / (share - error))}, {max_items_tracked})"
    )
    return (
        activity.filter(F.col("customer_id").isNotNull())
        .groupBy(utc_month(F.col("order_ts")).alias("month"))
        .agg(F.expr(top_k_sql).alias("top"), F.count("*").alias("month_activities"))
        .select(
            "month",
            F.inline("top").alias("customer_id", "activities"),
            "month_activities",
        )
        .filter(F.col("activities") / F.col("month_activities") >= share)
    )
