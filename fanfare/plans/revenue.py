"""Reports on purchases in US dollars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import USD_TYPE, is_engagement, is_purchase
from fanfare.functions.times import utc_day, utc_month
from fanfare.operators.quantiles import order_statistics
from fanfare.operators.skew import lookup_join
from fanfare.plans.currency import with_usd
from fanfare.plans.scores import customer_activity_as_of
from fanfare.sources.storage import materialize

NUM_GRADES = 5


def total_usd(usd: Column | str = "usd") -> Column:
    """Return the exact sum aliased as `usd`, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(usd).cast(USD_TYPE), F.lit(0)).alias("usd")


def daily_country_totals(
    activity: DataFrame, customers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate purchases, engagements and revenue by UTC day and country (null for guests)."""
    purchases = F.count_if(is_purchase()).alias("purchases")
    engagements = F.count_if(is_engagement()).alias("engagements")
    # Pre-aggregate so that the join has at most one row per customer per day.
    daily_totals = (
        with_usd(activity, rates)
        .groupBy("customer_id", utc_day(F.col("order_ts")).alias("activity_day"))
        .agg(purchases, engagements, total_usd(F.when(is_purchase(), F.col("usd"))))
    )
    return merge_daily_totals(
        daily_totals.join(_customer_countries(customers), "customer_id", "left")
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum rows of `daily_country_totals` by day and country."""
    counts = (F.sum(name).alias(name) for name in ("purchases", "engagements"))
    return totals.groupBy("activity_day", "country").agg(*counts, total_usd())


def revenue_cube(
    customers: DataFrame, activity: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build a cube of purchases, exact distinct buyers and revenue by month, country and channel.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country, 1 for channel.
    Each customer has one country, so buyer counts are additive across countries, and only month
    and channel have to be rolled up per customer.
    """
    sums = [F.sum(name).alias(name) for name in ("purchases", "items")]
    per_customer = (
        with_usd(activity.filter(is_purchase()), rates)
        .groupBy("customer_id", utc_month(F.col("order_ts")).alias("month"), "channel")
        .agg(
            F.count("*").alias("purchases"), F.sum("items").alias("items"), total_usd()
        )
        .join(_customer_countries(customers), "customer_id", "left")
    )
    customer_keys = ["customer_id", "country"]
    grouping_sets = [
        [*customer_keys, *dims]
        for dims in (["month", "channel"], ["month"], ["channel"], [])
    ]
    per_buyer = per_customer.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.grouping("month") * 4 + F.grouping("channel")).alias("summed"),
        *sums,
        total_usd(),
    )
    group_keys = ["summed", "month", "channel"]
    per_country = per_buyer.groupBy(*group_keys, "country").agg(
        F.count("customer_id").alias("buyers"), *sums, total_usd()
    )
    return (
        per_country.groupingSets(
            [[*group_keys, "country"], group_keys], *group_keys, "country"
        )
        .agg(
            F.grouping("country").alias("all"),
            F.sum("buyers").alias("buyers"),
            *sums,
            total_usd(),
        )
        .withColumn("rolled_up", F.col("summed") + F.col("all") * 2)
        .select(
            "rolled_up",
            "month",
            "country",
            "channel",
            "purchases",
            "buyers",
            "items",
            "usd",
        )
    )


def rfm_grades(activity: DataFrame, rates: DataFrame, as_of: datetime) -> DataFrame:
    """Grade buyers from 1 to 5 by the share of buyers strictly below them on each RFM measure.

    Grades depend only on the four quintile boundaries of each measure. Computing those twelve
    values exactly and comparing against them avoids joining three rankings.
    """
    buyers = materialize(
        with_usd(customer_activity_as_of(activity, as_of).filter(is_purchase()), rates)
        .groupBy("customer_id")
        .agg(
            F.max("order_ts").alias("last_purchase"),
            F.count("*").alias("purchases"),
            total_usd(),
        )
    )
    measures = {
        "recency_grade": F.unix_micros("last_purchase").cast(USD_TYPE),
        "frequency_grade": F.col("purchases").cast(USD_TYPE),
        "monetary_grade": F.col("usd"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        "customer_id", list(measures), "grade", "value"
    )
    cutoff_ranks = {
        f"cut_{step}": f"(size * {step} + {NUM_GRADES - 1}) DIV {NUM_GRADES}"
        for step in range(1, NUM_GRADES)
    }
    grades = dict.fromkeys(measures, F.lit(1))
    for cutoffs in order_statistics(
        unpivoted, ["grade"], "value", "customer_id", cutoff_ranks
    ).collect():
        grades[cutoffs.grade] += sum(
            (measures[cutoffs.grade] > cutoffs[name]).cast("int")
            for name in cutoff_ranks
        )
    return buyers.withColumns(grades)


def purchase_outliers(
    activity: DataFrame, rates: DataFrame, factor: int = 10, min_purchases: int = 5
) -> DataFrame:
    """Return purchases worth more than `factor` times the customer's exact median purchase."""
    usd = F.col("usd")
    purchases = materialize(
        with_usd(
            activity.filter(is_purchase() & F.col("customer_id").isNotNull()), rates
        )
        .filter(usd > 0)
        .select("order_id", "customer_id", "usd")
    )
    median_ranks = {"lower": "(size + 1) DIV 2", "upper": "(size + 2) DIV 2"}
    medians = order_statistics(
        purchases, ["customer_id"], "usd", "order_id", median_ranks
    )
    twice_median = F.col("lower") + F.col("upper")
    median = twice_median.cast("double") / 2
    eligible_customers = medians.filter(F.col("size") >= min_purchases)
    return (
        lookup_join(purchases, eligible_customers, "customer_id", spread_by="order_id")
        .filter(usd * 2 > twice_median * factor)
        .select(
            "order_id",
            "customer_id",
            usd.cast(USD_TYPE),
            F.col("size").alias("purchases"),
            median.alias("median_usd"),
            (usd.cast("double") / median).alias("ratio"),
        )
    )


def _customer_countries(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "country")
