"""Batch lookups and searches driven by request tables, plus the export for the serving layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.jobs import exports
from fanfare.plans import customer_search, lookups, order_search
from fanfare.queries.dates import AS_OF
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import create_scratch_folder


def list_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested page of customers for each saved search."""
    data = Dataset(spark, folder)
    return customer_search.run_customer_searches(data.customer_searches, data.customers)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested customer's attributes and five latest activities as nested columns."""
    data = Dataset(spark, folder)
    return lookups.run_profile_lookups(
        data.customer_lookups, data.customers, data.activity
    )


def customer_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full score row for each requested customer."""
    data = Dataset(spark, folder)
    return lookups.run_score_lookups(data.customer_lookups, *data.core, AS_OF)


def lookup_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Return a not-found response for each profile or score lookup of an unknown customer."""
    data = Dataset(spark, folder)
    return lookups.not_found_responses(data.customer_lookups, data.customers)


def list_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 matches for each activity search."""
    data = Dataset(spark, folder)
    return order_search.run_order_searches(data.order_searches, data.activity)


def export_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Export every profile as a JSON document, then read them back as one row per activity."""
    data = Dataset(spark, folder)
    output_path = f"{create_scratch_folder(spark)}/profiles"
    exports.export_profiles(data.customers, data.activity, output_path)
    exploded_activities = F.posexplode_outer("last_5_activities").alias(
        "index", "activity"
    )
    return (
        exports.read_profiles(spark, output_path)
        .select("profile.*", exploded_activities)
        .select(
            *("customer_id", "first_name", "last_name", "email", "dob"),
            F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
            *(
                f"activity.{n}"
                for n in ("order_id", "order_ts", "activity_type", "total_amount")
            ),
        )
    )
