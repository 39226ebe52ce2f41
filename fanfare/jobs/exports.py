"""Exports for downstream systems: profiles, validated orders and customer sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.plans import estimates
from fanfare.plans.lookups import customer_profiles
from fanfare.plans.orders import validate_feed
from fanfare.sources.tables import SnapshotTable

PROFILE_SCHEMA = """
    profile STRUCT<
        customer_id: STRING, first_name: STRING, last_name: STRING, email: STRING,
        phone_e164: STRING, country: STRING, state: STRING, city: STRING, postcode: STRING,
        dob: STRING>,
    last_5_activities ARRAY<STRUCT<
        order_id: STRING, customer_id: STRING, order_ts: STRING, activity_type: STRING,
        channel: STRING, items: INT, total_amount: DOUBLE, currency: STRING>>
"""


def export_profiles(customers: DataFrame, activity: DataFrame, path: str) -> None:
    """Write one JSON line per customer to a new directory, keeping nulls and empty arrays."""
    profiles = customer_profiles(customers, activity).drop("customer_id")
    profiles.write.json(path, ignoreNullFields=False)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, schema=PROFILE_SCHEMA, mode="FAILFAST")


def export_validated_orders(feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate and write an order feed, and return its valid and invalid records separately.

    Output goes to the `verdict=valid` and `verdict=invalid` partitions of a new directory.
    """
    validation_status = (
        F.when(F.isnull("reason"), "valid").otherwise("invalid").alias("verdict")
    )
    records = validate_feed(feed).select(*feed.columns, "reason", validation_status)
    records.write.partitionBy("verdict").parquet(path)
    exported = feed.sparkSession.read.schema(records.schema).parquet(path)
    return exported.filter("verdict = 'valid'"), exported.filter("verdict = 'invalid'")


def save_customer_sketches(
    customers: DataFrame, activity: DataFrame, path: str
) -> DataFrame:
    """Write each country's monthly sketches to a table at `path`, and return that table."""
    table = SnapshotTable(customers.sparkSession, path, estimates.SKETCH_SCHEMA)
    table.replace(estimates.monthly_customer_sketches(customers, activity))
    return table.read()
