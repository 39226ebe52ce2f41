"""Input DataFrames and warehouse setup shared by the built-in queries."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fanfare.jobs.catalog import Catalog
from fanfare.jobs.end_to_end import set_up_warehouse
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans.arrival import deduplicate_feed
from fanfare.plans.customers import clean_feed
from fanfare.plans.orders import parse_fields
from fanfare.plans.scores import score_customers
from fanfare.queries.dates import AS_OF
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import create_scratch_folder


def scored_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored columns for each customer, with their metrics and scores."""
    return score_customers(*Dataset(spark, folder).core, AS_OF)


def parsed_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the order feed and parse its timestamp and numeric fields."""
    return parse_fields(deduplicate_feed(Dataset(spark, folder).order_records))


def cleaned_customer_records(data: Dataset) -> DataFrame:
    """Deduplicate and clean the customer feed, dropping records without an id."""
    return clean_feed(data.customer_records, data.phone_plans)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def warehouse_with_customers(data: Dataset) -> Warehouse:
    return empty_warehouse(data.spark).import_stored(data.customers)


def populated_warehouse(data: Dataset) -> Warehouse:
    return empty_warehouse(data.spark).import_stored(data.customers, data.activity)


def published_warehouse(data: Dataset) -> Catalog:
    root = create_scratch_folder(data.spark)
    return set_up_warehouse(
        data.spark,
        root,
        data.customers,
        data.activity,
        as_of=AS_OF,
        prefix=unique_schema_prefix(),
    )


def unique_schema_prefix() -> str:
    """Generate a unique schema name prefix to isolate a scratch warehouse."""
    return f"scratch_{uuid4().hex[:12]}_"
