"""Queries that parse, clean, validate and load the customer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.jobs import customer_load, restart_drills
from fanfare.jobs.warehouse import Warehouse
from fanfare.operators.skew import repartition_small_input
from fanfare.plans import customers, feed_quality, landing, world_phones
from fanfare.queries.dates import FEEDS_MIDPOINT
from fanfare.queries.inputs import (
    cleaned_customer_records,
    empty_warehouse,
    warehouse_with_customers,
)
from fanfare.sources.dataset import Dataset
from fanfare.sources.json_pages import explode_users
from fanfare.sources.schemas import CUSTOMER_ATTRIBUTES
from fanfare.sources.storage import create_scratch_folder


def paged_json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Report where and why each recorded run of the paginated API stopped."""
    return landing.run_outcomes(
        landing.deduplicate_responses(Dataset(spark, folder).customer_pages)
    )


def fetch_customer_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate through each recorded run until it ends or fails, and return the landed pages."""
    warehouse = empty_warehouse(spark)
    customer_load.land_pages(warehouse, Dataset(spark, folder).customer_pages)
    return warehouse.landed_pages.read().select(
        "page_id",
        "run_id",
        "page_offset",
        "ingested_at",
        "kind",
        "user_count",
        "run_status",
    )


def explode_customer_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Explode JSON pages into flat, raw records with their position in the feed."""
    return explode_users(
        repartition_small_input(Dataset(spark, folder).customer_pages), "page_id"
    )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten raw records and clean their key, names, email, phone, country and birth date."""
    return cleaned_customer_records(Dataset(spark, folder)).select(
        F.col("arrival.delivery_id").alias("record_id"),
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
    )


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise phones to E.164 using the dataset's numbering plans, with a reason for failures."""
    data = Dataset(spark, folder)
    plans, phone = data.phone_plans, F.col("phone")
    return customers.records_from_feed(data.customer_records).select(
        "record_id",
        plans.e164(phone).alias("phone_e164"),
        plans.calling_code(phone).alias("calling_code"),
        plans.status(phone).alias("status"),
    )


def clean_phones_worldwide(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise free-form phone numbers using real international numbering plans."""
    records = customers.records_from_feed(Dataset(spark, folder).customer_records)
    return world_phones.normalise_phones(records).select(
        "record_id", "phone", "phone_e164", "calling_code", "extension", "status"
    )


def upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the record feed into the customer table and return the updated table."""
    data = Dataset(spark, folder)
    warehouse = warehouse_with_customers(data)
    customer_load.upsert_customer_records(
        warehouse, data.customer_records, data.phone_plans
    )
    return warehouse.customers


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the paginated feed end to end and return the updated customer table."""
    return _load_pages(Dataset(spark, folder)).customers


def load_customers_worldwide(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer load without a numbering plan table, parsing free-form phone numbers."""
    data = Dataset(spark, folder)
    warehouse = warehouse_with_customers(data)
    customer_load.load_customers(warehouse, data.customer_pages)
    return warehouse.customers


def customer_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the paginated feed and return the rows written to the reject table."""
    rejects = _load_pages(Dataset(spark, folder)).rejects.read()
    return rejects.select(
        F.col("delivery_id").alias("page_id"),
        *("position", "reason", "context", "natural_key", "payload", "rejected_at"),
    )


def resume_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the load halfway, rerun it twice, and return table metrics for each attempt."""
    data = Dataset(spark, folder)
    return restart_drills.simulate_customer_load_restart(
        create_scratch_folder(spark),
        data.customers,
        data.customer_pages,
        data.phone_plans,
        FEEDS_MIDPOINT,
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 customer history, with validity periods and changed fields."""
    data = Dataset(spark, folder)
    return customer_load.write_customer_history(
        create_scratch_folder(spark),
        data.customers,
        data.customer_records,
        data.phone_plans,
    )


def email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails shared by multiple existing or incoming customers before a merge."""
    data = Dataset(spark, folder)
    return feed_quality.email_conflicts(data.customer_records, data.customers)


def customer_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, discarded, altered and unchanged values per day and field."""
    return feed_quality.field_quality(cleaned_customer_records(Dataset(spark, folder)))


def _load_pages(data: Dataset) -> Warehouse:
    warehouse = warehouse_with_customers(data)
    customer_load.load_customers(warehouse, data.customer_pages, data.phone_plans)
    return warehouse
