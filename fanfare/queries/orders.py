"""Queries that parse, validate, audit and load the order feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.numbers import finite_or_null
from fanfare.jobs import exports, order_load, restart_drills
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans import customer_merge, feed_quality, landing, orders, rejects
from fanfare.queries.dates import FEEDS_MIDPOINT
from fanfare.queries.inputs import (
    cleaned_customer_records,
    empty_warehouse,
    parsed_order_records,
    populated_warehouse,
)
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import materialize, create_scratch_folder
from fanfare.sources.xml_files import shred_orders


def land_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land each distinct file once and flag duplicate deliveries."""
    warehouse = empty_warehouse(spark)
    deliveries = order_load.land_files(warehouse, Dataset(spark, folder).order_files)
    return landing.flag_duplicate_files(deliveries, warehouse.landed_files.read())


def shred_order_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Parse XML files into one record per order, with its raw fields and position in the file."""
    shredded = shred_orders(Dataset(spark, folder).order_files)
    return shredded.filter(F.col("position").isNotNull()).drop("ingested_at")


def parse_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order timestamps in any ISO 8601 format and flag those after their ingestion time."""
    return parsed_order_records(spark, folder).select(
        "record_id",
        F.col("instant").alias("order_ts"),
        (F.col("instant") > F.col("ingested_at")).alias("in_future"),
    )


def coerce_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse item counts and amounts, defaulting to 0 if unparseable, and round amounts to cents."""
    return parsed_order_records(spark, folder).select(
        "record_id",
        F.col("item_count").alias("items"),
        finite_or_null(F.col("amount_read")).alias("amount_read"),
        F.col("amount").alias("total_amount"),
    )


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid orders separately, and return all with their first failed rule."""
    feed = Dataset(spark, folder).order_records
    output_path = f"{create_scratch_folder(spark)}/orders"
    valid, invalid = exports.export_validated_orders(feed, output_path)
    return valid.union(invalid).select("record_id", "order_id", "reason")


def sample_rejects(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Deterministically sample 20 invalid orders per load day and reason for manual review."""
    validated = orders.validate_feed(Dataset(spark, folder).order_records)
    return feed_quality.sample_rejects(validated, seed=seed)


def insert_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append new valid orders from the record feed and return them with their source record id."""
    data = Dataset(spark, folder)
    warehouse = populated_warehouse(data)
    order_load.insert_order_records(warehouse, data.order_records)
    inserted = warehouse.loaded_activity
    return inserted.withColumn("record_id", F.col("arrival.delivery_id")).drop(
        "arrival"
    )


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the XML files end to end and return the updated activity table."""
    return _load_files(Dataset(spark, folder)).activity


def order_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the XML files and return the orders and files logged in the reject table."""
    rejected = _load_files(Dataset(spark, folder)).rejects.read()
    return rejected.select(
        "id",
        F.col("delivery_id").alias("file_id"),
        *("position", "context", "natural_key", "reason", "payload", "rejected_at"),
    )


def resume_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the load halfway, rerun it twice, and return table metrics for each attempt."""
    data = Dataset(spark, folder)
    return restart_drills.simulate_order_load_restart(
        create_scratch_folder(spark),
        data.customers,
        data.activity,
        data.order_files,
        FEEDS_MIDPOINT,
    )


def order_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's orders as inserted, dropped as duplicates or rejected."""
    data = Dataset(spark, folder)
    return feed_quality.reconcile_order_files(
        data.order_files, data.activity, data.customers
    )


def replay_unknown_customer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the record feed, then replay unknown-customer rejects with late-arriving customers."""
    data = Dataset(spark, folder)
    warehouse = populated_warehouse(data)
    order_load.insert_order_records(warehouse, data.order_records)
    incoming_ids = feed_quality.customer_arrivals(data.customer_records).select(
        "customer_id"
    )
    known_ids = warehouse.customers.select("customer_id").union(incoming_ids).distinct()
    replayed = order_load.replay_unknown_customers(
        warehouse, rejects.ORDER_RECORDS_SOURCE, known_ids
    )
    outcome = (
        F.when(F.col("outcome") == orders.INSERTED, "inserted")
        .when(F.col("outcome") == orders.UNKNOWN_CUSTOMER, "still_unknown")
        .otherwise("duplicate")
    )
    return replayed.select(
        F.col("delivery_id").alias("record_id"),
        "order_id",
        F.col("customer_external_id").alias("customer_id"),
        outcome.alias("outcome"),
    )


def unknown_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers referenced by orders but missing from the customer table."""
    data = Dataset(spark, folder)
    return feed_quality.unknown_customers(
        data.order_records, data.customers, data.customer_records
    )


def order_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish exact duplicates from updates that a first-write-wins load silently drops."""
    data = Dataset(spark, folder)
    return feed_quality.order_id_conflicts(data.order_records, data.activity)


def orders_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each valid incoming order to its customer's address as of the order timestamp."""
    data = Dataset(spark, folder)
    versions = materialize(
        customer_merge.customer_versions(data.customers, cleaned_customer_records(data))
    )
    valid, _ = orders.split_valid(orders.validate_feed(data.order_records))
    activity = orders.to_activity_rows(valid, "record_id")
    activity = materialize(
        activity.select("record_id", "order_id", "customer_id", "order_ts")
    )
    return customer_merge.with_customer_version(activity, versions, "record_id")


def _load_files(data: Dataset) -> Warehouse:
    warehouse = populated_warehouse(data)
    order_load.load_orders(warehouse, data.order_files)
    return warehouse
