"""Queries that replay a table through a streaming job, restarting the job after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanfare.queries.dates import AS_OF
from fanfare.queries.inputs import populated_warehouse, warehouse_with_customers
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import create_scratch_folder
from fanfare.streaming.awaiting_orders import PendingOrderStream
from fanfare.streaming.loads import CustomerUpsertStream, OrderLoadStream
from fanfare.streaming.replay import replay
from fanfare.streaming.totals import CountryRevenueStream, FanScoreStream, RejectMonitor
from fanfare.streaming.visits import LapseAlertStream, SessionStream


def stream_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load XML files as they arrive, and return the rows added to the activity table."""
    dataset = Dataset(spark, folder)
    warehouse = populated_warehouse(dataset)
    replay(OrderLoadStream(warehouse), dataset.order_files, order="ingested_at")
    return warehouse.loaded_activity.drop("arrival")


def stream_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stream of raw records into the customer table."""
    dataset = Dataset(spark, folder)
    job = CustomerUpsertStream(warehouse_with_customers(dataset), dataset.phone_plans)
    replay(job, dataset.customer_records, order="ingested_at")
    return job.warehouse.customers


def stream_fan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Update fan scores from streaming activity, including arbitrarily late events."""
    dataset = Dataset(spark, folder)
    job = FanScoreStream(
        create_scratch_folder(spark), dataset.customers, dataset.rates, AS_OF
    )
    replay(job, dataset.activity, order="created_at")
    return job.table.read()


def stream_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily activity counts and revenue per country."""
    dataset = Dataset(spark, folder)
    job = CountryRevenueStream(
        create_scratch_folder(spark), dataset.customers, dataset.rates
    )
    replay(job, dataset.activity, order="created_at")
    return job.table.read()


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track the share of records per reject reason over six-hour sliding windows."""
    job = RejectMonitor(spark, create_scratch_folder(spark))
    replay(job, Dataset(spark, folder).order_records, order="ingested_at")
    return job.shares()


def stream_orders_await_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer orders until their customer record arrives, expiring them after three days."""
    dataset = Dataset(spark, folder)
    job = PendingOrderStream(create_scratch_folder(spark), dataset.customers)
    replay(job, dataset.order_records, dataset.customer_records, order="ingested_at")
    job.finish()
    return job.decisions.read()


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each customer's activity into sessions to show which ones lead to purchases."""
    dataset = Dataset(spark, folder)
    job = SessionStream(create_scratch_folder(spark), dataset.rates)
    replay(job, dataset.activity, order="created_at")
    return job.table.read()


def stream_lapse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a customer has been inactive for 90 days, and record when they return."""
    job = LapseAlertStream(spark, create_scratch_folder(spark))
    replay(job, Dataset(spark, folder).activity, order="created_at")
    return job.table.read()
