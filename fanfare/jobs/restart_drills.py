"""Restart simulations: interrupt a load, rerun it twice, and record control totals.

Each attempt reopens the warehouse, so it sees only the state persisted by earlier attempts. The
second attempt must complete the load, and the third must be a no-op.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.phones import PhonePlans
from fanfare.jobs import customer_load, order_load
from fanfare.jobs.warehouse import Warehouse
from fanfare.sources.storage import materialize


def simulate_customer_load_restart(
    root: str,
    customers: DataFrame,
    pages: DataFrame,
    plans: PhonePlans,
    stop_at: datetime,
) -> DataFrame:
    """Simulate restarting a customer load and return control totals for each attempt.

    The first attempt lands all pages, but loads only those ingested before `stop_at`.
    """
    baseline = customers.select("customer_id", F.col("updated_at").alias("originally"))

    def run_attempt(warehouse: Warehouse, before: datetime | None) -> DataFrame:
        warehouse.import_stored(customers)
        customer_load.land_pages(warehouse, pages)
        customer_load.load_landed_pages(warehouse, plans, before)
        return warehouse.customers.join(baseline, "customer_id", "left").agg(
            F.lit(warehouse.landed_pages.read().count())
            .cast("long")
            .alias("landed_pages"),
            F.count("*").alias("customers"),
            F.count_if(F.isnull("originally")).alias("inserted"),
            F.count_if(F.col("updated_at") != F.col("originally")).alias("updated"),
            F.count("email").alias("emails"),
            F.max("updated_at").alias("last_updated_at"),
        )

    return _run_restart_attempts(customers.sparkSession, root, run_attempt, stop_at)


def simulate_order_load_restart(
    root: str,
    customers: DataFrame,
    activity: DataFrame,
    files: str | DataFrame,
    stop_at: datetime,
) -> DataFrame:
    """Simulate restarting an order load and return control totals for each attempt.

    The first attempt lands all files, but loads only those ingested before `stop_at`.
    """

    def run_attempt(warehouse: Warehouse, before: datetime | None) -> DataFrame:
        warehouse.import_stored(customers, activity)
        order_load.land_files(warehouse, files)
        order_load.load_landed_files(warehouse, before)
        return warehouse.activity.agg(
            F.lit(warehouse.landed_files.read().count())
            .cast("long")
            .alias("landed_files"),
            F.count("*").alias("activity_rows"),
            F.lit(warehouse.rejects.read().count()).cast("long").alias("reject_rows"),
            F.coalesce(F.sum("total_amount"), F.lit(0))
            .cast("decimal(28,2)")
            .alias("amount_sum"),
        )

    return _run_restart_attempts(customers.sparkSession, root, run_attempt, stop_at)


def _run_restart_attempts(
    spark: SparkSession,
    root: str,
    run_attempt: Callable[[Warehouse, datetime | None], DataFrame],
    stop_at: datetime,
) -> DataFrame:
    totals = []
    for attempt_number, before in enumerate((stop_at, None, None), start=1):
        # Materialize the totals before the next attempt modifies the tables.
        attempt_totals = materialize(run_attempt(Warehouse(spark, root), before))
        totals.append(
            attempt_totals.select(F.lit(attempt_number).alias("attempt"), "*")
        )
    return reduce(DataFrame.union, totals)
