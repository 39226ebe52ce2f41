"""Warehouse tables under one root path: raw feeds in `landing`, cleaned data in `core`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.times import instant, utc_month
from fanfare.jobs.landing_table import LandingTable
from fanfare.jobs.published import SchemaPrefixRegistry
from fanfare.jobs.reject_table import RejectTable
from fanfare.plans.currency import seed_rates
from fanfare.plans.customer_merge import MERGED_CUSTOMER_SCHEMA, with_merge_metadata
from fanfare.sources import schemas, storage
from fanfare.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from fanfare.sources.xml_files import LISTING_SCHEMA

CUSTOMER_BUCKETS = 8


class Warehouse:
    """Provides access to the tables under `root`. All state lives in storage, not in memory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root = storage.qualify_path(spark, root)
        self.published = SchemaPrefixRegistry(spark, root)
        sync_catalog = self.published.repoint
        self.landed_pages = LandingTable(
            spark,
            f"{root}/landing/customers_raw",
            key="run_id BIGINT, page_offset BIGINT",
            details="page_id BIGINT, kind STRING, user_count INT, run_status STRING",
            after_write=sync_catalog,
        )
        self.landed_files = LandingTable(
            spark,
            f"{root}/landing/orders_activity_raw",
            key="source_id STRING",
            details="file_id BIGINT, file_name STRING",
            after_write=sync_catalog,
        )
        self.listed_files = AppendTable(
            spark,
            f"{root}/landing/orders_activity_listed",
            f"{LISTING_SCHEMA}, folder STRING",
        )
        self.customer_table = PartitionedTable(
            spark,
            f"{root}/core/customer",
            f"{MERGED_CUSTOMER_SCHEMA}, bucket INT",
            ("bucket",),
            sync_catalog,
        )
        self.activity_table = AppendTable(
            spark,
            f"{root}/core/order_activity",
            f"{schemas.ACTIVITY}, arrival {schemas.ARRIVAL}, order_month DATE",
            partition_by=("order_month",),
            after_write=sync_catalog,
        )
        self.rate_table = SnapshotTable(
            spark,
            f"{root}/core/currency_rates",
            schemas.CURRENCY_RATES,
            after_write=sync_catalog,
        )
        self.rejects = RejectTable(spark, f"{root}/core/load_rejects", sync_catalog)

    @property
    def customers(self) -> DataFrame:
        return self.customer_table.read().select(*schemas.CUSTOMER_COLUMNS)

    @property
    def activity(self) -> DataFrame:
        return self.activity_table.read().select(*schemas.ACTIVITY_COLUMNS)

    @property
    def loaded_activity(self) -> DataFrame:
        """Activity loaded from feeds, with its `arrival` metadata. Excludes the initial import."""
        loaded = self.activity_table.read().filter(
            F.col("arrival.ingested_at").isNotNull()
        )
        return loaded.select(*schemas.ACTIVITY_COLUMNS, "arrival")

    @property
    def rates(self) -> DataFrame:
        return self.rate_table.read()

    @property
    def core(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The scoring inputs: customers, activity and rates."""
        return self.customers, self.activity, self.rates

    def activity_in_months(
        self, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Return activity for the months overlapping a time range, pruning all other partitions."""
        df = self.activity_table.read()
        month = F.col("order_month")
        if start is not None:
            df = df.filter(month >= utc_month(instant(start)))
        if end is not None:
            df = df.filter(month <= utc_month(instant(end)))
        return df.select(*schemas.ACTIVITY_COLUMNS)

    def import_stored(
        self,
        customers: DataFrame | None = None,
        activity: DataFrame | None = None,
        customer_buckets: int = CUSTOMER_BUCKETS,
    ) -> Warehouse:
        """Initialize the core tables from existing data. No-op once an import has succeeded.

        Customers are hashed into `customer_buckets` buckets; a load rewrites only those it changes.
        """
        if customer_buckets < 1:
            raise ValueError("the customers need at least one bucket")
        table = self.customer_table
        if table.latest_number() is None:
            if activity is not None:
                new_activity = activity.join(self.activity, "order_id", "left_anti")
                self.append_activity(new_activity.withColumn("arrival", F.lit(None)))
            # Write the customer table last, since its presence marks the import as complete.
            initial_customers = (
                table.empty() if customers is None else with_merge_metadata(customers)
            )
            bucketed = _with_bucket(initial_customers, customer_buckets).hint(
                "rebalance", "bucket"
            )
            table.replace_partitions(bucketed, range(customer_buckets))
        return self

    def update_customers(self, upserts: DataFrame) -> None:
        """Atomically upsert customers by `customer_id`."""
        table = self.customer_table
        upserts = _with_bucket(upserts, len(table.partitions()))
        if affected_buckets := upserts.agg(F.collect_set("bucket")).first()[0]:
            existing = table.read().filter(F.col("bucket").isin(affected_buckets))
            merged = existing.join(upserts, "customer_id", "left_anti").unionByName(
                upserts
            )
            table.replace_partitions(
                merged.hint("rebalance", "bucket"), affected_buckets
            )

    def append_activity(self, activity: DataFrame) -> None:
        """Append new rows, each with the `arrival` metadata of its source record."""
        # Rebalancing splits skewed months and stops a few old orders from making every task write
        # a small file per month. Unlike range partitioning, it needs no sampling, so the input is
        # computed once. Sorting by customer lets lookups skip most Parquet pages.
        by_month = _with_month(activity).hint("rebalance", "order_month")
        self.activity_table.append(
            by_month.sortWithinPartitions("order_month", "customer_id")
        )

    def replace_rates(self, rates: DataFrame | None = None) -> None:
        """Replace all rates, by default with the seed rates."""
        self.rate_table.replace(seed_rates(self.spark) if rates is None else rates)


def _with_month(activity: DataFrame) -> DataFrame:
    return activity.withColumn("order_month", utc_month(F.col("order_ts")))


def _with_bucket(customers: DataFrame, num_buckets: int) -> DataFrame:
    return customers.withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(customer_id), {num_buckets}))")
    )
