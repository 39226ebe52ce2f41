"""Jobs that span both feeds or the whole warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.times import instant
from fanfare.jobs import customer_load, end_to_end, order_load, repair
from fanfare.plans import feed_quality, integrity, migration, scores
from fanfare.queries.dates import FEEDS_END, FEEDS_MIDPOINT
from fanfare.queries.inputs import (
    empty_warehouse,
    published_warehouse,
    unique_schema_prefix,
)
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import materialize, create_scratch_folder
from fanfare.streaming.loads import OrderLoadStream
from fanfare.streaming.replay import replay


def setup_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse from the stored data and return row counts for its eight relations."""
    return published_warehouse(Dataset(spark, folder)).row_counts()


def raw_feeds_to_fanbase(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline: setup, customer load, order load, scoring and country ranking."""
    dataset = Dataset(spark, folder)
    return end_to_end.run_all(
        spark,
        create_scratch_folder(spark),
        dataset.customer_pages,
        dataset.order_files,
        dataset.phone_plans,
        as_of=FEEDS_END,
        customers=dataset.customers,
        activity=dataset.activity,
        prefix=unique_schema_prefix(),
    )


def rebuild_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land both feeds, rebuild the core tables from the landing data only, and compute scores."""
    dataset = Dataset(spark, folder)
    landing_warehouse = empty_warehouse(spark)
    customer_load.land_pages(landing_warehouse, dataset.customer_pages)
    order_load.land_files(landing_warehouse, dataset.order_files)
    rebuilt = end_to_end.rebuild(
        landing_warehouse, create_scratch_folder(spark), dataset.phone_plans
    )
    return scores.fan_scores(*rebuilt.core, FEEDS_END)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List all raw feed field names to detect new or renamed fields that the loaders ignore."""
    dataset = Dataset(spark, folder)
    return feed_quality.schema_drift(dataset.customer_pages, dataset.order_files)


def audit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate stored tables against key constraints and loader rules, as a pre-import check."""
    return integrity.audit_integrity(*Dataset(spark, folder).core)


def keep_views_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the country summary view after each `stage`.

    The stages are setup, customer load, batch order load, streaming order load and rate update.
    """
    dataset = Dataset(spark, folder)
    catalog = end_to_end.set_up_warehouse(
        spark,
        create_scratch_folder(spark),
        *dataset.core[:2],
        as_of=FEEDS_END,
        prefix=unique_schema_prefix(),
    )
    warehouse = catalog.warehouse
    files_df = dataset.order_files
    is_before_midpoint = F.col("ingested_at") < instant(FEEDS_MIDPOINT)
    snapshots = []

    def snapshot_view() -> None:
        stage = F.lit(len(snapshots) + 1).alias("stage")
        snapshots.append(materialize(catalog.country_summary().select(stage, "*")))

    snapshot_view()
    customer_load.load_customers(warehouse, dataset.customer_pages, dataset.phone_plans)
    snapshot_view()
    order_load.load_orders(warehouse, files_df.filter(is_before_midpoint))
    snapshot_view()
    replay(
        OrderLoadStream(warehouse),
        files_df.filter(~is_before_midpoint),
        order="ingested_at",
        deliveries=2,
    )
    snapshot_view()
    warehouse.replace_rates(dataset.rates)
    snapshot_view()
    return reduce(DataFrame.union, snapshots)


def reconcile_migrated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report every key that is missing, added, duplicated or changed in the migrated tables."""
    dataset = Dataset(spark, folder)
    reports = (
        migration.diff_tables(source_df, migrated_df, key).select(
            F.lit(relation).alias("relation"), "*"
        )
        for (relation, key), source_df, migrated_df in zip(
            migration.NATURAL_KEYS.items(), dataset.core, dataset.migrated
        )
    )
    return reduce(DataFrame.union, reports)


def repair_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the migrated tables to satisfy all constraints and report each row's outcome."""
    dataset = Dataset(spark, folder)
    return repair.repair_tables(
        empty_warehouse(spark), *dataset.migrated, dataset.phone_plans
    )
