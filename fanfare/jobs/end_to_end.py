"""End-to-end jobs: set up a warehouse, run the full pipeline, or rebuild the core tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.phones import PhonePlans
from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel
from fanfare.jobs import customer_load, order_load
from fanfare.jobs.catalog import FANBASE_VIEW, Catalog
from fanfare.jobs.warehouse import CUSTOMER_BUCKETS, Warehouse
from fanfare.plans.fanbase import rank_countries
from fanfare.sources.paged_service import PagedService


def set_up_warehouse(
    spark: SparkSession,
    root: str,
    customers: DataFrame | None = None,
    activity: DataFrame | None = None,
    *,
    as_of: datetime | None = None,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
    prefix: str = "",
    customer_buckets: int = CUSTOMER_BUCKETS,
) -> Catalog:
    """Create the layers at `root`, import existing data, seed rates and publish to the catalog.

    Rerunning preserves existing rows, inserts no new ones, and resets the rates.
    """
    warehouse = Warehouse(spark, root).import_stored(
        customers, activity, customer_buckets
    )
    warehouse.replace_rates()
    catalog = Catalog(warehouse, prefix)
    catalog.publish(as_of, model)
    return catalog


def run_all(
    spark: SparkSession,
    root: str,
    pages: PagedService | DataFrame,
    files: str | DataFrame,
    plans: PhonePlans,
    *,
    as_of: datetime | None = None,
    customers: DataFrame | None = None,
    activity: DataFrame | None = None,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
    prefix: str = "",
) -> DataFrame:
    """Set up the warehouse, load both feeds, and rank all countries from the published views.

    Customers are loaded first so that orders from new customers are accepted. For the same
    reason, an incomplete fetch from a live service raises before any orders are loaded.
    """
    catalog = set_up_warehouse(
        spark, root, customers, activity, as_of=as_of, model=model, prefix=prefix
    )
    runs = customer_load.load_customers(catalog.warehouse, pages, plans)
    customer_load.require_complete(pages, runs)
    order_load.load_orders(catalog.warehouse, files)
    customer_counts = (
        catalog.read("core", "customer")
        .groupBy("country")
        .agg(F.count("*").alias("customers"))
    )
    return rank_countries(
        catalog.read("mart", FANBASE_VIEW).join(customer_counts, "country")
    )


def rebuild(source: Warehouse, root: str, plans: PhonePlans) -> Warehouse:
    """Build new core tables at `root` using only the landing layer of `source`.

    Ingestion timestamps are preserved, so the result does not depend on when this runs.
    """
    target = Warehouse(source.spark, root).import_stored()
    target.replace_rates()
    customer_load.apply_pages(target, source.landed_pages.read(), plans)
    order_load.apply_files(target, source.landed_files.read())
    return target
