"""Loads the customer feeds into a warehouse.

Pages are marked as loaded last and every earlier step is idempotent, so an interrupted load can be
completed by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.functions.phones import PhonePlans
from fanfare.jobs.warehouse import Warehouse
from fanfare.operators.skew import repartition_small_input
from fanfare.plans import customers, landing, rejects
from fanfare.plans.arrival import arrival
from fanfare.plans.customer_merge import compute_customer_upserts, customer_versions
from fanfare.plans.world_phones import WORLD_PLANS
from fanfare.sources.paged_service import PagedService
from fanfare.sources.storage import materialize, scratch_scope
from fanfare.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)


class IncompleteFetchError(Exception):
    """Raised when a fetch from the live service fails. Pages before the error are still loaded."""

    def __init__(self, run_id: int) -> None:
        super().__init__(f"the service stopped early in run {run_id}")
        self.run_id = run_id


def load_customers(
    warehouse: Warehouse,
    source: PagedService | DataFrame,
    plans: PhonePlans = WORLD_PLANS,
) -> DataFrame:
    """Land the pages from `source`, load all pending pages, and return each run's status."""
    runs = land_pages(warehouse, source)
    load_landed_pages(warehouse, plans)
    return runs


def require_complete(source: PagedService | DataFrame, runs: DataFrame) -> None:
    """Raise if a fetch from a live service was incomplete, so the scheduler sees a failure."""
    if isinstance(source, PagedService) and runs.first().run_status != "complete":
        raise IncompleteFetchError(source.run_id)


def land_pages(warehouse: Warehouse, source: PagedService | DataFrame) -> DataFrame:
    """Land each run's pages up to its first end page or error, and return each run's status.

    `source` is a live service or a DataFrame of its recorded responses.
    """
    responses = (
        source.responses(warehouse.spark)
        if isinstance(source, PagedService)
        else source
    )
    pages = landing.deduplicate_responses(responses)
    warehouse.landed_pages.land(landing.pages_to_land(pages), responses, on="page_id")
    runs = landing.run_outcomes(pages)
    failed_count, latest_failed_id = (
        runs.filter("run_status = 'failed'").agg(F.count("*"), F.max("run_id")).first()
    )
    if failed_count:
        logger.warning(
            "%d customer runs stopped at an error, the latest is run %d",
            failed_count,
            latest_failed_id,
        )
    return runs


def load_landed_pages(
    warehouse: Warehouse, plans: PhonePlans, before: datetime | None = None
) -> None:
    """Load pending pages, optionally only those ingested `before` a cutoff.

    Email conflicts can only be resolved after the last page. A partial load therefore logs no
    rejects and leaves its pages pending, so the final load logs the same rejects as an
    uninterrupted one.
    """
    pages = warehouse.landed_pages.pending(before)
    if pages is not None and before is not None:
        with scratch_scope():
            _merge(
                warehouse,
                customers.records_from_pages(repartition_small_input(pages)),
                plans,
            )
    elif pages is not None:
        apply_pages(warehouse, pages, plans)
        warehouse.landed_pages.mark_loaded(pages)


@scratch_scope()
def apply_pages(warehouse: Warehouse, pages: DataFrame, plans: PhonePlans) -> None:
    """Upsert user records from landed pages into the customer table and log rejects."""
    rejected_records = _merge(
        warehouse, customers.records_from_pages(repartition_small_input(pages)), plans
    )
    malformed_pages = (
        pages.filter(F.col("kind") == "malformed")
        .withColumn("arrival", arrival("page_id"))
        .select(
            rejects.reject_columns(
                F.lit(None), F.lit(rejects.MALFORMED), F.col("payload")
            )
        )
    )
    warehouse.rejects.log(
        rejects.CUSTOMER_PAGES_SOURCE, rejected_records.unionByName(malformed_pages)
    )


@scratch_scope()
def upsert_customer_records(
    warehouse: Warehouse, feed: DataFrame, plans: PhonePlans
) -> None:
    """Upsert the record feed into the customer table and log rejects."""
    rejected_records = _merge(warehouse, customers.records_from_feed(feed), plans)
    warehouse.rejects.log(rejects.CUSTOMER_RECORDS_SOURCE, rejected_records)


@scratch_scope()
def write_customer_history(
    path: str, stored: DataFrame, feed: DataFrame, plans: PhonePlans
) -> DataFrame:
    """Write every version of each customer to a table at `path`, and return that table."""
    versions = customer_versions(stored, customers.clean_feed(feed, plans))
    table = SnapshotTable(
        stored.sparkSession, path, versions.schema.toNullable().toDDL()
    )
    table.replace(versions)
    return table.read()


def _merge(warehouse: Warehouse, records: DataFrame, plans: PhonePlans) -> DataFrame:
    """Clean the records, upsert new and changed customers, and return the rejects."""
    cleaned = materialize(customers.clean_records(records, plans))
    upserts = materialize(
        compute_customer_upserts(warehouse.customer_table.read(), cleaned)
    )
    warehouse.update_customers(upserts)
    return customers.customer_rejects(cleaned, upserts)
