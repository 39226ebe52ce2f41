"""Loads the order feeds into a warehouse.

Files are marked as loaded last and every earlier step is idempotent, so an interrupted load can be
completed by rerunning it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.jobs.warehouse import Warehouse
from fanfare.plans import landing, orders, rejects
from fanfare.plans.arrival import arrival
from fanfare.sources import schemas
from fanfare.sources.storage import materialize, qualify_path, scratch_scope
from fanfare.sources.xml_files import list_xml_folder, read_xml_folder


@scratch_scope()
def load_orders(warehouse: Warehouse, source: str | DataFrame) -> None:
    """Land the XML files from `source` and load all pending files."""
    land_files(warehouse, source)
    load_landed_files(warehouse)


def land_files(warehouse: Warehouse, source: str | DataFrame) -> DataFrame:
    """Land each file's raw contents once, and return every delivery with its `source_id`.

    `source` is a directory of XML files or a DataFrame with one row per delivered file. Files
    already seen in that directory with the same name, size and modification time are skipped.
    """
    if not isinstance(source, str):
        deliveries = materialize(landing.fingerprint_files(source))
        warehouse.landed_files.land(
            landing.first_deliveries(deliveries), source, on="file_id"
        )
        return deliveries
    listing = find_new_files(warehouse, source)
    deliveries = land_files(
        warehouse, read_xml_folder(warehouse.spark, source, listing)
    )
    warehouse.listed_files.append(listing)
    return deliveries


def find_new_files(warehouse: Warehouse, directory: str) -> DataFrame:
    """List the files in `directory` that are not yet in the warehouse's `listed_files`."""
    directory = qualify_path(warehouse.spark, directory)
    seen_files = (
        warehouse.listed_files.read()
        .filter(F.col("folder") == directory)
        .drop("folder")
    )
    listing = list_xml_folder(warehouse.spark, directory, seen_files)
    return materialize(listing.withColumn("folder", F.lit(directory)))


def load_landed_files(warehouse: Warehouse, before: datetime | None = None) -> None:
    """Load pending files, optionally only those ingested `before` a cutoff."""
    files = warehouse.landed_files.pending(before)
    if files is not None:
        apply_files(warehouse, files)
        warehouse.landed_files.mark_loaded(files)


@scratch_scope()
def apply_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Validate landed files, insert accepted orders and log rejects."""
    _write_orders_and_rejects(
        warehouse, rejects.ORDER_FILES_SOURCE, orders.validate_files(files)
    )


@scratch_scope()
def insert_order_records(warehouse: Warehouse, feed: DataFrame) -> None:
    """Validate the record feed, insert accepted orders and log rejects."""
    _write_orders_and_rejects(
        warehouse, rejects.ORDER_RECORDS_SOURCE, orders.validate_feed(feed)
    )


def replay_unknown_customers(
    warehouse: Warehouse, context: str, customers: DataFrame | None = None
) -> DataFrame:
    """Retry a feed's orders rejected for an unknown customer, and return their `outcome`.

    Orders are checked against `customers`, which defaults to the warehouse's customer table. The
    reject table is append-only, so the next replay retries orders that are still unmatched and
    detects the accepted ones as already inserted.
    """
    orders_to_retry = (
        warehouse.rejects.read(context)
        .filter(F.col("reason") == orders.UNKNOWN_CUSTOMER)
        .select(
            F.col("rejected_at").alias("ingested_at"),
            "delivery_id",
            "position",
            F.inline(F.array(F.from_json("payload", schemas.RAW_ORDER))),
        )
        .withColumn("arrival", arrival("delivery_id", "position"))
    )
    known_customers = warehouse.customers if customers is None else customers
    classified = orders.classify_orders(
        orders.validate(orders_to_retry), warehouse.activity, known_customers
    )
    warehouse.append_activity(orders.get_inserted_activity(classified))
    return classified


def _write_orders_and_rejects(
    warehouse: Warehouse, context: str, validated: DataFrame
) -> None:
    # Stored rows keep lineage to their source record, so a load that fails between these two
    # writes produces the same rejects when rerun.
    existing_activity = warehouse.activity_table.read()
    classified = orders.classify_orders(
        validated, existing_activity, warehouse.customers
    )
    warehouse.append_activity(orders.get_inserted_activity(classified))
    warehouse.rejects.log(context, orders.order_rejects(classified))
