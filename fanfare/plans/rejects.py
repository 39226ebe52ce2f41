"""Common schema for records rejected during a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source feed identifiers for rejected records.
CUSTOMER_PAGES_SOURCE = "customers_json"
CUSTOMER_RECORDS_SOURCE = "customer_records"
ORDER_FILES_SOURCE = "orders_xml"
ORDER_RECORDS_SOURCE = "order_records"

MALFORMED = "malformed_document"


def raw_json(fields: Sequence[str | Column]) -> Column:
    """Serialise the fields to a JSON object, keeping nulls so that the record round-trips."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def reject_columns(
    natural_key: Column, reason: Column, payload: Column, detail: Column | None = None
) -> list[Column]:
    """Build the columns of a reject record. The input must have an `arrival` column."""
    return [
        natural_key.cast("string").alias("natural_key"),
        reason.alias("reason"),
        payload.alias("payload"),
        F.col("arrival.ingested_at").alias("rejected_at"),
        (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
        F.col("arrival.delivery_id").alias("delivery_id"),
        F.col("arrival.position").alias("position"),
    ]
