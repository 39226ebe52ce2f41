"""Builders for small input tables. All people, contacts and orders in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fanfare.functions.phones import PhonePlans
from fanfare.sources import schemas

NOW = datetime(2025, 7, 1, tzinfo=UTC)
TEST_PHONE_PLANS = PhonePlans(
    {"1": "[2-9][0-9]{2}[2-9][0-9]{6}", "884": "30[0-9]{6}|4[1-6][0-9]{6,12}"}
)

Rows = Iterable[Mapping[str, Any]]


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def later(**duration: float) -> datetime:
    return NOW + timedelta(**duration)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def customers(spark: SparkSession, rows: Rows) -> DataFrame:
    audit_fields = {"created_at": ago(days=600), "updated_at": ago(days=500)}
    return table(spark, schemas.CUSTOMER, [audit_fields | row for row in rows])


def activity(spark: SparkSession, rows: Rows) -> DataFrame:
    rows_with_defaults = [
        {"order_id": f"S-{index}", "created_at": row["order_ts"]} | row
        for index, row in enumerate(rows)
    ]
    return table(spark, schemas.ACTIVITY, rows_with_defaults)


def make_purchase(
    customer_id: str | None,
    order_ts: datetime,
    amount: str,
    currency: str | None = "USD",
) -> dict:
    purchase_fields = {
        "items": 1,
        "total_amount": Decimal(amount),
        "currency": currency,
    }
    return make_engagement(customer_id, order_ts, "purchase") | purchase_fields


def make_engagement(
    customer_id: str | None, order_ts: datetime, activity_type: str = "like"
) -> dict:
    zero_totals = {"items": 0, "total_amount": Decimal(0)}
    return {
        "customer_id": customer_id,
        "order_ts": order_ts,
        "activity_type": activity_type,
    } | zero_totals


def make_raw_order(**overrides: str | None) -> dict:
    """Build a raw purchase from valid defaults and the given field overrides."""
    return {
        "order_id": "A-1",
        "customer_external_id": "user-1",
        "order_ts": "2025-06-30T00:00:00Z",
        "activity_type": "purchase",
        "channel": "web",
        "items": "2",
        "total_amount": "200.00",
        "currency": "USD",
    } | overrides


def make_order_feed(spark: SparkSession, rows: Rows) -> DataFrame:
    return table(spark, schemas.ORDER_RECORDS, _add_ingestion_metadata(rows))


def make_customer_feed(spark: SparkSession, rows: Rows) -> DataFrame:
    return table(spark, schemas.CUSTOMER_RECORDS, _add_ingestion_metadata(rows))


def make_order_xml(*orders: Mapping[str, str | None]) -> str:
    elements = (
        "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in order.items() if text is not None
        )
        for order in orders
    )
    return (
        f"<orders>{''.join(f'<order>{fields}</order>' for fields in elements)}</orders>"
    )


def order_files(spark: SparkSession, *files: tuple[str, str]) -> DataFrame:
    """Create an order files DataFrame from (name, payload) pairs, delivered an hour apart."""
    rows = [
        (index, name, later(hours=index), payload)
        for index, (name, payload) in enumerate(files)
    ]
    return table(spark, schemas.ORDER_FILES, rows)


def page(*users: Any) -> str:
    return json.dumps({"users": users})


def make_page_responses(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Create a DataFrame of HTTP 200 responses at consecutive page offsets, an hour apart."""
    rows = [
        (n, 1, n * 10, later(hours=n), 200, payload)
        for n, payload in enumerate(payloads)
    ]
    return table(spark, schemas.CUSTOMER_PAGES, rows)


def _add_ingestion_metadata(rows: Rows) -> list[dict]:
    return [
        {"record_id": n, "ingested_at": later(hours=n)} | row
        for n, row in enumerate(rows)
    ]
