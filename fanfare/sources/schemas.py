"""Schema definitions for the stored tables, feeds and request tables."""

from __future__ import annotations

# Customer columns, excluding the key and audit timestamps.
CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "phone_e164",
    "country",
    "state",
    "city",
    "postcode",
    "dob",
)
CUSTOMER_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES, "created_at", "updated_at")

# Activity columns, excluding the key and load timestamp.
ACTIVITY_ATTRIBUTES = (
    "customer_id",
    "order_ts",
    "activity_type",
    "channel",
    "items",
    "total_amount",
    "currency",
)
ACTIVITY_COLUMNS = ("order_id", *ACTIVITY_ATTRIBUTES, "created_at")

# String fields of a flattened raw customer record.
RAW_CUSTOMER_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "birth_date",
    "country",
    "state",
    "city",
    "postal_code",
)

# String fields of a raw order. The names match its XML child elements.
RAW_ORDER_FIELDS = (
    "order_id",
    "customer_external_id",
    "order_ts",
    "activity_type",
    "channel",
    "items",
    "total_amount",
    "currency",
)
RAW_ORDER = ", ".join(f"{name} STRING" for name in RAW_ORDER_FIELDS)

# Arrival-order sort key: ingestion time, source page, file or delivery ID, and position within it.
ARRIVAL = "STRUCT<ingested_at: TIMESTAMP, delivery_id: BIGINT, position: INT>"

CUSTOMER = """
    customer_id STRING, first_name STRING, last_name STRING, email STRING, phone_e164 STRING,
    country STRING, state STRING, city STRING, postcode STRING, dob DATE,
    created_at TIMESTAMP, updated_at TIMESTAMP
"""
ACTIVITY = """
    order_id STRING, customer_id STRING, order_ts TIMESTAMP, activity_type STRING, channel STRING,
    items INT, total_amount DECIMAL(12,2), currency STRING, created_at TIMESTAMP
"""
CURRENCY_RATES = "currency_code STRING, rate_to_usd DECIMAL(12,6)"
PHONE_PLANS = "calling_code STRING, national_pattern STRING"

CUSTOMER_PAGES = """
    page_id BIGINT, run_id BIGINT, page_offset BIGINT, ingested_at TIMESTAMP, http_status INT,
    payload STRING
"""
CUSTOMER_RECORDS = """
    record_id BIGINT, ingested_at TIMESTAMP, id STRING, first_name STRING, last_name STRING,
    email STRING, phone STRING, birth_date STRING,
    address STRUCT<country: STRING, state: STRING, city: STRING, postal_code: STRING>
"""
ORDER_FILES = "file_id BIGINT, file_name STRING, ingested_at TIMESTAMP, payload STRING"
ORDER_RECORDS = f"record_id BIGINT, ingested_at TIMESTAMP, {RAW_ORDER}"

CUSTOMER_LOOKUPS = "request_id BIGINT, customer_id STRING"
CUSTOMER_SEARCHES = (
    "request_id BIGINT, page INT, page_size INT, country STRING, q STRING"
)
ORDER_SEARCHES = """
    request_id BIGINT, customer_id STRING, from_ts TIMESTAMP, to_ts TIMESTAMP, activity_type STRING
"""
