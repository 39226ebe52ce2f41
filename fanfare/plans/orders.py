"""Parse, validate and classify raw orders, and convert them to activity rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.functions import numbers
from fanfare.functions.iso8601 import with_parsed_timestamp
from fanfare.functions.score import ACTIVITY_TYPES, PURCHASE
from fanfare.operators.projection import with_columns_once
from fanfare.operators.skew import lookup_join, prefilter
from fanfare.plans.arrival import arrival, deduplicate_feed
from fanfare.plans.rejects import MALFORMED, raw_json, reject_columns
from fanfare.sources.schemas import ARRIVAL, RAW_ORDER_FIELDS
from fanfare.sources.storage import materialize
from fanfare.sources.xml_files import shred_orders

# Possible load outcomes for an order.
INSERTED = "inserted"
ALREADY_STORED = "already_stored"
REPEATED = "repeated"
INVALID = "invalid"
UNKNOWN_CUSTOMER = "unknown_customer"
OUTCOMES = (INSERTED, ALREADY_STORED, REPEATED, INVALID, UNKNOWN_CUSTOMER)


class Rule(NamedTuple):
    """A SQL failure condition on the output of `parse_fields`, and the raw fields it validates."""

    is_broken: str
    fields: tuple[str, ...]


# Validation rules keyed by reject reason, in evaluation order.
RULES = {
    "missing_order_id": Rule("coalesce(order_id, '') = ''", ("order_id",)),
    "invalid_activity_type": Rule(
        f"coalesce(activity_type, '') NOT IN {ACTIVITY_TYPES}", ("activity_type",)
    ),
    "invalid_order_ts": Rule("instant IS NULL", ("order_ts",)),
    "order_ts_in_future": Rule("instant > ingested_at", ("order_ts",)),
    "purchase_invalid_amount_items": Rule(
        f"activity_type = '{PURCHASE}' AND (items_read < 1 OR amount_read < 0)",
        ("items", "total_amount"),
    ),
    "non_purchase_has_amount_items": Rule(
        f"activity_type != '{PURCHASE}' AND (items_read != 0 OR amount_read != 0)",
        ("items", "total_amount"),
    ),
    "value_out_of_range": Rule(
        "item_count IS NULL OR amount IS NULL", ("items", "total_amount")
    ),
}


def parse_fields(orders: DataFrame) -> DataFrame:
    """Parse the raw string fields into additional typed columns.

    `instant` is the order timestamp. `items_read` and `amount_read` are the numbers as parsed.
    `item_count` and `amount` are the same values in their storage types, or null if out of range.
    """
    parsed = with_parsed_timestamp(orders, "instant", F.col("order_ts")).withColumns(
        {
            "items_read": numbers.parse_count(F.col("items")),
            "amount_read": numbers.parse_amount(F.col("total_amount")),
        }
    )
    count = F.col("items_read")
    amount = F.col("amount_read")
    return with_columns_once(
        parsed,
        instant=F.col("instant"),
        items_read=count,
        amount_read=amount,
        item_count=numbers.to_int(count),
        amount=numbers.round_to_cents(amount),
    )


def validate(orders: DataFrame) -> DataFrame:
    """Apply `parse_fields` and add `reason`: the first rule that the order fails, or null."""
    cases = " ".join(
        f"WHEN {rule.is_broken} THEN '{reason}'" for reason, rule in RULES.items()
    )
    validated = parse_fields(orders).withColumn("reason", F.expr(f"CASE {cases} END"))
    return validated.drop("items_read", "amount_read")


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated orders into `(valid, invalid)` DataFrames."""
    return validated.filter(F.isnull("reason")), validated.filter(
        F.col("reason").isNotNull()
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate and validate the record feed, adding each record's `arrival`."""
    return validate(deduplicate_feed(feed))


def validate_files(files: DataFrame) -> DataFrame:
    """Validate the orders in XML files. A malformed file yields one row with reason `MALFORMED`."""
    orders = validate(
        shred_orders(files).withColumn("arrival", arrival("file_id", "position"))
    )
    return orders.withColumn(
        "reason", F.when(F.isnull("position"), MALFORMED).otherwise(orders.reason)
    )


def classify_orders(
    validated: DataFrame, activity: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add each order's `outcome`, as if the orders were loaded sequentially in arrival order.

    For each order id not yet stored, the first valid order with a known or null customer is
    inserted. Earlier ones are rejected for an unknown customer, and later ones are duplicates. One
    minimum per order id therefore determines the outcomes, however often an id or customer occurs.

    If `activity` has an `arrival` column, an id inserted by this same batch counts as stored only
    from that arrival onward, so replaying the batch produces the same rejects.
    """
    orders = materialize(validated)
    id_summary = materialize(_summarise_order_ids(orders, activity, customers))
    arrival_col = F.col("arrival")
    before_first = F.isnull("_first") | (arrival_col < F.col("_first"))
    not_previously_stored = F.isnull("_is_stored") | (
        F.col("_first") == F.col("_origin")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), INVALID)
        .when(before_first & not_previously_stored, UNKNOWN_CUSTOMER)
        .when(F.col("_is_stored"), ALREADY_STORED)
        .when(arrival_col == F.col("_first"), INSERTED)
        .otherwise(REPEATED)
    )
    joined = lookup_join(orders, id_summary, "order_id", "left", spread_by="arrival")
    return joined.select(*orders.columns, outcome.alias("outcome"))


def to_activity_rows(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Project valid orders to the activity table schema, followed by `extra_columns`."""
    return orders.select(
        "order_id",
        F.col("customer_external_id").alias("customer_id"),
        F.col("instant").alias("order_ts"),
        "activity_type",
        "channel",
        F.col("item_count").alias("items"),
        F.col("amount").alias("total_amount"),
        "currency",
        F.col("ingested_at").alias("created_at"),
        *extra_columns,
    )


def get_inserted_activity(classified: DataFrame) -> DataFrame:
    """Return the new activity rows from the output of `classify_orders`, with their `arrival`."""
    return to_activity_rows(classified.filter(F.col("outcome") == INSERTED), "arrival")


def order_rejects(classified: DataFrame) -> DataFrame:
    """Return the rejects from the output of `classify_orders`, with failing fields in `detail`."""
    reason = F.coalesce("reason", F.lit(UNKNOWN_CUSTOMER))
    fields_by_reason = {name: rule.fields for name, rule in RULES.items()}
    fields_by_reason[UNKNOWN_CUSTOMER] = ("customer_external_id",)
    detail = F.coalesce(
        *(
            F.when(reason == name, raw_json(fields))
            for name, fields in fields_by_reason.items()
        )
    )
    payload = F.when(reason != MALFORMED, raw_json(RAW_ORDER_FIELDS))
    rejected = classified.filter(F.col("outcome").isin(INVALID, UNKNOWN_CUSTOMER))
    return rejected.select(reject_columns(F.col("order_id"), reason, payload, detail))


def _summarise_order_ids(
    orders: DataFrame, activity: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the load state of each order id.

    `_first` is the earliest eligible arrival, `_is_stored` flags ids already in `activity`, and
    `_origin` is the arrival of the stored row, if known.
    """
    valid, _ = split_valid(orders)
    join_key = "customer_external_id"
    known_customers = customers.selectExpr(
        f"customer_id AS {join_key}", "true AS is_known"
    )
    joined = lookup_join(
        valid,
        prefilter(known_customers, valid.select(join_key)),
        join_key,
        "left",
        spread_by="arrival",
    )
    eligible = joined.filter(F.isnull(join_key) | F.col("is_known"))

    origin_sql = (
        "arrival" if "arrival" in activity.columns else f"CAST(NULL AS {ARRIVAL})"
    )
    stored = activity.selectExpr(
        "order_id", "true AS _is_stored", f"{origin_sql} AS _origin"
    )
    return (
        eligible.selectExpr("order_id", "arrival AS _first")
        .unionByName(
            prefilter(stored, valid.select("order_id")), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(*(F.min(name).alias(name) for name in ("_first", "_is_stored", "_origin")))
    )
