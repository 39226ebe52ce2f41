"""Data quality checks for the feeds: key violations, conflicts with stored tables and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.cleaning import clean_email, customer_key
from fanfare.functions.text import null_if_empty
from fanfare.functions.times import utc_day
from fanfare.operators.ordered import top_per_group
from fanfare.operators.skew import lookup_join, prefilter, repartition_small_input
from fanfare.plans import landing, orders, rejects
from fanfare.plans.arrival import deduplicate_feed
from fanfare.sources.json_pages import (
    ADDRESS_FIELD_MAP,
    USER_FIELD_MAP,
    explode_user_field_names,
)
from fanfare.sources.schemas import (
    ACTIVITY_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    RAW_ORDER_FIELDS,
)
from fanfare.sources.storage import materialize
from fanfare.sources.xml_files import count_order_fields

# Maps attributes to their raw field names, where the two differ.
_RAW_FIELD = {"phone_e164": "phone", "postcode": "postal_code", "dob": "birth_date"}


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the duplicated non-null values of each key column, with their `occurrences`."""
    values = df.unpivot([], list(keys), "key", "value").dropna()
    counts = values.groupBy("key", "value").agg(F.count("*").alias("occurrences"))
    return counts.filter("occurrences > 1")


def orphan_orders(
    raw_orders: DataFrame, customers: DataFrame, row_id_col: str
) -> DataFrame:
    """Return raw orders that reference an unknown customer. Guest orders (null id) are excluded."""
    join_key = "customer_external_id"
    known_ids = customers.select(F.col("customer_id").alias(join_key))
    customer_orders = raw_orders.filter(F.col(join_key).isNotNull())
    return lookup_join(
        customer_orders, known_ids, join_key, "left_anti", spread_by=row_id_col
    )


def customer_arrivals(feed: DataFrame) -> DataFrame:
    """Return each customer's earliest ingestion time in the record feed as `customer_arrived_at`."""
    return (
        feed.filter(F.col("id").isNotNull())
        .groupBy(customer_key(F.col("id")).alias("customer_id"))
        .agg(F.min("ingested_at").alias("customer_arrived_at"))
    )


def unknown_customers(
    order_feed: DataFrame, customers: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Return customers referenced by orders but not stored, with their feed arrival time, if any."""
    referenced = (
        deduplicate_feed(order_feed.filter(F.col("customer_external_id").isNotNull()))
        .groupBy(F.col("customer_external_id").alias("customer_id"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(null_if_empty(F.col("order_id"))).alias("order_ids"),
            *_first_and_last_seen(),
        )
    )
    unmatched = referenced.join(customers, "customer_id", "left_anti")
    return unmatched.join(customer_arrivals(customer_feed), "customer_id", "left")


def email_conflicts(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a row per email and customer for emails shared by customers, stored or in the feed."""
    feed_emails = deduplicate_feed(feed).select(
        clean_email(F.col("email")).alias("email"),
        customer_key(F.col("id")).alias("customer_id"),
        "ingested_at",
    )
    customer_emails = materialize(
        feed_emails.unionByName(
            customers.select("email", "customer_id"), allowMissingColumns=True
        )
        .dropna(subset=["email", "customer_id"])
        .groupBy("email", "customer_id")
        .agg(
            F.bool_or(F.isnull("ingested_at")).alias("is_stored_holder"),
            F.count("ingested_at").alias("records"),
            F.min("ingested_at").alias("first_claimed_at"),
        )
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    return lookup_join(
        customer_emails, shared_emails, "email", spread_by="customer_id"
    ).select(
        "email",
        "customer_id",
        "claimants",
        "is_stored_holder",
        "records",
        "first_claimed_at",
    )


def order_id_conflicts(feed: DataFrame, activity: DataFrame) -> DataFrame:
    """Return duplicate order ids with their number of distinct `variants`; 1 means exact duplicates."""
    valid, _ = orders.split_valid(orders.validate_feed(feed))
    incoming = materialize(orders.to_activity_rows(valid))
    stored = prefilter(activity, incoming.select("order_id"))
    return (
        incoming.withColumn("is_stored", F.lit(False))
        .unionByName(stored.select(*incoming.columns, F.lit(True).alias("is_stored")))
        .groupBy("order_id", *ACTIVITY_ATTRIBUTES)
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.count_if(~F.col("is_stored")).alias("records"),
        )
        .groupBy("order_id")
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.sum("records").alias("records"),
            F.count("*").alias("variants"),
        )
        .filter(F.col("records") + F.col("is_stored").cast("int") > 1)
    )


def field_quality(cleaned: DataFrame) -> DataFrame:
    """Count missing, discarded, altered and unchanged values per load day and attribute."""
    fields = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("raw")[_RAW_FIELD.get(name, name)].alias("before"),
            F.col(name).cast("string").alias("after"),
        )
        for name in CUSTOMER_ATTRIBUTES
    )
    before, after = F.col("before"), F.col("after")
    load_day = utc_day(F.col("arrival.ingested_at")).alias("load_day")
    return (
        cleaned.select(load_day, F.inline(F.array(*fields)))
        .groupBy("load_day", "field")
        .agg(
            F.count("*").alias("records"),
            F.count_if(before.isNull()).alias("missing"),
            F.count_if(before.isNotNull() & after.isNull()).alias("discarded"),
            F.count_if(before != after).alias("altered"),
            F.count_if(before == after).alias("kept"),
            F.count_distinct(after).alias("distinct_values"),
        )
    )


def schema_drift(pages: DataFrame, files: DataFrame) -> DataFrame:
    """List every field in the JSON and XML feeds, and flag whether the loaders read it."""
    known_page_fields = [
        *USER_FIELD_MAP.values(),
        "address",
        *(f"address.{field}" for field in ADDRESS_FIELD_MAP.values()),
    ]

    def summarise_fields(
        fields: DataFrame, feed_name: str, known_fields: list[str]
    ) -> DataFrame:
        return (
            fields.groupBy(F.lit(feed_name).alias("feed"), "field")
            .agg(F.sum("records").alias("records"), *_first_and_last_seen())
            .withColumn("is_read", F.col("field").isin(known_fields))
        )

    page_fields = explode_user_field_names(
        repartition_small_input(pages), "ingested_at"
    ).withColumn("records", F.lit(1))
    return summarise_fields(
        page_fields, rejects.CUSTOMER_PAGES_SOURCE, known_page_fields
    ).unionByName(
        summarise_fields(
            count_order_fields(files),
            rejects.ORDER_FILES_SOURCE,
            list(RAW_ORDER_FIELDS),
        )
    )


def reconcile_order_files(
    files: DataFrame, activity: DataFrame, customers: DataFrame
) -> DataFrame:
    """Dry-run a load: report each file's status and order counts by outcome, writing no tables."""
    fingerprints = materialize(landing.fingerprint_files(files))
    unique_files = materialize(landing.first_deliveries(fingerprints))
    validated = orders.validate_files(files.join(unique_files, "file_id", "left_semi"))
    is_order = F.col("position").isNotNull()
    count_conditions = {
        "orders_read": is_order,
        **{
            outcome: is_order & (F.col("outcome") == outcome)
            for outcome in orders.OUTCOMES
        },
    }
    counts = (
        orders.classify_orders(validated, activity, customers)
        .groupBy("file_id")
        .agg(
            F.bool_or(~is_order).alias("is_malformed"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    status = (
        F.when(F.isnull("source_id"), "repeat")
        .when(F.col("is_malformed"), "malformed")
        .otherwise("loaded")
    )
    return (
        fingerprints.select("file_id", "file_name")
        .join(unique_files, "file_id", "left")
        .join(counts, "file_id", "left")
        .select("file_id", "file_name", status.alias("status"), *count_conditions)
        .fillna(0, list(count_conditions))
    )


def sample_rejects(
    validated: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample invalid records uniformly, stratified by load day and reason, with sampling weights.

    Records are selected by a hash of the seed and record id, so row order does not affect the sample.
    """
    stratum_cols = ["load_day", "reason"]
    _, invalid = orders.split_valid(validated)
    load_day = utc_day(F.col("ingested_at")).alias("load_day")
    records = materialize(invalid.select("record_id", load_day, "reason", "order_id"))
    sort_keys = [F.xxhash64(F.lit(seed), "record_id"), "record_id"]
    stratum_sizes = records.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    size = F.col("stratum_size")
    return (
        top_per_group(records, stratum_cols, sort_keys, per_stratum, "draw")
        .join(stratum_sizes, stratum_cols)
        .select(
            *records.columns,
            size,
            (size / F.least(size, F.lit(per_stratum))).alias("weight"),
        )
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    ]
