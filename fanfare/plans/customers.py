"""Clean raw customer records and report rejected records and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions import cleaning
from fanfare.functions.phones import PhonePlans
from fanfare.plans.arrival import arrival, deduplicate_feed
from fanfare.plans.rejects import raw_json, reject_columns
from fanfare.sources.json_pages import explode_users
from fanfare.sources.schemas import RAW_CUSTOMER_FIELDS


def records_from_feed(feed: DataFrame) -> DataFrame:
    """Flatten and deduplicate the raw record feed, and add `arrival`."""
    return deduplicate_feed(feed.select("*", "address.*").drop("address"))


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Explode JSON pages into flat raw records, and add `arrival`."""
    users = explode_users(pages, "page_id", "ingested_at")
    return users.withColumn("arrival", arrival("page_id", "position"))


def clean_records(records: DataFrame, phone_plans: PhonePlans) -> DataFrame:
    """Return each record's `arrival`, key, nine cleaned attributes and `raw` fields.

    Records without an id are kept, with a null `customer_id`.
    """
    return phone_plans.with_e164(records).select(
        "arrival",
        cleaning.customer_key(F.col("id")).alias("customer_id"),
        cleaning.clean_name(F.col("first_name")).alias("first_name"),
        cleaning.clean_name(F.col("last_name")).alias("last_name"),
        cleaning.clean_email(F.col("email")).alias("email"),
        "phone_e164",
        cleaning.clean_country(F.col("country")).alias("country"),
        "state",
        "city",
        F.col("postal_code").alias("postcode"),
        cleaning.parse_birth_date(F.col("birth_date")).alias("dob"),
        F.struct(*RAW_CUSTOMER_FIELDS).alias("raw"),
    )


def clean_feed(feed: DataFrame, phone_plans: PhonePlans) -> DataFrame:
    """Apply `clean_records` to the feed records that have an id."""
    return clean_records(
        records_from_feed(feed.filter(F.col("id").isNotNull())), phone_plans
    )


def customer_rejects(cleaned: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the rejects for `cleaned`, given the post-merge customer table `merged`.

    Records without an id are rejected entirely. If the birth date is unparseable or the email
    belongs to another customer, the customer is still loaded without that field.
    """
    has_id = F.col("customer_id").isNotNull()
    has_invalid_dob = has_id & F.col("raw.birth_date").isNotNull() & F.isnull("dob")
    duplicate_email_keys = merged.filter(
        F.col("claimed_email").isNotNull() & F.isnull("email")
    ).select("customer_id", F.col("last_arrival").alias("arrival"))

    def build_rejects(records: DataFrame, reason: Column, detail: Column) -> DataFrame:
        payload = raw_json([F.col(f"raw.{name}") for name in RAW_CUSTOMER_FIELDS])
        return records.select(
            reject_columns(F.col("customer_id"), reason, payload, detail)
        )

    validation_rejects = build_rejects(
        cleaned.filter(~has_id | has_invalid_dob),
        F.when(has_id, "invalid_dob").otherwise("missing_customer_id"),
        F.when(has_id, F.col("raw.birth_date")),
    )
    duplicate_email_records = cleaned.join(
        duplicate_email_keys, ["customer_id", "arrival"], "left_semi"
    )
    return validation_rejects.unionByName(
        build_rejects(duplicate_email_records, F.lit("duplicate_email"), F.col("email"))
    )
