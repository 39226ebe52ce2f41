"""Individual load and scoring steps run over full tables, for tracing how a result is derived."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, USD_TYPE, is_purchase
from fanfare.jobs import customer_load, order_load
from fanfare.jobs.catalog import FANBASE_VIEW
from fanfare.plans import (
    customer_merge,
    customer_search,
    customers,
    fanbase,
    feed_quality,
    lookups,
    order_search,
    orders,
    rejects,
    scores,
)
from fanfare.plans.arrival import deduplicate_feed
from fanfare.plans.currency import with_usd
from fanfare.queries.dates import AS_OF
from fanfare.queries.inputs import (
    cleaned_customer_records,
    empty_warehouse,
    published_warehouse,
    parsed_order_records,
    scored_customers,
    populated_warehouse,
)
from fanfare.queries.orders import coerce_order_numbers
from fanfare.sources.dataset import Dataset
from fanfare.sources.schemas import RAW_CUSTOMER_FIELDS, RAW_ORDER_FIELDS
from fanfare.sources.storage import materialize

# Ingestion and storage


def land_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the paginated feed and return the payloads in the landing table."""
    warehouse = empty_warehouse(spark)
    customer_load.land_pages(warehouse, Dataset(spark, folder).customer_pages)
    return warehouse.landed_pages.read().select("page_id", "ingested_at", "payload")


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order record feed and return the reject table."""
    dataset = Dataset(spark, folder)
    warehouse = populated_warehouse(dataset)
    order_load.insert_order_records(warehouse, dataset.order_records)
    return warehouse.rejects.read().selectExpr(
        "delivery_id AS record_id",
        "context",
        "natural_key",
        "reason",
        "payload",
        "rejected_at",
    )


def layered_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse tables and query the fanbase view exposed to SQL users."""
    view = published_warehouse(Dataset(spark, folder)).name("mart", FANBASE_VIEW)
    return spark.sql(f"SELECT * FROM {view}")


def detect_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing customers whose `updated_at` would change after upserting the record feed."""
    dataset = Dataset(spark, folder)
    cleaned = materialize(cleaned_customer_records(dataset).drop("raw"))
    upserts = customer_merge.compute_customer_upserts(
        customer_merge.with_merge_metadata(dataset.customers), cleaned
    )
    existing = dataset.customers.selectExpr(
        "customer_id", "updated_at AS previously_updated_at"
    )
    return existing.join(
        upserts.select("customer_id", "updated_at"), "customer_id"
    ).filter("updated_at != previously_updated_at")


def check_customer_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw orders that reference a customer missing from the customer table."""
    dataset = Dataset(spark, folder)
    records = dataset.order_records.select(
        "record_id", "order_id", "customer_external_id"
    ).distinct()
    return feed_quality.orphan_orders(records, dataset.customers, "record_id").select(
        *records.columns
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that would be duplicated if the feeds were appended without a merge."""
    dataset = Dataset(spark, folder)
    all_customers = dataset.customers.unionByName(
        cleaned_customer_records(dataset), allowMissingColumns=True
    )
    order_ids = dataset.activity.select("order_id").union(
        deduplicate_feed(dataset.order_records).select("order_id")
    )
    duplicate_keys = feed_quality.find_duplicate_keys(
        all_customers, "customer_id", "email"
    )
    return duplicate_keys.union(feed_quality.find_duplicate_keys(order_ids, "order_id"))


# Customer cleaning


def flatten_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw customer records with the address flattened into four columns."""
    records = customers.records_from_feed(Dataset(spark, folder).customer_records)
    return records.select("record_id", *RAW_CUSTOMER_FIELDS)


def customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source id with the customer key derived from it."""
    return _select_raw_and_cleaned(spark, folder, customer_id="id")


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw names with their trimmed, title-cased values."""
    return _select_raw_and_cleaned(
        spark, folder, first_name="first_name", last_name="last_name"
    )


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw emails with their normalised values, which are null for invalid emails."""
    return _select_raw_and_cleaned(spark, folder, email="email")


def clean_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw countries with their normalised values."""
    return _select_raw_and_cleaned(spark, folder, country="country")


def parse_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw birth dates with their parsed values."""
    return _select_raw_and_cleaned(spark, folder, dob="birth_date")


# Order validation. Each rule returns all violations, even records that also fail an earlier rule.


def rule_order_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with a missing order id."""
    return _find_rule_violations(spark, folder, "missing_order_id")


def rule_activity_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose activity type is not purchase, wishlist, review or like."""
    return _find_rule_violations(spark, folder, "invalid_activity_type")


def rule_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose timestamp cannot be parsed."""
    return _find_rule_violations(spark, folder, "invalid_order_ts")


def rule_not_future(spark: SparkSession, folder: str) -> DataFrame:
    """Return records whose timestamp is later than their ingestion time."""
    return _find_rule_violations(spark, folder, "order_ts_in_future")


def rule_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchases with an item count below one or a negative amount."""
    return _find_rule_violations(spark, folder, "purchase_invalid_amount_items")


def rule_non_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-purchase records with a non-zero item count or amount."""
    return _find_rule_violations(spark, folder, "non_purchase_has_amount_items")


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed item counts and amounts, before rounding."""
    return coerce_order_numbers(spark, folder).drop("total_amount")


def round_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed amounts before and after rounding to two decimal places."""
    return coerce_order_numbers(spark, folder).drop("items")


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each raw order to the JSON payload format of the reject table."""
    records = deduplicate_feed(Dataset(spark, folder).order_records)
    return records.select(
        "record_id", rejects.raw_json(RAW_ORDER_FIELDS).alias("payload")
    )


# Scoring


def join_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity with the exchange rate for its currency, if available."""
    dataset = Dataset(spark, folder)
    return with_usd(dataset.activity, dataset.rates).select(
        "order_id", "currency", "rate_to_usd"
    )


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each purchase amount to US dollars."""
    dataset = Dataset(spark, folder)
    purchases = with_usd(dataset.activity.filter(is_purchase()), dataset.rates)
    return purchases.select(
        "order_id", "total_amount", "currency", F.col("usd").cast(USD_TYPE)
    )


def last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's latest activity timestamp."""
    return _measures(spark, folder).select("customer_id", "last_activity")


def frequency_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Count each active customer's activities of all types in the last 90 days."""
    return _measures(spark, folder).select("customer_id", "freq_90d")


def engagement_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Count each active customer's wishlists, reviews and likes in the last 90 days."""
    return _measures(spark, folder).select("customer_id", "engage_90d")


def spend_180d(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each active customer's USD spend in the last 180 days."""
    return _measures(spark, folder).select("customer_id", "monetary_usd_180")


def join_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four activity measures per customer, null for customers without activity."""
    return _select_scores(
        spark, folder, "last_activity", "freq_90d", "monetary_usd_180", "engage_90d"
    )


def recency_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rounded number of days since each customer's last activity."""
    return _select_scores(spark, folder, "recency_days")


def recency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency score, which decays from 1 to 0 over 90 days."""
    return _select_scores(spark, folder, "recency_score")


def component_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's capped frequency, monetary and engagement scores."""
    return _select_scores(spark, folder, "freq_score", "monetary_score", "engage_score")


def weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's weighted fan score."""
    return _select_scores(spark, folder, "fan_score")


def select_fans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers included in the country summary, with an `is_fan` flag."""
    scores_with_country = _select_scores(spark, folder, "country", "fan_score").filter(
        "country IS NOT NULL"
    )
    return scores_with_country.withColumn("is_fan", DEFAULT_SCORE_MODEL.is_fan())


def fan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of fans per country."""
    return _compute_fanbase(spark, folder).select("country", "fans_count")


def fan_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean score of each country's fans."""
    return _compute_fanbase(spark, folder).select("country", "avg_fan_score")


def fan_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median score of each country's fans."""
    return _compute_fanbase(spark, folder).select("country", "median_fan_score")


def rank_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all countries by average fan score, then fan count."""
    return fanbase.rank_countries(_compute_fanbase(spark, folder).drop("customers"))


# Search and lookup


def filter_by_country(
    spark: SparkSession, folder: str, country: str = "united"
) -> DataFrame:
    """Return all customers whose country contains the given substring."""
    return customer_search.filter_customers(
        Dataset(spark, folder).customers, country=country
    )


def search_customers(spark: SparkSession, folder: str, q: str = "an") -> DataFrame:
    """Return all customers whose first name, last name or email contains `q`."""
    return customer_search.filter_customers(Dataset(spark, folder).customers, q=q)


def paginate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customers with their page number in the unfiltered list."""
    return customer_search.all_pages(Dataset(spark, folder).customers)


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing customers whose id appears in a lookup request."""
    dataset = Dataset(spark, folder)
    requested_ids = dataset.customer_lookups.select("customer_id").distinct()
    return dataset.customers.join(requested_ids, "customer_id", "left_semi")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchases from the last 90 days."""
    return order_search.filter_orders(
        Dataset(spark, folder).activity,
        from_ts=AS_OF - timedelta(days=90),
        to_ts=AS_OF,
        activity_type="purchase",
    )


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1,000 most recent activities."""
    return order_search.latest_orders(Dataset(spark, folder).activity)


def last_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's five most recent activities."""
    recent_activity = lookups.last_activities(Dataset(spark, folder).activity)
    return recent_activity.select("position", *lookups.activity_fields())


def format_iso_output(spark: SparkSession, folder: str) -> DataFrame:
    """Return all activity in the output schema, with timestamps as ISO 8601 strings."""
    return Dataset(spark, folder).activity.select(*lookups.activity_fields())


def _select_raw_and_cleaned(
    spark: SparkSession, folder: str, **raw_fields: str
) -> DataFrame:
    raw_columns = (f"raw.{name} AS raw_{name}" for name in raw_fields.values())
    return cleaned_customer_records(Dataset(spark, folder)).selectExpr(
        "arrival.delivery_id AS record_id", *raw_columns, *raw_fields
    )


def _find_rule_violations(spark: SparkSession, folder: str, reason: str) -> DataFrame:
    rule = orders.RULES[reason]
    return (
        parsed_order_records(spark, folder)
        .filter(rule.is_broken)
        .select("record_id", *rule.fields)
    )


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return scores.activity_measures(dataset.activity, dataset.rates, AS_OF)


def _select_scores(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return scored_customers(spark, folder).select("customer_id", *columns)


def _compute_fanbase(spark: SparkSession, folder: str) -> DataFrame:
    return fanbase.fanbase_by_country(scored_customers(spark, folder))
