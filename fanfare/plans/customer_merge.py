"""Merge cleaned records into stored customers, as upserts (SCD Type 1) or history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.operators.ordered import (
    lead,
    max_before,
    position,
    lag,
    with_window_measures,
)
from fanfare.operators.skew import prefilter
from fanfare.sources.schemas import (
    ARRIVAL,
    CUSTOMER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
)
from fanfare.sources.storage import materialize

# In addition to the public columns, a merged table tracks each customer's latest claimed email
# (even if withheld as a duplicate), the arrival at which that claim began, and the arrival of the
# last record applied. This makes incremental merges equivalent to a single full merge.
MERGED_CUSTOMER_SCHEMA = (
    f"{CUSTOMER}, claimed_email STRING, email_since {ARRIVAL}, last_arrival {ARRIVAL}"
)


def with_merge_metadata(customers: DataFrame) -> DataFrame:
    """Initialize merge metadata on a plain customer table, as if no records had been applied."""
    null_arrival = F.lit(None).cast(ARRIVAL)
    return customers.select(*CUSTOMER_COLUMNS).withColumns(
        {
            "claimed_email": F.col("email"),
            "email_since": null_arrival,
            "last_arrival": null_arrival,
        }
    )


def compute_customer_upserts(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Compute upserts for a `MERGED_CUSTOMER_SCHEMA` table by applying records in arrival order.

    The latest record wins, including its nulls. `updated_at` advances only when an attribute
    changes, and customers are never deleted. A record no newer than the last one applied to its
    customer is ignored, so the merge is idempotent.

    The result contains the customers in the batch and those who gain or lose an email because of
    them. Only these customers and others claiming the same emails are shuffled, so the cost scales
    with the batch size.
    """
    records = cleaned.filter(F.col("customer_id").isNotNull())
    stored_claims = stored.withColumns(
        {"email": F.col("claimed_email"), "held": F.isnotnull("email")}
    )
    merged = materialize(
        _merge_records(prefilter(stored_claims, records.select("customer_id")), records)
    )
    batch_customers = merged.drop("former_email")
    affected_emails = merged.select(
        F.explode(F.array("former_email", "email")).alias("email")
    )
    affected_emails = affected_emails.dropna().distinct()
    conflicting_customers = (
        prefilter(stored_claims, affected_emails)
        .join(affected_emails, "email", "left_semi")
        .join(batch_customers.select("customer_id"), "customer_id", "left_anti")
    )
    candidates = batch_customers.unionByName(
        conflicting_customers.select(*batch_customers.columns, "held"), True
    )
    upserts = _resolve_email_conflicts(candidates).filter(
        "NOT held <=> isnotnull(email)"
    )
    return upserts.select(
        *CUSTOMER_COLUMNS, "claimed_email", "email_since", "last_arrival"
    )


def customer_versions(customers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return every version of each customer, with its validity interval and changed fields."""
    stored = customers.select(
        "customer_id", _attributes_struct(), F.col("updated_at").alias("valid_from")
    )
    records = cleaned.select(
        "customer_id",
        _attributes_struct(),
        F.col("arrival.ingested_at").alias("valid_from"),
        "arrival",
    )
    states = materialize(records).unionByName(stored, allowMissingColumns=True)
    current = F.col("attributes")
    previous = F.col("before")
    changed_fields = (
        F.when(~current[name].eqNullSafe(previous[name]), name)
        for name in sorted(CUSTOMER_ATTRIBUTES)
    )
    changes = (
        with_window_measures(states, ["customer_id"], ["arrival"], before=lag(current))
        .filter(~current.eqNullSafe(previous))
        .withColumn(
            "changed_fields",
            F.when(previous.isNotNull(), F.concat_ws(",", *changed_fields)),
        )
    )
    versions = with_window_measures(
        materialize(changes.drop("before")),
        ["customer_id"],
        ["arrival"],
        version=position(),
        valid_to=lead(F.col("valid_from")),
    )
    return versions.select(
        "customer_id",
        F.col("version").cast("int"),
        "attributes.*",
        "valid_from",
        "valid_to",
        "changed_fields",
    )


def with_customer_version(
    orders: DataFrame, versions: DataFrame, id_col: str
) -> DataFrame:
    """Add the customer's `version`, `country` and `city` as of `order_ts`, and `latest_country`.

    This as-of join unions orders and versions into one timeline per customer, where each order
    takes the highest preceding version. That avoids joining an order to all its customer's versions.
    """
    version_events = versions.select(
        "customer_id",
        F.col("valid_from").alias("order_ts"),
        F.struct("version", "country", "city").alias("_current"),
    )
    # These rows get a null timestamp, so the latest version sorts before every order.
    latest_versions = versions.filter(F.isnull("valid_to")).select(
        "customer_id", F.col("country").alias("latest_country")
    )
    customer_events = version_events.unionByName(
        latest_versions, allowMissingColumns=True
    )
    timeline = orders.unionByName(customer_events, allowMissingColumns=True)
    forward_filled = with_window_measures(
        timeline,
        ["customer_id"],
        ["order_ts", id_col, "_current.version"],
        _current=max_before(F.col("_current")),
        latest_country=max_before(F.col("latest_country")),
    )
    return forward_filled.filter(F.col(id_col).isNotNull()).select(
        *orders.columns, "_current.*", "latest_country"
    )


def _attributes_struct() -> Column:
    return F.struct(*CUSTOMER_ATTRIBUTES).alias("attributes")


def _merge_records(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Merge each customer's records into their stored row, without resolving email conflicts.

    The stored row sorts at the arrival of its last applied record, so it overrides older records.
    """
    audit_struct = F.struct("created_at", "updated_at", "email_since").alias("stored")
    existing = stored.select(
        "customer_id",
        _attributes_struct(),
        F.col("last_arrival").alias("arrival"),
        audit_struct,
    )
    incoming = records.select(
        "customer_id", _attributes_struct(), "arrival", F.lit(None).alias("stored")
    )
    states = incoming.union(existing)
    current = F.col("attributes")
    previous = F.col("before")
    ingested_at = F.col("arrival.ingested_at")
    is_stored = F.col("stored").isNotNull()
    sort_key = F.struct("arrival", is_stored)

    def get_value_at_last_change(
        field: str, has_changed: Column, value: Column
    ) -> Column:
        """Return `value` from the latest new record where `has_changed`, else the stored `field`."""
        candidate_value = F.when(is_stored, F.col("stored")[field]).otherwise(value)
        return F.max_by(
            candidate_value, F.when(is_stored | has_changed, sort_key)
        ).alias(field)

    states_with_previous = with_window_measures(
        states, ["customer_id"], [sort_key], keys_like=incoming, before=lag(current)
    )
    return (
        states_with_previous.groupBy("customer_id")
        .agg(
            F.max_by(current, sort_key).alias("latest"),
            F.coalesce(F.max("stored.created_at"), F.min(ingested_at)).alias(
                "created_at"
            ),
            get_value_at_last_change(
                "updated_at", ~current.eqNullSafe(previous), ingested_at
            ),
            get_value_at_last_change(
                "email_since",
                ~current["email"].eqNullSafe(previous["email"]),
                F.col("arrival"),
            ),
            F.max("arrival").alias("last_arrival"),
            F.max(F.when(is_stored, current["email"])).alias("former_email"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def _resolve_email_conflicts(customers: DataFrame) -> DataFrame:
    """Assign each email to the customer with the oldest claim, and set it to null for the rest.

    Owners are joined back on `customer_id`, so a widely shared email does not become a hot key.
    """
    owner_id = F.min(F.struct("email_since", "customer_id"))["customer_id"]
    claims = customers.filter(F.col("email").isNotNull())
    email_owners = claims.groupBy("email").agg(owner_id.alias("customer_id"))
    candidates = customers.withColumnRenamed("email", "claimed_email")
    return candidates.join(email_owners, "customer_id", "left")
