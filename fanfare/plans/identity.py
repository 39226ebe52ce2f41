"""Identity resolution: find possible duplicate accounts by fuzzy name match or shared contact details."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel
from fanfare.functions.text import null_if_empty
from fanfare.operators.components import connected_components
from fanfare.operators.similar_text import similar_pairs
from fanfare.operators.skew import lookup_join
from fanfare.plans.score_history import aggregate_measures
from fanfare.plans.scores import SCORE_COLUMNS, with_scores
from fanfare.sources.storage import materialize


def full_name() -> Column:
    """Return the lowercase full name, or null if the first or last name is missing."""
    first, last = (null_if_empty(F.col(name)) for name in ("first_name", "last_name"))
    return F.lower(F.concat(first, F.lit(" "), last))


def near_duplicates(customers: DataFrame) -> DataFrame:
    """Return all account pairs with the same birth date and country, and names within edit distance 2."""
    candidates = customers.filter(
        F.col("dob").isNotNull() & (F.col("country") != "")
    ).select(
        F.col("customer_id").alias("id"),
        F.struct("dob", "country").alias("block"),
        full_name().alias("text"),
        F.col("phone_e164").alias("detail"),
    )
    return similar_pairs(candidates.filter(F.col("text").isNotNull())).select(
        F.col("a.id").alias("customer_a"),
        F.col("b.id").alias("customer_b"),
        "distance",
        F.coalesce(F.col("a.detail") == F.col("b.detail"), F.lit(False)).alias(
            "same_phone"
        ),
    )


def identity_groups(customers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a current or historical email or phone.

    Each account is linked only to the smallest account id with the same contact value, so a
    placeholder shared by millions of accounts produces just one edge per account.
    """
    contact_cols = ["email", "phone_e164"]
    contact_history = materialize(
        customers.select("customer_id", *contact_cols).union(
            cleaned.select("customer_id", *contact_cols)
        )
    )
    contacts = contact_history.unpivot(
        "customer_id", contact_cols, "kind", "contact"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("last"))
        .filter("a != last")
    )
    # An account's duplicate contact rows are identical, so deduplicate them instead of salting.
    links = lookup_join(
        contacts.distinct(),
        shared_contacts,
        ["kind", "contact"],
        spread_by="customer_id",
        keys_like=contacts,
    )
    edges = links.selectExpr("a", "customer_id AS b").filter("a != b")
    return group_accounts(contact_history.select("customer_id").distinct(), edges)


def group_accounts(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id` (smallest id) and `group_size` from the connected components of `edges` (`a`, `b`)."""
    labels = connected_components(edges)
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = lookup_join(labels, groups, "component", spread_by="node").select(
        F.col("node").alias("customer_id"), "group_id", "group_size"
    )
    return accounts.join(memberships, "customer_id", "left").withColumns(
        {
            "group_id": F.coalesce("group_id", "customer_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def group_scores(
    scored: DataFrame,
    groups: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Score each group as one customer. `hidden_fan` flags groups that qualify only in aggregate."""
    active_score = F.when(F.col("last_activity").isNotNull(), F.col("fan_score"))
    members = scored.join(groups, "customer_id")
    aggregated = aggregate_measures(
        members,
        "group_id",
        accounts=F.count("*"),
        best_account_score=F.max(active_score),
    )
    is_hidden_fan = F.coalesce(
        model.is_fan() & ~model.is_fan("best_account_score"), F.lit(False)
    )
    return with_scores(aggregated, as_of, model).select(
        "group_id",
        "accounts",
        *SCORE_COLUMNS,
        "best_account_score",
        is_hidden_fan.alias("hidden_fan"),
    )
