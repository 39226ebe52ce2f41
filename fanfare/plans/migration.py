"""Copies of the core tables that other tools have written to: what differs, and what can stay.

A copy has the columns of its table behind a `row_id`, and keeps none of the table's constraints.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.cleaning import clean_email
from fanfare.functions.phones import PhonePlans
from fanfare.operators.skew import lookup_join
from fanfare.plans.integrity import as_loaded
from fanfare.plans.orders import RULES, UNKNOWN_CUSTOMER
from fanfare.sources.storage import materialize

# The key of each relation, in the order of `Warehouse.core`.
KEYS = {
    "customer": "customer_id",
    "order_activity": "order_id",
    "currency_rates": "currency_code",
}

# The outcomes of the rows that stay. Any other outcome is the reason for a quarantine.
KEPT = "kept"
EMAIL_WITHHELD = "email_withheld"
STAYING = (KEPT, EMAIL_WITHHELD)


def differences(stored: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Each `natural_key` that is missing, extra, repeated or changed in the copy.

    Values compare exactly, and null equals null. Both sides go through one aggregation, so a key
    that is null or repeated a billion times is one row before the shuffle.
    """
    names = sorted(set(stored.columns) - {key})
    values = F.struct(*names)
    sides = stored.select(key, values.alias("stored")).unionByName(
        copy.select(key, values.alias("copied")), allowMissingColumns=True
    )
    pairs = sides.groupBy(F.col(key).alias("natural_key")).agg(
        F.count("copied").alias("copy_rows"),
        *(F.any_value(side, True).alias(side) for side in ("stored", "copied")),
    )
    before = F.col("stored")
    after = F.col("copied")
    rows = F.col("copy_rows")
    status = (
        F.when(rows == 0, "missing")
        .when(before.isNull(), "extra")
        .when(rows > 1, "repeated")
        .when(before != after, "changed")
    )
    altered = F.concat_ws(
        ",", *(F.when(~before[n].eqNullSafe(after[n]), n) for n in names)
    )
    changed_columns = F.when(status == "changed", altered).alias("changed_columns")
    return pairs.filter(status.isNotNull()).select(
        "natural_key", status.alias("status"), "copy_rows", changed_columns
    )


def judge_customers(copy: DataFrame, plans: PhonePlans) -> DataFrame:
    """Each row as it would stay, with its `outcome` and its untouched columns in `original`.

    The latest update of an id stays, with its email and phone cleaned. The oldest account keeps an
    email that several then share.
    """
    checked = _checked(copy.withColumn("original", F.struct("*")), "customer_id", {})
    cleaned = checked.withColumns(
        {
            "email": clean_email(F.col("email")),
            "phone_e164": plans.e164(F.col("phone_e164")),
        }
    )
    single = _one_per(
        cleaned, "customer_id", -F.unix_micros("updated_at"), "repeated_key"
    )
    settled = _one_per(
        materialize(single), "email", F.unix_micros("created_at"), EMAIL_WITHHELD
    )
    return settled.withColumn("email", F.when(F.col("outcome") == KEPT, F.col("email")))


def judge_activity(copy: DataFrame, customers: DataFrame) -> DataFrame:
    """As `judge_customers`. Of the rows that keep the loader's rules, the first loaded stays.

    Missing item counts and amounts count as 0, as they do in a load.
    """
    known = customers.selectExpr("customer_id", "true AS is_known")
    rows = copy.withColumn("original", F.struct("*"))
    linked = lookup_join(rows, known, "customer_id", "left", spread_by="row_id")
    rules = {reason: F.expr(rule.is_broken) for reason, rule in RULES.items()}
    rules[UNKNOWN_CUSTOMER] = F.expr("customer_id IS NOT NULL AND is_known IS NULL")
    checked = _checked(as_loaded(with_zeros(linked)), "order_id", rules)
    restored = materialize(checked.select("original", "outcome")).select(
        "original.*", "*"
    )
    return _one_per(restored, "order_id", F.unix_micros("created_at"), "repeated_key")


def judge_rates(copy: DataFrame) -> DataFrame:
    """As `judge_customers`. The first row of a code stays."""
    checked = _checked(copy.withColumn("original", F.struct("*")), "currency_code", {})
    return _one_per(checked, "currency_code", F.col("row_id"), "repeated_key")


def with_zeros(activity: DataFrame) -> DataFrame:
    return activity.fillna(0, ["items", "total_amount"])


def _checked(rows: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    rules = {"missing_key": F.coalesce(key, F.lit("")) == "", **rules}
    broken = (F.when(is_broken, reason) for reason, is_broken in rules.items())
    return rows.withColumn("outcome", F.coalesce(*broken, F.lit(KEPT)))


def _one_per(rows: DataFrame, key: str, rank: Column, loser_outcome: str) -> DataFrame:
    """Of kept rows with the same `key`, the lowest `rank` wins, nulls last, then `row_id`."""
    is_kept = F.col("outcome") == KEPT
    winner = F.min_by("row_id", F.struct(rank.isNull(), rank, "row_id"))
    contests = materialize(
        rows.filter(is_kept & F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner.alias("winner"), F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    loses = is_kept & (F.col("row_id") != F.col("winner"))
    return (
        lookup_join(rows, contests, key, "left", spread_by="row_id")
        .withColumn("outcome", F.when(loses, loser_outcome).otherwise(F.col("outcome")))
        .select(rows.columns)
    )
