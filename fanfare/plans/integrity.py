"""Checks for the integrity constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.plans.orders import RULES


def audit_integrity(
    customers: DataFrame, activity: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count the rows `checked` and the `violations` found for each `relation` and `rule`.

    The loaders enforce all of these rules, but imported data and manual edits may violate them.
    """
    activity_counts = (
        activity.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    )
    known_ids = customers.select(
        "customer_id", F.lit(True).alias("is_known")
    ).distinct()
    checks = [
        _check_not_null("customer", customers, "customer_id"),
        _check_not_null("currency_rates", rates, "currency_code"),
        _check_unique(
            "customer", "repeated_customer_id", customers, F.col("customer_id")
        ),
        _check_unique("customer", "duplicate_email", customers, F.lower("email")),
        _check_unique(
            "currency_rates", "repeated_currency_code", rates, F.col("currency_code")
        ),
        _check_unique(
            "order_activity", "repeated_order_id", activity, F.col("order_id")
        ),
        _report_violations(
            "order_activity",
            activity_counts.join(known_ids, "customer_id", "left"),
            F.sum("count"),
            unknown_customer=F.sum(F.when(F.isnull("is_known"), F.col("count"))),
        ),
        _report_violations(
            "order_activity",
            with_validation_columns(activity),
            F.count("*"),
            **{
                reason: F.count_if(F.expr(rule.is_broken))
                for reason, rule in RULES.items()
            },
        ),
    ]
    return reduce(DataFrame.union, checks)


def with_validation_columns(activity: DataFrame) -> DataFrame:
    """Add the columns needed to evaluate the loader's `RULES` against stored activity."""
    return activity.selectExpr(
        "*",
        "order_ts AS instant",
        "created_at AS ingested_at",
        *("items AS items_read", "items AS item_count"),
        *("total_amount AS amount_read", "total_amount AS amount"),
    )


def _check_not_null(relation: str, df: DataFrame, key: str) -> DataFrame:
    missing_count = F.count_if(F.coalesce(key, F.lit("")) == "")
    return _report_violations(
        relation, df, F.count("*"), **{f"missing_{key}": missing_count}
    )


def _check_unique(relation: str, rule: str, df: DataFrame, key: Column) -> DataFrame:
    counts = df.filter(key.isNotNull()).groupBy(key).count()
    return _report_violations(
        relation, counts, F.sum("count"), **{rule: F.sum(F.col("count") - 1)}
    )


def _report_violations(
    relation: str, df: DataFrame, checked: Column, **violations: Column
) -> DataFrame:
    aggregates = {"relation": F.lit(relation), "checked": checked, **violations}
    wide = df.agg(*(expr.alias(name) for name, expr in aggregates.items())).fillna(0)
    unpivoted = wide.unpivot(
        ["relation", "checked"], list(violations), "rule", "violations"
    )
    return unpivoted.select("relation", "rule", "checked", "violations")
