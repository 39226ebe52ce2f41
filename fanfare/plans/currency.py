"""Conversion of amounts to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.operators.skew import fits_broadcast, lookup_join

# Exchange rates in US dollars per unit, used to seed a new warehouse and restored on refresh.
SEED_RATES = {
    "USD": "1",
    "GBP": "1.25",
    "EUR": "1.1",
    "INR": "0.012",
    "AUD": "0.65",
    "CAD": "0.75",
}

# A missing exchange rate defaults to 1.
USD_SQL = "total_amount * coalesce(rate_to_usd, CAST(1 AS DECIMAL(12,6)))"

# A rate table covering every currency takes only a few kilobytes.
_MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def seed_rates(spark: SparkSession) -> DataFrame:
    values_sql = ", ".join(f"('{code}', {rate})" for code, rate in SEED_RATES.items())
    return spark.sql(
        f"""SELECT code AS currency_code, CAST(rate AS DECIMAL(12,6)) AS rate_to_usd
            FROM VALUES {values_sql} AS seed(code, rate)"""
    ).coalesce(1)


def can_broadcast_rates(rates: DataFrame) -> bool:
    """Return whether the rates are small enough to broadcast, ignoring the session's threshold."""
    return fits_broadcast(rates, _MAX_BROADCAST_BYTES)


def with_usd(activity: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_to_usd` (null unless the currency matches exactly) and the unrounded `usd` amount."""
    rates = rates.select(F.col("currency_code").alias("currency"), "rate_to_usd")
    if can_broadcast_rates(rates):
        activity_with_rates = activity.join(F.broadcast(rates), "currency", "left")
    elif activity.isStreaming:
        activity_with_rates = activity.join(rates, "currency", "left")
    else:
        activity_with_rates = lookup_join(
            activity, rates, "currency", "left", spread_by="order_id"
        )
    return activity_with_rates.withColumn("usd", F.expr(USD_SQL))
