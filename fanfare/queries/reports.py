"""Reports and approximate aggregations over the stored activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanfare.jobs import exports
from fanfare.plans import engagement, estimates, revenue
from fanfare.queries.dates import (
    AS_OF,
    FIRST_MONTH,
    LAST_MONTH,
    REPORT_DAY,
    YEAR_BEFORE,
)
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import create_scratch_folder


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by month, country and channel, with all subtotals."""
    return revenue.revenue_cube(*Dataset(spark, folder).core)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign buyers relative RFM grades, as an uncapped complement to the fan score."""
    data = Dataset(spark, folder)
    return revenue.rfm_grades(data.activity, data.rates, AS_OF)


def purchase_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchases far above the customer's median, such as cents entered as whole units."""
    data = Dataset(spark, folder)
    return revenue.purchase_outliers(data.activity, data.rates)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention, buyer counts and spend for each monthly cohort."""
    return engagement.cohort_retention(
        *Dataset(spark, folder).core, FIRST_MONTH, LAST_MONTH
    )


def engagement_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Measure conversions and time to purchase after wishlists, reviews and likes."""
    return engagement.engagement_conversion(Dataset(spark, folder).activity)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily rolling counts of active, engaged and buying customers for the past year."""
    data = Dataset(spark, folder)
    return engagement.rolling_active_customers(
        data.customers, data.activity, YEAR_BEFORE, REPORT_DAY
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report activity ingestion latency, to show when scores become reliable."""
    return engagement.late_arrivals(Dataset(spark, folder).activity)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Save a sketch per country and month, and estimate active customers from those sketches."""
    data = Dataset(spark, folder)
    sketches = exports.save_customer_sketches(
        data.customers, data.activity, create_scratch_folder(spark)
    )
    return estimates.active_customer_estimates(sketches)


def approx_purchase_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate purchase value quantiles per country and channel."""
    return estimates.purchase_quantiles(*Dataset(spark, folder).core)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters in each month's activity, such as marketplace and bot accounts."""
    return estimates.heavy_hitter_customers(Dataset(spark, folder).activity)
