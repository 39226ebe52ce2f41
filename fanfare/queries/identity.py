"""Identity resolution queries that link accounts belonging to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanfare.models import matching
from fanfare.plans import identity
from fanfare.queries.dates import AS_OF
from fanfare.queries.inputs import cleaned_customer_records, scored_customers
from fanfare.sources.dataset import Dataset


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs with the same birth date and country and a fuzzy name match."""
    return identity.near_duplicates(Dataset(spark, folder).customers)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components linked by a shared email or phone."""
    data = Dataset(spark, folder)
    return identity.identity_groups(data.customers, cleaned_customer_records(data))


def identity_fan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score linked accounts as one customer to find fans whose activity spans several accounts."""
    groups = customer_identity_groups(spark, folder)
    return identity.group_scores(scored_customers(spark, folder), groups, AS_OF)


def learned_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Train a record linkage model and map each account to its master record."""
    data = Dataset(spark, folder)
    return matching.build_master_records(
        matching.get_latest_accounts(data.customers, cleaned_customer_records(data))
    )
