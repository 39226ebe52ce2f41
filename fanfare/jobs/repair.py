"""Builds a warehouse from corrupted copies of the core tables, quarantining rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.functions.phones import PhonePlans
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans import integrity, migration
from fanfare.plans.arrival import arrival
from fanfare.plans.rejects import reject_columns
from fanfare.sources.storage import materialize

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def repair_tables(
    target: Warehouse,
    customers: DataFrame,
    activity: DataFrame,
    rates: DataFrame,
    plans: PhonePlans,
) -> DataFrame:
    """Write valid or repaired rows to a new warehouse and quarantine the rest in its reject table.

    Returns each `relation` and `row_id` with its `natural_key` and `outcome`, plus `email` and
    `phone_e164` for retained customers. Raises if the written tables fail the integrity audit.
    Rerunning with the same input adds no rows.
    """
    is_retained = F.col("outcome").isin(*migration.RETAINED_OUTCOMES)
    customers = materialize(migration.validate_customers(customers, plans))
    activity = migration.validate_activity(activity, customers.filter(is_retained))
    rates = migration.validate_rates(rates)
    validated_tables = dict(zip(migration.NATURAL_KEYS, (customers, activity, rates)))

    target.import_stored(customers.filter(is_retained), activity.filter(is_retained))
    target.replace_rates(rates.filter(is_retained))
    for relation, df in validated_tables.items():
        quarantined = _as_rejects(
            df.filter(~is_retained), migration.NATURAL_KEYS[relation]
        )
        target.rejects.log(f"repair_{relation}", quarantined)
    _validate_integrity(target)

    def build_report(relation: str, df: DataFrame) -> DataFrame:
        contact_columns = ("email", "phone_e164") if df is customers else ()
        return df.select(
            F.lit(relation).alias("relation"),
            "row_id",
            F.col(migration.NATURAL_KEYS[relation]).alias("natural_key"),
            "outcome",
            *(F.when(is_retained, F.col(name)).alias(name) for name in contact_columns),
        )

    reports = (build_report(relation, df) for relation, df in validated_tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def _as_rejects(df: DataFrame, key_column: str) -> DataFrame:
    """Convert rows to rejects, identified by `row_id` alone since they have no ingestion time."""
    with_null_timestamp = df.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    return with_null_timestamp.withColumn("arrival", arrival("row_id")).select(
        reject_columns(
            F.col(key_column),
            F.col("outcome"),
            F.to_json("original", _LOSSLESS_JSON_OPTIONS),
        )
    )


def _validate_integrity(warehouse: Warehouse) -> None:
    customers, activity, rates = warehouse.core
    audit_results = integrity.audit_integrity(
        customers, migration.fill_missing_numbers(activity), rates
    )
    if failed_checks := audit_results.filter("violations > 0").collect():
        rules = ", ".join(f"{row.rule} ({row.violations})" for row in failed_checks)
        raise ValueError(f"the repaired tables still break these rules: {rules}")
