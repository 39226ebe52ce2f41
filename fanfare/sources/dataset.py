"""Reader for a folder of tables, feeds and requests stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fanfare.functions.phones import PhonePlans
from fanfare.sources import schemas


@dataclass(frozen=True)
class Dataset:
    """Reads each table on access, using an explicit schema."""

    spark: SparkSession
    folder: str

    @property
    def customers(self) -> DataFrame:
        return self._read("core_customer", schemas.CUSTOMER)

    @property
    def activity(self) -> DataFrame:
        return self._read("order_activity", schemas.ACTIVITY)

    @property
    def rates(self) -> DataFrame:
        return self._read("currency_rates", schemas.CURRENCY_RATES)

    @property
    def core(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The three input tables for scoring: customers, activity and rates."""
        return self.customers, self.activity, self.rates

    @property
    def migrated(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The migrated copies of the three `core` tables, each with a `row_id` column."""
        return (
            self._read("migrated_customer", f"row_id BIGINT, {schemas.CUSTOMER}"),
            self._read("migrated_activity", f"row_id BIGINT, {schemas.ACTIVITY}"),
            self._read("migrated_rates", f"row_id BIGINT, {schemas.CURRENCY_RATES}"),
        )

    @property
    def phone_plans(self) -> PhonePlans:
        return PhonePlans.from_table(self._read("phone_plans", schemas.PHONE_PLANS))

    @property
    def customer_pages(self) -> DataFrame:
        return self._read("customer_pages", schemas.CUSTOMER_PAGES)

    @property
    def customer_records(self) -> DataFrame:
        return self._read("customer_records", schemas.CUSTOMER_RECORDS)

    @property
    def order_files(self) -> DataFrame:
        return self._read("order_files", schemas.ORDER_FILES)

    @property
    def order_records(self) -> DataFrame:
        return self._read("order_records", schemas.ORDER_RECORDS)

    @property
    def customer_lookups(self) -> DataFrame:
        return self._read("customer_lookups", schemas.CUSTOMER_LOOKUPS)

    @property
    def customer_searches(self) -> DataFrame:
        return self._read("customer_searches", schemas.CUSTOMER_SEARCHES)

    @property
    def order_searches(self) -> DataFrame:
        return self._read("order_searches", schemas.ORDER_SEARCHES)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
