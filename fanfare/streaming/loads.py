"""Streaming versions of the order and customer loads.

Both apply the batch load to each micro-batch. The batch loads deduplicate against the warehouse
tables, so no watermark limits how late a duplicate or an old order may arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fanfare.functions.phones import PhonePlans
from fanfare.jobs.customer_load import upsert_customer_records
from fanfare.jobs.order_load import load_orders, find_new_files
from fanfare.jobs.warehouse import Warehouse
from fanfare.sources.xml_files import get_empty_files, stream_xml_folder
from fanfare.streaming.job import StreamJob


class OrderLoadStream(StreamJob):
    """Loads orders from a stream with one row per XML file."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/order_load")
        self.warehouse = warehouse

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_orders(self.warehouse, batch_df)


class OrderFolderStream(OrderLoadStream):
    """Loads new files from an input directory and rejects the empty files that Spark skips."""

    def __init__(self, warehouse: Warehouse, input_dir: str) -> None:
        super().__init__(warehouse)
        self.inbox = input_dir

    def prepare(self) -> DataFrame:
        return stream_xml_folder(self.spark, self.inbox)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        empty_files = find_new_files(self.warehouse, self.inbox).filter("length = 0")
        if empty_files.isEmpty():
            load_orders(self.warehouse, batch_df)
        else:
            load_orders(self.warehouse, batch_df.union(get_empty_files(empty_files)))
            self.warehouse.listed_files.append(empty_files)


class CustomerUpsertStream(StreamJob):
    """Upserts a stream of raw customer records into the customer table."""

    def __init__(self, warehouse: Warehouse, phone_plans: PhonePlans) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/customer_upsert")
        self.warehouse = warehouse
        self.plans = phone_plans

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_customer_records(self.warehouse, batch_df, self.plans)
