"""Tests for the order load job. The malformed files are synthetic."""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fanfare.jobs import customer_load, order_load
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans import rejects
from fanfare.sources.xml_files import stream_xml_folder
from fanfare.streaming.loads import OrderFolderStream, OrderLoadStream
from tests import builders
from tests.builders import (
    TEST_PHONE_PLANS,
    ago,
    make_customer_feed,
    make_order_feed,
    order_files,
    make_order_xml,
    make_purchase,
    make_raw_order,
)
from tests.support import stop_at_write, collect_tuples

FIRST_FILE = make_order_xml(
    make_raw_order(order_id="S-0", customer_external_id="user-9"),
    make_raw_order(order_id="A", items="0"),
    make_raw_order(order_id="A", customer_external_id="user-9"),
    make_raw_order(order_id="A", total_amount="2.675"),
    make_raw_order(order_id="A", customer_external_id="user-9"),
    make_raw_order(order_id="B", customer_external_id=" ", channel=None),
    make_raw_order(order_id="C", customer_external_id="user-9", total_amount="3"),
)
CORRECTED_FILE = make_order_xml(
    make_raw_order(order_id="A"),
    make_raw_order(order_id="C", customer_external_id="user-9"),
    make_raw_order(order_id="D", customer_external_id=None, order_ts="1999-01-01T00Z"),
)
FILES = [
    ("1.xml", FIRST_FILE),
    ("2.xml", CORRECTED_FILE[:-3]),
    ("1.xml", FIRST_FILE),
    ("2.xml", CORRECTED_FILE),
]
EXPECTED_LOADED_ROWS = [
    ("A", "user-1", Decimal("2.67")),
    ("D", None, 200),
    ("S-0", "user-1", 5),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).import_stored(
        builders.customers(spark, [{"customer_id": "user-1"}]),
        builders.activity(spark, [make_purchase("user-1", ago(days=40), "5")]),
    )


def stored(warehouse):
    return sorted(
        collect_tuples(warehouse.activity, "order_id", "customer_id", "total_amount")
    )


@pytest.mark.parametrize("failed_write", [2, 3, 4])
def test_interrupted_load_resumes_and_is_idempotent(spark, warehouse, failed_write):
    files = order_files(spark, *FILES)
    with stop_at_write(failed_write):
        order_load.load_orders(warehouse, files)
    for _ in range(2):
        order_load.load_orders(Warehouse(spark, warehouse.root), files)

    assert stored(warehouse) == EXPECTED_LOADED_ROWS
    assert sorted(collect_tuples(warehouse.landed_files.read(), "file_id")) == [
        (0,),
        (1,),
        (3,),
    ]
    rejects_df = warehouse.rejects.read().orderBy("delivery_id", "position")
    assert collect_tuples(
        rejects_df, "delivery_id", "position", "natural_key", "reason"
    ) == [
        (0, 1, "A", "purchase_invalid_amount_items"),
        (0, 2, "A", "unknown_customer"),
        (0, 5, "B", "unknown_customer"),
        (0, 6, "C", "unknown_customer"),
        (1, None, None, "malformed_document"),
        (3, 1, "C", "unknown_customer"),
    ]
    ids, payloads, details = zip(*collect_tuples(rejects_df, "id", "payload", "detail"))
    assert sorted(ids) == [1, 2, 3, 4, 5, 6] and payloads[4] is None
    assert json.loads(payloads[2]) == make_raw_order(
        order_id="B", customer_external_id="", channel=None
    )
    assert json.loads(details[0]) == {"items": "0", "total_amount": "200.00"}


def test_orders_of_any_age_are_partitioned_by_month(spark, warehouse):
    timestamps = [
        "0001-01-01T00:00+05",
        "1582-10-10T00Z",
        "2025-06-01T00:00+01",
        "2025-06-01T00Z",
    ]
    feed = make_order_feed(
        spark, [make_raw_order(order_id=ts, order_ts=ts) for ts in timestamps]
    )
    order_load.insert_order_records(warehouse, feed)
    assert sorted(collect_tuples(warehouse.loaded_activity, "order_id")) == list(
        zip(timestamps)
    )
    may_activity = warehouse.activity_in_months(ago(days=50), ago(days=45))
    assert sorted(collect_tuples(may_activity, "order_id")) == [
        (timestamps[2],),
        ("S-0",),
    ]


def test_import_reads_activity_once_and_writes_one_sorted_file_per_small_partition(
    spark, tmp_path
):
    purchases = [
        make_purchase(f"user-{n * 7 % 50}", ago(days=10 + n % 3 * 30), "5")
        for n in range(300)
    ]
    activity = builders.activity(spark, purchases).repartition(4)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = activity.mapInArrow(count_rows, activity.schema)
    Warehouse(spark, str(tmp_path)).import_stored(activity=source_df)
    assert rows_read.value == 300
    files = tmp_path.glob("core/order_activity/*/*.parquet")
    customer_ids_per_file = [
        pq.read_table(file)["customer_id"].to_pylist() for file in files
    ]
    assert [len(ids) for ids in customer_ids_per_file] == [100, 100, 100]
    assert all(ids == sorted(ids) for ids in customer_ids_per_file)


def test_replay_recovers_rejected_orders_exactly_once(spark, warehouse):
    order_load.load_orders(warehouse, order_files(spark, *FILES))
    customer_load.upsert_customer_records(
        warehouse, make_customer_feed(spark, [{"id": "9"}]), TEST_PHONE_PLANS
    )
    first_replay, second_replay = (
        order_load.replay_unknown_customers(warehouse, rejects.ORDER_FILES_SOURCE)
        for _ in range(2)
    )
    assert collect_tuples(first_replay.orderBy("arrival"), "order_id", "outcome") == [
        ("A", "already_stored"),
        ("B", "unknown_customer"),
        ("C", "inserted"),
        ("C", "repeated"),
    ]
    assert set(collect_tuples(second_replay, "outcome")) == {
        ("already_stored",),
        ("unknown_customer",),
    }
    assert stored(warehouse) == sorted([*EXPECTED_LOADED_ROWS, ("C", "user-9", 3)])


def test_files_are_streamed_from_a_folder(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.xml").write_text(FIRST_FILE)
    with stop_at_write(4):
        OrderLoadStream(warehouse).catch_up(stream_xml_folder(spark, str(input_dir)))
    (input_dir / "2.xml").write_text(CORRECTED_FILE)
    OrderLoadStream(warehouse).catch_up(stream_xml_folder(spark, str(input_dir)))
    assert stored(warehouse) == EXPECTED_LOADED_ROWS
    assert warehouse.rejects.read().count() == 5


@pytest.mark.parametrize("as_stream", [False, True])
def test_input_files_are_not_silently_skipped(warehouse, tmp_path, caplog, as_stream):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    non_ascii_xml = make_order_xml(make_raw_order(channel="é"))
    deliveries = [
        {"an empty 5%.xml": b""},
        {
            "latin.xml": non_ascii_xml.encode("latin-1"),
            "_hidden.xml": non_ascii_xml.encode(),
        },
    ]
    for count, files in enumerate(deliveries, 1):
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        if as_stream:
            OrderFolderStream(warehouse, str(input_dir)).catch_up()
        else:
            order_load.load_orders(warehouse, str(input_dir))
        expected = [(i + 1, "malformed_document") for i in range(count)]
        assert (
            sorted(collect_tuples(warehouse.rejects.read(), "id", "reason")) == expected
        )
    assert "_hidden.xml" in caplog.text


def test_rerun_reads_only_new_files(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.xml").write_text(FIRST_FILE)
    assert collect_tuples(
        order_load.land_files(warehouse, str(input_dir)), "file_name"
    ) == [("1.xml",)]
    assert order_load.land_files(warehouse, str(input_dir)).isEmpty()
    (input_dir / "old.xml").write_text(CORRECTED_FILE)
    os.utime(input_dir / "old.xml", (1000, 1000))
    assert collect_tuples(
        order_load.land_files(warehouse, str(input_dir)), "file_name"
    ) == [("old.xml",)]


def test_existing_order_id_is_silently_skipped_even_with_earlier_ingestion_time(
    spark, warehouse
):
    order_load.insert_order_records(
        warehouse, make_order_feed(spark, [make_raw_order()])
    )
    late_record = make_raw_order(customer_external_id="user-9") | {
        "record_id": 5,
        "ingested_at": ago(hours=5),
    }
    order_load.insert_order_records(warehouse, make_order_feed(spark, [late_record]))
    assert warehouse.rejects.read().isEmpty() and len(stored(warehouse)) == 2
