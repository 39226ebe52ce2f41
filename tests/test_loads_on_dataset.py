"""Check load jobs with no pure SQL equivalent against a DOM parser and a row-by-row loader."""

import json
from collections import Counter, defaultdict
from itertools import takewhile
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fanfare.functions.times import to_micros
from fanfare.plans.currency import seed_rates
from fanfare.queries import (
    customers,
    customers_sql,
    orders,
    scores_sql,
    shared_sql,
    streams,
    warehouse,
)
from fanfare.queries.dates import FEEDS_END, FEEDS_MIDPOINT
from fanfare.sources.schemas import RAW_ORDER_FIELDS
from tests.support import assert_same_rows, records, fetch_sql_records, collect_tuples


def read(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_child_elements(node):
    return [child for child in node.childNodes if isinstance(child, minidom.Element)]


def parse_order_elements(payload):
    try:
        root = minidom.parseString(payload).documentElement
    except ExpatError:
        return None
    return [child for child in get_child_elements(root) if child.tagName == "order"]


def extract_raw_fields(order):
    fields = {}
    for child in get_child_elements(order):
        leading_nodes = takewhile(
            lambda node: not isinstance(node, minidom.Element), child.childNodes
        )
        text = "".join(
            node.data for node in leading_nodes if isinstance(node, minidom.Text)
        )
        fields.setdefault(child.tagName, text.strip() if text else None)
    return {name: fields.get(name) for name in RAW_ORDER_FIELDS}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def variant(folder, tmp_path_factory):
    """Return a factory that copies the dataset, replacing the rows of the given tables."""

    def make_dataset(**overrides):
        target_dir = tmp_path_factory.mktemp("dataset")
        for path in Path(folder).glob("*.parquet"):
            if path.stem in overrides:
                arrow_table = pa.Table.from_pylist(
                    overrides[path.stem], pq.read_schema(path)
                )
                pq.write_table(arrow_table, target_dir / path.name)
            else:
                (target_dir / path.name).symlink_to(path)
        return str(target_dir)

    return make_dataset


class ReferenceOrderLoader:
    """Reference loader that processes files and orders sequentially, using SQL only to validate."""

    def __init__(self, folder, variant):
        self.files = sorted(
            read(folder, "order_files"), key=lambda f: (f["ingested_at"], f["file_id"])
        )
        self.orders = []
        self.added = []
        seen_files = set()
        for file in self.files:
            file_key = (file["file_name"], file["payload"])
            elements = parse_order_elements(file["payload"])
            file["status"] = "repeat" if file_key in seen_files else "loaded"
            if file_key not in seen_files and elements is None:
                file["status"] = "malformed"
            seen_files.add(file_key)
            for position, element in enumerate(
                elements if file["status"] == "loaded" else []
            ):
                metadata = {"record_id": len(self.orders), "position": position}
                self.orders.append(file | metadata | extract_raw_fields(element))
        self._admit(folder, variant(order_records=self.orders))

    def _admit(self, folder, feed_dir):
        validated_rows = fetch_sql_records(
            f"SELECT record_id, reason FROM {shared_sql.VALIDATED_ORDERS}", feed_dir
        )
        reject_reasons = {row["record_id"]: row["reason"] for row in validated_rows}
        typed_orders = {
            r.pop("record_id"): r
            for r in fetch_sql_records(f"FROM {shared_sql.VALID_ORDERS}", feed_dir)
        }
        allowed_customer_ids = {
            None,
            *(row["customer_id"] for row in read(folder, "core_customer")),
        }
        duplicate_outcomes = {
            row["order_id"]: "already_stored" for row in read(folder, "order_activity")
        }
        for order in self.orders:
            order["reason"] = reject_reasons[order["record_id"]]
            if order["reason"]:
                order["outcome"] = "invalid"
            elif order["order_id"] in duplicate_outcomes:
                order["outcome"] = duplicate_outcomes[order["order_id"]]
            elif order["customer_external_id"] not in allowed_customer_ids:
                order["outcome"] = order["reason"] = "unknown_customer"
            else:
                order["outcome"], duplicate_outcomes[order["order_id"]] = (
                    "inserted",
                    "repeated",
                )
                self.added.append(typed_orders[order["record_id"]])

    @property
    def rejects(self):
        malformed_files = [
            f | {"reason": "malformed_document"}
            for f in self.files
            if f["status"] == "malformed"
        ]
        return malformed_files + [order for order in self.orders if order["reason"]]


@pytest.fixture(scope="module")
def load(folder, variant):
    return ReferenceOrderLoader(folder, variant)


def test_xml_shredding_matches_dom_parser(spark, folder):
    expected = [
        (file["file_id"], position, *extract_raw_fields(element).values())
        for file in read(folder, "order_files")
        for position, element in enumerate(parse_order_elements(file["payload"]) or [])
    ]
    assert_same_rows(collect_tuples(orders.shred_order_xml(spark, folder)), expected)


def test_batch_load_matches_reference(spark, folder, load):
    expected = read(folder, "order_activity") + load.added
    assert_same_rows(records(orders.load_orders(spark, folder)), expected)


def test_streaming_load_matches_reference(spark, folder, load):
    assert_same_rows(records(streams.stream_load_orders(spark, folder)), load.added)


def test_order_rejects_match_reference(spark, folder, load):
    logged_rejects = records(orders.order_reject_log(spark, folder))
    assert len({row.pop("id") for row in logged_rejects}) == len(logged_rejects)
    expected = [
        (
            *(
                row["file_id"],
                row.get("position"),
                "orders_xml",
                row.get("order_id"),
                row["reason"],
            ),
            (
                {name: row[name] for name in RAW_ORDER_FIELDS}
                if "position" in row
                else None
            ),
            row["ingested_at"],
        )
        for row in load.rejects
    ]
    assert_same_rows(
        [
            row | {"payload": json.loads(row["payload"] or "null")}
            for row in logged_rejects
        ],
        expected,
    )


def test_reconciliation_matches_reference(spark, folder, load):
    outcomes = ("inserted", "already_stored", "repeated", "invalid", "unknown_customer")
    outcome_counts = Counter(
        (order["file_id"], order["outcome"]) for order in load.orders
    )
    expected = []
    for file in load.files:
        counts = [outcome_counts[file["file_id"], outcome] for outcome in outcomes]
        expected.append(
            (file["file_id"], file["file_name"], file["status"], sum(counts), *counts)
        )
    assert_same_rows(
        collect_tuples(orders.order_load_reconciliation(spark, folder)), expected
    )


def test_order_load_resumes_and_is_idempotent(spark, folder, load):
    def compute_totals(is_loaded):
        rows = read(folder, "order_activity") + [
            r for r in load.added if is_loaded(r["created_at"])
        ]
        reject_count = sum(is_loaded(row["ingested_at"]) for row in load.rejects)
        landed_count = sum(file["status"] != "repeat" for file in load.files)
        return (
            landed_count,
            len(rows),
            reject_count,
            sum(row["total_amount"] for row in rows),
        )

    partial_totals = compute_totals(lambda ts: ts < FEEDS_MIDPOINT)
    final_totals = compute_totals(lambda ts: True)
    attempts = collect_tuples(orders.resume_order_load(spark, folder))
    assert attempts == [(1, *partial_totals), (2, *final_totals), (3, *final_totals)]


def test_customer_load_resumes_and_is_idempotent(spark, folder, variant):
    landed_pages = fetch_sql_records(f"FROM {customers_sql.LANDED_PAGES}", folder)
    totals_sql = f"""
        SELECT {len(landed_pages)}, count(*), count(*) - count(old.updated_at),
               count(*) FILTER (new.updated_at <> old.updated_at), count(new.email),
               max(new.updated_at)
        FROM ({customers_sql.LOAD_CUSTOMERS}) new LEFT JOIN core_customer old USING (customer_id)
    """
    partial_dir = variant(
        customer_pages=[
            page for page in landed_pages if page["ingested_at"] < FEEDS_MIDPOINT
        ]
    )
    partial_totals, final_totals = (
        fetch_sql_records(totals_sql, source)[0].values()
        for source in (partial_dir, folder)
    )
    attempts = collect_tuples(customers.resume_customer_load(spark, folder))
    assert attempts == [(1, *partial_totals), (2, *final_totals), (3, *final_totals)]


def build_post_load_dataset(spark, variant, **initial_tables):
    """Build the expected dataset after loading both feeds, using the seed currency rates."""
    loaded_tables = initial_tables | {
        "core_customer": fetch_sql_records(
            customers_sql.LOAD_CUSTOMERS, variant(**initial_tables)
        )
    }
    before_orders_dir = variant(**loaded_tables)
    loaded_tables["order_activity"] = (
        read(before_orders_dir, "order_activity")
        + ReferenceOrderLoader(before_orders_dir, variant).added
    )
    return variant(**loaded_tables, currency_rates=records(seed_rates(spark)))


def set_as_of_to_feeds_end(sql):
    return sql.replace(shared_sql.AS_OF_MICROS, str(to_micros(FEEDS_END)))


def test_end_to_end_pipeline(spark, folder, variant):
    expected_sql = f"""
        FROM ({set_as_of_to_feeds_end(scores_sql.RANKED_COUNTRIES)})
        JOIN (SELECT country, count(*) FROM core_customer GROUP BY country) USING (country)
    """
    result = records(warehouse.raw_feeds_to_fanbase(spark, folder))
    assert_same_rows(
        result, fetch_sql_records(expected_sql, build_post_load_dataset(spark, variant))
    )


def test_rebuild_from_landing_layer(spark, folder, variant):
    rebuilt_dir = build_post_load_dataset(
        spark, variant, core_customer=[], order_activity=[]
    )
    expected = fetch_sql_records(
        set_as_of_to_feeds_end(scores_sql.FAN_SCORES), rebuilt_dir
    )
    assert_same_rows(records(warehouse.rebuild_from_landing(spark, folder)), expected)


def test_warehouse_setup_row_counts(spark, folder):
    stored_customers = read(folder, "core_customer")
    countries = {row["country"] for row in stored_customers} - {None}
    expected = [
        0,
        0,
        len(stored_customers),
        len(read(folder, "order_activity")),
        0,
        6,
        len(stored_customers),
        len(countries),
    ]
    assert collect_tuples(
        warehouse.setup_warehouse(spark, folder), "row_count"
    ) == list(zip(expected))


def test_schema_drift(spark, folder):
    field_timestamps = defaultdict(list)
    for file in read(folder, "order_files"):
        for element in parse_order_elements(file["payload"]) or []:
            for name in {child.tagName for child in get_child_elements(element)}:
                field_timestamps["orders_xml", name].append(file["ingested_at"])
    users_sql = """
        SELECT ingested_at, unnest(try_cast(payload AS JSON) -> '$.users[*]') AS json
        FROM customer_pages
    """
    for row in fetch_sql_records(users_sql, folder):
        user = json.loads(row["json"])
        address = user.get("address") if isinstance(user.get("address"), dict) else {}
        for name in [*user, *(f"address.{name}" for name in address)]:
            field_timestamps["customers_json", name].append(row["ingested_at"])
    expected = [
        (*field, len(times), min(times), max(times))
        for field, times in field_timestamps.items()
    ]
    assert_same_rows(
        collect_tuples(warehouse.feed_schema_drift(spark, folder).drop("is_read")),
        expected,
    )
