"""Tests for the customer load job. All people and emails are synthetic."""

import json
import random

import pytest

from fanfare.jobs import customer_load
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans.customer_merge import customer_versions, with_customer_version
from fanfare.plans.customers import clean_feed
from tests import builders
from tests.builders import (
    TEST_PHONE_PLANS,
    ago,
    make_customer_feed,
    later,
    make_page_responses,
    page,
    table,
)
from tests.support import assert_same_rows, stop_at_write, collect_tuples

CREATED, UPDATED = ago(days=600), ago(days=500)
STORED_CUSTOMERS = [
    {"customer_id": "user-1", "email": "one@example.com", "city": "Akron"},
    {"customer_id": "user-2", "email": "two@example.com", "city": "Bern"},
    {"customer_id": "user-3", "email": None, "city": "Cork"},
    {"customer_id": "user-4", "email": None, "city": "Doha"},
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).import_stored(
        builders.customers(spark, STORED_CUSTOMERS)
    )


def collect_customers(warehouse):
    return collect_tuples(
        warehouse.customers, "customer_id", "email", "city", "created_at", "updated_at"
    )


def make_user(user_id, email=None, city=None, **overrides):
    return {"id": user_id, "email": email, "address": {"city": city}} | overrides


@pytest.mark.parametrize("failed_write", [2, 3, 4])
def test_load_resumes_after_failure_and_is_idempotent(spark, warehouse, failed_write):
    pages_df = make_page_responses(
        spark,
        page(
            make_user(1, " ONE@example.com", "Akron"),
            make_user(2, "two@example.com", "Elsewhere"),
        ),
        '{"users": [{"id": 9}',
        page(
            make_user(2, "two@example.com", "Bern"),
            make_user(3),
            make_user(None, birthDate="x"),
            make_user(5),
        ),
        page(make_user(5, "one@example.com", birthDate="")),
        page(),
        page(make_user(6)),
    )
    with stop_at_write(failed_write):
        customer_load.load_customers(warehouse, pages_df, TEST_PHONE_PLANS)
    for _ in range(2):
        customer_load.load_customers(
            Warehouse(spark, warehouse.root), pages_df, TEST_PHONE_PLANS
        )

    assert sorted(collect_customers(warehouse)) == [
        ("user-1", "one@example.com", "Akron", CREATED, UPDATED),
        ("user-2", "two@example.com", "Bern", CREATED, later(hours=2)),
        ("user-3", None, None, CREATED, later(hours=2)),
        ("user-4", None, "Doha", CREATED, UPDATED),
        ("user-5", None, None, later(hours=2), later(hours=3)),
    ]
    assert_same_rows(
        collect_tuples(warehouse.landed_pages.read(), "payload"),
        collect_tuples(pages_df, "payload")[:5],
    )
    rejects_df = warehouse.rejects.read().orderBy("delivery_id", "reason")
    assert collect_tuples(
        rejects_df, "delivery_id", "position", "natural_key", "reason"
    ) == [
        (1, None, None, "malformed_document"),
        (2, 2, None, "missing_customer_id"),
        (3, 0, "user-5", "duplicate_email"),
        (3, 0, "user-5", "invalid_dob"),
    ]
    ids, payloads = zip(*collect_tuples(rejects_df, "id", "payload"))
    assert len(set(ids)) == 4
    assert payloads[0] == '{"users": [{"id": 9}'
    assert (
        json.loads(payloads[3]).items()
        >= {"id": "5", "birth_date": "", "city": None}.items()
    )


def upsert_sequentially(feed):
    customers_by_id = {
        row["customer_id"]: row | {"created": CREATED, "updated": UPDATED, "since": -1}
        for row in STORED_CUSTOMERS
    }
    for record in feed:
        key, ingested_at = f"user-{record['id']}", record["ingested_at"]
        updates = {"email": record["email"], "city": record["address"]["city"]}
        customer = customers_by_id.setdefault(
            key, {"customer_id": key, "created": ingested_at}
        )
        if not updates.items() <= customer.items():
            customer["updated"] = ingested_at
        if "email" not in customer or customer["email"] != updates["email"]:
            customer["since"] = record["record_id"]
        customer |= updates
    newest_claim_first = sorted(
        customers_by_id.values(), key=lambda customer: -customer["since"]
    )
    email_owners = {
        customer["email"]: customer["customer_id"] for customer in newest_claim_first
    }
    return [
        (
            key,
            c["email"] if email_owners[c["email"]] == key else None,
            c["city"],
            c["created"],
            c["updated"],
        )
        for key, c in customers_by_id.items()
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_batch_upsert_matches_sequential_upsert(spark, warehouse):
    rng = random.Random(8)
    emails = [
        None,
        "one@example.com",
        "two@example.com",
        *(f"{n}@example.com" for n in range(9)),
    ]
    ids = ["1"] * 40 + [str(user_id) for user_id in range(2, 60)]
    feed = [
        make_user(
            rng.choice(ids),
            rng.choice(emails[: rng.choice([2, 12])]),
            rng.choice([None, "Bern"]),
        )
        | {"record_id": record_id, "ingested_at": later(hours=record_id // 3)}
        for record_id in range(300)
    ]
    for start, end in [(0, 100), (100, 290), (290, 300), (0, 300)]:
        late_duplicates = rng.sample(feed[:end], 20)
        batch_df = make_customer_feed(spark, late_duplicates + feed[start:end])
        customer_load.upsert_customer_records(warehouse, batch_df, TEST_PHONE_PLANS)
        assert_same_rows(collect_customers(warehouse), upsert_sequentially(feed[:end]))


def test_orders_join_latest_customer_version_as_of_order_time(spark):
    stored_df = builders.customers(
        spark, [{"customer_id": "user-1", "updated_at": later(hours=9)}]
    )
    country_updates = [(1, "A"), (2, "A"), (3, "B"), (3, "A")]
    feed = [
        {"id": "1", "ingested_at": later(hours=h), "address": {"country": c}}
        for h, c in country_updates
    ]
    versions_df = customer_versions(
        stored_df, clean_feed(make_customer_feed(spark, feed), TEST_PHONE_PLANS)
    )
    assert sorted(
        collect_tuples(versions_df, "version", "country", "valid_to", "changed_fields")
    ) == [
        (1, None, later(hours=1), None),
        (2, "A", later(hours=3), "country"),
        (3, "B", later(hours=3), "country"),
        (4, "A", None, "country"),
    ]
    order_rows = [
        (n, "user-1", later(hours=hours)) for n, hours in enumerate([0, 1, 3, 10])
    ]
    orders_df = table(
        spark,
        "n INT, customer_id STRING, order_ts TIMESTAMP",
        [*order_rows, (4, None, later())],
    )
    joined_df = with_customer_version(orders_df, versions_df, "n")
    assert sorted(collect_tuples(joined_df, "n", "version", "latest_country")) == [
        (0, None, "A"),
        (1, 2, "A"),
        (2, 4, "A"),
        (3, 4, "A"),
        (4, None, None),
    ]


def test_upsert_rewrites_only_affected_buckets_and_reassigns_released_email(
    spark, warehouse
):
    def upsert(record_id, *users):
        rows = [
            user | {"record_id": record_id, "ingested_at": later(hours=record_id)}
            for user in users
        ]
        partitions_before = warehouse.customer_table.partitions()
        customer_load.upsert_customer_records(
            warehouse, make_customer_feed(spark, rows), TEST_PHONE_PLANS
        )
        return len(
            warehouse.customer_table.partitions().items() - partitions_before.items()
        )

    assert upsert(1, make_user("3", "one@example.com")) == 1
    assert upsert(2, make_user("1", "new@example.com")) <= 2
    assert dict(collect_tuples(warehouse.customers, "customer_id", "email")) == {
        "user-1": "new@example.com",
        "user-2": "two@example.com",
        "user-3": "one@example.com",
        "user-4": None,
    }


def test_resumed_partial_load_leaves_no_stale_rejects(spark, warehouse):
    existing_email = "one@example.com"
    pages_df = make_page_responses(
        spark,
        page(
            make_user(3, existing_email),
            make_user(4, existing_email),
            make_user(5, existing_email),
        ),
        page(make_user(3, existing_email), make_user(4)),
    )
    customer_load.land_pages(warehouse, pages_df)
    customer_load.load_landed_pages(warehouse, TEST_PHONE_PLANS, before=later(hours=1))
    customer_load.load_customers(warehouse, pages_df, TEST_PHONE_PLANS)
    assert sorted(
        collect_tuples(warehouse.rejects.read(), "natural_key", "delivery_id", "reason")
    ) == [
        ("user-3", 1, "duplicate_email"),
        ("user-5", 0, "duplicate_email"),
    ]


def test_default_load_parses_free_form_phones(spark, warehouse):
    expected = {
        "+44 (0)20 7946 0958": "+442079460958",
        "+1 202 555 0111 x12": "+12025550111",
        "+1-800-EXAMPLE": "+18003926753",
        "+359 (0)2 981 2345": "+35929812345",
        "+213 0000": None,
        "+1 999 999 9999": None,
    }
    users = (
        make_user(f"p{index}", phone=phone) for index, phone in enumerate(expected)
    )
    customer_load.load_customers(warehouse, make_page_responses(spark, page(*users)))
    loaded_df = warehouse.customers.filter("customer_id LIKE 'user-p%'").orderBy(
        "customer_id"
    )
    assert collect_tuples(loaded_df, "phone_e164") == list(zip(expected.values()))
