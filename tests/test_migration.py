"""Tests for reconciling and repairing migrated core tables. All data and defects are synthetic."""

import json
from decimal import Decimal

import pytest

from fanfare.jobs.repair import repair_tables
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans.migration import diff_tables
from fanfare.sources import schemas
from tests import builders
from tests.builders import (
    NOW,
    TEST_PHONE_PLANS,
    ago,
    make_engagement,
    later,
    make_purchase,
    table,
)
from tests.support import assert_same_rows, collect_tuples

CUSTOMER_CASES = [
    ({"customer_id": None}, "missing_key"),
    ({"customer_id": ""}, "missing_key"),
    (
        {"customer_id": "a", "email": "b@example.com", "created_at": ago(days=9)},
        "repeated_key",
    ),
    (
        {"customer_id": "a", "updated_at": NOW, "email": "a@example.com"},
        "email_withheld",
    ),
    ({"customer_id": "a", "updated_at": NOW}, "repeated_key"),
    ({"customer_id": "A", "email": " A@Example.com", "created_at": NOW}, "kept"),
    (
        {"customer_id": "b", "email": "b@example.com", "phone_e164": "+1 202-555-0143"},
        "kept",
    ),
]
ACTIVITY_CASES = [
    (make_engagement("a", NOW, "Like") | {"order_id": ""}, "missing_key"),
    (make_engagement("a", None, "Like"), "invalid_activity_type"),
    (make_engagement("a", None), "invalid_order_ts"),
    (make_engagement("a", later(microseconds=1)), "order_ts_in_future"),
    (make_purchase("a", NOW, "1") | {"items": None}, "purchase_invalid_amount_items"),
    (make_engagement("z", NOW) | {"items": -1}, "non_purchase_has_amount_items"),
    (make_engagement("", NOW), "unknown_customer"),
    (make_engagement("a", NOW) | {"created_at": None}, "repeated_key"),
    (make_engagement("a", NOW) | {"total_amount": None}, "kept"),
    (make_engagement(None, NOW), "repeated_key"),
]
RATE_CASES = [
    ({"currency_code": "USD"}, "kept"),
    ({"currency_code": "USD", "rate_to_usd": Decimal(1)}, "repeated_key"),
    ({"currency_code": None}, "missing_key"),
]


def make_migrated_tables(spark):
    def make_table(schema, cases, **defaults):
        rows = [
            {"row_id": row_id, **defaults} | row
            for row_id, (row, _) in enumerate(cases)
        ]
        return table(spark, f"row_id BIGINT, {schema}", rows)

    activity_df = make_table(
        schemas.ACTIVITY, ACTIVITY_CASES, order_id="X", created_at=NOW
    )
    return (
        make_table(schemas.CUSTOMER, CUSTOMER_CASES),
        activity_df,
        make_table(schemas.CURRENCY_RATES, RATE_CASES),
    )


def test_diff_tables_classifies_each_difference_type(spark):
    schema = "k STRING, z STRING, at TIMESTAMP"
    source_rows = [
        ("same", None, NOW),
        ("lost", "", NOW),
        ("twice", "", NOW),
        ("edited", None, NOW),
    ]
    migrated_rows = [
        source_rows[0],
        source_rows[2],
        source_rows[2],
        ("edited", "", later(microseconds=1)),
    ]
    migrated_rows += [("Lost", "", NOW), (None, "", NOW), (None, "x", NOW)]
    assert_same_rows(
        collect_tuples(
            diff_tables(
                table(spark, schema, source_rows),
                table(spark, schema, migrated_rows),
                "k",
            )
        ),
        [
            ("lost", "missing", 0, None),
            ("Lost", "extra", 1, None),
            (None, "extra", 2, None),
            ("twice", "repeated", 2, None),
            ("edited", "changed", 1, "at,z"),
        ],
    )


def test_repair_retains_or_quarantines_each_row_exactly_once(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        report_df = repair_tables(
            target, *make_migrated_tables(spark), TEST_PHONE_PLANS
        ).orderBy("relation", "row_id")
    assert collect_tuples(report_df, "outcome") == [
        (outcome,) for _, outcome in RATE_CASES + CUSTOMER_CASES + ACTIVITY_CASES
    ]

    expected_customers = [
        ("A", "a@example.com", None),
        ("a", None, None),
        ("b", "b@example.com", "+12025550143"),
    ]
    assert (
        sorted(collect_tuples(target.customers, "customer_id", "email", "phone_e164"))
        == expected_customers
    )
    with_email_df = report_df.filter("email IS NOT NULL")
    assert (
        collect_tuples(with_email_df, "natural_key", "email", "phone_e164")
        == expected_customers[::2]
    )
    assert collect_tuples(target.activity, "order_id", "total_amount") == [("X", None)]
    assert collect_tuples(target.rates) == [("USD", None)]

    quarantined_df = target.rejects.read()
    assert sorted(collect_tuples(quarantined_df, "id")) == list(zip(range(1, 16)))
    ((payload,),) = collect_tuples(
        quarantined_df.filter("reason = 'order_ts_in_future'"), "payload"
    )
    assert json.loads(payload)["order_ts"] == "2025-07-01T00:00:00.000001Z"


def test_repair_fails_when_written_tables_violate_constraints(spark, tmp_path):
    duplicates_df = builders.customers(spark, [{"customer_id": "a"}] * 2)
    with pytest.raises(ValueError, match="repeated_customer_id"):
        repair_tables(
            Warehouse(spark, str(tmp_path)).import_stored(duplicates_df),
            *make_migrated_tables(spark),
            TEST_PHONE_PLANS,
        )
