"""Tests for warehouse setup, catalog publishing and the CLI."""

import json
from decimal import Decimal

import pytest

from fanfare import cli
from fanfare.jobs import customer_load, order_load
from fanfare.jobs.end_to_end import set_up_warehouse
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans.currency import seed_rates
from fanfare.plans.integrity import audit_integrity
from fanfare.queries.warehouse import keep_views_current, raw_feeds_to_fanbase
from fanfare.streaming.loads import OrderFolderStream
from tests import builders
from tests.builders import (
    NOW,
    TEST_PHONE_PLANS,
    ago,
    make_order_xml,
    page,
    make_purchase,
    make_raw_order,
)
from tests.support import stop_at_write, collect_tuples


def test_setup_is_idempotent_and_views_reflect_table_updates(spark, tmp_path):
    initial_tables = (
        builders.customers(spark, [{"customer_id": "user-1"}]),
        builders.activity(spark, [make_purchase("user-1", ago(days=45), "100", "GBP")]),
    )
    root = str(tmp_path / "it's a warehouse")
    with stop_at_write(2):
        set_up_warehouse(spark, root, *initial_tables)
    set_up_warehouse(spark, root, *initial_tables, as_of=NOW)
    spend_query = "SELECT customer_id, monetary_usd_180 FROM mart.v_customer_fan_score"
    assert collect_tuples(spark.sql(spend_query)) == [("user-1", 125)]

    warehouse = Warehouse(spark, root)
    customer_load.upsert_customer_records(
        warehouse, builders.make_customer_feed(spark, [{"id": "2"}]), TEST_PHONE_PLANS
    )
    order_load.insert_order_records(
        warehouse, builders.make_order_feed(spark, [make_raw_order()])
    )
    warehouse.replace_rates(
        builders.table(spark, warehouse.rate_table.schema, [("GBP", Decimal(2))])
    )
    assert sorted(collect_tuples(spark.sql(spend_query))) == [
        ("user-1", 400),
        ("user-2", None),
    ]

    assert collect_tuples(
        set_up_warehouse(spark, root, *initial_tables, as_of=NOW).row_counts()
    ) == [
        ("landing", "customers_raw", 0),
        ("landing", "orders_activity_raw", 0),
        ("core", "customer", 2),
        ("core", "order_activity", 2),
        ("core", "load_rejects", 0),
        ("core", "currency_rates", 6),
        ("mart", "v_customer_fan_score", 2),
        ("mart", "v_fanbase_by_country", 0),
    ]
    with pytest.raises(ValueError, match="another prefix"):
        set_up_warehouse(spark, str(tmp_path / "other"))


def test_views_include_streaming_batch_for_new_month(spark, tmp_path):
    customers = builders.customers(
        spark, [{"customer_id": "user-1", "country": "Peru"}]
    )
    catalog = set_up_warehouse(
        spark, str(tmp_path / "shop"), customers, as_of=NOW, prefix="streamed_"
    )
    assert collect_tuples(catalog.country_summary()) == [("Peru", 1, 85, 85, 1, 0, 0)]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "june.xml").write_text(make_order_xml(make_raw_order()))
    OrderFolderStream(catalog.warehouse, str(tmp_path / "inbox")).catch_up()
    assert collect_tuples(catalog.country_summary()) == [
        ("Peru", 0, None, None, 1, 1, 200)
    ]


def test_views_update_each_stage_and_converge_to_full_load(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    stages = keep_views_current(spark, dataset_dir)
    totals = (
        stages.groupBy("stage")
        .sum("customers", "activities_90d", "usd_180")
        .drop("stage")
    )
    assert len(set(collect_tuples(totals))) == 5
    columns = (
        "country",
        "fans_count",
        "avg_fan_score",
        "median_fan_score",
        "customers",
    )
    full_load_rows = collect_tuples(raw_feeds_to_fanbase(spark, dataset_dir), *columns)
    assert sorted(collect_tuples(stages.filter("stage = 4"), *columns)) == sorted(
        full_load_rows
    )


def test_audit_reports_each_constraint_violation(spark):
    # The email addresses are synthetic.
    customer_emails = [
        ("user-1", "a@example.com"),
        ("user-1", "A@example.com"),
        ("user-2", None),
        ("user-3", None),
    ]
    customers = builders.customers(
        spark, [{"customer_id": c, "email": e} for c, e in customer_emails]
    )
    activity = [
        make_purchase("user-1", NOW, "1") | {"order_id": "twice"},
        make_purchase(None, NOW, "-1") | {"order_id": "twice"},
        make_purchase("user-9", NOW, "1") | {"created_at": ago(days=1)},
        make_purchase("user-9", NOW, "1"),
    ]
    report = audit_integrity(
        customers, builders.activity(spark, activity), seed_rates(spark)
    )
    assert sorted(
        collect_tuples(report.filter("violations > 0"), "rule", "checked", "violations")
    ) == [
        ("duplicate_email", 2, 1),
        ("order_ts_in_future", 4, 1),
        ("purchase_invalid_amount_items", 4, 1),
        ("repeated_customer_id", 4, 1),
        ("repeated_order_id", 4, 1),
        ("unknown_customer", 3, 2),
    ]


def test_cli_end_to_end(spark, tmp_path, capsys):
    # The customer record is synthetic.
    raw_customer = {
        "id": 1,
        "firstName": "anne",
        "phone": "2025550143 x12",
        "address": {"country": "usa"},
    }
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "june.xml").write_text(make_order_xml(make_raw_order()))
    for offset in range(0, 80, 10):
        (tmp_path / f"{offset}.json").write_text(
            page() if offset else page(raw_customer)
        )

    def run(command, *arguments):
        cli.main([command, str(tmp_path / "warehouse"), *arguments])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    with pytest.raises(SystemExit, match="run setup first"):
        run("customers")
    as_of_args = ("--as-of", "2025-07-01")
    feed_args = (
        "--url",
        tmp_path.as_uri() + "/{offset}.json",
        "--folder",
        str(tmp_path / "orders"),
    )
    (country,) = run("run", *feed_args, *as_of_args, "--prefix", "cli_")
    assert (country["rank"], country["country"], country["customers"]) == (
        1,
        "United States",
        1,
    )

    (customer,) = run(
        "customers", "--page-size", "5", "--country", "united states", "--q", "A_N"
    )
    assert (customer["first_name"], customer["phone_e164"]) == ("Anne", "+12025550143")
    (order,) = run("orders", "--customer-id", "user-1", "--activity-type", "purchase")
    assert order["order_ts"] == "2025-06-30T00:00:00+00:00"
    assert run("orders", "--from-ts", "2025-06-30", "--to-ts", "2025-06-30") == [order]
    assert run("profile", "user-1") == [
        {"profile": customer, "last_5_activities": [order]}
    ]
    assert run("score", "user-1", *as_of_args)[0]["fan_score"] == 28.33
    assert run("countries", "--top", "5", *as_of_args)[0]["fans_count"] == 0
    assert run(
        "sql", "SELECT count(*) AS n FROM cli_core.customer", "--prefix", "cli_"
    ) == [{"n": 1}]
    assert run("customers", "--page", "2") == run("replay-rejects") == []
    for command, error_message in [
        ("profile", "customer not found"),
        ("score", "fan score not found"),
    ]:
        with pytest.raises(SystemExit, match=error_message):
            run(command, "user-2")

    (tmp_path / "orders" / "july.xml").write_text(
        make_order_xml(make_raw_order(order_id="A-2"))
    )
    run("watch-orders", str(tmp_path / "orders"))
    assert [row["order_id"] for row in run("orders")] == ["A-1", "A-2"]
    assert {row["violations"] for row in run("audit")} == {0}
    with pytest.raises(SystemExit, match="page must be"):
        run("customers", "--page", "0")


def test_customer_load_exits_on_service_error_and_can_be_resumed(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path)).import_stored()
    warehouse.replace_rates()
    responses = {0: (200, page({"id": 1})), 10: (503, None)}
    monkeypatch.setattr(
        cli, "url_fetch", lambda _: lambda offset, _: responses.get(offset, (200, "{}"))
    )
    command = ["load-customers", str(tmp_path), "--url", "unused", "--run-id", "7"]
    with pytest.raises(SystemExit, match="resume with --run-id 7"):
        cli.main(command)
    assert collect_tuples(warehouse.customers, "customer_id") == [("user-1",)]

    responses[10] = 200, page({"id": 2})
    cli.main(command)
    assert sorted(collect_tuples(warehouse.customers, "customer_id")) == [
        ("user-1",),
        ("user-2",),
    ]
    assert sorted(collect_tuples(warehouse.landed_pages.read(), "page_offset")) == [
        (0,),
        (10,),
        (20,),
    ]
