"""Tests for parsing and fetching source feeds. The malformed documents are synthetic."""

import os

import pytest

from fanfare.plans import landing
from fanfare.plans.feed_quality import schema_drift
from fanfare.sources import schemas
from fanfare.sources.json_pages import explode_users
from fanfare.sources.paged_service import PagedService, classify_pages, url_fetch
from fanfare.sources.xml_files import read_xml_folder, shred_orders
from tests.builders import NOW, make_page_responses, order_files, page, table
from tests.support import assert_same_rows, collect_tuples


def test_page_classification(spark):
    expected = {
        '\n{"users": [1, null]} ': "data",
        '{"users": [], "users": [{}]}': "data",
        **dict.fromkeys(
            ['{"users": []}', '{"users": null}', "{}", '{"Users": [1]}'], "end"
        ),
        **dict.fromkeys(
            [None, "", " ", "null", "[]", '"text"', "<html></html>"], "malformed"
        ),
        **dict.fromkeys(
            ['{"users": "[]"}', '{"users": {}}', '{"users": 0}'], "malformed"
        ),
        **dict.fromkeys(
            ['{"users": [{"id": 1}', "{'users': []}", '{"users": [NaN]}'], "malformed"
        ),
        **dict.fromkeys(
            ["{} x", "{}{}", "{},{}", "{}]", "{},1]", '{"users": [1,]}'], "malformed"
        ),
    }
    assert (
        dict(
            collect_tuples(
                classify_pages(make_page_responses(spark, *expected)), "payload", "kind"
            )
        )
        == expected
    )


def test_explode_users_keeps_only_string_and_integer_values(spark):
    body = r"""{"users": [
        {"id": 1, "firstName": " é\n", "address": {"city": "", "postalCode": 44301}},
        {"id": "a", "id": "007", "FirstName": "x", "employer": {"address": {"city": "x"}}},
        {"id": 1.5, "firstName": true, "address": "x"},
        {"id": 123456789012345678901234, "firstName": ["x"], "address": {"city": {"a": 1}}},
        "{\"id\": 9}", null, [{"id": 9}]]}"""
    users = explode_users(make_page_responses(spark, body, body[:-1]), "page_id")
    assert collect_tuples(
        users, "position", "id", "first_name", "city", "postal_code"
    ) == [
        (0, "1", " é\n", "", "44301"),
        (1, "007", None, None, None),
        (2, None, None, None, None),
        (3, "123456789012345678901234", None, None, None),
        *((position, None, None, None, None) for position in (4, 5, 6)),
    ]


def test_run_lands_pages_until_first_end_page_or_error(spark):
    data_page, end_page = page({}), page()
    responses = [
        (1, 1, 0, 200, data_page),
        (2, 1, 0, 200, end_page),
        (3, 1, 20, 200, "cut off"),
        (4, 1, 30, 200, end_page),
        (5, 1, 40, 500, data_page),
        (6, 2, 20, 200, end_page),
        (7, 2, 10, 429, data_page),
        (8, 2, 0, 200, data_page),
        (9, 3, 0, 200, data_page),
        (10, 4, 0, 404, None),
    ]
    rows = [(*page_keys, NOW, status, body) for *page_keys, status, body in responses]
    pages = landing.deduplicate_responses(table(spark, schemas.CUSTOMER_PAGES, rows))
    assert sorted(
        collect_tuples(landing.pages_to_land(pages).drop("run_id", "page_offset"))
    ) == [
        (1, "data", 1, "complete"),
        (3, "malformed", None, "complete"),
        (4, "end", 0, "complete"),
        (8, "data", 1, "failed"),
        (9, "data", 1, "open"),
    ]
    assert (4, "failed", 0, 404) in collect_tuples(landing.run_outcomes(pages))


@pytest.mark.parametrize(
    ("last_answer", "status"), [((200, "{}"), "complete"), ((503, None), "failed")]
)
def test_pages_are_fetched_in_batches_until_end_or_error(spark, last_answer, status):
    def fetch(offset, limit):
        return (
            (200, f'{{"users": {list(range(limit))}}}') if offset < 45 else last_answer
        )

    responses = PagedService(fetch, 7, NOW, page_size=5, connections=2).responses(spark)
    assert sorted(collect_tuples(responses, "page_offset")) == [
        (offset,) for offset in range(0, 70, 5)
    ]
    outcomes = landing.run_outcomes(landing.deduplicate_responses(responses))
    assert collect_tuples(outcomes, "run_id", "run_status", "stop_offset") == [
        (7, status, 45)
    ]


def test_consecutive_malformed_pages_do_not_end_run(spark):
    def fetch(offset, limit):
        body = "<html>" if 56 <= offset < 120 else '{"users": [{}]}'
        return 200, body if offset < 200 else "{}"

    responses = PagedService(fetch, 1, NOW, page_size=1).responses(spark)
    landed = landing.pages_to_land(landing.deduplicate_responses(responses))
    assert dict(collect_tuples(landed.groupBy("kind").count())) == {
        "data": 136,
        "malformed": 64,
        "end": 1,
    }


def test_pagination_raises_when_max_pages_is_exceeded(spark):
    with pytest.raises(ValueError, match="not ended after 10 pages"):
        PagedService(lambda *_: (200, "<html>"), 1, NOW, max_pages=10).responses(spark)


def test_values_exceeding_parser_limits_do_not_drop_users(spark):
    digits = "9" * 1200
    bodies = [
        f'{{"users": [{{"id": -{digits[:39]}, "email": "\\" {digits}"}}], "other": 1.{digits}}}',
        f'{{"other": "{"x" * 21_000_000}", "users": [{{"id": {digits}}}]}}',
        f'{{{digits}: 1, "users": [{{}}]}}',
    ]
    users = explode_users(make_page_responses(spark, *bodies), "page_id")
    assert sorted(collect_tuples(users, "page_id", "id", "email")) == [
        (0, f"-{digits[:39]}", f'" {digits}'),
        (1, digits, None),
    ]


def test_xml_tags_match_literally_regardless_of_namespace(spark):
    document = (
        '<r xmlns="urn:x" xmlns:y="urn:y"><order><items>2</items></order><y:order/></r>'
    )
    assert collect_tuples(
        shred_orders(order_files(spark, ("a", document))), "items"
    ) == [("2",)]


def test_url_fetch_returns_status_and_body(tmp_path):
    (tmp_path / "20-10.json").write_text(page({"firstName": "Zoë"}))
    fetch = url_fetch(tmp_path.as_uri() + "/{offset}-{limit}.json")
    assert fetch(20, 10) == (200, page({"firstName": "Zoë"}))


def test_order_fields_use_leading_text_of_first_matching_child(spark):
    document = """﻿<?xml version="1.0" encoding="ISO-8859-1"?>
        <export><!-- <order><order_id>hidden</order_id></order> -->
          <order version="2"><channel> w&#233;b &amp; <![CDATA[<é>]]> </channel>
            <order_id>A<!-- note -->-1</order_id><order_id>second</order_id></order>
          <batch><order><order_id>deeper</order_id></order></batch><Order/>
          <order><order_id/><order_id>second</order_id><channel>\r\n </channel></order>
          <order><Order_Id>x</Order_Id><channel>app<b>bold</b>tail</channel></order>
          <order><meta><order_id>x</order_id></meta><channel><b>bold</b></channel></order>
        </export>"""
    orders = shred_orders(order_files(spark, ("a.xml", document)))
    assert collect_tuples(orders, "position", "order_id", "channel") == [
        (0, "A-1", "wéb & <é>"),
        (1, None, ""),
        (2, None, "app"),
        (3, None, None),
    ]


def test_malformed_file_yields_one_marker_row_and_no_orders(spark):
    external_entity_xml = (
        '<!DOCTYPE r [<!ENTITY x SYSTEM "other.xml">]><r><order>&x;</order></r>'
    )
    malformed = [
        "",
        " ",
        "<r><order/>",
        "<r><order/></r><r/>",
        "<r><order>&</order></r>",
        external_entity_xml,
    ]
    files = order_files(spark, *(("a.xml", text) for text in [*malformed, "<order/>"]))
    assert sorted(collect_tuples(shred_orders(files), "file_id", "position")) == [
        (n, None) for n in range(6)
    ]


def test_bulk_file_preserves_all_orders_and_positions(spark):
    orders = "".join(f"<order><order_id>{n}</order_id></order>" for n in range(45_000))
    parsed_orders = shred_orders(order_files(spark, ("bulk.xml", f"<r>{orders}</r>")))
    assert parsed_orders.filter("order_id = string(position)").count() == 45_000


def test_read_xml_folder_returns_one_row_per_file(spark, tmp_path):
    files = {"a b.xml": "<r>é\r\n</r>\n", "empty.xml": ""}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (NOW.timestamp(), NOW.timestamp()))
    (tmp_path / "_SUCCESS").touch()
    result = read_xml_folder(spark, str(tmp_path))
    assert_same_rows(
        collect_tuples(result.drop("file_id")),
        [(name, NOW, text) for name, text in files.items()],
    )


def test_schema_drift_counts_each_field_once_per_record(spark):
    pages = make_page_responses(
        spark, page({"id": None, "address": {"zip": {"a": 1}}}, {"address": "x"}, 5)
    )
    files = order_files(
        spark, ("a", "<r><order a='1'><items/><items/><Items><b/></Items></order></r>")
    )
    assert sorted(
        collect_tuples(
            schema_drift(pages, files), "feed", "field", "records", "is_read"
        )
    ) == [
        ("customers_json", "address", 2, True),
        ("customers_json", "address.zip", 1, False),
        ("customers_json", "id", 1, True),
        ("orders_xml", "Items", 1, False),
        ("orders_xml", "items", 1, True),
    ]
