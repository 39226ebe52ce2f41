"""Tests for parsing and validating raw orders. The malformed values are synthetic."""

import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from fanfare.functions.times import (
    format_iso_timestamp,
    ceil_to_utc_day,
    to_micros,
    utc_day,
)
from fanfare.plans import orders
from tests.builders import NOW, make_order_feed, make_raw_order, table
from tests.support import settings, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def read(spark, field, raw_values, *columns):
    feed = make_order_feed(
        spark, [make_raw_order(**{field: text}) for text in raw_values]
    )
    return collect_tuples(orders.parse_fields(feed), field, *columns)


def generate_iso_timestamp(rng):
    """Return a random timestamp as (text, datetime), with the text in a random ISO 8601 format."""
    offset = rng.choice([0, 60 * rng.randint(-23, 23), rng.randint(-1439, 1439)])
    local_time = datetime(1890, 1, 1) + timedelta(seconds=rng.uniform(0, 5e9))
    date_sep = rng.choice(["", "-"])
    time_sep = rng.choice(["", ":"])
    date_format = date_sep.join(
        rng.choice([["%Y", "%m", "%d"], ["%G", "W%V", "%u"], ["%Y", "%j"]])
    )
    num_parts = rng.randint(1, 4)
    time_format = time_sep.join(["%H", "%M", "%S"][:num_parts]) + rng.choice(
        [".%f", ",%f987"]
    ) * (num_parts == 4)
    local_time = local_time.replace(
        **dict.fromkeys(["minute", "second", "microsecond"][num_parts - 1 :], 0)
    )
    hours, minutes = divmod(abs(offset), 60)
    signed_hours = f"{'-' if offset < 0 else '+'}{hours:02}"
    zone_suffixes = [f"{signed_hours}:{minutes:02}", f"{signed_hours}{minutes:02}"]
    zone_suffixes += [signed_hours] * (minutes == 0) + ["Z", "z"] * (offset == 0)
    text = local_time.strftime(
        date_format + rng.choice("TT _") + time_format
    ) + rng.choice(zone_suffixes)
    return text, local_time.replace(tzinfo=timezone(timedelta(minutes=offset)))


def test_iso_timestamp_formats_round_trip(spark):
    rng = random.Random(1)
    cases = [generate_iso_timestamp(rng) for _ in range(3000)]
    assert read(spark, "order_ts", [text for text, _ in cases], "instant") == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_edge_cases(spark, ansi):
    valid_timestamps = {
        "2025-06-30T24:00:00Z": NOW,
        "2025-06-30T24Z": NOW,
        "2025-07-01T00:00:00.05Z": NOW + timedelta(milliseconds=50),
        "2025-07-01 00:00:00,05Z": NOW + timedelta(milliseconds=50),
        "2025-06-30T23:30-00:30": NOW,
        "2020-W53-7T00Z": datetime(2021, 1, 3, tzinfo=UTC),
        "2025-W01-1T00Z": datetime(2024, 12, 30, tzinfo=UTC),
        "2024-366T00Z": datetime(2024, 12, 31, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    }
    invalid_timestamps = """
        2025-06-30T24:00:01Z 2025-06-30T25Z 2025-06-30T23:59:60Z 2025-06-30T23:60:00Z
        2025-02-30T00:00:00Z 2025-13-01T00:00:00Z 2025-00-10T00:00:00Z 2025-01-00T00:00:00Z
        2025-W53-1T00Z 2025-W00-1T00Z 2025-W10-8T00Z 2025-366T00Z 2025-000T00Z 0000-01-01T00Z
        2025-0701T00Z 2025-W271T00Z 2025-07-01T00:0000Z 2025-07-01T00:00.5Z 2025-07-01T00:00:00.Z
        2025-07-01T00:00:00+24:00 2025-07-01T00:00:00+01:60 2025-1-2T3:4:5Z 2025-07-01T00:00:00
        2025-07-01 2025-07-01T00:00:00UTC ２０２５-07-01T00Z yesterday 1751328000
    """.split() + [None, "", " 2025-07-01T00:00:00Z", "2025-07-01T00:00:00Z\n"]
    expected = valid_timestamps | dict.fromkeys(invalid_timestamps)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(read(spark, "order_ts", expected, "instant")) == expected


def test_parses_item_counts(spark):
    expected = {
        "+3": 3,
        "-4": -4,
        " 1_000\n": 1000,
        "0" * 40 + "7": 7,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483648", "9" * 400]),
        **dict.fromkeys(
            [None, "", "2.0", "1e1", "1__0", "_1", "1_", "+ 1", "two", "٣"], 0
        ),
    }
    assert dict(read(spark, "items", expected, "item_count")) == expected


def test_parses_amounts(spark):
    in_range = {
        "2.675": "2.67",
        "0.125": "0.12",
        "0.375": "0.38",
        "-0.001": "0",
        ".5": "0.5",
        "7.": "7",
        " 1_0.2_5E+0_1": "102.5",
        "9999999999.99": "9999999999.99",
        **dict.fromkeys(
            [None, "", ".", "1,000.50", "$45.00", "1d", "0x1p3", "1_.5", "1e"], "0"
        ),
    }
    out_of_range = ["1e10", "9999999999.996", "1e999", "-INF", "+Infinity", "-nan"]
    expected = {
        text: Decimal(value) for text, value in in_range.items()
    } | dict.fromkeys(out_of_range)
    assert dict(read(spark, "total_amount", expected, "amount")) == expected


def test_amount_rounding_uses_exact_binary_value(spark):
    rng = random.Random(2)
    raw_values = [
        f"{rng.randrange(10 ** rng.randint(0, 9))}.{rng.randrange(100):02}5"
        for _ in range(5000)
    ]
    expected = [
        Decimal(float(text)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for text in raw_values
    ]
    assert read(spark, "total_amount", raw_values, "amount") == list(
        zip(raw_values, expected)
    )


def test_reject_reason_is_first_failed_validation_rule(spark):
    like_fields = {"activity_type": "like", "items": None, "total_amount": None}
    cases = [
        ({}, None),
        ({"order_id": None, "activity_type": "refund"}, "missing_order_id"),
        ({"order_id": ""}, "missing_order_id"),
        ({"activity_type": "Purchase", "order_ts": None}, "invalid_activity_type"),
        ({"activity_type": None}, "invalid_activity_type"),
        ({"order_ts": "2025-01-02", "items": "0"}, "invalid_order_ts"),
        ({"order_ts": "2025-07-01T00:00:00Z"}, None),
        (
            {"order_ts": "2025-07-01T00:00:00.000001Z", "items": "0"},
            "order_ts_in_future",
        ),
        ({"items": "2.0"}, "purchase_invalid_amount_items"),
        ({"items": "-3000000000"}, "purchase_invalid_amount_items"),
        ({"total_amount": "-0.001"}, "purchase_invalid_amount_items"),
        ({"total_amount": "-inf"}, "purchase_invalid_amount_items"),
        ({"total_amount": "abc"}, None),
        ({"total_amount": "-0.0"}, None),
        (like_fields, None),
        (like_fields | {"items": "-0", "total_amount": "-0.0"}, None),
        (like_fields | {"items": "1"}, "non_purchase_has_amount_items"),
        (like_fields | {"total_amount": "0.004"}, "non_purchase_has_amount_items"),
        (like_fields | {"total_amount": "NaN"}, "non_purchase_has_amount_items"),
        ({"items": "3000000000"}, "value_out_of_range"),
        ({"total_amount": "1e10"}, "value_out_of_range"),
        ({"total_amount": "-nan"}, "value_out_of_range"),
        ({"customer_external_id": None, "channel": None, "currency": None}, None),
    ]
    feed = make_order_feed(
        spark,
        [make_raw_order(**overrides) | {"ingested_at": NOW} for overrides, _ in cases],
    )
    validated_df = orders.validate_feed(feed.union(feed))
    assert collect_tuples(validated_df.orderBy("record_id"), "reason") == [
        (reason,) for _, reason in cases
    ]
    assert [df.count() for df in orders.split_valid(validated_df)] == [
        7,
        len(cases) - 7,
    ]


def test_utc_functions_ignore_session_time_zone(spark):
    timestamps = [
        NOW,
        NOW - timedelta(microseconds=1),
        NOW + timedelta(milliseconds=120),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    ]
    time_col = F.col("time")
    result_df = table(spark, "time TIMESTAMP", zip(timestamps)).select(
        format_iso_timestamp(time_col).alias("text"),
        utc_day(time_col).alias("day"),
        ceil_to_utc_day(time_col).alias("next"),
    )
    ceil_offset = timedelta(days=1, microseconds=-1)
    assert collect_tuples(result_df) == [
        (t.isoformat(), t.date(), (t + ceil_offset).date()) for t in timestamps
    ]


def test_to_micros_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        to_micros(datetime(2025, 7, 1))
