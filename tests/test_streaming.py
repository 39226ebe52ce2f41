"""Tests for streaming jobs with late-arriving rows, replayed batches and mid-batch failures."""

from datetime import timedelta

import pytest

from fanfare.plans.currency import seed_rates
from fanfare.sources import schemas
from fanfare.streaming.awaiting_orders import PendingOrderStream
from fanfare.streaming.totals import CountryRevenueStream, FanScoreStream, RejectMonitor
from fanfare.streaming.visits import LapseAlertStream, SessionStream
from tests import builders
from tests.builders import (
    NOW,
    ago,
    make_engagement,
    later,
    make_purchase,
    make_raw_order,
)
from tests.support import assert_same_rows, stop_at_write, collect_tuples


class FileStreamSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *rows):
        """Append rows to the source directory and return a streaming DataFrame over all its files."""
        if rows:
            builders.table(self.spark, self.schema, rows).write.mode("append").parquet(
                self.folder
            )
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


@pytest.fixture
def activity(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "activity", schemas.ACTIVITY)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def customers(spark):
    return builders.customers(spark, [{"customer_id": "user-1", "country": "Peru"}])


def test_scores_count_each_row_once_and_keep_latest_recency(
    spark, activity, folder, customers
):
    job = FanScoreStream(folder, customers, seed_rates(spark), NOW)
    with stop_at_write(1):
        job.catch_up(activity.deliver(make_purchase("user-1", ago(days=1), "10")))
    job.catch_up(
        activity.deliver(
            make_engagement("user-1", ago(days=80)), make_engagement(None, NOW)
        )
    )
    assert collect_tuples(job.table.read().drop("fan_score")) == [
        ("user-1", "Peru", 1, 2, 10, 1)
    ]


def test_late_row_updates_daily_revenue_exactly_once(spark, folder, customers):
    job = CountryRevenueStream(folder, customers, seed_rates(spark))
    old_ts = ago(days=400)
    batches = [
        [make_purchase("user-1", old_ts, "10"), make_purchase(None, old_ts, "1")],
        [make_engagement("user-1", NOW), make_purchase(None, old_ts, "8", "GBP")],
    ]
    for batch_id in (0, 1, 1):
        job.process(builders.activity(spark, batches[batch_id]), batch_id)
    assert_same_rows(
        collect_tuples(job.table.read()),
        [
            (old_ts.date(), "Peru", 1, 0, 10),
            (old_ts.date(), None, 2, 0, 11),
            (NOW.date(), "Peru", 0, 1, 0),
        ],
    )


def test_late_row_merges_two_sessions(spark, activity, folder):
    job = SessionStream(folder, seed_rates(spark))
    job.catch_up(
        activity.deliver(
            make_engagement("a", ago(hours=1)), make_purchase("a", NOW, "5")
        )
    )
    assert job.table.read().count() == 2
    job.catch_up(
        activity.deliver(
            make_engagement("a", ago(minutes=30)), make_engagement(None, NOW)
        )
    )
    assert collect_tuples(job.table.read()) == [("a", ago(hours=1), NOW, 3, 1, 5)]


def test_lapse_alerts_are_emitted_retracted_and_updated(spark, activity, folder):
    job = LapseAlertStream(spark, folder)
    start_ts, lapse_ts = ago(days=200), ago(days=110)
    job.catch_up(
        activity.deliver(
            *(make_engagement(c, start_ts) for c in "abc"),
            make_engagement(None, lapse_ts),
        )
    )
    assert collect_tuples(job.table.read()) == []

    job.catch_up(activity.deliver(make_engagement(None, ago(days=100))))
    assert sorted(collect_tuples(job.table.read())) == [
        (c, start_ts, lapse_ts, None) for c in "abc"
    ]

    after_lapse_ts = lapse_ts + timedelta(microseconds=1)
    with stop_at_write(3):
        job.catch_up(
            activity.deliver(
                make_engagement("a", lapse_ts), make_engagement("b", after_lapse_ts)
            )
        )
    job.catch_up(activity.deliver())
    assert sorted(collect_tuples(job.table.read())) == [
        ("b", start_ts, lapse_ts, after_lapse_ts),
        ("c", start_ts, lapse_ts, None),
    ]


def test_reject_monitor_counts_late_and_duplicate_records_once(spark, tmp_path, folder):
    feed = FileStreamSource(spark, tmp_path / "orders", schemas.ORDER_RECORDS)
    job = RejectMonitor(spark, folder)
    valid = make_raw_order() | {"record_id": 1, "ingested_at": NOW}
    invalid = make_raw_order(order_id="") | {
        "record_id": 2,
        "ingested_at": later(hours=5, minutes=59),
    }
    recent = make_raw_order() | {"record_id": 3, "ingested_at": later(days=9)}
    job.catch_up(feed.deliver(valid, valid, invalid, recent))
    late = make_raw_order() | {"record_id": 4, "ingested_at": later(days=2)}
    with stop_at_write(2):
        job.catch_up(feed.deliver(valid, recent, late))
    job.catch_up(feed.deliver(late))
    shares = collect_tuples(job.shares())
    assert sum(record_count for _, _, record_count, _ in shares) == 4 * 6
    assert {(NOW, "valid", 1, 0.5), (NOW, "missing_order_id", 1, 0.5)} <= set(shares)


@pytest.mark.parametrize("orders_first", [True, False])
def test_decisions_are_independent_of_stream_arrival_order(
    spark, tmp_path, folder, customers, orders_first
):
    order_feed = FileStreamSource(spark, tmp_path / "orders", schemas.ORDER_RECORDS)
    customer_feed = FileStreamSource(
        spark, tmp_path / "customers", schemas.CUSTOMER_RECORDS
    )
    order_specs = [
        ("1", 0),
        ("early", 0),
        ("in-time", 0),
        ("late", 0),
        ("never", 0),
        ("never", 500),
    ]
    orders = [
        make_raw_order(customer_external_id=f"user-{name}")
        | {"record_id": n, "ingested_at": later(hours=h)}
        for n, (name, h) in enumerate(order_specs)
    ]
    deadline = later(hours=72)
    arrival_times = {
        "early": ago(days=99),
        "in-time": deadline,
        "late": later(hours=72, microseconds=1),
    }
    customer_records = [
        {"record_id": 0, "id": name, "ingested_at": ts}
        for name, ts in arrival_times.items()
    ]

    job = PendingOrderStream(folder, customers)
    first_batch = (orders, []) if orders_first else ([], customer_records)
    job.catch_up(
        order_feed.deliver(*first_batch[0]), customer_feed.deliver(*first_batch[1])
    )
    with stop_at_write(4 if orders_first else 5):
        job.catch_up(
            order_feed.deliver(*orders), customer_feed.deliver(*customer_records)
        )
    job.catch_up(order_feed.deliver(), customer_feed.deliver())
    assert collect_tuples(job.waiting.read(), "record_id") == [(5,)]
    job.finish()
    assert sorted(
        collect_tuples(job.decisions.read(), "record_id", "outcome", "decided_at")
    ) == [
        (1, "immediate", NOW),
        (2, "released", deadline),
        (3, "expired", deadline),
        (4, "expired", deadline),
        (5, "expired", later(hours=572)),
    ]
    assert sorted(collect_tuples(job.rejects.read(), "delivery_id")) == [
        (3,),
        (4,),
        (5,),
    ]
    assert spark.read.parquet(f"{folder}/arrivals").count() == len(arrival_times)
