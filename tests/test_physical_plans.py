"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from fanfare.plans import (
    customer_search,
    engagement,
    estimates,
    lookups,
    order_search,
    score_history,
    scores,
)
from fanfare.plans.customers import clean_feed
from fanfare.plans.orders import split_valid, validate_feed
from fanfare.sources.dataset import Dataset
from fanfare.sources.json_pages import explode_users
from tests.builders import NOW

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, f"{data_dir}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_reads_five_columns_once_and_shuffles_twice(data, plan_of):
    plan = plan_of(scores.fan_scores(*data.core, NOW))
    assert plan.count("order_activity.parquet") == 1
    assert plan.count(") BroadcastExchange") == 1 and plan.count(") Exchange") == 2
    assert "partial_sum" in plan and "LessThanOrEqual(order_ts" in plan
    assert (
        "struct<customer_id:string,order_ts:timestamp,activity_type:string,"
        "total_amount:decimal(12,2),currency:string>"
    ) in plan


def test_customer_filter_is_pushed_down_to_both_scans(data, plan_of):
    for df in (
        scores.fan_scores(*data.core, NOW),
        lookups.customer_profiles(*data.core[:2]),
    ):
        assert (
            plan_of(lookups.filter_by_customer(df, "user-1")).count(
                "EqualTo(customer_id,user-1)"
            )
            == 2
        )


def test_last_activities_applies_partial_limit_before_shuffle(data, plan_of):
    assert "5, Partial" in plan_of(lookups.last_activities(data.activity))


def test_order_search_uses_top_k_with_filter_pushdown(data, plan_of):
    plan = plan_of(
        order_search.latest_orders(
            order_search.filter_orders(data.activity, from_ts=NOW)
        )
    )
    assert "TakeOrderedAndProject" in plan and "GreaterThanOrEqual(order_ts" in plan


def test_parsing_cleaning_and_validation_stay_in_the_jvm(data, plan_of):
    for df in (
        explode_users(data.customer_pages),
        clean_feed(data.customer_records, data.phone_plans),
        validate_feed(data.order_records),
    ):
        plan = plan_of(df)
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Join"))


def test_filtering_on_reject_reason_parses_each_order_once(data, plan_of):
    validated_df = validate_feed(data.order_records)
    valid_df, _ = split_valid(validated_df)
    assert plan_of(valid_df).count("regexp_replace") == plan_of(validated_df).count(
        "regexp_replace"
    )


def test_early_customer_pages_use_one_scan_and_limit_before_shuffle(data, plan_of):
    searches = data.customer_searches.filter("bigint(page) * page_size <= 1000")
    plan = plan_of(customer_search.run_customer_searches(searches, data.customers))
    assert plan.count("core_customer.parquet") == 1 and ", Partial" in plan


def test_order_searches_filter_activity_before_explode(data, plan_of, monkeypatch):
    plans = []
    original_materialize = order_search.materialize
    monkeypatch.setattr(
        order_search,
        "materialize",
        lambda df: plans.append(plan_of(df)) or original_materialize(df),
    )
    unfiltered_search = data.order_searches.limit(1).selectExpr(
        "-1", "''", "NULL", "NULL", "''"
    )
    order_search.run_order_searches(
        data.order_searches.union(unfiltered_search), data.activity, 10
    )
    explode_subtree = plans[0].split("\n\n")[0].partition("Generate")[2]
    assert "LeftSemi" in explode_subtree and "Generate" not in explode_subtree
    assert "GreaterThanOrEqual(order_ts" in plans[0]


def test_score_reports_avoid_redundant_activity_scans(data, plan_of):
    for df, expected_scans in [
        (score_history.score_at_purchase(data.activity, data.rates), 2),
        (score_history.fan_expiry(data.activity, data.rates, NOW.date()), 1),
        (estimates.heavy_hitter_customers(data.activity), 1),
    ]:
        plan = plan_of(df)
        assert (
            plan.count("order_activity.parquet") == expected_scans
            and "Arrow" not in plan
        )


def test_ordered_reports_push_hot_customer_filter_to_second_scan(data, plan_of):
    for df in (
        score_history.score_at_purchase(data.activity, data.rates),
        engagement.engagement_conversion(data.activity),
    ):
        pushed_filters = [
            line
            for line in plan_of(df).splitlines()
            if line.startswith("PushedFilters")
        ]
        assert sum("user-1" in line for line in pushed_filters) == 1
