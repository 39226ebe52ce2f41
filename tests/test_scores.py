"""Tests for fan scores and their aggregates, using small hand-verifiable datasets."""

import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from fanfare.functions.score import ScoreModel
from fanfare.functions.times import midnight
from fanfare.jobs.score_tables import DailyScoreRefresh, ScoreHistory
from fanfare.plans import fanbase, score_history, scores
from fanfare.plans.currency import seed_rates
from tests import builders
from tests.builders import NOW, ago, make_engagement, later, make_purchase, table
from tests.support import assert_same_rows, stop_at_write, collect_tuples


@pytest.fixture(scope="module")
def shop(spark):
    us = "United States"
    countries = [us, us, "India", "Canada", None, "India", us, "Canada"]
    customers = [
        {"customer_id": f"user-{n}", "country": c} for n, c in enumerate(countries, 1)
    ]
    activity = [
        make_purchase("user-1", ago(days=1), "200"),
        make_purchase("user-1", ago(days=10), "100", "GBP"),
        *(make_engagement("user-1", ago(days=days)) for days in (2, 3, 4, 5)),
        make_purchase("user-2", later(microseconds=1), "999"),
        make_purchase("user-3", ago(days=180), "10000", "INR"),
        make_purchase("user-3", ago(days=180, seconds=1), "50"),
        make_engagement("user-3", ago(days=90), "review"),
        make_engagement("user-3", ago(days=90, seconds=1)),
        *(make_engagement("user-4", NOW, "wishlist") for _ in range(12)),
        make_purchase("user-4", ago(days=30), "600", "JPY"),
        make_engagement("user-6", ago(days=400)),
        *(make_engagement("user-7", ago(days=90)) for _ in range(10)),
        make_purchase("user-8", ago(days=2.5), "10.10", None),
        make_purchase(None, ago(days=1), "5"),
    ]
    return (
        builders.customers(spark, customers),
        builders.activity(spark, activity),
        seed_rates(spark),
    )


def parse_decimals(text):
    return tuple(None if token == "null" else Decimal(token) for token in text.split())


def test_fan_scores(shop):
    result = (
        scores.fan_scores(*shop, NOW)
        .orderBy("customer_id")
        .drop(*scores.IDENTITY_COLUMNS)
    )
    assert collect_tuples(result) == [
        parse_decimals("1     0.988889  6     0.6  325   0.65    4     0.4  62.08"),
        parse_decimals("9999  0         null  1    null  1       null  1    85"),
        parse_decimals("90    0         1     0.1  120   0.24    1     0.1  12"),
        parse_decimals("0     1         13    1    600   1       12    1    100"),
        parse_decimals("9999  0         null  1    null  1       null  1    85"),
        parse_decimals("400   0         0     0    0     0       0     0    0"),
        parse_decimals("90    0         10    1    0     0       10    1    60"),
        parse_decimals("3     0.972222  1     0.1  10.1  0.0202  0     0    18.59"),
    ]


def test_countries_without_fans_rank_first_unless_skipped(shop):
    countries = fanbase.fanbase_by_country(scores.score_customers(*shop, NOW)).drop(
        "customers"
    )
    expected = [
        (1, "India", *parse_decimals("0 null null")),
        (2, "Canada", *parse_decimals("1 100 100")),
        (3, "United States", *parse_decimals("3 69.03 62.08")),
    ]
    assert collect_tuples(fanbase.top_countries(countries)) == expected
    assert sorted(collect_tuples(fanbase.rank_countries(countries))) == expected
    assert collect_tuples(
        fanbase.top_countries(countries, 1, skip_empty=True), "country"
    ) == [("Canada",)]
    with pytest.raises(ValueError, match="top"):
        fanbase.top_countries(countries, 0)


def test_inactive_customers_can_score_zero(shop):
    result = scores.fan_scores(*shop, NOW, ScoreModel(inactive_scores_zero=True))
    assert collect_tuples(result.filter("recency_days = 9999"), "fan_score") == [
        (0,),
        (0,),
    ]


@pytest.mark.parametrize(
    "settings", [{"recency_weight": 16}, {"spend_cap": 0}, {"spend_days": 0}]
)
def test_score_model_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ScoreModel(**settings)


@pytest.mark.parametrize(
    "model",
    [
        ScoreModel(),
        ScoreModel(recency_days=97, frequency_cap=7, spend_cap=1009, engagement_cap=13),
    ],
)
def test_scores_match_exact_arithmetic_rounded_once(spark, model):
    rng = random.Random(3)
    cases = [
        (90 * 86_400_000_000, 0, Decimal(spend), 0) for spend in ("0.09999999", "0.1")
    ] + [
        (
            rng.randrange(10**13),
            rng.randrange(14),
            Decimal(rng.randrange(10**11)).scaleb(-8),
            n % 15,
        )
        for n in range(3000)
    ]

    def compute_expected_score(recency_micros, frequency, spend, engagements):
        points = (
            35 * min(Fraction(frequency, model.frequency_cap), 1)
            + 25 * min(Fraction(spend) / model.spend_cap, 1)
            + 25 * min(Fraction(engagements, model.engagement_cap), 1)
            + 15
            * max(1 - Fraction(recency_micros, model.recency_days * 86_400_000_000), 0)
        )
        return (Decimal(int(points * 100 + Fraction(1, 2))) / 100,)

    metrics = table(
        spark,
        "last_activity TIMESTAMP, freq_90d LONG, monetary_usd_180 DECIMAL(35,8), engage_90d LONG",
        [(ago(microseconds=recency_micros), *rest) for recency_micros, *rest in cases],
    )
    assert collect_tuples(scores.with_scores(metrics, NOW, model), "fan_score") == [
        compute_expected_score(*c) for c in cases
    ]


def test_means_and_medians_round_half_up(spark):
    pairs = [
        (str(low), Decimal(low + step) / 100)
        for low in range(6000, 10000)
        for step in (0, 1)
    ]
    summary = fanbase.fanbase_by_country(
        table(spark, "country STRING, fan_score DECIMAL(5,2)", pairs)
    )
    assert_same_rows(
        collect_tuples(summary, "country", "avg_fan_score", "median_fan_score"),
        [(country, upper, upper) for country, upper in pairs[1::2]],
    )


def test_score_at_purchase_uses_strictly_earlier_activity(spark):
    history = [
        make_purchase("user-1", ago(days=180, microseconds=1), "1"),
        make_purchase("user-1", ago(days=180), "100"),
        make_engagement("user-1", ago(days=90, microseconds=1)),
        make_engagement("user-1", ago(days=90)),
        make_engagement("user-1", NOW),
        make_purchase("user-1", NOW, "7"),
        make_purchase("user-1", NOW, "8"),
    ]
    result = score_history.score_at_purchase(
        builders.activity(spark, history), seed_rates(spark)
    )
    assert collect_tuples(result.orderBy("order_id"), *scores.SCORE_COLUMNS) == [
        parse_decimals("9999 null null null 85"),
        parse_decimals("0 1 1 0 18.55"),
        parse_decimals("90 1 100 1 11"),
        parse_decimals("90 1 100 1 11"),
    ]


def compute_scores_as_of(day, customers, activity, rates):
    result = scores.fan_scores(customers, activity, rates, midnight(day))
    return [
        (day, *row)
        for row in collect_tuples(result, "customer_id", *scores.SCORE_COLUMNS)
    ]


def test_backfill_overwrites_only_requested_snapshots(spark, shop, tmp_path):
    customers, activity, rates = shop
    first_day, second_day, third_day = (ago(days=days).date() for days in (90, 1, 0))
    history = ScoreHistory(spark, str(tmp_path))
    history.backfill(*shop, [first_day, second_day, third_day])
    likes = activity.filter("activity_type = 'like'")
    history.backfill(customers, likes, rates, [second_day])
    history.backfill(customers.limit(0), activity, rates, [third_day])
    expected = compute_scores_as_of(first_day, *shop) + compute_scores_as_of(
        second_day, customers, likes, rates
    )
    assert_same_rows(collect_tuples(history.read()), expected)


@pytest.mark.parametrize("failed_write", [2, 3])
def test_daily_refresh_handles_late_rows_write_failures_and_skipped_days(
    spark, shop, tmp_path, failed_write
):
    customers, activity, rates = shop
    late_purchase = make_purchase("user-6", ago(days=179), "40") | {
        "order_id": "late",
        "created_at": later(hours=1),
    }
    tables = customers, activity.union(builders.activity(spark, [late_purchase])), rates
    first_day, failed_day, last_day = (
        NOW.date() + timedelta(days=days) for days in (0, 1, 4)
    )
    refresh = DailyScoreRefresh(spark, str(tmp_path))
    with stop_at_write(failed_write):
        refresh.run(first_day, *tables)
    refresh.run(first_day, *tables)
    with stop_at_write(failed_write):
        refresh.run(failed_day, *tables)
    for day in (last_day, last_day, first_day):
        refresh.run(day, *tables)
    assert_same_rows(
        collect_tuples(refresh.history.read()),
        compute_scores_as_of(first_day, *shop)
        + compute_scores_as_of(last_day, *tables),
    )
    with pytest.raises(ValueError, match="backfill"):
        refresh.run(failed_day, *tables)
