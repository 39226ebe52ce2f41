"""Tests comparing reports on a synthetic five-customer dataset with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from fanfare.functions.score import ScoreModel
from fanfare.plans import score_history
from fanfare.queries.index import get_queries
from fanfare.sources import schemas
from fanfare.sources.dataset import Dataset
from tests import builders
from tests.builders import (
    NOW,
    TEST_PHONE_PLANS,
    ago,
    make_engagement,
    later,
    make_purchase,
    make_raw_order,
    table,
)
from tests.support import assert_same_rows, collect_tuples

A, B, C, D, E, X = (f"user-{letter}" for letter in "abcdex")
APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in (4, 5, 6, 7))
PHONE = "+12025550101"
THIRTY_TODAY = date(1995, 7, 1)
NO_FANS = (0, None, None)

CUSTOMERS = [
    (A, "Ann", "Lee", "a@example.com", PHONE, "Peru", "L", "Lima", None, THIRTY_TODAY),
    (B, "ANNE", "Lee", "b@example.com", PHONE, "Peru", "L", None, None, THIRTY_TODAY),
    (C, "Ann", "Lee", None, None, "Peru", None, None, None, date(1995, 7, 2)),
    (D, "Di", "", None, None, "", None, None, None, None),
    (E, None, None, None, None, None, None, None, None, date(2025, 7, 2)),
]
# Creation timestamps: the first and last instants of May, the start of June, and mid-June.
CREATED = [
    ago(days=61),
    ago(days=30, microseconds=1),
    ago(days=30),
    ago(days=16),
    ago(days=16),
]

WEB = {"channel": "web"}
ACTIVITY = [
    # A scores 28 + 25 + 7.5 + 13.5 = 74 (8 activities, 500 USD, 3 engagements, 9-day recency).
    *(
        make_purchase(A, ago(days=9), amount) | WEB
        for amount in ("10", "10", "10", "100")
    ),
    make_purchase(A, ago(days=9), "185", "GBP") | WEB,
    *(
        make_engagement(A, ts) | WEB
        for ts in (ago(days=9), ago(days=39), ago(days=39, microseconds=1))
    ),
    # B scores 17.5 + 25 + 10 + 15 = 67.5, with three reviews exactly on the 90-day window boundary.
    make_purchase(B, NOW, "500", "MXN") | {"channel": "app"},
    *(
        make_engagement(B, ago(days=90), "review")
        | {"created_at": ago(days=90, seconds=-delay)}
        for delay in (0, 86_400, 86_401)
    ),
    make_engagement(B, ago(days=1)) | {"channel": ""},
    # C has no activity and so scores 85. D scores 3.5 + 1 + 7.5 = 12, and E scores 0.
    make_purchase(D, ago(days=45), "20"),
    make_engagement(E, ago(days=90, microseconds=1)),
    make_purchase(None, ago(days=9), "7") | WEB,
]

DUPLICATE_EMAIL_RECORD = {
    "record_id": 0,
    "ingested_at": NOW,
    "id": "d",
    "email": " A@Example.com",
}
CUSTOMER_RECORDS = [
    DUPLICATE_EMAIL_RECORD,
    {"id": "x", "email": "a@example.com"},
    {"id": None, "email": "b@example.com"},
    {"id": "d", "email": "broken", "first_name": " "},
    DUPLICATE_EMAIL_RECORD,
]
RESENT_ORDER_FIELDS = {
    "order_ts": "2025-05-17T02+02",
    "channel": None,
    "items": "1",
    "total_amount": "20.004",
}
ORDER_RECORDS = [
    make_raw_order(order_id="S-13", customer_external_id=D, **RESENT_ORDER_FIELDS),
    make_raw_order(customer_external_id=X, channel=None),
    make_raw_order(customer_external_id=X, channel=""),
    make_raw_order(order_id="", customer_external_id=""),
]

EXPECTED_FULL_RESULTS = {
    "active_fanbase": [(1, "Peru", 2, 70.75, 70.75, 1)],
    "top_fans_per_country": [
        ("Peru", 1, A, "a@example.com", PHONE, 74, 500),
        ("Peru", 2, B, "b@example.com", PHONE, 67.5, 500),
    ],
    "fan_leaderboard": [
        (C, "Peru", 85, 1, 1, 1, 0),
        (A, "Peru", 74, 2, 2, 2, 500),
        (B, "Peru", 67.5, 3, 3, 3, 1000),
        (D, "", 12, 4, 4, 1, 1020),
        (E, None, 0, 5, 5, None, 1020),
    ],
    "fanbase_geo_rollup": [
        ("all", None, None, None, 4, 3, 75.5, 74),
        ("country", "Peru", None, None, 3, 3, 75.5, 74),
        ("state", "Peru", "L", None, 2, 2, 70.75, 70.75),
        ("city", "Peru", "L", "Lima", 1, 1, 74, 74),
        ("city", "Peru", "L", None, 1, 1, 67.5, 67.5),
        *((level, "Peru", None, None, 1, 1, 85, 85) for level in ("state", "city")),
        *(
            (level, "", None, None, 1, *NO_FANS)
            for level in ("country", "state", "city")
        ),
    ],
    "fanbase_by_age_and_channel": [
        (30, "web", 1, 1, 74, 74),
        (30, "", 1, 1, 67.5, 67.5),
        (20, None, 1, 1, 85, 85),
        (None, None, 2, *NO_FANS),
    ],
    "fan_movement": [
        (MAY, "Peru", 0, 1, 0, 0, 1),
        (JUNE, "Peru", 1, 1, 0, 1, 1),
        (JULY, "Peru", 1, 0, 2, 0, 3),
        (JULY, "", 0, 0, 0, 0, 0),
    ],
    "fan_expiry": [(A, 74, 51, date(2025, 8, 21)), (B, 67.5, 1, date(2025, 7, 2))],
    "refresh_currency_rates": [(A, 500, 361.25, 74, 67.06, "none")],
    "unrated_currency_exposure": [("MXN", 1, 1, 500, 1, 1)],
    "rfm_segments": [
        (A, ago(days=9), 5, 500, 2, 4, 2),
        (B, NOW, 1, 500, 4, 1, 2),
        (D, ago(days=45), 1, 20, 1, 1, 1),
    ],
    "purchase_outliers": [("S-4", A, 370, 5, 10, 37)],
    "cohort_retention": [
        (MAY, MAY, 0, 2, 1, 0, 0, 0.5),
        (MAY, JUNE, 1, 2, 2, 1, 500, 1),
        (JUNE, JUNE, 0, 3, 0, 0, 0, 0),
    ],
    "engagement_conversion": [
        (APRIL, "review", None, 3, 0, None),
        (APRIL, "like", None, 1, 0, None),
        (MAY, "like", "web", 2, 1, 30 * 86_400),
        (JUNE, "like", "web", 1, 0, None),
        (JUNE, "like", "", 1, 1, 86_400),
    ],
    "email_conflicts": [
        ("a@example.com", A, 3, True, 0, None),
        ("a@example.com", D, 3, False, 1, NOW),
        ("a@example.com", X, 3, False, 1, later(hours=1)),
    ],
    "order_id_conflicts": [("S-13", True, 1, 1), ("A-1", False, 2, 2)],
    "unknown_customer_orders": [
        (X, 2, 1, later(hours=1), later(hours=2), later(hours=1)),
        ("", 1, 0, later(hours=3), later(hours=3), None),
    ],
    "near_duplicate_customers": [(A, B, 1, True)],
    "customer_identity_groups": [
        *((key, A, 4) for key in (A, B, D, X)),
        (C, C, 1),
        (E, E, 1),
    ],
    "identity_fan_scores": [
        (A, 3, 0, 14, 1020, 7, 92.5, 74, False),
        (C, 1, 9999, None, None, None, 85, None, False),
        (E, 1, 90, 0, 0, 0, 0, 0, False),
    ],
    "lookup_not_found": [
        (4, "profile", "USER-A", 404, "customer not found"),
        (4, "score", "USER-A", 404, "fan score not found"),
        (5, "profile", None, 404, "customer not found"),
        (5, "score", None, 404, "fan score not found"),
    ],
}

# Spot checks for larger results: (row filter, selected columns, expected rows).
EXPECTED_PARTIAL_RESULTS = {
    "customer_score": (
        "true",
        [
            "request_id",
            "recency_days",
            "recency_score",
            "freq_90d",
            "engage_score",
            "fan_score",
        ],
        [(1, 9, 0.9, 8, 0.3, 74), (2, 9999, 0, None, 1, 85), (3, 9, 0.9, 8, 0.3, 74)],
    ),
    "customer_profile": (
        "true",
        ["request_id", "profile.dob", "array_join(last_5_activities.order_id, ' ')"],
        [
            *((n, "1995-07-01", "S-0 S-1 S-2 S-3 S-4") for n in (1, 3)),
            (2, "1995-07-02", ""),
        ],
    ),
    "export_customer_profiles": (
        f"customer_id IN ('{B}', '{C}', '{D}')",
        ["customer_id", "last_name", "position", "order_id"],
        [
            (B, "Lee", position, f"S-{n}")
            for position, n in enumerate([8, 12, 10, 11, 9], 1)
        ]
        + [(C, "Lee", 0, None), (D, "", 1, "S-13")],
    ),
    "fan_threshold_sweep": (
        "country = 'Peru' AND threshold IN (67, 68, 74, 75, 86)",
        ["threshold", "fans_count", "avg_fan_score", "median_fan_score", "fans_usd"],
        [(67, 3, 75.5, 74, 1000), (68, 2, 79.5, 79.5, 500), (74, 2, 79.5, 79.5, 500)]
        + [(75, 1, 85, 85, 0), (86, *NO_FANS, 0)],
    ),
    "revenue_cube": (
        "rolled_up IN (5, 7)",
        ["rolled_up", "country", "purchases", "buyers", "usd"],
        [
            (7, None, 8, 3, 1027),
            (5, "Peru", 6, 2, 1000),
            (5, "", 1, 1, 20),
            (5, None, 1, 0, 7),
        ],
    ),
    "rolling_active_customers": (
        "country = 'Peru' AND as_of_day IN ('2025-04-01','2025-04-02','2025-06-30','2025-07-01')",
        ["as_of_day", "active_90d", "engaged_90d", "buyers_180d"],
        [(APRIL, 0, 0, 0), (date(2025, 4, 2), 1, 1, 0)]
        + [(date(2025, 6, 30), 2, 2, 1), (JULY, 2, 2, 2)],
    ),
    "late_arrival_report": (
        "month = '2025-04-01'",
        ["*"],
        [(APRIL, None, 4, 1, 43_200, 86_400.85, 86_401)],
    ),
    "customer_field_quality": (
        "field IN ('email', 'first_name', 'city')",
        [
            "field",
            "records",
            "missing",
            "discarded",
            "altered",
            "kept",
            "distinct_values",
        ],
        [
            ("email", 3, 0, 1, 1, 1, 1),
            ("first_name", 3, 2, 0, 1, 0, 1),
            ("city", 3, 3, 0, 0, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    customer_rows = [
        (*row, created_at, created_at) for row, created_at in zip(CUSTOMERS, CREATED)
    ]
    rates = [("USD", Decimal(1)), ("GBP", Decimal(2)), ("MXN", None)]
    lookups = enumerate([A, C, A, "USER-A", None], 1)
    tables = {
        "core_customer": table(spark, schemas.CUSTOMER, customer_rows),
        "order_activity": builders.activity(spark, ACTIVITY),
        "currency_rates": table(spark, schemas.CURRENCY_RATES, rates),
        "phone_plans": table(
            spark, schemas.PHONE_PLANS, TEST_PHONE_PLANS.national_patterns.items()
        ),
        "customer_records": builders.make_customer_feed(spark, CUSTOMER_RECORDS),
        "order_records": builders.make_order_feed(spark, ORDER_RECORDS),
        "customer_lookups": table(spark, schemas.CUSTOMER_LOOKUPS, lookups),
    }
    dataset_dir = tmp_path_factory.mktemp("shop")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def assert_same_values(result, expected):
    def as_floats(rows):
        return [
            [float(v) if isinstance(v, int | Decimal) else v for v in row]
            for row in rows
        ]

    assert_same_rows(as_floats(collect_tuples(result)), as_floats(expected))


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_query_results(spark, shop, name):
    assert_same_values(get_queries()[name](spark, shop), EXPECTED_FULL_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_partial_query_results(spark, shop, name):
    condition, columns, expected = EXPECTED_PARTIAL_RESULTS[name]
    assert_same_values(
        get_queries()[name](spark, shop).filter(condition).selectExpr(*columns),
        expected,
    )


def test_fan_status_can_expire_from_recency_decay_alone(spark, shop):
    # A's score decays by 1/6 of a point per day, so after 24 days it is exactly 70.
    expiry = score_history.fan_expiry(
        *Dataset(spark, shop).core[1:], JULY, ScoreModel(fan_threshold=70)
    )
    assert collect_tuples(expiry, "customer_id", "days_left") == [(A, 25)]
