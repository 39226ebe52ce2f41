"""Tests comparing batched searches with per-request expected results. Names are synthetic."""

import random

import pytest

from fanfare.plans.customer_search import run_customer_searches
from fanfare.plans.order_search import run_order_searches
from fanfare.sources import schemas
from tests import builders
from tests.builders import ago, make_engagement, table
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("limit", "search_count"), [(7, 300), (25, 12)])
def test_order_searches(spark, limit, search_count):
    rng = random.Random(9)
    customer_ids = ["user-1"] * 4 + ["user-2", "user-3", None]
    activity_types = ["like", "review"]

    def random_timestamp():
        return ago(hours=6 * rng.randrange(80))

    activity = [
        make_engagement(
            rng.choice(customer_ids), random_timestamp(), rng.choice(activity_types)
        )
        | {"order_id": f"A-{n}"}
        for n in range(900)
    ]
    searches = [
        (
            request_id,
            rng.choice([*customer_ids, "", "USER-1"]),
            rng.choice([None, random_timestamp()]),
            rng.choice([None, random_timestamp(), random_timestamp()]),
            rng.choice([*activity_types, None, "", "refund"]),
        )
        for request_id in range(search_count)
    ]
    activity.sort(key=lambda row: (-row["order_ts"].timestamp(), row["order_id"]))
    expected = []
    for request_id, customer_id, start, end, activity_type in searches:
        matches = [
            row["order_id"]
            for row in activity
            if (not customer_id or row["customer_id"] == customer_id)
            and (not activity_type or row["activity_type"] == activity_type)
            and (start or row["order_ts"])
            <= row["order_ts"]
            <= (end or row["order_ts"])
        ]
        expected += [
            (request_id, position, order_id)
            for position, order_id in enumerate(matches[:limit], 1)
        ]
    requests = table(spark, schemas.ORDER_SEARCHES, searches)
    results = run_order_searches(requests, builders.activity(spark, activity), limit)
    assert_same_rows(
        collect_tuples(results, "request_id", "position", "order_id"), expected
    )


def test_customer_search_patterns(spark):
    names = [
        "Émile",
        "emile",
        "a_b",
        "a😀b",
        "a\nb",
        "50%",
        "back\\slash",
        "ΟΔΟΣ",
        "İz",
        "(x",
        None,
    ]
    expected = {
        "éMI": ["Émile"],
        "a_b": ["a_b", "a😀b", "a\nb"],
        "a\\_b": ["a_b"],
        "\\e%e": ["emile"],
        "0\\": ["50%"],
        "k\\\\s": ["back\\slash"],
        "Σ": ["ΟΔΟΣ"],
        "iz": ["İz"],
        "(": ["(x"],
        ".": [],
        "'": [],
        "%": names[:-1],
        "": names,
    }
    customers = [
        {"customer_id": f"user-{n}", "last_name": name} for n, name in enumerate(names)
    ]
    searches = [
        {"request_id": request_id, "q": q} for request_id, q in enumerate(expected)
    ]
    results = run_customer_searches(
        table(spark, schemas.CUSTOMER_SEARCHES, searches),
        builders.customers(spark, customers),
        99,
    )
    assert_same_rows(
        collect_tuples(results, "request_id", "last_name"),
        [
            (request_id, name)
            for request_id, matches in enumerate(expected.values())
            for name in matches
        ],
    )


def test_shallow_and_deep_pagination_with_same_filter(spark):
    customer_ids = sorted(f"user-{n}" for n in range(2600))
    pages = [
        (1, 3),
        (50, 20),
        (51, 20),
        (2, 1500),
        (1, 2**31 - 1),
        (2**31 - 1, 5),
        (0, 5),
        (1, 0),
    ]
    searches = [
        (request_id, page, size, None, None)
        for request_id, (page, size) in enumerate(pages)
    ]
    results = run_customer_searches(
        table(spark, schemas.CUSTOMER_SEARCHES, searches),
        builders.customers(
            spark, [{"customer_id": customer_id} for customer_id in customer_ids]
        ),
    )
    assert_same_rows(
        collect_tuples(results, "request_id", "position", "customer_id"),
        [
            (request_id, position, customer_id)
            for request_id, (page, size) in enumerate(pages)
            for position, customer_id in enumerate(customer_ids, 1)
            if (page - 1) * size < position <= page * size
        ],
    )
