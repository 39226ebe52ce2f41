"""A small synthetic dataset of edge cases that still satisfy the table constraints.

Timestamps cluster around day and window boundaries, and low-cardinality values produce ties and
duplicates. Keys are skewed: one customer, email and order ID each cover a third of their table.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from fanfare.sources import schemas
from tests.builders import (
    NOW,
    TEST_PHONE_PLANS,
    make_engagement,
    make_purchase,
    make_raw_order,
    table,
)

IDS = [*map(str, range(1, 60)), "", " 1", "é", "￮", "😀"]
NAMES = [None, "", " ", "Ann", "anna", "ÄNN", "o'neil", "Лена", "a_n", "An%", 'A"\\\n']
COUNTRIES = [None, "", "Peru", "Peru", "Peru", "peru", " usa", "😀", "￮"]
CURRENCIES = [None, "", "USD", "usd", "GBP", "MXN", "ZERO"]
RATES = {"USD": Decimal(1), "GBP": Decimal("1.297656"), "MXN": None, "ZERO": Decimal(0)}


def write_edge_case_dataset(spark: SparkSession, folder: Path, seed: int) -> str:
    for name, (schema, rows) in _TableGenerator(random.Random(seed)).all().items():
        table(spark, schema, rows).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


class _TableGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng, self.pick = rng, rng.choice

    def all(self) -> dict[str, tuple[str, list]]:
        return {
            "core_customer": (schemas.CUSTOMER, [*map(self.customer, range(len(IDS)))]),
            "order_activity": (schemas.ACTIVITY, [*map(self.activity, range(2500))]),
            "currency_rates": (schemas.CURRENCY_RATES, [*RATES.items()]),
            "phone_plans": (
                schemas.PHONE_PLANS,
                [*TEST_PHONE_PLANS.national_patterns.items()],
            ),
            "customer_records": (
                schemas.CUSTOMER_RECORDS,
                self.feed(self.customer_record, 500),
            ),
            "order_records": (schemas.ORDER_RECORDS, self.feed(self.order_record, 900)),
            "customer_pages": (schemas.CUSTOMER_PAGES, [*map(self.page, range(150))]),
            "order_files": (schemas.ORDER_FILES, [*map(self.file, range(60))]),
            "customer_lookups": (
                schemas.CUSTOMER_LOOKUPS,
                [(n, self.key()) for n in range(90)],
            ),
            "customer_searches": (
                schemas.CUSTOMER_SEARCHES,
                [*map(self.search, range(40))],
            ),
            "order_searches": (
                schemas.ORDER_SEARCHES,
                [*map(self.order_search, range(60))],
            ),
        }

    def hot(self, hot_key: str, other_keys: list) -> str | None:
        return hot_key if self.rng.random() < 1 / 3 else self.pick(other_keys)

    def key(self) -> str | None:
        return self.hot(
            "user-1", [None, "", *(f"user-{n}" for n in [*IDS, *range(60, 90)])]
        )

    def past(self) -> datetime:
        days = self.pick(
            [-1, 0, 0, 1, 3, 30, 60, 90, 90, 93, 120, 180, 183, 273, 400, 21_000]
        )
        offset_micros = self.pick(
            [0, 0, 0, 1, -1, 30 * 60 * 10**6, 30 * 60 * 10**6 + 1, 43_200 * 10**6]
        )
        return NOW - timedelta(days=days, microseconds=offset_micros)

    def arrival(self) -> datetime:
        return NOW + timedelta(
            hours=24 * self.rng.randrange(9), microseconds=self.pick([0, 0, 1])
        )

    def customer(self, index: int) -> tuple:
        return (
            f"user-{IDS[index]}",
            self.pick(NAMES),
            self.pick(NAMES[2:6]),
            self.pick([None, f"{index}@example.com"]),
            self.pick([None, f"+120255501{self.rng.randrange(100):02}"]),
            self.pick(COUNTRIES),
            *(self.pick([None, "", "x"]) for _ in range(3)),
            self.pick(
                [
                    None,
                    date(1995, 7, 1),
                    date(1995, 7, 1),
                    date(1995, 7, 2),
                    date(2025, 7, 2),
                ]
            ),
            self.past(),
            self.pick([NOW, self.arrival()]),
        )

    def activity(self, index: int) -> dict:
        customer_id = self.hot(
            "user-1", [None, *(f"user-{n}" for n in IDS[self.pick([5, 40]) :])]
        )
        order_ts = self.past()
        amount = self.pick(
            ["0", "0.01", "5", "5", "50", "50.01", self.pick(["9999999999.99", "7"])]
        )
        row = self.pick(
            [
                make_purchase(customer_id, order_ts, amount, self.pick(CURRENCIES)),
                make_engagement(
                    customer_id, order_ts, self.pick(["wishlist", "review", "like"])
                ),
            ]
        )
        delay = timedelta(
            days=self.pick([0, 0, 1, 2, 88]), microseconds=self.pick([0, 0, 1])
        )
        load_metadata = {"order_id": f"A-{index}", "created_at": order_ts + delay}
        return row | load_metadata | {"channel": self.pick([None, "", "web", "Web"])}

    def feed(self, make_record, count: int) -> list[dict]:
        rows = [
            make_record() | {"record_id": n, "ingested_at": self.arrival()}
            for n in range(count)
        ]
        return rows + self.rng.sample(rows, 20) + [rows[0]] * (count // 2)

    def customer_record(self) -> dict:
        return {
            "id": self.hot("1", [None, *IDS[20:], *map(str, range(60, 80))]),
            "first_name": self.pick(["Ann"] * 20 + NAMES),
            "email": self.hot(
                " 2@Example.com", [None, "x", *(f"{n}@example.com" for n in range(99))]
            ),
            "phone": self.pick([None] * 40 + ["", "+1 23", "+1 202 555 0143", "+9 1"]),
            "birth_date": self.pick([None] * 9 + ["", "1995-7-1", "1995-02-29"]),
            "address": self.pick(
                [None, None, {"country": self.pick(COUNTRIES), "city": ""}]
            ),
        }

    def order_record(self) -> dict:
        return make_raw_order(
            order_id=self.hot(
                "TEST", [None, "", *(f"A-{n}" for n in range(2450, 2650))]
            ),
            customer_external_id=self.key(),
            order_ts=self.pick([self.past(), self.arrival()]).isoformat(),
            activity_type=self.pick(["purchase"] * 9 + ["like", None]),
            channel=self.pick([None, ""]),
            total_amount=self.pick([None, "1", "1.004", "1e0", "2.675", "nan"]),
        )

    def page(self, index: int) -> tuple:
        users = [
            self.customer_record() | {"birthDate": self.pick([None, ""])}
            for _ in range(4)
        ]
        body = self.pick(
            [json.dumps({"users": users})] * 40 + [None, "{}", "{", '{"users": [5]}']
        )
        run_id = self.pick([1, 1, *range(2, 6)])
        offset = 10 * self.rng.randrange(40)
        return (
            index,
            run_id,
            offset,
            self.arrival(),
            self.pick([200] * 60 + [399, 400]),
            body,
        )

    def file(self, index: int) -> tuple:
        return (
            index,
            self.pick(["a", "a<", "b"]),
            self.arrival(),
            self.pick(["", "<r/>", "r/>"]),
        )

    def search(self, index: int) -> tuple:
        page, page_size = (
            self.pick([None, 0, 1, 1, 2, 5, 2**31 - 1]) for _ in range(2)
        )
        country = self.pick([None, "", "PE", "_"])
        query = self.pick([None, "än", "a_n", "%\\", "1@"])
        return index, page, page_size, country, query

    def order_search(self, index: int) -> tuple:
        start, end = (self.pick([None, self.past()]) for _ in range(2))
        customer_id = self.pick([None, self.key(), self.key()])
        return index, customer_id, start, end, self.pick([None, "", "like", "Like"])
