"""Buffers orders that arrive before their customer, until the customer arrives or they expire."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.cleaning import customer_key
from fanfare.functions.times import from_micros, add_duration
from fanfare.jobs.reject_table import RejectTable
from fanfare.operators.skew import lookup_join, prefilter
from fanfare.plans import orders, rejects
from fanfare.plans.arrival import arrival
from fanfare.sources.schemas import RAW_ORDER_FIELDS
from fanfare.sources.storage import materialize
from fanfare.sources.tables import AppendTable, SnapshotTable
from fanfare.streaming.job import EventTimeTracker, StreamJob

_ORDER_SCHEMA = "record_id BIGINT, order_id STRING, customer_id STRING"


class PendingOrderStream(StreamJob):
    """Assigns an outcome to each valid order whose customer is not in `stored_customers`.

    Consumes two streams: raw orders and raw customer records. An order is `immediate` if its
    customer arrived first, `released` if the customer arrived within `timeout`, and otherwise
    `expired`. Expiry uses only the customer stream's event time, so either stream may run ahead.

    Pending orders are stored in a table rather than in per-customer state, since one customer may
    have millions. All writes are idempotent, so a batch is safe to retry.
    """

    def __init__(
        self,
        folder: str,
        stored_customers: DataFrame,
        timeout: timedelta = timedelta(hours=72),
    ) -> None:
        spark = stored_customers.sparkSession
        super().__init__(spark, folder)
        self.stored = stored_customers.select("customer_id")
        self.patience = timeout
        self.decisions = AppendTable(
            spark,
            f"{folder}/decisions",
            f"{_ORDER_SCHEMA}, outcome STRING, decided_at TIMESTAMP",
        )
        self.rejects = RejectTable(spark, f"{folder}/rejects")
        self.waiting = SnapshotTable(
            spark,
            f"{folder}/waiting",
            f"{_ORDER_SCHEMA}, ingested_at TIMESTAMP, payload STRING",
        )
        self._arrivals = AppendTable(
            spark, f"{folder}/arrivals", "customer_id STRING, arrived_at TIMESTAMP"
        )
        self._clock = EventTimeTracker(spark, f"{folder}/clock")

    def prepare(self, order_stream: DataFrame, customer_stream: DataFrame) -> DataFrame:
        """Union the order and customer streams. Customer rows have a null `record_id`."""
        valid_orders, _ = orders.split_valid(orders.validate(order_stream))
        order_events = valid_orders.select(
            "record_id",
            "order_id",
            F.col("customer_external_id").alias("customer_id"),
            "ingested_at",
            rejects.raw_json(RAW_ORDER_FIELDS).alias("payload"),
        )
        customer_events = customer_stream.select(
            customer_key(F.col("id")).alias("customer_id"), "ingested_at"
        )
        events = order_events.unionByName(customer_events, allowMissingColumns=True)
        return events.filter(F.col("customer_id").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df.distinct())
        is_order = F.col("record_id").isNotNull()
        order_events = events.filter(is_order)
        customer_events = events.filter(~is_order)
        self._arrivals.append(self._first_arrivals(customer_events))
        _, max_event_time = self._clock.advance(
            batch_id, customer_events, "ingested_at"
        )
        self._decide(
            self.waiting.read().unionByName(order_events),
            time_is_up=self._deadline() < max_event_time,
        )

    def finish(self) -> None:
        """Signal the end of input and expire all pending orders."""
        self._decide(self.waiting.read(), time_is_up=F.lit(True))

    def _first_arrivals(self, customer_events: DataFrame) -> DataFrame:
        """Return new or earlier first-arrival times for customers that are not already stored."""
        first_seen = customer_events.groupBy("customer_id").agg(
            F.min("ingested_at").alias("seen_at")
        )
        return (
            first_seen.join(self._known(customer_events), "customer_id", "left")
            .filter(
                "is_stored IS NULL AND (arrived_at IS NULL OR seen_at < arrived_at)"
            )
            .selectExpr("customer_id", "seen_at AS arrived_at")
        )

    def _deadline(self) -> Column:
        return add_duration(F.col("ingested_at"), self.patience)

    def _decide(self, candidates: DataFrame, time_is_up: Column) -> None:
        arrived_at = F.col("arrived_at")
        ingested_at = F.col("ingested_at")
        deadline = self._deadline()
        outcome = (
            F.when(arrived_at <= ingested_at, "immediate")
            .when(arrived_at <= deadline, "released")
            .when(arrived_at.isNotNull() | time_is_up, "expired")
        )
        decided_at = F.greatest(ingested_at, F.least(arrived_at, deadline))
        # `decided_at` never precedes `ingested_at`, so older decisions can be pruned from the scan.
        (min_ingested_micros,) = candidates.agg(
            F.min(F.unix_micros(ingested_at))
        ).first()
        recent_decisions = self.decisions.read().filter(
            F.col("decided_at") >= from_micros(min_ingested_micros)
        )
        existing_decisions = prefilter(recent_decisions, candidates.select("record_id"))
        evaluated_orders = materialize(
            self._with_arrival(candidates)
            .dropDuplicates(["record_id"])
            .join(existing_decisions, "record_id", "left_anti")
            .withColumns({"outcome": outcome, "decided_at": decided_at})
        )
        expired_orders = evaluated_orders.filter("outcome = 'expired'").withColumn(
            "arrival", arrival("record_id")
        )
        reject_columns = rejects.reject_columns(
            F.col("order_id"), F.lit(orders.UNKNOWN_CUSTOMER), F.col("payload")
        )
        # Write rejects first: a retry skips any order that is already in the decisions table.
        self.rejects.log(
            rejects.ORDER_RECORDS_SOURCE, expired_orders.select(reject_columns)
        )
        self.decisions.append(evaluated_orders.filter(F.col("outcome").isNotNull()))
        self.waiting.replace(evaluated_orders.filter(F.isnull("outcome")))

    def _with_arrival(self, order_events: DataFrame) -> DataFrame:
        """Return orders whose customer is not stored, with the customer's `arrived_at` if known."""
        known_customers = self._known(order_events)
        joined_df = lookup_join(
            order_events, known_customers, "customer_id", "left", spread_by="record_id"
        )
        return joined_df.filter(F.isnull("is_stored"))

    def _known(self, df: DataFrame) -> DataFrame:
        """Look up `is_stored` and the earliest `arrived_at` for the customers in `df`."""
        stored_customers = self.stored.withColumn("is_stored", F.lit(True))
        known_customers = stored_customers.unionByName(
            self._arrivals.read(), allowMissingColumns=True
        )
        return (
            prefilter(known_customers, df.select("customer_id"))
            .groupBy("customer_id")
            .agg(*(F.min(name).alias(name) for name in ("is_stored", "arrived_at")))
        )
