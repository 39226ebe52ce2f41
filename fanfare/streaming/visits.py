"""Customer sessionization and lapse alerts that stay correct when rows arrive weeks late.

Spark's session windows drop rows behind the watermark and hold each customer's rows in one task.
These jobs instead merge each batch into its customers' stored periods and write only the changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, USD_TYPE, is_purchase
from fanfare.functions.times import from_micros, add_duration
from fanfare.operators.periods import merge_periods
from fanfare.plans.currency import with_usd
from fanfare.sources.storage import materialize
from fanfare.sources.tables import KeyedTable
from fanfare.streaming.job import EventTimeTracker, StreamJob


class SessionStream(StreamJob):
    """Maintains customer sessions in `table`. Inactivity longer than `gap` ends a session."""

    # Including `session_end` in the key lets reads skip files of sessions that predate the batch.
    KEY = ("customer_id", "session_end")
    SCHEMA = f"""
        customer_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, activities BIGINT,
        purchases BIGINT, usd {USD_TYPE}
    """

    def __init__(
        self, folder: str, rates: DataFrame, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(rates.sparkSession, folder)
        self.rates, self.gap = rates, gap
        self.table = KeyedTable(
            self.spark, f"{folder}/sessions", self.SCHEMA, key=self.KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        single_event_sessions = with_usd(_exclude_guests(batch_df), self.rates).select(
            "customer_id",
            F.col("order_ts").alias("session_start"),
            F.col("order_ts").alias("session_end"),
            F.lit(1).alias("activities"),
            is_purchase().cast("int").alias("purchases"),
            F.when(is_purchase(), F.col("usd")).otherwise(0).alias("usd"),
        )
        (min_event_micros,) = batch_df.agg(F.min(F.unix_micros("order_ts"))).first()
        merge_cutoff = add_duration(from_micros(min_event_micros), -self.gap)
        stored_sessions = self.table.read(
            before=batch_id, near=_get_distinct_customer_ids(batch_df)
        )
        stored_sessions = stored_sessions.filter(F.col("session_end") >= merge_cutoff)
        sessions = merge_periods(
            stored_sessions.unionByName(single_event_sessions),
            *("customer_id", "session_start", "session_end"),
            self.gap,
            totals=("activities", "purchases", "usd"),
        )
        self.table.update(batch_id, sessions, replacing=stored_sessions)


class LapseAlertStream(StreamJob):
    """Maintains one alert in `table` for each time a customer exceeds `inactivity_threshold`.

    The state is each customer's activity periods, split at gaps longer than the threshold. A period
    has an alert once the maximum event time passes its end plus the threshold, so alerts change
    only for the customers in a batch and for the periods that lapse during it.
    """

    KEY = ("customer_id", "last_activity")
    SCHEMA = """
        customer_id STRING, last_activity TIMESTAMP, lapsed_at TIMESTAMP, returned_at TIMESTAMP
    """
    _SPELLS = "customer_id STRING, first_activity TIMESTAMP, last_activity TIMESTAMP"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inactivity_threshold: timedelta = timedelta(
            days=DEFAULT_SCORE_MODEL.activity_days
        ),
    ) -> None:
        super().__init__(spark, folder)
        self.silence = inactivity_threshold
        self.table = KeyedTable(spark, f"{folder}/alerts", self.SCHEMA, key=self.KEY)
        self._spells = KeyedTable(spark, f"{folder}/spells", self._SPELLS, key=self.KEY)
        self._clock = EventTimeTracker(spark, f"{folder}/clock")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_max_event_time, max_event_time = self._clock.advance(
            batch_id, batch_df, "order_ts"
        )
        active_customers = _get_distinct_customer_ids(batch_df)
        stored_periods = self._spells.read(before=batch_id, near=active_customers)
        single_event_periods = _exclude_guests(batch_df).select(
            "customer_id", "order_ts", "order_ts"
        )
        periods = materialize(
            merge_periods(
                stored_periods.union(single_event_periods),
                *stored_periods.columns,
                self.silence,
            )
        )
        self._spells.update(batch_id, periods, replacing=stored_periods)

        # A period with no alert yet is the customer's latest, so `lead` needs no other periods.
        newly_lapsed = (
            self._spells.read(before=batch_id)
            .filter(
                self._has_lapsed(max_event_time)
                & ~self._has_lapsed(prev_max_event_time)
            )
            .join(active_customers, "customer_id", "left_anti")
        )
        alerts = self._alerts(periods.unionByName(newly_lapsed), max_event_time)
        self.table.update(
            batch_id,
            alerts,
            replacing=self._alerts(stored_periods, prev_max_event_time),
        )

    def _has_lapsed(self, as_of: Column) -> Column:
        return F.col("last_activity") < add_duration(as_of, -self.silence)

    def _alerts(self, periods: DataFrame, as_of: Column) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("last_activity")
        return periods.select(
            *self.KEY,
            add_duration(F.col("last_activity"), self.silence).alias("lapsed_at"),
            F.lead("first_activity").over(customer_window).alias("returned_at"),
        ).filter(self._has_lapsed(as_of))


def _exclude_guests(activity: DataFrame) -> DataFrame:
    return activity.filter(F.col("customer_id").isNotNull())


def _get_distinct_customer_ids(activity: DataFrame) -> DataFrame:
    return _exclude_guests(activity).select("customer_id").distinct()
