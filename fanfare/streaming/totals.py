"""Streaming aggregations: fan scores, revenue per country, and the share of each reject reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, USD_TYPE, ScoreModel
from fanfare.functions.times import utc_day
from fanfare.operators.skew import prefilter
from fanfare.plans import orders, revenue, scores
from fanfare.sources.storage import materialize
from fanfare.sources.tables import AppendTable, KeyedTable
from fanfare.streaming.job import StreamJob


class FanScoreStream(StreamJob):
    """Maintains fan scores over all activity so far in `table`, with one state row per customer.

    The measures are sums and a maximum, so the result does not depend on arrival order.
    """

    output_mode = "update"
    SCHEMA = f"""
        customer_id STRING, country STRING, recency_days INT, freq_90d BIGINT,
        monetary_usd_180 {USD_TYPE}, engage_90d BIGINT, fan_score DECIMAL(5,2)
    """

    def __init__(
        self,
        folder: str,
        customers: DataFrame,
        rates: DataFrame,
        as_of: datetime,
        model: ScoreModel = DEFAULT_SCORE_MODEL,
    ) -> None:
        super().__init__(customers.sparkSession, folder)
        self.countries = customers.select("customer_id", "country")
        self.rates = rates
        self.as_of = as_of
        self.model = model
        self.table = KeyedTable(
            self.spark, f"{folder}/scores", self.SCHEMA, key=("customer_id",)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return scores.activity_measures(stream, self.rates, self.as_of, self.model)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = _materialize_batch(batch_df).join(self.countries, "customer_id")
        self.table.update(
            batch_id, scores.with_scores(measures, self.as_of, self.model)
        )


class CountryRevenueStream(StreamJob):
    """Maintains activity counts and revenue per day and country in `table`.

    A late row updates its day's totals however late it arrives, so the totals are stored in the
    table rather than in watermarked state.
    """

    KEY = ("activity_day", "country")
    SCHEMA = f"""
        activity_day DATE, country STRING, purchases BIGINT, engagements BIGINT, usd {USD_TYPE}
    """

    def __init__(self, folder: str, customers: DataFrame, rates: DataFrame) -> None:
        super().__init__(customers.sparkSession, folder)
        self.customers, self.rates = customers, rates
        self.table = KeyedTable(
            self.spark, f"{folder}/totals", self.SCHEMA, key=self.KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(
            revenue.daily_country_totals(batch_df, self.customers, self.rates)
        )
        stored_totals = self.table.read(
            before=batch_id, near=batch_totals.select("activity_day")
        )
        self.table.update(
            batch_id,
            revenue.merge_daily_totals(stored_totals.unionByName(batch_totals)),
        )


class RejectMonitor(StreamJob):
    """Counts raw orders by validation outcome over sliding windows of ingestion time.

    Each record is counted once however late it or its duplicates arrive, so seen IDs are stored in
    a table rather than in watermarked state. A duplicate has the same timestamp as its original,
    so each batch reads only the IDs for the days it contains.
    """

    KEY = ("period_start", "outcome")
    SCHEMA = "period_start TIMESTAMP, outcome STRING, records BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "6 hours",
        every: str = "1 hour",
    ) -> None:
        super().__init__(spark, folder)
        self.period, self.every = window_duration, every
        self.table = KeyedTable(spark, f"{folder}/counts", self.SCHEMA, key=self.KEY)
        self._seen = AppendTable(
            spark, f"{folder}/seen", "record_id BIGINT, day DATE", ("day",)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcome = F.coalesce("reason", F.lit("valid")).alias("outcome")
        day = utc_day(F.col("ingested_at")).alias("day")
        return orders.validate(stream).select("record_id", "ingested_at", outcome, day)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(batch_df.distinct())
        (days,) = records.agg(F.collect_set("day")).first()
        seen_ids = self._seen.read().filter(F.col("day").isin(days))
        new_records = records.join(
            prefilter(seen_ids, records.select("record_id")), "record_id", "left_anti"
        )
        sliding_window = F.window("ingested_at", self.period, self.every)
        window_counts = new_records.groupBy(sliding_window, "outcome").agg(
            F.count("*").alias("records")
        )
        batch_counts = materialize(
            window_counts.selectExpr(
                "window.start AS period_start", "outcome", "records"
            )
        )
        stored_counts = self.table.read(
            before=batch_id, near=batch_counts.select("period_start")
        )
        totals = (
            stored_counts.unionByName(batch_counts)
            .groupBy(*self.KEY)
            .agg(F.sum("records").alias("records"))
        )
        # Write counts first: they are committed once per batch, so a retry only appends its IDs.
        self.table.update(batch_id, totals)
        self._seen.append(new_records)

    def shares(self) -> DataFrame:
        """Return the current counts with each outcome's `share` of its window's records."""
        window_total = F.sum("records").over(Window.partitionBy("period_start"))
        return self.table.read().withColumn("share", F.col("records") / window_total)


def _materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Evaluate a stateful batch fully and only once, since Spark commits state as it is read."""
    return materialize(batch_df)
