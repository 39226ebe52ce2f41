"""Persisted score tables: a history that can be backfilled, and a daily incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.score import DEFAULT_SCORE_MODEL, ScoreModel
from fanfare.functions.times import instant, midnight, ceil_to_utc_day
from fanfare.plans.score_history import (
    ADDITIVE_MEASURE_TYPES,
    aggregate_measures,
    measure_deltas,
    score_accumulated,
    score_snapshots,
)
from fanfare.plans.scores import SCORE_COLUMNS
from fanfare.sources.tables import BatchTable, PartitionedTable, SnapshotTable

_ADDITIVE_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in ADDITIVE_MEASURE_TYPES.items()
)
_MEASURES_SCHEMA = (
    f"customer_id STRING, last_activity TIMESTAMP, {_ADDITIVE_COLUMNS_DDL}"
)
_SCORES_SCHEMA = f"customer_id STRING, recency_days INT, {_ADDITIVE_COLUMNS_DDL}, fan_score DECIMAL(5,2)"


class ScoreHistory:
    """Start-of-day snapshots of every customer's score, partitioned by `score_date`."""

    def __init__(
        self, spark: SparkSession, path: str, model: ScoreModel = DEFAULT_SCORE_MODEL
    ) -> None:
        self.table = PartitionedTable(
            spark, path, f"{_SCORES_SCHEMA}, score_date DATE", ("score_date",)
        )
        self.model = model

    def read(self) -> DataFrame:
        return self.table.read().select("score_date", "customer_id", *SCORE_COLUMNS)

    def backfill(
        self,
        customers: DataFrame,
        activity: DataFrame,
        rates: DataFrame,
        days: Sequence[date],
    ) -> None:
        """Compute snapshots for `days` in one pass and overwrite only those partitions."""
        snapshots = score_snapshots(customers, activity, rates, days, self.model)
        self.table.replace_partitions(snapshots, days)


class DailyScoreRefresh:
    """Adds a daily snapshot to `history`, reading only the activity loaded since the last run.

    New activity is converted to measure deltas, stored by effective date. These include future
    deltas for when the activity expires from the rolling windows. Each run applies the deltas that
    are due to the previous run's measures. Spend keeps the exchange rate used when it was first
    processed; if rates change, rebuild in a new directory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: ScoreModel = DEFAULT_SCORE_MODEL
    ) -> None:
        self.model = model
        self.history = ScoreHistory(spark, f"{folder}/scores", model)
        self._changes = BatchTable(
            spark, f"{folder}/changes", f"due DATE, {_MEASURES_SCHEMA}"
        )
        self._measures = SnapshotTable(spark, f"{folder}/measures", _MEASURES_SCHEMA)

    def run(
        self, day: date, customers: DataFrame, activity: DataFrame, rates: DataFrame
    ) -> None:
        """Compute scores as of the start of `day`. Rerunning a completed day is a no-op."""
        run_id = day.toordinal()
        as_of = instant(midnight(day))
        if self.history.table.has_partition(day):
            return
        if (self._changes.latest_number() or run_id) > run_id:
            raise ValueError(
                f"a day after {day} has been scored; use a backfill instead"
            )
        new_activity = activity.filter(F.col("created_at") <= as_of)
        is_due = F.col("due") <= day
        last_run_id = self._measures.latest_number(before=run_id)
        if last_batch_id := self._changes.latest_number(before=run_id):
            new_activity = new_activity.filter(
                F.col("created_at") > instant(midnight(date.fromordinal(last_batch_id)))
            )
        if last_run_id:
            is_due &= F.col("due") > date.fromordinal(last_run_id)

        # Past-dated deltas from late-arriving rows are applied on the current run date.
        due_date = F.greatest(ceil_to_utc_day(F.col("effective_at")), F.lit(day)).alias(
            "due"
        )
        new_deltas = aggregate_measures(
            measure_deltas(new_activity, rates, self.model), due_date, "customer_id"
        )
        self._changes.add(run_id, new_deltas.sortWithinPartitions("due"))

        due_deltas = self._changes.read().filter(is_due).drop("due")
        totals = aggregate_measures(
            self._measures.read(before=run_id).unionByName(due_deltas), "customer_id"
        )
        self._measures.replace(totals, run_id)

        known_customers = customers.filter(F.col("created_at") <= as_of).select(
            "customer_id", as_of.alias("as_of")
        )
        customer_measures = known_customers.join(
            self._measures.read(), "customer_id", "left"
        )
        scores = score_accumulated(customer_measures, "as_of", self.model)
        self.history.table.replace_partitions(
            scores.withColumn("score_date", F.lit(day)), [day]
        )
