"""Landing table that stores raw payloads and tracks which have been loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.times import instant, utc_day
from fanfare.operators.skew import prefilter
from fanfare.sources.storage import materialize
from fanfare.sources.tables import AfterWriteHook, AppendTable


class LandingTable:
    """Stores one payload per `key`, partitioned by day. `key` and `details` are DDL strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        details: str,
        after_write: AfterWriteHook,
    ) -> None:
        self.key = [column.split()[0] for column in key.split(",")]
        schema = (
            f"ingested_at TIMESTAMP, payload STRING, {key}, {details}, ingest_day DATE"
        )
        self.table = AppendTable(spark, path, schema, ("ingest_day",), after_write)
        self._loaded = AppendTable(spark, f"{path}_loaded", f"{key}, ingest_day DATE")

    def read(self) -> DataFrame:
        return self.table.read()

    def land(self, entries: DataFrame, payloads: DataFrame, on: str) -> None:
        """Append the `entries` whose key is not in the table yet, joined to their `payloads`.

        All filtering runs on the narrow entries. Materializing them gives Spark size statistics,
        so it either broadcasts them or shuffles the payloads once; it never broadcasts payloads.
        """
        new_entries = materialize(entries)
        if not self.table.is_unwritten():
            existing_keys = prefilter(
                self.read().select(*self.key), new_entries.select(*self.key)
            )
            new_entries = new_entries.join(existing_keys, self.key, "left_anti")
        rows = payloads.drop(*set(new_entries.columns) - {on}).join(new_entries, on)
        self.table.append(rows.withColumn("ingest_day", utc_day(F.col("ingested_at"))))

    def pending(self, before: datetime | None = None) -> DataFrame | None:
        """Return landed rows that are not yet loaded, or None if there is no backlog.

        Daily row counts locate the start of the backlog, so no older payloads are read or shuffled.
        """
        landed, loaded = self.read(), self._loaded.read()
        count_deltas = landed.selectExpr("ingest_day", "1 AS n").union(
            loaded.selectExpr("ingest_day", "-1")
        )
        backlog = (
            count_deltas.groupBy("ingest_day")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )
        backlog_start = backlog.orderBy("ingest_day").first()
        if backlog_start is None:
            return None
        in_backlog_range = F.col("ingest_day") >= backlog_start.ingest_day
        pending_rows = landed.filter(in_backlog_range).join(
            loaded.filter(in_backlog_range), self.key, "left_anti"
        )
        return (
            pending_rows
            if before is None
            else pending_rows.filter(F.col("ingested_at") < instant(before))
        )

    def mark_loaded(self, payloads: DataFrame) -> None:
        self._loaded.append(payloads.select(*self.key, "ingest_day").hint("rebalance"))
