"""Shared checkpointing, query startup and event-time tracking for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanfare.functions.times import from_micros
from fanfare.session import temporary_settings
from fanfare.sources.storage import scratch_scope
from fanfare.sources.tables import SnapshotTable

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


class StreamJob(ABC):
    """Base job that updates tables per micro-batch and resumes from its checkpoint in `folder`.

    Spark replays the in-flight batch after a restart, so `process` must be idempotent, even when
    an earlier attempt at that batch only partially completed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the default trigger, or one such as `processingTime="1 minute"`."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(scratch_scope()(self.process))
        )
        # No job emits output when only the watermark advances, so state eviction can wait for the
        # next batch with data. A query keeps the settings that it was started with.
        with temporary_settings(self.spark, {_NO_DATA_BATCHES_SETTING: "false"}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()


class EventTimeTracker:
    """Tracks a stream's maximum event time and persists it with each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, "before BIGINT, after BIGINT")

    def advance(
        self, batch_id: int, df: DataFrame, time_col: str
    ) -> tuple[Column, Column]:
        """Record a batch and return the maximum event time before and after it, as literals.

        Each value is null if no rows had been seen by that point.
        """
        previous_state = self._table.read(before=batch_id).selectExpr(
            "after AS before", "after"
        )
        event_times = df.select(F.unix_micros(time_col).alias("after"))
        max_exprs = [F.max(name).alias(name) for name in previous_state.columns]
        combined_df = previous_state.unionByName(event_times, allowMissingColumns=True)
        self._table.replace(combined_df.agg(*max_exprs), batch_id)
        before, after = self._table.read(before=batch_id + 1).first()
        return from_micros(before), from_micros(after)
