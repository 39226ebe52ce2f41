"""Append-only table of records rejected during loads."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.operators.skew import prefilter
from fanfare.sources import storage
from fanfare.sources.storage import materialize, scratch_scope
from fanfare.sources.tables import AfterWriteHook, AppendTable

REJECTS_SCHEMA = """
    id BIGINT, context STRING, natural_key STRING, reason STRING, payload STRING,
    rejected_at TIMESTAMP, detail STRING, delivery_id BIGINT, position INT
"""

# Rejects are partitioned by id range, so finding the maximum id scans only one partition.
_IDS_PER_BLOCK = 10_000_000


class RejectTable:
    """Stores rejects, keyed by feed, position in that feed and rejection reason."""

    def __init__(
        self, spark: SparkSession, path: str, after_write: AfterWriteHook | None = None
    ) -> None:
        schema = f"{REJECTS_SCHEMA}, id_block BIGINT"
        self.table = AppendTable(spark, path, schema, ("id_block",), after_write)

    def read(self, context: str | None = None) -> DataFrame:
        rejects = self.table.read().drop("id_block")
        return (
            rejects if context is None else rejects.filter(F.col("context") == context)
        )

    @scratch_scope()
    def log(self, context: str, rejects: DataFrame) -> None:
        """Append a feed's rejects with sequential ids, skipping any that are already logged."""
        if not self.table.is_unwritten():
            candidates = prefilter(self.read(context), rejects.select("delivery_id"))
            existing_keys = candidates.select(_reject_key())
            rejects = rejects.select("*", _reject_key()).join(
                existing_keys, "identity", "left_anti"
            )
        rejects_with_ids = _with_sequential_ids(rejects, first=self._last_id() + 1)
        id_block = F.expr(f"id div {_IDS_PER_BLOCK}")
        self.table.append(
            rejects_with_ids.withColumns(
                {"context": F.lit(context), "id_block": id_block}
            )
        )

    def _last_id(self) -> int:
        partition_names = storage.list_names(self.table.spark, self.table.path)
        if not partition_names:
            return 0
        max_block = max(int(name.partition("=")[2]) for name in partition_names)
        latest_partition = self.table.read().filter(F.col("id_block") == max_block)
        return (
            latest_partition.agg(F.max("id")).first()[0] or max_block * _IDS_PER_BLOCK
        )


def _with_sequential_ids(df: DataFrame, first: int) -> DataFrame:
    """Add a consecutive `id` starting at `first`, using per-partition offsets to avoid a sort."""
    partition_id = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("bigint"), 33
    )
    df = materialize(df.withColumns({"task": partition_id, "place": row_index}))
    counts = dict(df.groupBy("task").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=first
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return df.withColumn("id", F.expr(f"array({offsets_sql})[task] + place"))


def _reject_key() -> Column:
    # A struct makes the join key null-safe: document-level rejects have a null position.
    return F.struct("rejected_at", "delivery_id", "position", "reason").alias(
        "identity"
    )
