"""Arrival ordering, used to determine the earliest or latest record for a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.operators.ordered import top_per_group


def arrival(delivery_id_col: str, position_col: str | None = None) -> Column:
    """Build a sortable struct of `ingested_at`, the page, file or record id, and the position in it."""
    position = F.col(position_col) if position_col else F.lit(None).cast("int")
    return F.struct(
        "ingested_at",
        F.col(delivery_id_col).alias("delivery_id"),
        position.alias("position"),
    )


def deduplicate_feed(records: DataFrame) -> DataFrame:
    """Deduplicate a record feed by `record_id` and add the `arrival` column."""
    # Like `dropDuplicates`, this deduplicates before the shuffle, but without copying each column.
    deduplicated = top_per_group(
        records, ["record_id"], ["record_id"], 1, "_copy"
    ).drop("_copy")
    return deduplicated.withColumn("arrival", arrival("record_id"))
