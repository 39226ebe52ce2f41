"""Gap-based merging of time periods, for example to sessionize activities into visits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.times import floor_divide, add_duration, to_micros


def merge_periods(
    periods: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's periods that are at most `max_gap` apart, summing the `totals` columns.

    The output can be merged again with new periods. Periods starting in the same time bucket of
    width `max_gap` always merge, so they are pre-aggregated before the shuffle. This bounds each
    window partition by the key's time span rather than its row count.
    """
    aggregations = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in totals),
    ]
    time_bucket = floor_divide(F.unix_micros(start_col), to_micros(max_gap))
    window = Window.partitionBy(key_col).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(key_col, time_bucket)
        .agg(*aggregations)
        .withColumn(
            "_follows_gap", F.col(start_col) > add_duration(prev_max_end, max_gap)
        )
        .withColumn("_gaps", F.count_if("_follows_gap").over(window))
        .groupBy(key_col, "_gaps")
        .agg(*aggregations)
        .drop("_gaps")
    )
