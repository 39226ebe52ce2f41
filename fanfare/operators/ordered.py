"""Skew-tolerant window functions that spread large groups across tasks.

A standard window sends each group to one task, which fails when one customer holds a third of the
table or the window is unpartitioned. `with_window_measures` splits such groups into ordered slices,
evaluates the window within each slice, and adjusts the result using one summary row per slice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fanfare.operators.projection import with_columns_once
from fanfare.operators.skew import SAMPLES_PER_SLICE, sorted_sample

# Slice boundaries of any type are serialized as JSON, which Spark constant-folds into one array.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    `over` is applied to the rows within a slice, then to the summaries of a group's slices.
    `summarise` aggregates a slice given the value and sort key. `merge` combines the local and
    cross-slice results of `over`.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column, data_type: str = "bigint") -> WindowMeasure:
    """Return the cumulative sum through the current row, treating nulls as 0."""

    def merge(local: Column, cross_slice: Column) -> Column:
        # Cast before adding so Spark does not reduce the decimal scale to fit the sum.
        current, local, cross_slice = (
            F.coalesce(part.cast(data_type), F.lit(0))
            for part in (value, local, cross_slice)
        )
        return (current + local + cross_slice).cast(data_type)

    return WindowMeasure(
        value,
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda column, _: F.sum(column),
        merge,
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        F.lit(1),
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda local, cross_slice: F.coalesce(cross_slice, local),
    )


def max_before(value: Column) -> WindowMeasure:
    """Return the maximum over preceding rows, or null if they have no non-null value."""
    return WindowMeasure(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def lag(value: Column) -> WindowMeasure:
    """Return the previous row's value, or null for the first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead(value: Column) -> WindowMeasure:
    """Return the next row's value, or null for the last row."""
    return _offset_measure(value, F.lead, F.min_by)


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str | Column],
    *,
    keys_like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add each measure as a column, over a window defined by `partition_by` and `order`.

    Sorting is ascending with nulls first; negate a numeric column to sort descending. The sort key
    should be unique, since tied rows cannot be split across slices.

    Large groups are detected by sampling `df`, and their rows are scanned again to build the slice
    summaries. If `df` is expensive to compute, materialize it, or pass a cheaper DataFrame with the
    same distribution of partition and sort keys as `keys_like`.
    """
    group_key = _to_struct(partition_by or [F.lit(0)]).alias("group")
    range_key = F.struct(group_key, _to_struct(order).alias("order"))
    cross_slice = dict.fromkeys(measures, F.lit(None))
    if boundaries := _sample_slice_boundaries(
        df if keys_like is None else keys_like, group_key, range_key
    ):
        is_sliced = F.xxhash64(group_key).isin(*boundaries)
        all_bounds = [
            bound for group_bounds in boundaries.values() for bound in group_bounds
        ]
        key_type = df.select(range_key).schema[0].dataType
        bounds_json = F.lit(f"[{','.join(all_bounds)}]")
        bounds = F.sort_array(
            F.from_json(bounds_json, ArrayType(key_type), _LOSSLESS_JSON_OPTIONS)
        )
        sliced = _assign_slices(
            df.withColumn("_point", F.when(is_sliced, range_key)),
            bounds,
            len(all_bounds),
        )
        skewed = sliced.filter(
            is_sliced & _sliced_group_filter(boundaries, df, partition_by)
        )
        # Safe to broadcast: one row per slice, and the sample size limits the number of slices.
        summaries = F.broadcast(_summarise_slices(skewed, bounds, measures))
        df = sliced.join(summaries, "_slice", "left")
        cross_slice = {name: F.col(f"_far_{name}") for name in measures}
    else:
        df = df.withColumn("_slice", F.lit(0))
    window = Window.partitionBy(*partition_by, "_slice").orderBy(*order)
    results = {
        name: measure.merge(measure.over(measure.value, window), cross_slice[name])
        for name, measure in measures.items()
    }
    return df.withColumns(results).drop(
        "_point", "_slice", *(f"_far_{name}" for name in measures)
    )


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit map-side, so a skewed group shuffles only `limit` rows per task. Above
    `windowGroupLimitThreshold`, where Spark skips this, a salted pass has the same effect.
    """
    conf = df.sparkSession.conf

    def take_top_rows(
        candidates: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_rows(
            df, *partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(num_partitions))
        )
    return take_top_rows(df, *partition_by)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_measure(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> WindowMeasure:
    # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
    return WindowMeasure(
        F.struct(value.alias("value")),
        lambda column, window: offset_fn(column).over(window),
        boundary_agg,
        lambda local, cross_slice: F.coalesce(local, cross_slice)["value"],
    )


def _to_struct(columns: Sequence[str | Column]) -> Column:
    fields = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(*(field.alias(f"c{index}") for index, field in enumerate(fields)))


def _sample_slice_boundaries(
    df: DataFrame, group_key: Column, range_key: Column
) -> dict[int, list[str]]:
    """Map each large group's hash to the JSON-encoded lower bounds of its slices.

    Boundaries affect only load balancing, never the result.
    """
    # A boundary with no `order` field sorts before every row in its group.
    json_cols = (
        F.to_json(value, _LOSSLESS_JSON_OPTIONS)
        for value in (F.struct(group_key), range_key)
    )
    sample = sorted_sample(df, F.xxhash64(group_key), *json_cols, order=range_key)
    boundaries = {}
    for (group_hash, start), group_rows in groupby(sample, itemgetter(0, 1)):
        if split_points := [row[2] for row in group_rows][
            SAMPLES_PER_SLICE::SAMPLES_PER_SLICE
        ]:
            boundaries[group_hash] = [start, *split_points]
    return boundaries


def _sliced_group_filter(
    boundaries: Mapping[int, list[str]], df: DataFrame, partition_by: Sequence[str]
) -> Column:
    """Build a predicate that is true for all sliced groups.

    Uses the leading key if it is a string, which allows predicate pushdown, unlike the group hash.
    """
    if (
        not partition_by
        or df.select(partition_by[0]).schema[0].dataType != StringType()
    ):
        return F.lit(True)
    keys = {json.loads(start)["group"].get("c0") for start, *_ in boundaries.values()}
    return F.col(partition_by[0]).isin(sorted(keys - {None})) | (
        F.isnull(partition_by[0]) & F.lit(None in keys)
    )


def _assign_slices(df: DataFrame, bounds: Column, num_bounds: int) -> DataFrame:
    """Set `_slice` to the 1-based index of the last bound <= `_point` in its group, or 0 if none.

    The binary search is unrolled into projections so it stays in whole-stage codegen.
    """
    df = df.withColumns({"_bounds": bounds, "_slice": F.lit(0)})
    for power in reversed(range(num_bounds.bit_length())):
        next_index = f"_slice + {1 << power}"
        step_expr = (
            f"if(_point >= get(_bounds, {next_index} - 1), {next_index}, _slice)"
        )
        df = df.withColumn("_slice", F.expr(step_expr))
    slice_expr = "if(_point.group = get(_bounds, _slice - 1).group, _slice, 0)"
    sliced = df.withColumn("_slice", F.expr(slice_expr)).drop("_bounds")
    # Stop the optimizer from inlining every step into one nested join key expression.
    return with_columns_once(sliced, _slice=F.col("_slice"))


def _summarise_slices(
    sliced: DataFrame, bounds: Column, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one row per slice with each measure's cross-slice result within its group."""
    index = F.col("_slice")
    order = F.col("_point.order")
    window = Window.partitionBy(F.get(bounds, index - 1)["group"]).orderBy(index)
    slice_aggs = (
        m.summarise(m.value, order).alias(name) for name, m in measures.items()
    )
    cross_slice = (
        F.when(index > 0, m.over(F.col(n), window)).alias(f"_far_{n}")
        for n, m in measures.items()
    )
    return sliced.groupBy(index).agg(*slice_aggs).select(index, *cross_slice)
