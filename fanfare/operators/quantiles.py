"""Exact order statistics that, unlike `percentile`, never hold a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.operators.ordered import group_size, position, with_window_measures
from fanfare.operators.skew import prefilter
from fanfare.sources.storage import materialize

# A histogram bin spans about 2% of its values' magnitude, so all longs fit in under 4,400 bins.
_BINS_PER_LOG_UNIT = 50


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    rank_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with its `size` and the values at the requested ranks.

    Each of `rank_exprs` is a SQL expression over `size` that gives a 1-based rank. All rows are
    sorted once, which suits many groups of any size.
    """
    ranked = with_window_measures(
        df,
        group_cols,
        [value_col, F.hash(id_col)],
        _place=position(),
        size=group_size(),
    )
    agg_exprs = (
        F.expr(f"max({value_col}) FILTER (WHERE _place = {rank}) AS {name}")
        for name, rank in rank_exprs.items()
    )
    return ranked.groupBy(*group_cols, "size").agg(*agg_exprs)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    percentiles: Mapping[str, int],
    **count_conditions: Column,
) -> DataFrame:
    """Return each group's `size`, interpolated quantiles and row counts for `count_conditions`.

    A logarithmic histogram locates the bins that contain the quantiles, and only the rows in those
    bins are sorted. This suits a few large groups, as nearly all rows avoid being shuffled.
    """
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT
    )
    # Wrap the keys in a struct to make the joins null-safe.
    df = df.withColumn("cell", F.struct(*group_cols, bin_index.alias("scale")))
    group_window = Window.partitionBy(*(f"cell.{name}" for name in group_cols))
    histogram = (
        df.groupBy("cell")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumns(
            {name: F.sum(name).over(group_window) for name in count_conditions}
        )
        .withColumn("size", F.sum("n").over(group_window))
        .withColumn(
            "before", F.sum("n").over(group_window.orderBy("cell.scale")) - F.col("n")
        )
    )
    # A quantile lies between a floor and a ceiling rank, which are equal if its rank is an integer.
    rank_bounds_sql = ", ".join(
        f"({percent}, ((size - 1) * {percent} + {rounding}) DIV 100 + 1 - before)"
        for percent in percentiles.values()
        for rounding in (0, 99)
    )
    target_ranks = materialize(
        histogram.selectExpr(
            "*", f"inline(array({rank_bounds_sql})) AS (percent, place)"
        ).filter("place BETWEEN 1 AND n")
    )
    projected = df.select("cell", value_col, F.hash(id_col).alias("tie_break"))
    candidates = materialize(prefilter(projected, target_ranks.select("cell")))
    ranked = with_window_measures(
        candidates, ["cell"], [value_col, "tie_break"], place=position()
    )
    bound_values = ranked.join(target_ranks, ["cell", "place"])

    def interpolate_quantile(name: str, percent: int) -> Column:
        low, high = (
            f"{agg_func}({value_col}) FILTER (WHERE percent = {percent})"
            for agg_func in ("min", "max")
        )
        return F.expr(
            f"{low} + ({high} - {low}) * ((size - 1) * {percent} % 100 / 100) AS {name}"
        )

    keys = (F.col(f"cell.{name}").alias(name) for name in group_cols)
    return bound_values.groupBy(*keys, "size", *count_conditions).agg(
        *(interpolate_quantile(*entry) for entry in percentiles.items())
    )
