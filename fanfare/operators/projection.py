"""A projection that prevents predicate pushdown from duplicating its expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like `withColumns`, evaluating expensive expressions only once.

    Spark pushes a filter below a projection by inlining the expression at every reference, which
    can evaluate one regex dozens of times per row. A filter cannot be pushed below the generator
    that produces its column, and a single-row generator stays in whole-stage codegen.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, values.alias("_values")).select(
        *other_cols, F.inline(F.array("_values"))
    )
