"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from fanfare.queries import (
    customers,
    identity,
    models,
    orders,
    reads,
    reports,
    scores,
    steps,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    warehouse,
    customers,
    orders,
    scores,
    reads,
    reports,
    streams,
    identity,
    models,
    steps,
)


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
