"""Test helpers for comparing results and temporarily overriding Spark configuration."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fanfare.sources.tables import Table


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_write(number: int) -> Iterator[None]:
    """Inject a failure at the `number`th table write and assert that the block raises it."""
    original_write = Table._write
    write_counter = itertools.count(1)

    def write_or_fail(*args: Any, **kwargs: Any) -> None:
        if next(write_counter) == number:
            raise SimulatedCrash(f"stopped at write {number}")
        original_write(*args, **kwargs)

    with patch.object(Table, "_write", write_or_fail):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped at write"
        ):
            yield


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row.values()) for row in records(df.select(*columns or "*"))]


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run `action` and return its result and the shuffle bytes written by its jobs."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_records(sql: str, dataset_dir: str) -> list[dict[str, Any]]:
    return connect_duckdb(dataset_dir).sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, dataset_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(dataset_dir).sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(records(df), expected.to_pylist())


def assert_same_rows(actual: Iterable[Any], expected: Iterable[Any]) -> None:
    """Assert that rows match in any order, with a small tolerance for doubles only."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, Decimal):
        return value.normalize()
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
