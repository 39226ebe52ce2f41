"""Helpers for the cluster's shared file system and for materializing intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under `spark.checkpoint.dir`.

    It is deleted when the current `scratch_scope` exits, or on application exit if there is none.
    """
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/fanfare-{uuid4().hex}"
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)
    if scope := _scratch_scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column
    pruning, and Spark knows the table's size when choosing a join strategy.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _materialize_to_parquet(build_df(), folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_file_system_and_path(spark, folder)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so equivalent paths compare equal."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    names = (
        status.getPath().getName() for status in _list_file_statuses(spark, folder)
    )
    return sorted(filter(_is_visible, names))


def list_hidden_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Return a folder's entry names that end in `suffix` and that Spark treats as hidden."""
    file_system, pattern = _get_file_system_and_path(spark, f"{folder}/[_.]*{suffix}")
    return [
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    ]


def list_input_file_names(files_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of a scan, including empty files."""
    spark = files_df.sparkSession
    # Concatenate the paths in the JVM to make one Py4J call instead of one per file.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(
        files_df._jdf.inputFiles()
    ).mkString("\n")
    names = [
        unquote(location.rpartition("/")[2])
        for location in joined_paths.split("\n")
        if location
    ]
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def get_modification_time(spark: SparkSession, location: str) -> datetime:
    file_system, path = _get_file_system_and_path(spark, location)
    return datetime.fromtimestamp(
        file_system.getFileStatus(path).getModificationTime() / 1000, UTC
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def _list_file_statuses(spark: SparkSession, folder: str) -> Any:
    file_system, path = _get_file_system_and_path(spark, folder)
    return file_system.listStatus(path) if file_system.exists(path) else []


def _get_file_system_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fanfare-"))
    return sc.getCheckpointDir()
