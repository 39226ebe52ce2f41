"""Parquet-backed tables with append, replace and upsert semantics.

Files are never overwritten or deleted. Each replacement or update is written to a new subfolder
and is committed once Spark writes its `_SUCCESS` marker, so a failed write leaves the table
unchanged and concurrent readers are unaffected. Each table assumes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fanfare.operators.skew import prefilter
from fanfare.sources import storage

AfterWriteHook = Callable[["Table"], None]


@dataclass(frozen=True)
class Table:
    """A storage path with an explicit schema, which includes any partition columns."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    after_write: AfterWriteHook | None = None

    def empty(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(self.schema)
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def _scan(self, *folders: str, extra: str = "") -> DataFrame:
        return self.spark.read.schema(self.schema + extra).parquet(*folders)

    def _typed(self, extra: str = "") -> list[str]:
        fields = StructType.fromDDL(self.schema + extra)
        return [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        ]

    def _write(self, df: DataFrame, folder: str, extra: str = "") -> None:
        writer = (
            df.selectExpr(*self._typed(extra))
            .write.partitionBy(*self.partition_by)
            .mode("append")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        if self.after_write:
            self.after_write(self)


class AppendTable(Table):
    """An unversioned, append-only Parquet table."""

    @property
    def location(self) -> str:
        return self.path

    def is_unwritten(self) -> bool:
        return not storage.list_names(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.empty() if self.is_unwritten() else self._scan(self.path)

    def append(self, df: DataFrame) -> None:
        self._write(df, self.path)


class Version(NamedTuple):
    number: int
    is_whole: bool
    folder: str


class _VersionedTable(Table):
    """A table stored as versioned subfolders. Streaming jobs use batch IDs as version numbers."""

    def has(self, number: int) -> bool:
        latest = next(self._versions(before=number + 1), None)
        return latest is not None and latest.number == number

    def latest_number(self, before: int | None = None) -> int | None:
        return next((version.number for version in self._versions(before)), None)

    def superseded(self) -> list[str]:
        """Return folders that can be cleaned up because no new reader or retried batch needs them.

        These are all versions, committed or not, older than the last two full snapshots.
        """
        snapshots = list(islice((v for v in self._versions() if v.is_whole), 2))
        folders = (
            f"{self.path}/{name}" for name in storage.list_names(self.spark, self.path)
        )
        return [
            folder
            for folder in folders
            if len(snapshots) == 2 and folder < snapshots[1].folder
        ]

    def _versions(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for name in reversed(storage.list_names(self.spark, self.path)):
            number, kind, _ = name.split("-")
            folder = f"{self.path}/{name}"
            in_range = before is None or int(number) < before
            if in_range and storage.exists(self.spark, f"{folder}/_SUCCESS"):
                yield Version(int(number), kind == "whole", folder)

    def _new_folder(self, number: int | None, is_whole: bool) -> str:
        if number is None:
            latest = self.latest_number()
            number = 0 if latest is None else latest + 1
        return f"{self.path}/{number:010d}-{'whole' if is_whole else 'part'}-{uuid4().hex[:12]}"


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    @property
    def location(self) -> str | None:
        """The folder of the current version."""
        return next((version.folder for version in self._versions()), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one with a version number below `before`."""
        version = next(self._versions(before), None)
        return self._scan(version.folder) if version else self.empty()

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Write a new snapshot. This is a no-op if version `number` is already committed."""
        if number is None or not self.has(number):
            self._write(df, self._new_folder(number, is_whole=True))


class BatchTable(_VersionedTable):
    """A table that appends numbered batches atomically and idempotently."""

    def read(self) -> DataFrame:
        folders = [version.folder for version in self._versions()]
        return self._scan(*folders) if folders else self.empty()

    def add(self, number: int, df: DataFrame) -> None:
        if not self.has(number):
            self._write(df, self._new_folder(number, is_whole=False))


class PartitionedTable(_VersionedTable):
    """A table partitioned by a single column that supports partition-level overwrites."""

    def has_partition(self, value: object) -> bool:
        name = self._partition(value)
        return any(
            storage.exists(self.spark, f"{v.folder}/{name}") for v in self._versions()
        )

    def partitions(self, before: int | None = None) -> dict[str, str]:
        """Map each partition name to the folder of the latest version that contains it."""
        partition_folders: dict[str, str] = {}
        for version in self._versions(before):
            for name in storage.list_names(self.spark, version.folder):
                partition_folders.setdefault(name, version.folder)
            if version.is_whole:
                break
        return partition_folders

    def read(self) -> DataFrame:
        scans, partition_folders = [], self.partitions()
        for folder, names in groupby(partition_folders, partition_folders.get):
            reader = self.spark.read.schema(self.schema).option("basePath", folder)
            scans.append(reader.parquet(*(f"{folder}/{name}" for name in names)))
        return reduce(DataFrame.unionByName, scans) if scans else self.empty()

    def superseded(self) -> list[str]:
        """Return version folders not referenced by the current or previous table state."""
        referenced = {
            *self.partitions().values(),
            *self.partitions(self.latest_number()).values(),
        }
        return [
            version.folder
            for version in self._versions()
            if version.folder not in referenced
        ]

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence[object]
    ) -> None:
        """Overwrite the given partitions with `df`. Those with no rows in `df` become empty."""
        names = set(map(self._partition, partition_values))
        folder = self._new_folder(None, is_whole=names.issuperset(self.partitions()))
        for name in names:
            storage.make_folder(self.spark, f"{folder}/{name}")
        self._write(df, folder)

    def _partition(self, value: object) -> str:
        (column,) = self.partition_by
        return f"{column}={value}"


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table: updates write only changed rows; reads return the latest per key.

    After `compact_after` updates, the table is compacted into a full snapshot to keep reads fast.
    """

    key: tuple[str, ...] = field(kw_only=True)
    compact_after: int = field(default=16, kw_only=True)

    _BOOKKEEPING = ", _version BIGINT, _removed BOOLEAN"

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version `before`.

        If given, `near` holds a subset of the key columns and filters the result via a semi join.
        """
        folders = self._current_folders(before)
        if not folders:
            return self.empty()
        df = self._scan(*folders, extra=self._BOOKKEEPING)
        data_cols = df.columns[:-2]
        if len(folders) > 1:
            candidates_df = df if near is None else prefilter(df, near)
            value_struct = F.struct(
                *(name for name in df.columns if name not in self.key)
            )
            latest_df = candidates_df.groupBy(*self.key).agg(
                F.max_by(value_struct, "_version").alias("_rest")
            )
            df = latest_df.select(*self.key, "_rest.*")
        if near is not None:
            df = df.join(near, near.columns, "left_semi")
        return df.filter(~F.col("_removed")).select(*data_cols)

    def update(
        self, number: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`. This is a no-op if version `number` is already committed.

        `replacing` holds the existing rows that `df` replaces: keys missing from `df` are deleted,
        and unchanged rows are not rewritten.
        """
        if self.has(number):
            return
        changes_df = df.withColumn("_removed", F.lit(False))
        if replacing is not None:
            changes_df = self._differences(replacing, df)
        self._write_version(number, changes_df, is_whole=False)
        if len(self._current_folders(None)) > self.compact_after:
            self._write_version(
                number, self.read().withColumn("_removed", F.lit(False)), True
            )

    def _differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*map(F.expr, self._typed()))
        joined_df = old_df.select(*self.key, row_struct.alias("old")).join(
            new_df.select(*self.key, row_struct.alias("new")), list(self.key), "full"
        )
        return (
            joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"), F.isnull("new").alias("_removed")
            )
            .select("row.*", "_removed")
        )

    def _write_version(self, number: int, df: DataFrame, is_whole: bool) -> None:
        versioned_df = df.withColumn("_version", F.lit(number))
        self._write(versioned_df, self._new_folder(number, is_whole), self._BOOKKEEPING)

    def _current_folders(self, before: int | None) -> list[str]:
        folders = []
        for version in self._versions(before):
            folders.append(version.folder)
            if version.is_whole:
                break
        return folders
