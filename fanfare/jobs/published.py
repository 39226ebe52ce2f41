"""Keeps a warehouse's catalog tables in sync with their current data locations."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from fanfare.sources import storage
from fanfare.sources.tables import PartitionedTable, Table

_MARKER_PREFIX = "prefix="


@dataclass(frozen=True)
class SchemaPrefixRegistry:
    """Records schema prefixes under `root` so every writer knows which catalog tables to update."""

    spark: SparkSession
    root: str

    def add(self, prefix: str) -> None:
        storage.make_folder(
            self.spark, f"{self.root}/published/{_MARKER_PREFIX}{prefix}"
        )

    def owns(self, prefix: str, layer: str) -> bool:
        """Return whether the prefixed schema exists and points to this warehouse's `layer`."""
        catalog = self.spark.catalog
        schema = f"{prefix}{layer}"
        if not catalog.databaseExists(schema):
            return False
        location = unquote(catalog.getDatabase(schema).locationUri)
        return storage.qualify_path(self.spark, location) == f"{self.root}/{layer}"

    def repoint(self, table: Table) -> None:
        """Update the table's catalog location or partitions so SQL queries see the latest write."""
        layer, relation = table.path.split("/")[-2:]
        for marker in storage.list_names(self.spark, f"{self.root}/published"):
            prefix = marker.removeprefix(_MARKER_PREFIX)
            table_name = f"{prefix}{layer}.{relation}"
            if self.owns(prefix, layer) and self.spark.catalog.tableExists(table_name):
                for clause in _changes(table):
                    self.spark.sql(f"ALTER TABLE {table_name} {clause}")


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _changes(table: Table) -> list[str]:
    if isinstance(table, PartitionedTable):
        locations = {
            spec: quote_sql_string(f"{directory}/{spec}")
            for spec, directory in table.partitions().items()
        }
        add_clauses = " ".join(
            f"PARTITION ({spec}) LOCATION {location}"
            for spec, location in locations.items()
        )
        set_clauses = (
            f"PARTITION ({spec}) SET LOCATION {location}"
            for spec, location in locations.items()
        )
        return [f"ADD IF NOT EXISTS {add_clauses}", *set_clauses] if locations else []
    if table.partition_by:
        return ["RECOVER PARTITIONS"]
    return [f"SET LOCATION {quote_sql_string(table.location)}"]
