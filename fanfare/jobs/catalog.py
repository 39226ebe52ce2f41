"""Registers warehouse tables and views in the Spark catalog so they can be queried in SQL."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from fanfare.functions.score import DEFAULT_SCORE_MODEL, USD_TYPE, ScoreModel
from fanfare.functions.times import to_micros
from fanfare.jobs.published import quote_sql_string
from fanfare.jobs.warehouse import Warehouse
from fanfare.plans.currency import USD_SQL, can_broadcast_rates
from fanfare.plans.scores import IDENTITY_COLUMNS
from fanfare.sources import storage
from fanfare.sources.tables import Table

LAYERS = ("landing", "core", "mart")
SCORE_VIEW = "v_customer_fan_score"
FANBASE_VIEW = "v_fanbase_by_country"


@dataclass(frozen=True)
class Catalog:
    """Exposes each warehouse layer as a schema, e.g. `core` in `core.customer`.

    `prefix` namespaces the schemas so multiple warehouses can share a catalog. Tables are external,
    so dropping one does not delete its data. Once published, they reflect every warehouse write.
    """

    warehouse: Warehouse
    prefix: str = ""

    def __post_init__(self) -> None:
        if not f"{self.prefix}core".isidentifier():
            raise ValueError(f"{self.prefix!r} cannot start the name of a schema")

    @property
    def tables(self) -> dict[tuple[str, str], Table]:
        warehouse = self.warehouse
        return {
            ("landing", "customers_raw"): warehouse.landed_pages.table,
            ("landing", "orders_activity_raw"): warehouse.landed_files.table,
            ("core", "customer"): warehouse.customer_table,
            ("core", "order_activity"): warehouse.activity_table,
            ("core", "load_rejects"): warehouse.rejects.table,
            ("core", "currency_rates"): warehouse.rate_table,
        }

    def name(self, layer: str, relation: str) -> str:
        return f"{self.prefix}{layer}.{relation}"

    def read(self, layer: str, relation: str) -> DataFrame:
        return self.warehouse.spark.table(self.name(layer, relation))

    def publish(
        self, as_of: datetime | None = None, model: ScoreModel = DEFAULT_SCORE_MODEL
    ) -> None:
        """Register the tables and both views. Without `as_of`, scores are as of query time."""
        spark = self.warehouse.spark
        for layer in LAYERS:
            self._create_schema(layer)
        self.warehouse.published.add(self.prefix)
        for key, table in self.tables.items():
            storage.make_folder(spark, table.path)
            partition_columns = ", ".join(table.partition_by)
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.name(*key)} ({table.schema}) USING parquet
                    {f"PARTITIONED BY ({partition_columns})" if partition_columns else ""}
                    LOCATION {quote_sql_string(table.path)}"""
            )
            self.warehouse.published.repoint(table)
        views = {
            SCORE_VIEW: self._score_query(as_of, model),
            FANBASE_VIEW: self._fanbase_query(model),
        }
        for view, query in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW {self.name('mart', view)} AS {query}")

    def country_summary(self) -> DataFrame:
        """Return fans, customers, activities and spend per country from the two mart views."""
        return self.warehouse.spark.sql(
            f"""SELECT * FROM {self.name("mart", FANBASE_VIEW)} JOIN (
                    SELECT country, count(*) AS customers,
                           coalesce(sum(freq_90d), 0) AS activities_90d,
                           CAST(coalesce(sum(monetary_usd_180), 0) AS {USD_TYPE}) AS usd_180
                    FROM {self.name("mart", SCORE_VIEW)} GROUP BY country
                ) USING (country)"""
        )

    def row_counts(self) -> DataFrame:
        """Return the `row_count` per `layer` and `relation`, queried through the catalog."""
        relations = [*self.tables, ("mart", SCORE_VIEW), ("mart", FANBASE_VIEW)]
        counts = (
            self.read(layer, relation).selectExpr(
                f"'{layer}' AS layer",
                f"'{relation}' AS relation",
                "count(*) AS row_count",
            )
            for layer, relation in relations
        )
        return reduce(DataFrame.union, counts)

    def _create_schema(self, layer: str) -> None:
        spark = self.warehouse.spark
        schema = f"{self.prefix}{layer}"
        location = f"{self.warehouse.root}/{layer}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_sql_string(location)}"
        )
        if not self.warehouse.published.owns(self.prefix, layer):
            raise ValueError(
                f"the schema {schema} is not this warehouse's; choose another prefix"
            )

    def _score_query(self, as_of: datetime | None, model: ScoreModel) -> str:
        micros = (
            "unix_micros(current_timestamp())" if as_of is None else to_micros(as_of)
        )
        hint = (
            "/*+ BROADCAST(rates) */"
            if can_broadcast_rates(self.warehouse.rates)
            else ""
        )
        return f"""
            WITH priced AS (
                SELECT {hint} *, {USD_SQL} AS usd
                FROM {self.name("core", "order_activity")}
                LEFT JOIN {self.name("core", "currency_rates")} rates ON currency = currency_code
                WHERE order_ts <= timestamp_micros({micros})
            ), measures AS (
                SELECT customer_id, {_select_list(model.measures(micros))} FROM priced GROUP BY ALL
            )
            SELECT {", ".join(IDENTITY_COLUMNS)}, {_select_list(model.scores(micros))}
            FROM {self.name("core", "customer")} LEFT JOIN measures USING (customer_id)
        """

    def _fanbase_query(self, model: ScoreModel) -> str:
        return f"""
            WITH histogram AS (
                SELECT country, fan_score, count(*) AS customers
                FROM {self.name("mart", SCORE_VIEW)} WHERE country IS NOT NULL GROUP BY ALL
            )
            SELECT country, {_select_list(model.fan_summary())} FROM histogram GROUP BY ALL
        """


def _select_list(expressions: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
