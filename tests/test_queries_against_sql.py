"""Check that every predefined query expressible in SQL exactly matches its reference SQL result."""

import pytest

from fanfare.queries import (
    customers,
    customers_sql,
    identity,
    identity_sql,
    orders,
    orders_sql,
    reads,
    reads_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.awkward_dataset import write_edge_case_dataset
from tests.support import assert_matches_sql

MODULES = [
    (scores, scores_sql),
    (reads, reads_sql),
    (reports, reports_sql),
    (customers, customers_sql),
    (orders, orders_sql),
    (identity, identity_sql),
    (streams, streams_sql),
    (steps, steps_sql),
]

# SQL constants use the query's name in upper case, except where a query reuses another query's SQL.
SQL_BY_QUERY = {
    getattr(query_module, name.lower()): sql
    for query_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper()
    and not name.startswith("_")
    and callable(getattr(query_module, name.lower(), None))
} | {
    streams.stream_upsert_customers: customers_sql.UPSERT_CUSTOMERS,
    steps.rank_countries: scores_sql.RANKED_COUNTRIES,
    steps.last_activities: reads_sql.LAST_ACTIVITIES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    folder = f"{data_dir}/sf0.01"
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_dataset(spark, tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "query", [q for q in SQL_BY_QUERY if q.__module__ != steps.__name__]
)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward, query):
    assert_matches_sql(query(spark, awkward), SQL_BY_QUERY[query], awkward)
