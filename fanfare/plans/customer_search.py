"""Paginated customer search, filtered by country and by name or email, and ordered by id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.text import contains_pattern, fold_case
from fanfare.functions.times import floor_divide
from fanfare.operators.ordered import position, with_window_measures, top_per_group
from fanfare.operators.skew import repartition_small_input
from fanfare.plans.lookups import customer_fields
from fanfare.sources.storage import materialize

PAGE_SIZE = 20
SEARCHED_FIELDS = ("first_name", "last_name", "email")

# Spark applies a per-group limit before the shuffle for limits of up to this many rows.
_EARLY_MATCHES = 1000
_FILTER_BROADCAST_BYTES = 4 * 1024 * 1024


def filter_customers(
    customers: DataFrame, country: str | None = None, q: str | None = None
) -> DataFrame:
    """Return customers whose country contains `country` and whose name or email contains `q`.

    Matching is case-insensitive, % and _ are wildcards, and null or empty parameters are ignored.
    """
    terms = (
        _parse_search_term(F.lit(search_text or "")) for search_text in (country, q)
    )
    return (
        _with_case_folded_fields(customers)
        .filter(_match_condition(*terms))
        .select(*customers.columns)
    )


def find_customers(
    customers: DataFrame,
    page: int = 1,
    page_size: int = PAGE_SIZE,
    country: str | None = None,
    q: str | None = None,
) -> DataFrame:
    """Return one page of `filter_customers` results. Pages are numbered from 1."""
    if page < 1 or page_size < 0:
        raise ValueError("page must be at least 1, and page_size at least 0")
    matches = filter_customers(customers, country, q).select(*customer_fields())
    return (
        matches.orderBy("customer_id").offset((page - 1) * page_size).limit(page_size)
    )


def all_pages(customers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return every customer with their `page` number, for exporting a full listing."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    page = floor_divide(F.col("position") - 1, page_size) + 1
    ranked = with_window_measures(customers, [], ["customer_id"], position=position())
    return ranked.select(page.alias("page"), *customer_fields())


def run_customer_searches(
    searches: DataFrame,
    customers: DataFrame,
    max_broadcast_bytes: int = _FILTER_BROADCAST_BYTES,
) -> DataFrame:
    """Return the requested page of each saved search, with each customer's result `position`.

    Patterns provide no join key, so the distinct filters are broadcast against a scan of the
    customers, in batches if they exceed `max_broadcast_bytes`. In the common case of shallow pages,
    each task emits only the top matches per filter. A filter's matches are fully ranked only when
    a deep page is requested and exists.
    """
    page_size = F.coalesce("page_size", F.lit(PAGE_SIZE)).cast("long")
    page = F.coalesce("page", F.lit(1))
    terms = (F.coalesce(name, F.lit("")).alias(name) for name in ("country", "q"))
    requests = searches.filter((page >= 1) & (page_size >= 1)).select(
        "request_id",
        F.struct(*terms).alias("terms"),
        ((page - 1) * page_size + 1).alias("first"),
        (page * page_size).alias("last"),
    )
    is_shallow = F.col("last") <= _EARLY_MATCHES
    shallow_limit, num_deep_requests, filter_bytes = requests.agg(
        F.max(F.when(is_shallow, F.col("last"))),
        F.count_if(~is_shallow),
        F.sum(F.octet_length(F.to_json("terms"))),
    ).first()
    num_batches = (filter_bytes or 0) // max_broadcast_bytes + 1

    shallow_requests = requests.filter(is_shallow)
    matches = _match_customers(customers, shallow_requests, num_batches)
    top_matches = top_per_group(
        matches, ["terms"], ["customer_id"], shallow_limit or 1, "position"
    )
    pages = _select_requested_pages(shallow_requests, top_matches)
    if not num_deep_requests:
        return pages
    match_counts = (
        _match_customers(customers, requests.filter(~is_shallow), num_batches)
        .groupBy("terms")
        .count()
    )
    deep_requests = (
        requests.filter(~is_shallow)
        .join(match_counts, "terms")
        .filter("first <= count")
    )
    deep_requests = materialize(
        deep_requests.withColumn("last", F.least("last", "count"))
    )
    if deep_requests.isEmpty():
        return pages
    matches = materialize(_match_customers(customers, deep_requests, num_batches))
    ranked = with_window_measures(
        matches, ["terms"], ["customer_id"], position=position()
    )
    return pages.union(_select_requested_pages(deep_requests, ranked))


def _match_customers(
    customers: DataFrame, requests: DataFrame, num_batches: int
) -> DataFrame:
    """Return one row per customer for each distinct `terms` value in `requests` that they match."""
    term_cols = {
        f"{name}_term": _parse_search_term(F.col("terms")[name])
        for name in ("country", "q")
    }
    filters = requests.select("terms").distinct().withColumns(term_cols)
    batch_id = F.pmod(F.xxhash64("terms"), F.lit(num_batches))
    is_match = _match_condition(*map(F.col, term_cols))
    case_folded = _with_case_folded_fields(repartition_small_input(customers))
    batch_matches = (
        case_folded.join(F.broadcast(filters.filter(batch_id == i)), is_match)
        for i in range(num_batches)
    )
    return reduce(DataFrame.union, batch_matches).select("terms", *customer_fields())


def _select_requested_pages(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each page's positions to the ranked matches, exploding in chunks to bound array size."""
    chunk_size = _EARLY_MATCHES
    chunks = requests.selectExpr(
        "*", f"explode(sequence(first, last, {chunk_size}L)) AS start"
    )
    positions_sql = (
        f"explode(sequence(start, least(start + {chunk_size - 1}, last))) AS position"
    )
    requested_positions = chunks.selectExpr("request_id", "terms", positions_sql)
    results = requested_positions.join(
        ranked.hint("shuffle_hash"), ["terms", "position"]
    )
    return results.select("request_id", "position", *customer_fields())


def _with_case_folded_fields(customers: DataFrame) -> DataFrame:
    fields = ("country", *SEARCHED_FIELDS)
    return customers.withColumns(
        {f"folded_{name}": fold_case(F.col(name)) for name in fields}
    )


def _parse_search_term(search_text: Column) -> Column:
    """Parse a term into `plain` text (null if it has wildcards) and a slower LIKE `pattern`."""
    plain = F.when(~search_text.rlike(r"[%_\\]"), fold_case(search_text))
    return F.struct(
        plain.alias("plain"), contains_pattern(search_text).alias("pattern")
    )


def _match_condition(country: Column, q: Column) -> Column:
    def matches_any_field(fields: Sequence[str], term: Column) -> Column:
        columns = [F.col(f"folded_{name}") for name in fields]
        plain = term.getField("plain")
        contains_text = reduce(
            or_, (column.contains(plain) for column in columns), plain == ""
        )
        matches_pattern = reduce(
            or_, (F.like(column, term["pattern"]) for column in columns)
        )
        return F.when(plain.isNull(), matches_pattern).otherwise(contains_text)

    return matches_any_field(["country"], country) & matches_any_field(
        SEARCHED_FIELDS, q
    )
