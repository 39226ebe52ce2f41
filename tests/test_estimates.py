"""Tests that estimates and samples stay within their error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fanfare.plans import estimates, feed_quality
from fanfare.plans.orders import validate_feed
from fanfare.queries import orders, reports
from fanfare.queries.shared_sql import USD_ACTIVITY, VALIDATED_ORDERS
from fanfare.sources.dataset import Dataset
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def fetch_exact_values(sql, dataset_dir):
    """Run `sql` in DuckDB and return each row's last column, keyed by the preceding columns."""
    return {
        row[:-1]: row[-1] for row in connect_duckdb(dataset_dir).sql(sql).fetchall()
    }


def test_approx_active_customers_within_error_bounds(spark, folder):
    customer_ids = fetch_exact_values(
        f"""SELECT country, year(month) * 12 + month(month), list(customer_id)
            FROM {USD_ACTIVITY} JOIN core_customer USING (customer_id)
            WHERE country IS NOT NULL GROUP BY ALL""",
        folder,
    )
    result = collect_tuples(reports.approx_active_customers(spark, folder))
    assert len(result) == len(customer_ids)
    for country, month, activity_count, *approx_counts in result:
        month_index = month.year * 12 + month.month
        assert activity_count == len(customer_ids[country, month_index])
        for estimate, months in zip(approx_counts, (1, 3, 99)):
            exact_count = len(
                {
                    c
                    for lag in range(months)
                    for c in customer_ids.get((country, month_index - lag), ())
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_high_cardinality_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    customers_df = spark.range(200_000).selectExpr(
        "string(id) AS customer_id", "'Peru' AS country"
    )
    activity_df = customers_df.select(
        "customer_id", F.timestamp_seconds(F.lit(0)).alias("order_ts")
    )
    sketches_df, sketches_with_duplicates_df = (
        estimates.monthly_customer_sketches(customers_df, df)
        for df in (
            activity_df,
            activity_df.union(activity_df.limit(999)).repartition(3),
        )
    )
    (estimate,), (estimate_with_duplicates,) = (
        collect_tuples(estimates.active_customer_estimates(df), "customers_month")[0]
        for df in (sketches_df, sketches_with_duplicates_df)
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.04)
    assert len(sketches_df.first().sketch) < 70_000


def test_approx_purchase_quantiles_within_error_bounds(spark, folder):
    sorted_usd = fetch_exact_values(
        f"""SELECT country, channel, list(usd::DOUBLE ORDER BY usd)
            FROM {USD_ACTIVITY} LEFT JOIN core_customer USING (customer_id) WHERE bought GROUP BY ALL""",
        folder,
    )
    result = collect_tuples(reports.approx_purchase_quantiles(spark, folder))
    assert len(result) == len(sorted_usd)
    for country, channel, count, *approx_quantiles in result:
        values = sorted_usd[country, channel]
        assert count == len(values)
        for estimate, probability in zip(approx_quantiles, (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


@pytest.mark.parametrize("tasks", [None, 24])
def test_heavy_hitter_customers_within_error_bounds(spark, folder, tasks):
    counts = fetch_exact_values(
        f"""SELECT month, customer_id, count(*) FROM {USD_ACTIVITY}
            WHERE customer_id IS NOT NULL GROUP BY ALL""",
        folder,
    )
    monthly_totals = Counter()
    for (month, _), count in counts.items():
        monthly_totals[month] += count
    if tasks:
        result = collect_tuples(
            estimates.heavy_hitter_customers(
                Dataset(spark, folder).activity.repartition(tasks)
            )
        )
    else:
        result = collect_tuples(reports.approx_heavy_customers(spark, folder))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for month, customer, estimate, total in result:
        assert total == monthly_totals[month]
        assert (
            abs(estimate - counts[month, customer])
            <= 0.0025 * total
            <= counts[month, customer]
        )


def test_reject_sample_is_stratified_uniform_and_deterministic(spark, folder):
    strata = fetch_exact_values(
        f"""SELECT make_timestamp(epoch_us(ingested_at))::DATE, reason,
                   list(record_id ORDER BY record_id)
            FROM {VALIDATED_ORDERS} WHERE reason IS NOT NULL GROUP BY ALL""",
        folder,
    )
    sample = collect_tuples(orders.sample_rejects(spark, folder))
    assert Counter(row[1:3] for row in set(sample)) == {
        k: min(len(v), 20) for k, v in strata.items()
    }
    in_lower_half = []
    for record_id, day, reason, _, size, weight in sample:
        stratum = strata[day, reason]
        assert (size, weight) == (len(stratum), size / min(size, 20))
        in_lower_half += [stratum.index(record_id) < size / 2] * (size > 40)
    assert 0.4 <= sum(in_lower_half) / len(in_lower_half) <= 0.6

    repartitioned_df = validate_feed(
        Dataset(spark, folder).order_records.repartition(5)
    )
    assert_same_rows(
        collect_tuples(feed_quality.sample_rejects(repartitioned_df)), sample
    )
    assert set(
        collect_tuples(feed_quality.sample_rejects(repartitioned_df, seed=1))
    ) != set(sample)
