"""Compare each operator with a brute-force implementation on skewed data with one hot key."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fanfare.operators import ordered
from fanfare.operators.components import connected_components
from fanfare.operators.neighbours import nearest_neighbours
from fanfare.operators.periods import merge_periods
from fanfare.operators.quantiles import exact_quantiles, order_statistics
from fanfare.operators.similar_text import similar_pairs
from fanfare.operators.skew import lookup_join, prefilter
from tests.builders import later, table
from tests.support import (
    assert_same_rows,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows share a key and a sixth have a null key.

    All non-null timestamps fall within one millisecond.
    """
    rng = random.Random(4)
    keys = ['hot "é"'] * 300 + [None] * 100 + [f"key-{n}" for n in range(200)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, *[later(microseconds=rng.randrange(1, 900))] * 30]),
            row_id,
            rng.choice([None, Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-8)]),
            rng.choice([0, int(rng.lognormvariate(10, 3)), -rng.randrange(100)]),
        )
        for row_id in range(ROWS)
    ]
    schema = "key STRING, time TIMESTAMP, id INT, usd DECIMAL(35,8), delay BIGINT"
    return table(spark, schema, rows).repartition(3)


def largest_task_share(spark, df):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("by", [["key"], [], ["id"]])
def test_window_measures_match_native_window_and_split_skewed_groups(spark, skewed, by):
    usd = F.col("usd")
    window = Window.partitionBy(*by).orderBy("time", "id")
    result_df = ordered.with_window_measures(
        skewed,
        by,
        ["time", "id"],
        place=ordered.position(),
        total=ordered.running_sum(usd, "decimal(35,8)"),
        size=ordered.group_size(),
        peak=ordered.max_before(usd),
        before=ordered.lag(usd),
        after=ordered.lead(usd),
    )
    expected_df = skewed.withColumns(
        {
            "place": F.row_number().over(window),
            "total": F.sum(F.coalesce(usd, F.lit(0))).over(window),
            "size": F.count("*").over(Window.partitionBy(*by)),
            "peak": F.max(usd).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            "before": F.lag(usd).over(window),
            "after": F.lead(usd).over(window),
        }
    )
    assert_same_rows(
        collect_tuples(result_df, *expected_df.columns), collect_tuples(expected_df)
    )
    assert largest_task_share(spark, result_df) < 0.3


def test_window_measures_scale_to_thousands_of_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        result_df = ordered.with_window_measures(
            spark.range(300_000), [], ["id"], place=ordered.position()
        )
        assert result_df.filter("place = id + 1").count() == 300_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how):
    labels = [('hot "é"', 1), ('hot "é"', 2), ("key-1", 3), (None, 4), ("unused", 5)]
    lookup_df = table(spark, "key STRING, label INT", labels)
    joined_df = lookup_join(skewed, lookup_df, "key", how, spread_by="id")
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(skewed.join(lookup_df, "key", how))
    )
    assert largest_task_share(spark, joined_df) < 0.3


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(skewed, spark.range(5), "id", spread_by="id")


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, skewed, broadcast_limit
):
    keys_df = skewed.filter("id % 10 = 0 AND key IS NOT NULL").select("id", "key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = set(collect_tuples(prefilter(skewed, keys_df), "id", "key"))
    expected = set(collect_tuples(keys_df))
    assert expected <= actual and len(actual) < 1.05 * len(expected)


@pytest.mark.parametrize("count", [3, 1200])
def test_top_per_group(skewed, count):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected_df = skewed.withColumn("rank", rank).filter(F.col("rank") <= count)
    result_df = ordered.top_per_group(skewed, ["key"], [F.desc("id")], count, "rank")
    assert_same_rows(collect_tuples(result_df), collect_tuples(expected_df))


def test_quantiles_and_order_statistics(skewed):
    groups = defaultdict(list)
    for key, delay in collect_tuples(skewed, "key", "delay"):
        groups[key].append(delay)
    percentiles = {"lowest": 0, "median": 50, "high": 95, "highest": 100}
    assert_same_rows(
        collect_tuples(
            exact_quantiles(
                skewed, ["key"], "delay", "id", percentiles, zero=F.col("delay") == 0
            )
        ),
        [
            (
                key,
                len(values),
                values.count(0),
                *np.percentile(values, [0, 50, 95, 100]).tolist(),
            )
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        collect_tuples(
            order_statistics(
                skewed, ["key"], "delay", "id", {"middle": "size DIV 2 + 1"}
            )
        ),
        [
            (key, len(values), sorted(values)[len(values) // 2])
            for key, values in groups.items()
        ],
    )


def test_merge_periods_gap_threshold_is_inclusive(spark):
    minute_ranges = [
        (0, 0),
        (30, 30),
        (30, 30),
        (61, 200),
        (100, 100),
        (150, 150),
        (230, 230),
        (261, 261),
    ]
    rows = [
        ("a", later(minutes=start), later(minutes=end), 1)
        for start, end in minute_ranges
    ]
    periods_df = table(
        spark, "key STRING, first TIMESTAMP, last TIMESTAMP, n INT", rows
    )
    merged_df = merge_periods(
        periods_df, "key", "first", "last", timedelta(minutes=30), ["n"]
    )
    assert sorted(collect_tuples(merged_df)) == [
        ("a", later(minutes=start), later(minutes=end), count)
        for start, end, count in [(0, 30, 3), (61, 230, 4), (261, 261, 1)]
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    nodes = [f"n{i}" for i in range(1000)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:900]
    rest = nodes[900:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        table(spark, "a STRING, b STRING", edges), edges_per_task
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_connected_components_of_empty_graph(spark):
    assert (
        collect_tuples(connected_components(table(spark, "a STRING, b STRING", [])))
        == []
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def misspell(rng, text):
    for _ in range(rng.randrange(4)):
        index = rng.randint(0, len(text))
        text = (
            text[:index] + rng.choice(["", *"abé😀"]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_bucket", [4, 1000])
def test_similar_pairs_are_exactly_those_within_two_edits(spark, max_bucket):
    rng = random.Random(6)
    base_texts = ["", "ab", "abéab", "aaaaaaaaaaaa", "marketplace customer ミユ 12"]
    records = [
        (f"m{n:03}", n % 2, misspell(rng, rng.choice(base_texts))) for n in range(300)
    ]
    expected = [
        (a, b, distance)
        for (a, block, x), (b, other_block, y) in combinations(records, 2)
        if block == other_block and (distance := edit_distance(x, y)) <= 2
    ]
    pairs_df = similar_pairs(
        table(spark, "id STRING, block INT, text STRING", records), max_bucket
    )
    assert_same_rows(
        collect_tuples(pairs_df.selectExpr("a.id AS a", "b.id AS b", "distance")),
        expected,
    )


@pytest.mark.parametrize(("block_size", "bytes_per_member"), [(40, 200), (4000, 1200)])
def test_similar_pairs_shuffle_bytes_per_record_are_bounded(
    spark, block_size, bytes_per_member
):
    rng = random.Random(8)
    texts = ["".join(rng.choices(ascii_lowercase, k=14)) for _ in range(4000)]
    records = [(f"m{n}", n // block_size, text) for n, text in enumerate(texts)]
    misspelt = [
        (f"{record_id}x", block, text[1:]) for record_id, block, text in records[::100]
    ]
    df = table(spark, "id STRING, block INT, text STRING", records + misspelt)
    pairs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_tuples(similar_pairs(df))
    )
    assert_same_rows(
        pairs, [((record_id[:-1],), (record_id,), 1) for record_id, _, _ in misspelt]
    )
    assert 0 < shuffle_bytes < bytes_per_member * len(records)


@pytest.mark.parametrize(
    ("candidate_count", "slack"), [(1500, 1.0), (1500, 1.1), (3, 1.0), (0, 1.0)]
)
def test_nearest_neighbours_stay_within_error_bound(spark, candidate_count, slack):
    rng = random.Random(7)

    def generate_points(prefix, count, stddev):
        random_points = (
            [float(rng.randrange(4)), rng.gauss(0, stddev), rng.random()]
            for _ in range(count)
        )
        return {
            f"{prefix}{n}": p if n % 3 else [1.0, 0.0, 0.0]
            for n, p in enumerate(random_points)
        }

    queries = generate_points("q", 200, 5)
    candidates = generate_points("c", candidate_count, 1)
    input_dfs = (
        table(spark, "id STRING, point ARRAY<DOUBLE>", points.items())
        for points in (queries, candidates)
    )
    actual = collect_tuples(
        nearest_neighbours(*input_dfs, k=5, slack=slack, cell_size=16)
    )
    assert (
        len({row[:2] for row in actual}) == len(actual) == 200 * min(5, candidate_count)
    )
    exact_distances = {
        q: sorted(math.dist(p, c) for c in candidates.values())
        for q, p in queries.items()
    }
    for query, neighbour, distance, rank in actual:
        assert distance == pytest.approx(
            math.dist(queries[query], candidates[neighbour])
        )
        assert distance <= exact_distances[query][rank - 1] * slack + 1e-12
