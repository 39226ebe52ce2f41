"""Evaluate the models against simple baselines, using holdout periods or unseen ground truth."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanfare.functions.times import instant, midnight, to_micros
from fanfare.models import audiences, forecast, matching, outlook
from fanfare.models.audiences import COMPONENTS
from fanfare.queries import identity, models
from fanfare.queries.dates import FORECAST_START, MODEL_CUTOFF
from fanfare.queries.shared_sql import (
    AS_OF_MICROS,
    CUSTOMER_STATES,
    MICROS_PER_DAY,
    USD_ACTIVITY,
    SCORES,
    build_scores_sql,
)
from fanfare.sources.dataset import Dataset
from tests import builders
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    measure_shuffle_bytes,
    collect_tuples,
)

CUTOFF_MICROS = to_micros(MODEL_CUTOFF)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def query_to_pandas(sql, folder):
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pandas()


def fetch_cutoff_metrics(folder):
    return query_to_pandas(
        f"""SELECT customer_id, {CUTOFF_MICROS} - max(t) FILTER (t <= {CUTOFF_MICROS}) AS silence,
                   sum(if(t BETWEEN {CUTOFF_MICROS} - 90 * {MICROS_PER_DAY} AND {CUTOFF_MICROS}, usd, 0))::DOUBLE AS before,
                   sum(if(t > {CUTOFF_MICROS}, usd, 0)) AS after, bool_or(t > {CUTOFF_MICROS}) AS stayed,
                   bool_or(t > {CUTOFF_MICROS} AND bought) AS bought_again
            FROM {USD_ACTIVITY} WHERE t <= {AS_OF_MICROS} AND customer_id IS NOT NULL
            GROUP BY customer_id HAVING silence IS NOT NULL""",
        folder,
    )


def join_ground_truth(result_df, ground_truth):
    merged = result_df.toPandas().merge(
        ground_truth, on="customer_id", how="outer", validate="1:1", indicator=True
    )
    assert (merged["_merge"] == "both").all()
    return merged


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_risk_beats_recency_baseline_and_is_calibrated(spark, folder):
    metrics = fetch_cutoff_metrics(folder)
    rows = join_ground_truth(
        models.lapse_risk_model(spark, folder),
        metrics[metrics.silence <= 90 * MICROS_PER_DAY],
    )
    assert (rows.lapsed == ~rows.stayed).all() and rows.risk.between(0, 1).all()
    assert abs(rows.risk.mean() - rows.lapsed.mean()) < 0.1
    assert compute_auc(rows.risk, rows.lapsed) > compute_auc(rows.silence, rows.lapsed)


def test_future_spend_beats_constant_and_previous_period_baselines(spark, folder):
    rows = join_ground_truth(
        models.future_spend_model(spark, folder), fetch_cutoff_metrics(folder)
    )
    assert (rows.actual_usd == rows.after).all() and rows.predicted_usd.between(
        0, 1e18
    ).all()
    actual = np.log1p(rows.after.astype(float))
    model_mse, baseline_mse = (
        ((np.log1p(usd) - actual) ** 2).mean()
        for usd in (rows.predicted_usd, rows.before)
    )
    assert model_mse < 0.9 * min(baseline_mse, actual.var(ddof=0))


def test_forecast_beats_recent_mean_baseline(spark, folder):
    daily = query_to_pandas(
        f"""SELECT country, day, count(*) AS n FROM {USD_ACTIVITY} JOIN core_customer USING (customer_id)
            WHERE country IS NOT NULL GROUP BY ALL""",
        folder,
    )
    history = daily[daily.day < FORECAST_START]
    recent_mean = (
        history[history.day >= FORECAST_START - timedelta(days=28)]
        .groupby("country")
        .n.sum()
        / 28
    )
    counts = daily.set_index(["country", "day"]).n
    rows = models.activity_forecast(spark, folder).toPandas()
    assert len(rows) == 28 * history.country.nunique() and (rows.forecast >= 0).all()
    assert list(rows.actual) == [
        counts.get(key, 0) for key in zip(rows.country, rows.forecast_day)
    ]
    baseline = rows.country.map(recent_mean).fillna(0)
    assert ((rows.forecast - rows.actual) ** 2).sum() < (
        (baseline - rows.actual) ** 2
    ).sum()


def test_forecast_captures_trend_and_seasonality_despite_outlier(spark):
    def expected_count(day):
        return (100 + 2 * (day // 7)) * (2 if day % 7 == 4 else 1)

    counts = [
        (day, 50_000 if day == -2 else expected_count(day)) for day in range(-140, 0)
    ]
    activity = builders.table(
        spark,
        "customer_id STRING, order_ts TIMESTAMP, n INT",
        [
            ("user-1", midnight(FORECAST_START + timedelta(days=day)), n)
            for day, n in counts
        ],
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    customers = builders.customers(
        spark, [{"customer_id": "user-1", "country": "Peru"}]
    )
    result_df = forecast.forecast_activity(customers, activity, FORECAST_START).orderBy(
        "forecast_day"
    )
    assert collect_tuples(result_df, "forecast") == [
        (pytest.approx(expected_count(d), rel=0.3),) for d in range(28)
    ]


def test_predictions_do_not_leak_future_activity(spark, data_dir):
    customers, activity, rates = Dataset(spark, f"{data_dir}/sf0.01").core
    predictors = [
        (MODEL_CUTOFF, lambda df: outlook.predict_churn_risk(df, rates, MODEL_CUTOFF)),
        (
            MODEL_CUTOFF,
            lambda df: outlook.predict_future_spend(df, rates, MODEL_CUTOFF),
        ),
        (
            midnight(FORECAST_START),
            lambda df: forecast.forecast_activity(customers, df, FORECAST_START),
        ),
    ]
    for cutoff, predict in predictors:
        history_df = activity.where(F.col("order_ts") <= instant(cutoff)).repartition(3)
        assert_same_rows(
            *(
                [row[:-1] for row in collect_tuples(predict(df))]
                for df in (activity, history_df)
            )
        )


def test_learned_weights_match_least_squares_solution(spark, folder):
    cutoff_scores_sql = build_scores_sql(
        f"(SELECT customer_id, {CUTOFF_MICROS} AS as_of FROM core_customer)"
    )
    rows = query_to_pandas(f"FROM {cutoff_scores_sql}", folder).merge(
        fetch_cutoff_metrics(folder), on="customer_id"
    )
    terms = [
        "freq_score",
        "monetary_score",
        "engage_score",
        "recency_score",
        "intercept",
    ]
    features = rows.assign(intercept=1)[terms].astype(float)
    weights = np.linalg.lstsq(features, rows.bought_again * 100.0)[0]
    assert collect_tuples(models.fit_score_weights(spark, folder)) == [
        (term, pytest.approx(weight), current_weight, len(rows))
        for term, weight, current_weight in zip(terms, weights, (35, 25, 25, 15, 0))
    ]


def test_segments_are_compact_and_consistent_with_centroids(spark, folder):
    active_customers = query_to_pandas(
        f"SELECT customer_id FROM {SCORES} WHERE active", folder
    )
    rows = join_ground_truth(models.customer_segments(spark, folder), active_customers)
    points = rows[list(COMPONENTS)].astype(float)
    centroids = np.stack(rows.groupby("segment").centre.first())
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        centroids.shape == (5, 4)
        and (np.stack(rows.centre) == centroids[rows.segment]).all()
    )
    assert (distances.argmin(axis=1) == rows.segment).all()
    assert (
        np.abs(points.groupby(rows.segment).mean().to_numpy() - centroids).max() < 0.01
    )
    assert distances.min(axis=1).mean() <= points.var(ddof=0).sum() / 4


def test_lookalikes_are_approximate_nearest_neighbours(spark, folder):
    log_count_exprs = (
        f"ln(1 + count_if(activity_type = '{t}'))"
        for t in ("purchase", "wishlist", "review", "like")
    )
    features = query_to_pandas(
        f"""SELECT customer_id, fan_score >= 60 AS is_fan,
                   [{", ".join(log_count_exprs)}, ln(1 + sum(usd))] AS point
            FROM {USD_ACTIVITY} JOIN {SCORES} USING (customer_id) WHERE t <= {AS_OF_MICROS} GROUP BY ALL""",
        folder,
    ).set_index("customer_id")
    fans = features.point[features.is_fan]
    non_fans = features.point[~features.is_fan]
    rows = models.fan_lookalikes(spark, folder).toPandas().sort_values("rank")
    assert set(rows.fan_id) == set(fans.index)
    candidates = np.stack(non_fans)
    for fan_id, neighbours in rows.groupby("fan_id"):
        distances = np.linalg.norm(candidates - fans[fan_id], axis=1)
        assert (
            list(neighbours["rank"]) == [1, 2, 3, 4, 5]
            and neighbours.customer_id.is_unique
        )
        assert np.allclose(
            neighbours.distance,
            distances[non_fans.index.get_indexer(neighbours.customer_id)],
        )
        assert (neighbours.distance <= 1.05 * np.sort(distances)[:5] + 1e-12).all()


def generate_synthetic_accounts(rng, num_people):
    """Yield synthetic customer accounts.

    Every fifth person has a duplicate account; every tenth shares a name with an unrelated person.
    """

    def random_name():
        return "".join(
            rng.choices(["ka", "lo", "mi", "ren", "sa", "tor", "u", "vel", "zu"], k=3)
        )

    def random_attributes(username):
        return {
            "email": f"{username}@example.com",
            "phone_e164": rng.choice(
                [f"+1{rng.randrange(10**10)}", "+12025550100", None]
            ),
            "dob": date(1950, 1, 1)
            + timedelta(days=rng.choice([0, *rng.sample(range(20_000), 3)])),
            "city": random_name(),
            "postcode": str(rng.randrange(99)),
        }

    for i in range(num_people):
        account = {
            "customer_id": f"{i}-a",
            "first_name": random_name(),
            "last_name": random_name(),
        }
        account |= random_attributes(i)
        yield account
        if i % 5 == 0:
            overrides = {
                "first_name": account["first_name"] + rng.choice(["", "x"]),
                "dob": None,
            }
            overrides["email"] = rng.choice([account["email"], f"new{i}@example.com"])
            yield account | overrides | {
                "customer_id": f"{i}-b",
                "updated_at": builders.NOW,
            }
        if i % 10 == 1:
            yield account | random_attributes(f"other{i}") | {
                "customer_id": f"namesake{i}-a"
            }


def test_matching_merges_duplicates_but_not_name_only_matches(spark):
    accounts = list(generate_synthetic_accounts(random.Random(10), 1500))
    accounts_df = builders.customers(spark, accounts).withColumnRenamed(
        "updated_at", "seen_at"
    )
    master_records = collect_tuples(
        matching.build_master_records(accounts_df),
        "customer_id",
        "master_id",
        "email",
        "dob",
    )
    merged = [row for row in master_records if row[0] != row[1]]
    true_positives = [
        row for row in merged if row[0].split("-")[0] == row[1].split("-")[0]
    ]
    assert len(master_records) == len(accounts)
    assert (
        len(true_positives) >= 0.97 * len(merged) and len(true_positives) >= 0.97 * 300
    )
    accounts_by_id = {account["customer_id"]: account for account in accounts}
    for newer_id, older_id, email, dob in true_positives:
        assert (email, dob) == (
            accounts_by_id[newer_id]["email"],
            accounts_by_id[older_id]["dob"],
        )


def test_exact_duplicates_are_paired_with_one_representative(spark):
    accounts = list(generate_synthetic_accounts(random.Random(11), 200))
    duplicates = [accounts[-1] | {"customer_id": f"copy-{i}"} for i in range(300)]
    pairs_df = matching.compute_match_probabilities(
        builders.customers(spark, accounts + duplicates)
    )
    duplicate_pairs = collect_tuples(pairs_df.where("b LIKE 'copy-%'"))
    assert len(duplicate_pairs) == 300
    assert all(
        a == accounts[-1]["customer_id"] and probability > 0.99
        for a, _, probability in duplicate_pairs
    )


def test_every_account_gets_one_master_record(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    customer_ids = query_to_pandas(
        f"SELECT DISTINCT customer_id FROM {CUSTOMER_STATES}", folder
    )
    rows = join_ground_truth(
        identity.learned_customer_matching(spark, folder), customer_ids
    )
    ids_by_master = rows.groupby("master_id").customer_id
    assert (ids_by_master.transform("min") == rows.master_id).all()
    assert (ids_by_master.transform("size") == rows.accounts).all()
    assert ((rows.match_probability >= 0.9) == (rows.accounts > 1)).all()
    assert 0 < (rows.accounts > 1).mean() < 0.2


def test_shared_contact_details_generate_candidate_pairs_regardless_of_name(spark):
    accounts = list(generate_synthetic_accounts(random.Random(12), 300))
    names = [
        ("Robert", "Smith"),
        ("Bob", "Smith"),
        ("Smith", "Robert"),
        (None, "Smith"),
    ]
    shared_fields = {
        "email": "r@example.com",
        "phone_e164": "+12025550199",
        "dob": date(1980, 2, 3),
    }
    variants = [
        shared_fields | {"customer_id": f"v{i}", "first_name": first, "last_name": last}
        for i, (first, last) in enumerate(names)
    ]
    pairs = collect_tuples(
        matching.compute_match_probabilities(
            builders.customers(spark, accounts + variants)
        )
    )
    likely_matches = {
        (a, b) for a, b, probability in pairs if b.startswith("v") and probability > 0.9
    }
    assert likely_matches >= {("v0", "v1"), ("v0", "v2"), ("v0", "v3")}
    assert len(pairs) < len(accounts)


@pytest.mark.usefixtures("like_a_cluster")
def test_matching_shuffle_bytes_per_account_are_bounded(spark):
    accounts = [
        account | {"city": "springfield", "dob": date(1980, 1, 1 + i % 28)}
        for i, account in enumerate(
            generate_synthetic_accounts(random.Random(13), 1500)
        )
    ]
    accounts_df = builders.customers(spark, accounts)
    pairs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_tuples(matching.compute_match_probabilities(accounts_df))
    )
    same_email_pairs = {
        (first["customer_id"], second["customer_id"])
        for first, second in zip(accounts, accounts[1:])
        if first["email"] == second["email"]
    }
    assert same_email_pairs and same_email_pairs <= {(a, b) for a, b, _ in pairs}
    assert 0 < shuffle_bytes < 2000 * len(accounts)


def test_fits_five_centroids_for_close_heavily_duplicated_points(spark):
    coordinate = (F.col("id") % 9 / 10_000).cast("decimal(12,6)")
    points = spark.range(100_001).select(
        *(coordinate.alias(name) for name in COMPONENTS)
    )
    assert len(audiences._fit_centroids(points, 5, seed=0)) == 5


def test_forecast_uses_history_older_than_26_weeks(spark, data_dir):
    customers, activity, _ = Dataset(spark, f"{data_dir}/sf0.01").core
    cutoff = instant(midnight(FORECAST_START - timedelta(weeks=26)))
    downsampled_df = activity.where(
        (F.col("order_ts") > cutoff) | (F.hash("order_id") > 0)
    )
    baseline_total, downsampled_total = (
        forecast.forecast_activity(customers, df, FORECAST_START)
        .agg(F.sum("forecast"))
        .first()
        for df in (activity, downsampled_df)
    )
    assert baseline_total < downsampled_total
