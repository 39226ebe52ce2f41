"""Behavioural audiences: customer segmentation and fan lookalikes."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.functions.score import (
    ACTIVITY_TYPES,
    DEFAULT_SCORE_MODEL,
    ScoreModel,
    as_columns,
    is_purchase,
)
from fanfare.functions.times import to_micros
from fanfare.operators.neighbours import nearest_neighbours
from fanfare.plans.currency import with_usd
from fanfare.plans.scores import activity_measures, customer_activity_as_of, with_scores
from fanfare.sources.storage import materialize

logger = logging.getLogger(__name__)

COMPONENTS = ("recency_score", "freq_score", "monetary_score", "engage_score")

_MAX_ITERATIONS = 200
_CLUSTERING_ATTEMPTS = 5


def segment_customers(
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    num_segments: int = 5,
    seed: int = 0,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Return each active customer's four score components, k-means `segment` and its `centre`."""
    scored_df = with_scores(
        activity_measures(activity, rates, as_of, model), as_of, model
    )
    points_df = materialize(scored_df.select("customer_id", *COMPONENTS))
    feature_cols = [F.col(name).cast("double") for name in COMPONENTS]
    centroids = _fit_centroids(points_df, num_segments, seed) or [
        [0.0] * len(COMPONENTS)
    ]
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(feature_cols, centroid))
            for centroid in centroids
        )
    )
    nearest_segment = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    return points_df.withColumn("segment", nearest_segment).withColumn(
        "centre", F.lit(centroids)[F.col("segment")]
    )


def find_fan_lookalikes(
    activity: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    k: int = 5,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Find each active fan's `k` nearest non-fans by log-scaled lifetime counts and spend."""
    lifetime_aggs = [
        *(
            F.count_if(F.col("activity_type") == activity_type)
            for activity_type in ACTIVITY_TYPES
        ),
        F.greatest(F.sum(F.when(is_purchase(), F.col("usd"))), F.lit(0)),
    ]
    measures_df = (
        with_usd(customer_activity_as_of(activity, as_of), rates)
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            F.array(*map(F.log1p, lifetime_aggs)).alias("point"),
            *as_columns(model.measures(to_micros(as_of))),
        )
    )
    points_df = materialize(
        with_scores(measures_df, as_of, model).select("id", "point", "fan_score")
    )
    pairs_df = nearest_neighbours(
        points_df.filter(model.is_fan()), points_df.filter(~model.is_fan()), k
    )
    return pairs_df.selectExpr(
        "id AS fan_id", "rank", "neighbour AS customer_id", "distance"
    )


def _fit_centroids(points_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centroids of the non-empty clusters.

    Duplicate points are collapsed into a single point weighted by its customer count.
    """
    distinct_df = materialize(
        points_df.groupBy(*COMPONENTS)
        .agg(F.count("*").alias("customers"))
        .select(F.array(*COMPONENTS).cast("array<double>").alias("point"), "customers")
    )
    if len(head_rows := distinct_df.head(k + 1)) <= k:
        return sorted(row.point for row in head_rows)
    features_df = distinct_df.withColumn("features", array_to_vector("point"))
    k_means = KMeans(k=k, tol=2e-3, maxIter=_MAX_ITERATIONS, weightCol="customers")
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        centroids = [
            c.tolist() for c, size in zip(model.clusterCenters(), cluster_sizes) if size
        ]
        if len(centroids) == k and model.summary.numIter < _MAX_ITERATIONS:
            break
    else:
        logger.warning(
            "k-means has not settled on %d segments; using %d", k, len(centroids)
        )
    return sorted(centroids)
