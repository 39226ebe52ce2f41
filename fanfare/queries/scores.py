"""Queries for fan scores and the fanbase reports derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fanfare.jobs.catalog import FANBASE_VIEW, SCORE_VIEW
from fanfare.jobs.score_tables import DailyScoreRefresh, ScoreHistory
from fanfare.plans import fanbase, rate_impact, score_history, scores
from fanfare.queries.dates import AS_OF, REFRESH_DAYS, REPORT_DAY, SNAPSHOT_DAYS
from fanfare.queries.inputs import empty_warehouse, scored_customers
from fanfare.sources.dataset import Dataset
from fanfare.sources.storage import create_scratch_folder


def fan_scores(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Score every customer from 0 to 100 and register the result as a temporary view."""
    result = scores.fan_scores(*Dataset(spark, folder).core, as_of)
    result.createOrReplaceTempView(SCORE_VIEW)
    return result


def fanbase_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fan count, mean and median score per country and register a temporary view."""
    result = _fanbase(spark, folder)
    result.createOrReplaceTempView(FANBASE_VIEW)
    return result


def top_countries(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the top countries by average fan score, then fan count."""
    return fanbase.top_countries(_fanbase(spark, folder), top)


def active_fanbase(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by fanbase, counting only fans with recorded activity."""
    return fanbase.active_fanbase(scored_customers(spark, folder))


def top_fans_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring active fans per country, for outreach."""
    return fanbase.top_fans_per_country(scored_customers(spark, folder))


def fan_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers globally and within their country, with a running total of spend."""
    return fanbase.leaderboard(scored_customers(spark, folder))


def fanbase_geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fan metrics by city, state and country, with a grand total."""
    return fanbase.geo_rollup(scored_customers(spark, folder))


def fan_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's fan metrics at every score threshold from 0 to 100."""
    return fanbase.threshold_sweep(scored_customers(spark, folder))


def fanbase_by_age_and_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fan metrics by age band and most-used channel."""
    activity = Dataset(spark, folder).activity
    return fanbase.by_age_and_channel(scored_customers(spark, folder), activity, AS_OF)


def fan_score_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the score history with a snapshot at the start of each month of the past year."""
    history = ScoreHistory(spark, create_scratch_folder(spark))
    history.backfill(*Dataset(spark, folder).core, SNAPSHOT_DAYS)
    return history.read()


def incremental_score_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh for a week, processing only newly loaded activity in each run."""
    refresh = DailyScoreRefresh(spark, create_scratch_folder(spark))
    tables = Dataset(spark, folder).core
    for day in REFRESH_DAYS:
        refresh.run(day, *tables)
    return refresh.history.read()


def fan_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each country's monthly change in fans into new customers, gains and losses."""
    dataset = Dataset(spark, folder)
    snapshots = score_history.score_snapshots(*dataset.core, SNAPSHOT_DAYS)
    return score_history.fan_movement(snapshots, dataset.customers, SNAPSHOT_DAYS[0])


def fan_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Project when each active fan drops below the threshold without new activity, for outreach."""
    dataset = Dataset(spark, folder)
    return score_history.fan_expiry(dataset.activity, dataset.rates, REPORT_DAY)


def score_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the customer's point-in-time score at each purchase, using only prior activity."""
    dataset = Dataset(spark, folder)
    return score_history.score_at_purchase(dataset.activity, dataset.rates)


def refresh_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the rate table with the seed rates and return customers whose spend changes."""
    dataset = Dataset(spark, folder)
    warehouse = empty_warehouse(spark)
    warehouse.replace_rates(dataset.rates)
    old_rates = warehouse.rates
    warehouse.replace_rates()
    return rate_impact.rate_change_impact(
        dataset.activity, old_rates, warehouse.rates, AS_OF
    )


def unrated_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report the scored spend converted at the fallback rate and how many fans depend on it."""
    dataset = Dataset(spark, folder)
    return rate_impact.unrated_exposure(dataset.activity, dataset.rates, AS_OF)


def _fanbase(spark: SparkSession, folder: str) -> DataFrame:
    return fanbase.fanbase_by_country(scored_customers(spark, folder)).drop("customers")
