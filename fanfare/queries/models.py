"""Audience and prediction models trained on the stored activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanfare.models import audiences, forecast, outlook
from fanfare.queries.dates import AS_OF, FORECAST_START, MODEL_CUTOFF
from fanfare.sources.dataset import Dataset


def fan_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookalike audience from the five non-fans most similar to each active fan."""
    data = Dataset(spark, folder)
    return audiences.find_fan_lookalikes(data.activity, data.rates, AS_OF)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active customers into five behavioural segments."""
    data = Dataset(spark, folder)
    return audiences.segment_customers(data.activity, data.rates, AS_OF)


def fit_score_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit score weights to predict a future purchase and return them with the manual weights."""
    data = Dataset(spark, folder)
    return outlook.learned_score_weights(data.activity, data.rates, MODEL_CUTOFF)


def lapse_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn (90 days of inactivity) for active customers, alongside actual outcomes."""
    data = Dataset(spark, folder)
    return outlook.predict_churn_risk(data.activity, data.rates, MODEL_CUTOFF)


def future_spend_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's typical spend over the next 90 days, alongside actual spend."""
    data = Dataset(spark, folder)
    return outlook.predict_future_spend(data.activity, data.rates, MODEL_CUTOFF)


def activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast four weeks of daily activity per country, alongside actual activity."""
    data = Dataset(spark, folder)
    return forecast.forecast_activity(data.customers, data.activity, FORECAST_START)
