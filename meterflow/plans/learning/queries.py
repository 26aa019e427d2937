"""Queries that train a model and apply it."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import exports
from meterflow.models import anomalies, imputation, leaks, load, occupancy, shapes
from meterflow.session import new_work_path
from meterflow.sources import inputs

# Train/test cutoffs: models are trained on earlier data and score the rest.
FIRST_SCORED_HOUR = datetime(2024, 3, 25, tzinfo=UTC)
FIRST_SCORED_INSPECTION = date(2024, 3, 22)


def hvac_temperature_model(
    spark: SparkSession, data_dir: str, test_from: datetime = FIRST_SCORED_HOUR
) -> DataFrame:
    """Regress each building's HVAC usage on temperature and compare later usage with the predictions."""
    return load.regress_hvac_on_temperature(inputs.readings(spark, data_dir), test_from)


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FIRST_SCORED_HOUR
) -> DataFrame:
    """Return each building's forecast and actual hourly energy usage for the week beginning at `start`."""
    return load.forecast_hourly_load(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir), start
    )


def similar_load_days(
    spark: SparkSession, data_dir: str, max_distance: float = 1.0
) -> DataFrame:
    """For each building-day, find the five nearest neighbours by load shape among other buildings."""
    return shapes.find_similar_days(
        inputs.readings(spark, data_dir), reach=max_distance
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all building-days into five typical load shapes and write the centroids to a table."""
    return exports.write_typical_shapes(
        inputs.readings(spark, data_dir), new_work_path(spark, "typical-shapes")
    )


def leak_classifier(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_INSPECTION
) -> DataFrame:
    """Train on earlier inspections and telemetry, then predict the leak probability for each later inspection."""
    return leaks.score_inspections(
        inputs.read_inspections(spark, data_dir),
        inputs.readings(spark, data_dir),
        score_from,
    )


def occupancy_classifier(
    spark: SparkSession, data_dir: str, score_from: datetime = FIRST_SCORED_HOUR
) -> DataFrame:
    """Predict the hourly occupancy probability, including for buildings without motion sensors."""
    return occupancy.estimate_presence(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir), score_from
    )


def abnormal_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank building-days by a multivariate anomaly score over energy, water, temperature and motion."""
    return anomalies.rank_anomalous_days(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def missing_usage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing energy and water readings from history, neighbouring devices and the main meter."""
    return imputation.impute_missing_readings(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )
