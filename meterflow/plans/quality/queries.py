"""Queries on sensor data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import baselines, quality, temperature
from meterflow.sources import inputs


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and expected daily reading counts for each periodic sensor."""
    return quality.compute_completeness(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a periodic sensor sent no valid readings."""
    return quality.find_gaps(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reported the same value at least six times in a row."""
    return quality.find_stuck_runs(inputs.readings(spark, data_dir))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings far outside their sensor's usual range."""
    return quality.find_spikes(inputs.readings(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's baseline and spread by iteratively discarding outliers."""
    return baselines.compute_clipped_baselines(inputs.readings(spark, data_dir))


def thermometer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each building's two thermometers week by week to detect drift."""
    return temperature.compute_weekly_drift(inputs.readings(spark, data_dir))


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature and overheating statistics, time-weighted to avoid bias from gaps and duplicates."""
    return temperature.compute_time_weighted_daily_stats(
        inputs.readings(spark, data_dir)
    )


def temperature_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every thermometer to a common 30-minute grid, filling gaps of up to four hours."""
    return temperature.resample(inputs.readings(spark, data_dir))
