"""Queries on building usage totals and patterns over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import presence, usage
from meterflow.sources import inputs


def rolling_week_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's energy and water usage for each day, its trailing week and the week before that."""
    return usage.compute_rolling_weekly_usage(inputs.readings(spark, data_dir))


def local_day_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and water usage by day in each building's local time zone."""
    return usage.aggregate_by_local_day(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly energy and water usage by district and building type, with all subtotals."""
    return usage.compute_fleet_rollup(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def energy_intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings within each building type by daily energy usage per square metre."""
    return usage.rank_by_energy_intensity(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def district_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's daily peak hour and compare its load with the sum of the individual building peaks."""
    return usage.find_coincident_peaks(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's typical energy usage for every local hour of the week."""
    return usage.compute_weekly_profile(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def unoccupied_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's energy usage while no motion has been detected for two hours."""
    return presence.unoccupied_energy(inputs.readings(spark, data_dir))
