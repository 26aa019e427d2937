"""Queries for daily aggregates. Late and resent readings are included."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import EPOCH
from meterflow.jobs import exports
from meterflow.jobs.refresh import DailySensorStats
from meterflow.operators import readings, rollups
from meterflow.operators.ordered import compute_range_bounds
from meterflow.session import new_work_path
from meterflow.sources import inputs


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings of the six sensors that have a dedicated series."""
    valid_readings = readings.filter_valid_readings(
        inputs.readings(spark, data_dir)
    ).select(*readings.READING_COLUMNS)
    return readings.select_sensors(
        valid_readings, topics.ENERGY_SENSORS | topics.THERMOMETERS
    )


def day_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with timestamps truncated to the UTC day."""
    return readings.truncate_to_day(
        readings.filter_valid_readings(inputs.readings(spark, data_dir))
    ).select(*readings.READING_COLUMNS)


def daily_device_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy usage for each declared device."""
    return rollups.aggregate_device_energy(inputs.readings(spark, data_dir))


def daily_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted daily mean for each declared thermometer."""
    return rollups.aggregate_mean_temperature(inputs.readings(spark, data_dir))


def daily_motion_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum motion values per site and day, with the first and last timestamps."""
    return rollups.aggregate_motion(inputs.readings(spark, data_dir))


def site_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide dashboard table with one row per building and day, partitioned by day."""
    return exports.write_site_report(
        inputs.readings(spark, data_dir),
        inputs.sites(spark, data_dir),
        new_work_path(spark, "report"),
    )


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Build daily sensor statistics incrementally, with each run loading only rows received since the previous run."""
    source_df = inputs.readings(spark, data_dir)
    daily_stats = DailySensorStats(spark, new_work_path(spark, "daily-figures"))
    for cutoff_micros in compute_range_bounds(
        source_df, F.unix_micros("received_at"), runs
    ):
        daily_stats.refresh(
            source_df, until=EPOCH + timedelta(microseconds=cutoff_micros)
        )
    return daily_stats.table.read()
