"""Fleet-wide queries across all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import exports
from meterflow.operators import sketches, supply
from meterflow.session import new_work_path
from meterflow.sources import inputs


def supply_tree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's root in the supply network and the energy usage of its subtree."""
    return supply.compute_subtree_usage(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def outage_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each day without readings upstream to the building where the outage originated."""
    return supply.find_outage_origins(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly p05, p50 and p95 values per topic."""
    return sketches.estimate_value_quantiles(inputs.readings(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival latency per district and topic, to identify poor uplinks."""
    return sketches.estimate_arrival_delays(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active sensors per day and trailing week from stored daily sketches."""
    daily_sketches = exports.store_sensor_sketches(
        inputs.readings(spark, data_dir), new_work_path(spark, "sketches")
    )
    return sketches.estimate_active_sensors(daily_sketches)
