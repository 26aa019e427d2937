"""Queries on main meters and on usage that downstream devices do not account for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import topics
from meterflow.operators import balances, meters, usage
from meterflow.operators.readings import (
    MESSAGE_KEYS,
    READING_COLUMNS,
    filter_valid_readings,
)
from meterflow.sources import inputs


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings of the cumulative main meters, unchanged."""
    return meters.filter_meter_readings(inputs.readings(spark, data_dir)).select(
        *READING_COLUMNS
    )


def meter_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage as the difference between consecutive cumulative meter readings in arrival order."""
    return meters.with_difference(meter_readings(spark, data_dir))


def suspect_meter_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter differences that do not represent one day's usage, with the reason (reset, resend, missed day, etc.)."""
    return meters.find_suspect_differences(inputs.readings(spark, data_dir))


def running_usage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total of each device's interval usage, like a cumulative meter."""
    device_readings = filter_valid_readings(
        inputs.readings(spark, data_dir), topics.DEVICES
    )
    return meters.with_running_total(device_readings).select(
        *MESSAGE_KEYS, "sensor", "ts", "running_total"
    )


def meter_daily_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate meter usage to days for billing, handling resets, missed days and readings not taken at midnight."""
    return meters.allocate_to_days(inputs.readings(spark, data_dir))


def signed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leak balance's ledger entries: meter credits and device debits, flagged as counted or dropped."""
    entries = balances.build_ledger(inputs.readings(spark, data_dir))
    return entries.select(
        *MESSAGE_KEYS, "utility", "sensor", "day", "amount", "counted"
    )


def daily_leak_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leak balances as the main job stores them: cumulative meter reading minus device usage."""
    return balances.leak_balance(inputs.readings(spark, data_dir))


def leak_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leak balances that excluded late readings, along with restated values that include them."""
    return balances.compute_restatements(inputs.readings(spark, data_dir))


def daily_interval_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual daily loss: the increase in main meter readings minus downstream device usage."""
    return balances.compute_interval_balance(inputs.readings(spark, data_dir))


def stalled_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leak balances blocked by a lagging or idle topic, and identify that topic."""
    return balances.find_stalled_balances(inputs.readings(spark, data_dir))


def leak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days on which more than 25% of metered usage was not accounted for by devices."""
    return balances.leak_episodes(inputs.readings(spark, data_dir))


def loss_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow leaks by accumulating daily loss above the building's baseline loss ratio."""
    return balances.detect_loss_drift(inputs.readings(spark, data_dir))


def night_flow_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local nights with continuous water flow, which suggests a leak downstream of the flow sensor."""
    return usage.find_night_flows(
        inputs.readings(spark, data_dir), inputs.sites(spark, data_dir)
    )
