"""Daily aggregates over all valid readings, including late and resent ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.values import is_meter, sum_if
from meterflow.operators.readings import select_sensors, filter_valid_readings, with_day


def aggregate_daily(
    readings: DataFrame, keys: Sequence[str], /, **figures: Column
) -> DataFrame:
    """Compute the given aggregates per key and UTC day. Days without readings produce no row."""
    return (
        with_day(readings)
        .groupBy(*keys, "day")
        .agg(*(agg_expr.alias(name) for name, agg_expr in figures.items()))
    )


def aggregate_device_energy(readings: DataFrame) -> DataFrame:
    energy_readings = select_sensors(
        filter_valid_readings(readings), topics.ENERGY_SENSORS
    )
    return aggregate_daily(
        energy_readings,
        ["site_id", "sensor"],
        energy_wh=F.sum("value"),
        readings=F.count("*"),
    )


def aggregate_mean_temperature(readings: DataFrame) -> DataFrame:
    temperature_readings = select_sensors(
        filter_valid_readings(readings), topics.THERMOMETERS
    )
    return aggregate_daily(
        temperature_readings,
        ["site_id", "sensor"],
        mean_c=F.avg("value"),
        readings=F.count("*"),
    )


def aggregate_motion(readings: DataFrame) -> DataFrame:
    return aggregate_daily(
        filter_valid_readings(readings, [topics.MOTION]),
        ["site_id"],
        motion=F.sum("value"),
        readings=F.count("*"),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
    )


def aggregate_site_days(readings: DataFrame, **count_conditions: Column) -> DataFrame:
    """Aggregate to one wide row per site and day. A metric is null if its topic had no readings that day.

    Each entry in `count_conditions` adds a column counting the readings that satisfy it.
    """

    def is_topic(topic: str) -> Column:
        return F.col("topic") == topic

    def get_last_reading(topic: str) -> Column:
        return F.max_by("last_value", F.when(is_topic(topic), F.col("meter_ts")))

    # Taking the highest seq per meter timestamp, then the latest timestamp, finds the last reading without a sort.
    partials = aggregate_daily(
        filter_valid_readings(readings, topics.SUBSCRIBED).withColumn(
            "meter_ts", F.when(is_meter(), F.col("ts"))
        ),
        ["site_id", "topic", "meter_ts"],
        value=F.sum("value"),
        readings=F.count("*"),
        last_value=F.max_by("value", "seq"),
        **{name: F.count_if(condition) for name, condition in count_conditions.items()},
    )
    return partials.groupBy("site_id", "day").agg(
        sum_if(is_topic(topics.ELECTRICAL)).alias("electrical_wh"),
        sum_if(is_topic(topics.HVAC)).alias("hvac_wh"),
        sum_if(is_topic(topics.WATER)).alias("water_litres"),
        sum_if(is_topic(topics.MOTION)).alias("motion"),
        (
            sum_if(is_topic(topics.THERMO))
            / sum_if(is_topic(topics.THERMO), "readings")
        ).alias("mean_c"),
        get_last_reading(topics.TOTAL_ENERGY).alias("energy_meter"),
        get_last_reading(topics.TOTAL_WATER).alias("water_meter"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
