"""Conversion between cumulative meter readings and usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    DAY,
    HOUR,
    days_overlapped,
    micros,
    micros_between,
    micros_into_day,
    micros_within_day,
)
from meterflow.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    nearest_non_null,
    total,
)
from meterflow.operators.readings import (
    READING_COLUMNS,
    SENSOR_KEYS,
    ArrivalOrder,
    build_timelines,
    filter_valid_readings,
)


def filter_meter_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings of the cumulative main meters, unchanged."""
    return filter_valid_readings(readings, topics.METERS)


def with_difference(
    readings: DataFrame, arrival_order: ArrivalOrder | None = None
) -> DataFrame:
    """Add `diff`: the value minus the sensor's previous value in arrival order.

    The first reading's `diff` is its own value. Negative differences from resets or out-of-order
    readings are kept, so a meter's differences always sum to its last value.
    """
    lagged = (arrival_order or ArrivalOrder(readings, SENSOR_KEYS)).preceding(
        readings, previous=nearest_non_null("value")
    )
    return lagged.withColumn("diff", F.col("value") - F.zeroifnull("previous")).drop(
        "previous"
    )


def find_suspect_differences(readings: DataFrame) -> DataFrame:
    """Find meter readings whose `diff` is not one day's usage, and label each with the first matching `fault`."""
    meter_readings = filter_meter_readings(readings).select(*READING_COLUMNS)
    lagged = ArrivalOrder(meter_readings, SENSOR_KEYS).preceding(
        meter_readings,
        previous=nearest_non_null("value"),
        previous_ts=nearest_non_null("ts"),
        newest_ts=max_aggregate("ts"),
    )
    elapsed = micros_between("previous_ts", "ts")
    diff = F.col("value") - F.zeroifnull("previous")
    fault = (
        F.when(elapsed.isNull(), "first_reading")
        .when(elapsed == 0, "resent")
        .when(
            (elapsed < 0) | (F.col("previous_ts") < F.col("newest_ts")), "out_of_order"
        )
        .when(diff < 0, "reset")
        .when(elapsed > micros(DAY), "missed_days")
        .when((elapsed < micros(DAY)) | (micros_into_day("ts") != 0), "off_midnight")
    )
    return lagged.select(
        *READING_COLUMNS, diff.alias("diff"), fault.alias("fault")
    ).filter(F.col("fault").isNotNull())


def with_running_total(readings: DataFrame) -> DataFrame:
    """Add `running_total`, the cumulative sum of the sensor's values. This is the inverse of `with_difference`."""
    prefix_sums = OrderedGroups(readings, SENSOR_KEYS, "seq").preceding(
        readings, earlier=total("value")
    )
    return prefix_sums.withColumn(
        "running_total", F.zeroifnull("earlier") + F.col("value")
    ).drop("earlier")


def allocate_to_days(
    readings: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Prorate the usage between consecutive meter readings across the days they span.

    A decrease is treated as a meter reset, so usage is the new value. Gaps longer than `max_gap` are skipped.
    """
    timeline, event_time_order = build_timelines(filter_meter_readings(readings))
    intervals = event_time_order.preceding(
        timeline, start=nearest_non_null("ts"), start_value=nearest_non_null("value")
    )
    duration = micros_between("start", "ts")
    is_reset = F.col("value") < F.col("start_value")
    usage = F.when(is_reset, F.col("value")).otherwise(
        F.col("value") - F.col("start_value")
    )
    overlap = micros_within_day("start", "ts", "day")
    return (
        intervals.filter(duration <= micros(max_gap))
        .withColumn("day", F.explode(days_overlapped("start", "ts")))
        .groupBy(*SENSOR_KEYS, "day")
        .agg(
            F.sum(usage * (overlap / duration)).alias("allocated"),
            (F.sum(overlap) / micros(HOUR)).alias("covered_hours"),
            F.bool_or(is_reset).alias("had_reset"),
        )
    )
