"""Sensor data quality checks: missing readings, stuck values and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    micros,
    micros_between,
    micros_into_day,
)
from meterflow.functions.values import FLOAT_TOLERANCE, is_finite
from meterflow.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    nearest_non_null,
    total,
    value_at_rank,
    compute_value_ranks,
)
from meterflow.operators.readings import (
    READING_COLUMNS,
    SENSOR_KEYS,
    build_timelines,
    filter_valid_readings,
    with_day,
)
from meterflow.operators.sites import with_interval
from meterflow.operators.skew import colocated, lookup
from meterflow.session import materialize


def _interval_micros() -> Column:
    return F.col("interval_minutes") * micros(MINUTE)


def _ceil_div(number: Column, divisor: Column | int) -> Column:
    return -floor_div(-number, divisor)


def compute_completeness(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the reporting slots that contain a finite value, per periodic sensor and day."""
    periodic = readings.filter(F.col("topic").isin(*topics.PERIODIC)).filter(
        "sensor IS NOT NULL AND ts IS NOT NULL"
    )
    slot = floor_div(micros_into_day("ts"), _interval_micros())
    slot_counts = (
        colocated(with_day(with_interval(periodic, sites)), [*SENSOR_KEYS, "day"])
        .groupBy(*SENSOR_KEYS, "day", "interval_minutes", slot.alias("slot"))
        .agg(F.count("*").alias("rows"), F.count_if(is_finite("value")).alias("finite"))
    )
    filled_slots = F.count_if(F.col("finite") > 0)
    return slot_counts.groupBy(
        *SENSOR_KEYS,
        "day",
        _ceil_div(F.lit(micros(DAY)), _interval_micros()).alias("expected_slots"),
    ).agg(
        filled_slots.alias("filled_slots"),
        F.sum(F.col("rows") - F.col("finite")).alias("unusable_rows"),
        (F.sum("finite") - filled_slots).alias("surplus_rows"),
    )


def find_gaps(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find gaps longer than two reporting intervals between a periodic sensor's valid readings."""
    timestamps = filter_valid_readings(readings, topics.PERIODIC).select(
        *SENSOR_KEYS, "ts"
    )
    time_order = OrderedGroups(timestamps, SENSOR_KEYS, "ts")
    # Duplicate timestamps give zero-length gaps, so only deduplicate when there are too many to fit in a slice.
    sliceable = timestamps.distinct() if time_order.has_hot_position else timestamps
    with_previous = time_order.preceding(
        with_interval(sliceable, sites), gap_start=max_aggregate("ts")
    )
    gap_micros = micros_between("gap_start", "ts")
    return with_previous.filter(gap_micros > 2 * _interval_micros()).select(
        *SENSOR_KEYS,
        "gap_start",
        F.col("ts").alias("gap_end"),
        (_ceil_div(gap_micros, _interval_micros()) - 1).alias("missed"),
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least `min_readings` consecutive identical values per sensor. `min_readings` must be 2 or more."""
    timeline, time_order = build_timelines(
        filter_valid_readings(readings, topics.VARYING)
    )
    with_previous = time_order.preceding(
        timeline,
        place=total(F.lit(1)),
        previous=nearest_non_null("value"),
        previous_ts=max_aggregate("ts"),
    )
    repeats = materialize(
        with_previous.filter(F.col("value") == F.col("previous")), "repeats"
    )
    # Gaps and islands: a reading's overall index minus its index among the repeats is constant within a run and identifies it.
    partial_runs = (
        time_order.preceding(repeats, earlier_repeats=total(F.lit(1)))
        .groupBy(
            *time_order.slice_keys,
            (F.col("place") - F.zeroifnull("earlier_repeats")).alias("run"),
        )
        .agg(
            F.min("previous_ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.count("*") + 1).alias("readings"),
            F.min_by("previous", "ts").alias("value"),
        )
    )
    # Consecutive partial runs share a boundary reading, so count it only once.
    runs = time_order.rejoined(
        partial_runs,
        "run",
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum(F.col("readings") - 1) + 1).alias("readings"),
        F.min_by("value", "first_ts").alias("value"),
    )
    return runs.filter(F.col("readings") >= min_readings).drop("run")


def find_spikes(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Find readings outside their sensor's 5th to 95th percentile range by more than the width of that range."""
    periodic = filter_valid_readings(readings, topics.PERIODIC).select(*READING_COLUMNS)
    size, value, low, high = (
        F.col(name) for name in ("size", "value", "usual_low", "usual_high")
    )
    percentiles = (
        compute_value_ranks(periodic, SENSOR_KEYS, "value")
        .filter(size >= min_readings)
        .groupBy(*SENSOR_KEYS)
        .agg(
            value_at_rank("value", _ceil_div(size, 20)).alias("usual_low"),
            value_at_rank("value", _ceil_div(19 * size, 20)).alias("usual_high"),
        )
    )
    is_outlier = F.greatest(value - high, low - value) > high - low + FLOAT_TOLERANCE
    with_percentiles = lookup(
        periodic, materialize(percentiles, "usual-ranges"), SENSOR_KEYS, "inner"
    )
    return with_percentiles.filter(is_outlier).select(*READING_COLUMNS, low, high)
