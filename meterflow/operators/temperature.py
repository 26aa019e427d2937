"""Temperature analyses. Values outside the plausible range for an indoor thermometer are ignored."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    HOUR,
    days_overlapped,
    floor_time,
    micros,
    micros_between,
    micros_within_day,
    shift_time,
    utc_day,
    week_start,
)
from meterflow.operators.ordered import OrderedGroups, max_aggregate, nearest_non_null
from meterflow.operators.readings import build_timelines, filter_valid_readings

LOWEST_C, HIGHEST_C = 12.0, 35.0
COMFORT_LIMIT_C = 26.0
OVERHEATED_C = 28.0


def filter_plausible_temperatures(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings, [topics.THERMO]).filter(
        F.col("value").between(LOWEST_C, HIGHEST_C)
    )


def compute_weekly_drift(
    readings: DataFrame,
    sensor_a: str = "TH1",
    sensor_b: str = "TH2",
    min_pairs: int = 12,
) -> DataFrame:
    """Compute each site's weekly drift of `sensor_b` relative to `sensor_a`, using readings with equal timestamps."""

    def get_latest_value(sensor: str) -> Column:
        return F.max_by("value", F.when(F.col("sensor") == sensor, F.col("seq")))

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    temperatures = filter_plausible_temperatures(readings).filter(
        F.col("sensor").isin(sensor_a, sensor_b)
    )
    pairs = temperatures.groupBy("site_id", "ts").agg(
        get_latest_value(sensor_a).alias("a"), get_latest_value(sensor_b).alias("b")
    )
    diff = F.col("b") - F.col("a")
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    weekly_stats = (
        pairs.dropna()
        .groupBy("site_id", week_start(utc_day("ts")).alias("week_start"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(F.abs(F.avg(diff)) < 1e-9, 0.0)
            .otherwise(F.avg(diff))
            .alias("offset_c"),
            F.max(F.abs(diff)).alias("max_gap_c"),
            F.when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
    )
    return weekly_stats.filter(F.col("pairs") >= min_pairs)


def compute_time_weighted_daily_stats(
    readings: DataFrame, max_hold: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute the daily mean and degree hours above the comfort limit, forward-filling values for up to `max_hold`."""
    timeline, ordered_groups = build_timelines(filter_plausible_temperatures(readings))
    intervals = ordered_groups.following(
        timeline, next_ts=nearest_non_null("ts")
    ).withColumn("until", F.least("next_ts", shift_time("ts", max_hold)))
    duration = micros_within_day("ts", "until", "day")
    value = F.col("value")
    return (
        intervals.withColumn("day", F.explode(days_overlapped("ts", "until")))
        .groupBy("site_id", "sensor", "day")
        .agg(
            (F.sum(duration) / micros(HOUR)).alias("covered_hours"),
            (F.sum(duration * value) / F.sum(duration)).alias("mean_c"),
            (
                F.sum(duration * F.greatest(value - COMFORT_LIMIT_C, F.lit(0.0)))
                / micros(HOUR)
            ).alias("degree_hours"),
        )
    )


def resample(
    readings: DataFrame, step: timedelta = HOUR / 2, max_gap: timedelta = 4 * HOUR
) -> DataFrame:
    """Resample temperatures to a regular time grid, linearly interpolating across gaps of at most `max_gap`."""
    timeline, ordered_groups = build_timelines(filter_plausible_temperatures(readings))
    intervals = ordered_groups.following(
        timeline, next_ts=nearest_non_null("ts"), next_value=nearest_non_null("value")
    )
    gap = micros_between("ts", "next_ts")
    # Each reading generates the grid timestamps in the half-open interval [ts, next_ts).
    grid_end = F.when(gap <= micros(max_gap), F.unix_micros("next_ts") - 1).otherwise(
        F.unix_micros("ts")
    )
    grid = F.sequence(
        F.unix_micros(floor_time("ts", step)), grid_end, F.lit(micros(step))
    )
    elapsed = F.col("tick") - F.unix_micros("ts")
    value = F.col("value")
    return (
        intervals.withColumn("tick", F.explode(grid))
        .filter(elapsed >= 0)
        .select(
            "site_id",
            "sensor",
            F.timestamp_micros("tick").alias("ts"),
            F.when(elapsed == 0, value)
            .otherwise(value + (F.col("next_value") - value) * elapsed / gap)
            .alias("value"),
            (elapsed > 0).alias("interpolated"),
        )
    )


def overheat_alerts(samples: DataFrame) -> DataFrame:
    """Detect overheat alerts in samples (site_id, sensor, ts, value, readings) with unique timestamps per sensor.

    Hysteresis prevents flapping: an alert opens at `OVERHEATED_C` and only clears at or below `COMFORT_LIMIT_C`.
    `readings` is the number of readings a sample represents, so an open alert can be passed in as a single row.
    """
    is_hot = F.col("value") >= OVERHEATED_C
    is_cool = F.col("value") <= COMFORT_LIMIT_C
    ts = F.col("ts")
    with_state = OrderedGroups(samples, ["site_id", "sensor"], "ts").preceding(
        samples,
        last_cool=max_aggregate(F.when(is_cool, ts)),
        was_open=nearest_non_null(F.when(is_hot | is_cool, is_hot)),
    )
    # There is at most one alert between consecutive cool readings, so the earlier one serves as its grouping key.
    alerts = with_state.filter(is_hot | F.col("was_open")).groupBy(
        "site_id", "sensor", "last_cool"
    )
    return alerts.agg(
        F.min(ts).alias("opened_at"),
        F.max(F.when(is_cool, ts)).alias("cleared_at"),
        F.sum(F.when(~is_cool, F.col("readings"))).alias("readings"),
        F.max("value").alias("peak_c"),
    ).drop("last_cool")
