"""Approximate fleet-wide metrics from mergeable sketches, where exact results would need all values in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import DAY, micros_between, utc_day, week_start
from meterflow.operators.readings import filter_valid_readings, with_day
from meterflow.operators.sites import with_labels

# A sensor sketch is exact up to 2^14 sensors. Above that, its size is fixed and its error is about 0.8 percent.
SENSOR_SKETCH_BITS = 14


def _approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build quantile aggregates that share one sketch. Each is guaranteed within `rank_error` of its target rank."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_value_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily and weekly p05, p50 and p95 values per periodic topic."""
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("day").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start("day").alias("period_start")),
    )
    return (
        with_day(filter_valid_readings(readings, topics.PERIODIC))
        .select("topic", "value", F.inline(periods))
        .groupBy("topic", "grain", "period_start")
        .agg(
            F.count("*").alias("readings"),
            *_approx_quantiles(
                "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
            ),
        )
    )


def estimate_arrival_delays(
    readings: DataFrame, sites: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate median and tail latency from event time to arrival, per district and topic."""
    delay_seconds = micros_between("ts", "received_at") / 1e6
    probabilities = {"p50_seconds": 0.5, "p99_seconds": 0.99, "p999_seconds": 0.999}
    return (
        with_labels(readings.filter(F.col("ts").isNotNull()), sites, "district")
        .groupBy("district", "topic")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(delay_seconds > DAY.total_seconds()).alias("over_one_day"),
            *_approx_quantiles(delay_seconds, probabilities, rank_error),
        )
    )


def build_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count and a `sketch` of distinct sensors per topic and arrival day.

    A theta sketch depends only on the set of sensors, not on the order or number of their rows.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("site_id", "sensor"), SENSOR_SKETCH_BITS)
    by_topic_day = readings.filter(F.col("sensor").isNotNull()).groupBy(
        "topic", utc_day("received_at").alias("day")
    )
    return by_topic_day.agg(F.count("*").alias("readings"), sketch.alias("sketch"))


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active sensors per day and trailing seven-day window, using only the sketches."""
    exploded = sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("days_later") == 0
    rolling_counts = exploded.groupBy(
        "topic", F.date_add("day", "days_later").alias("day")
    ).agg(
        F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
        F.max(F.when(is_same_day, F.theta_sketch_estimate("sketch"))).alias(
            "sensors_day"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SENSOR_SKETCH_BITS)).alias(
            "sensors_week"
        ),
    )
    return rolling_counts.filter(F.col("readings").isNotNull())
