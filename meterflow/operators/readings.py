"""Filtering, deduplication and ordering of readings."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import DAY, floor_time, utc_day
from meterflow.functions.values import is_finite
from meterflow.operators.ordered import (
    AssociativeAggregate,
    OrderedGroups,
    max_aggregate,
)
from meterflow.operators.skew import get_target_task_rows

# Key columns for a log (one per site and topic), a message within a log, and a sensor.
LOG_KEYS = ("site_id", "topic")
MESSAGE_KEYS = (*LOG_KEYS, "seq")
SENSOR_KEYS = (*LOG_KEYS, "sensor")
READING_COLUMNS = (*MESSAGE_KEYS, "sensor", "ts", "value")
READING_SCHEMA = (
    "site_id long, topic string, seq long, sensor string, ts timestamp, value double"
)


def filter_valid_readings(
    readings: DataFrame, topics: Sequence[str] | None = None
) -> DataFrame:
    """Keep readings with a sensor, a timestamp and a finite value, optionally restricted to `topics`."""
    valid_readings = readings.filter(
        F.col("sensor").isNotNull() & F.col("ts").isNotNull() & is_finite("value")
    )
    return (
        valid_readings
        if topics is None
        else valid_readings.filter(F.col("topic").isin(list(topics)))
    )


def is_named_sensor(names_by_topic: Mapping[str, Sequence[str]]) -> Column:
    """Build a predicate for rows from the named sensors. Names match exactly, and only within their own topic."""
    conditions = (
        (F.col("topic") == topic) & F.col("sensor").isin(*names)
        for topic, names in names_by_topic.items()
    )
    return reduce(operator.or_, conditions, F.lit(False))


def select_sensors(
    readings: DataFrame, names_by_topic: Mapping[str, Sequence[str]]
) -> DataFrame:
    return readings.filter(is_named_sensor(names_by_topic))


def with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", utc_day("ts"))


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct `day` values for partition pruning. The result is small, with one entry per calendar day."""
    return [row.day for row in df.select("day").distinct().collect()]


def truncate_to_day(readings: DataFrame) -> DataFrame:
    """Truncate `ts` to the start of its UTC day, the timestamp used for daily aggregates."""
    return readings.withColumn("ts", floor_time("ts", DAY))


def deduplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a message. The same reading with a different seq is kept."""
    # Duplicates match on every column. Including `value` in the key would normalize -0.0 to 0.0.
    return readings.dropDuplicates(
        [name for name in readings.columns if name != "value"]
    )


class ArrivalOrder(OrderedGroups):
    """Readings grouped by log or sensor and ordered by arrival.

    Duplicate deliveries of a message are adjacent in this order, so `preceding` also drops them.
    Its aggregates must be insensitive to duplicates, such as `max_aggregate` and `nearest_non_null`.
    """

    def __init__(self, readings: DataFrame | None, keys: Sequence[str] = LOG_KEYS):
        super().__init__(readings, keys, "seq")

    def preceding(self, df: DataFrame, **folds: AssociativeAggregate) -> DataFrame:
        sliceable = deduplicate_deliveries(df) if self.has_hot_position else df
        with_previous_seq = super().preceding(
            sliceable, previous_seq=max_aggregate("seq"), **folds
        )
        return with_previous_seq.filter("previous_seq IS DISTINCT FROM seq").drop(
            "previous_seq"
        )


def apply_corrections(
    readings: DataFrame, keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Keep the last value to arrive per sensor and timestamp, since a resent reading may contain a correction."""
    return readings.groupBy(*keys, "ts").agg(F.max_by("value", "seq").alias("value"))


def _get_latest_arrivals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SENSOR_KEYS, "ts").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def build_timelines(readings: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    """Return the readings after `apply_corrections`, along with their per-sensor event-time ordering.

    Task size stays bounded even if a sensor has a long history, or a stuck clock gives many readings the same timestamp.
    """
    time_order = OrderedGroups(
        readings,
        SENSOR_KEYS,
        "ts",
        most_rows=get_target_task_rows(readings.sparkSession),
    )
    partitioned = time_order.colocated(
        readings.select(*SENSOR_KEYS, "ts", "value", "seq"), merge=_get_latest_arrivals
    )
    return apply_corrections(partitioned, time_order.slice_keys), time_order
