"""Data reconciliation: the outcome of every delivery, and the sensors that have no dedicated series."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.values import map_lookup, sum_if
from meterflow.operators.lateness import (
    LATE_ACCEPTED,
    ON_TIME,
    REJECTED,
    aggregate_by_lateness,
    topic_allowed_lateness,
    with_watermark,
)
from meterflow.operators.messages import (
    decode,
    select_decoded_readings,
    subscribed,
    strip_topic_prefix,
)
from meterflow.operators.readings import (
    LOG_KEYS,
    SENSOR_KEYS,
    is_named_sensor,
    filter_valid_readings,
)
from meterflow.session import materialize, staged
from meterflow.sources.catalog import BALANCE, RAW, Catalog


def count_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count `deliveries` per subscribed log, split into duplicates, undecodable messages and readings by status."""
    with staged(
        decode(subscribed(messages)).drop("payload", "received_at"), "decoded"
    ) as decoded:
        return materialize(_count_decoded_outcomes(decoded), "fates")


def _count_decoded_outcomes(decoded: DataFrame) -> DataFrame:
    delivery_counts = (
        strip_topic_prefix(decoded)
        .groupBy(*LOG_KEYS)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias(
                "undecodable"
            ),
        )
    )
    days_late = F.col("days_late")
    allowed_days = topic_allowed_lateness()
    status_conditions = {
        ON_TIME: days_late == 0,
        LATE_ACCEPTED: days_late.between(1, allowed_days),
        REJECTED: days_late > allowed_days,
    }
    status_counts = (
        aggregate_by_lateness(with_watermark(select_decoded_readings(decoded)))
        .groupBy(*LOG_KEYS)
        .agg(
            *(
                sum_if(condition, "readings").alias(status)
                for status, condition in status_conditions.items()
            )
        )
    )
    outcome_columns = ["undecodable", *status_conditions]
    duplicate_count = F.col("deliveries") - sum(map(F.col, outcome_columns))
    per_log = delivery_counts.join(status_counts, list(LOG_KEYS), "left").fillna(
        0, outcome_columns
    )
    return per_log.select(
        *LOG_KEYS, "deliveries", duplicate_count.alias("repeats"), *outcome_columns
    )


def find_undeclared_sensors(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Find sensors on the catalog's topics that are not named by any raw series.

    Their readings are either not stored, or mixed with another sensor's in the topic-wide series
    `stored_as`. They still affect the leak balance if their topic is `in_balance`.
    """
    sensors_by_topic = defaultdict(list)
    catch_all_paths = {}
    for series in sorted(catalog.in_tier(RAW).series, key=lambda series: series.path):
        sensors_by_topic[series.topic].append(
            series.series if series.sensor is None else series.sensor
        )
        if series.sensor is None:
            catch_all_paths.setdefault(series.topic, series.path)
    return (
        filter_valid_readings(readings, catalog.topics)
        .filter(~is_named_sensor(sensors_by_topic))
        .groupBy(*SENSOR_KEYS)
        .agg(
            map_lookup("topic", catch_all_paths).cast("string").alias("stored_as"),
            F.col("topic").isin(catalog.derived_by(BALANCE).topics).alias("in_balance"),
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
