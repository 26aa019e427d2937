"""Queries on late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.operators import lateness, rollups, series
from meterflow.operators.readings import (
    MESSAGE_KEYS,
    SENSOR_KEYS,
    filter_valid_readings,
)
from meterflow.sources import inputs
from meterflow.sources.catalog import LATE, Catalog


def lateness_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid reading as on time, accepted late or rejected, with the watermark (`clock`) at arrival."""
    classified = lateness.classify_lateness(inputs.readings(spark, data_dir))
    return classified.select(*MESSAGE_KEYS, "sensor", "ts", "day", "clock", "status")


def daily_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily total using only readings that arrived before their daily window closed."""
    on_time = lateness.classify_lateness(inputs.readings(spark, data_dir)).filter(
        lateness.is_on_time()
    )
    return rollups.aggregate_daily(
        on_time, SENSOR_KEYS, total=F.sum("value"), readings=F.count("*")
    )


def late_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the side-output series for readings rejected as too late, keeping the last one per day."""
    catalog = Catalog.read(spark, data_dir).derived_by(LATE)
    watermarked = lateness.with_watermark(
        filter_valid_readings(inputs.readings(spark, data_dir), catalog.topics)
    )
    return series.deduplicate_points(
        series.route_rejected_readings(watermarked, catalog)
    ).select(*series.POINT_COLUMNS)


def water_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily water total: at window close and after each accepted late reading."""
    water_readings = inputs.readings(spark, data_dir).filter(
        F.col("topic") == topics.WATER
    )
    return lateness.build_publication_history(
        lateness.classify_lateness(water_readings)
    ).drop("topic")


def day_closing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from midnight until each daily window closed and could be published, per site and topic."""
    return lateness.compute_closing_delays(inputs.readings(spark, data_dir))


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped and the days revised under each allowed-lateness setting."""
    return lateness.compare_lateness_allowances(inputs.readings(spark, data_dir))


def clock_jump_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report future-dated readings that advanced a watermark, and the valid readings rejected as a result."""
    return lateness.detect_watermark_jumps(inputs.readings(spark, data_dir))
