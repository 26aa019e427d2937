"""Daily per-sensor statistics, refreshed incrementally by scheduled runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import EPOCH, micros
from meterflow.operators.readings import (
    SENSOR_KEYS,
    collect_distinct_days,
    filter_valid_readings,
    with_day,
)
from meterflow.session import cached
from meterflow.sources.upserts import UpsertTable

_SCHEMA = (
    "site_id long, topic string, sensor string, day date, readings long, total double, "
    "min_value double, max_value double, last_received_at timestamp"
)
_CUTOFF_TAG = "until_"


class DailySensorStats:
    """Daily sensor aggregates. Each load is tagged with its cutoff, so data and watermark commit atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _SCHEMA, SENSOR_KEYS, ["day"])

    def loaded_until(self) -> datetime | None:
        cutoff_micros = self.table.highest_tag(_CUTOFF_TAG)
        return (
            None
            if cutoff_micros is None
            else EPOCH + timedelta(microseconds=cutoff_micros)
        )

    def refresh(self, readings: DataFrame, until: datetime) -> None:
        """Aggregate valid readings received after the watermark and up to `until`, upserting only affected rows."""
        watermark = self.loaded_until()
        if watermark is not None and until <= watermark:
            return
        new_readings = filter_valid_readings(readings).filter(
            F.col("received_at") <= until
        )
        if watermark is not None:
            new_readings = new_readings.filter(F.col("received_at") > watermark)
        per_reading_stats = with_day(new_readings).select(
            *self.table.key,
            F.lit(1).alias("readings"),
            *(
                F.col("value").alias(name)
                for name in ("total", "min_value", "max_value")
            ),
            F.col("received_at").alias("last_received_at"),
        )
        with cached(self._merge(per_reading_stats)) as new_stats:
            existing_stats = self.table.read().filter(
                F.col("day").isin(collect_distinct_days(new_stats))
            )
            affected_stats = existing_stats.join(new_stats, self.table.key, "left_semi")
            self.table.upsert(
                self._merge(new_stats.unionByName(affected_stats)),
                f"{_CUTOFF_TAG}{micros(until - EPOCH)}",
            )

    def _merge(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy(*self.table.key).agg(
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("last_received_at").alias("last_received_at"),
        )
