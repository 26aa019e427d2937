"""Streaming jobs that monitor the sensor fleet: latest values, recent load and overheating."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import HOUR, floor_time, month_start, shift_time, utc_day
from meterflow.operators.ordered import max_aggregate
from meterflow.operators.readings import SENSOR_KEYS, collect_distinct_days
from meterflow.operators.temperature import (
    overheat_alerts,
    filter_plausible_temperatures,
)
from meterflow.session import cached, staged
from meterflow.sources.upserts import UpsertTable
from meterflow.streaming.carried import Batch, SensorProgressState, SiteState
from meterflow.streaming.job import StatefulJob, StreamJob, filter_timely_readings
from meterflow.topics import ENERGY_DEVICES, THERMO


class SensorStatus(StreamJob):
    """Tracks each sensor's latest value and flags it as `silent` if it lags the fleet by over `silence_threshold`.

    Runs a streaming aggregation backed by Spark's state store and upserts the changed rows into `table`.
    """

    arrives_by = "received_at"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        silence_threshold: timedelta = 48 * HOUR,
    ):
        super().__init__(spark, output, checkpoint)
        schema = (
            "site_id long, topic string, sensor string, last_ts timestamp, last_value double, readings long, "
            "last_received_at timestamp"
        )
        self.table = UpsertTable(spark, f"{output}/sensors", schema, SENSOR_KEYS)
        self._patience = silence_threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            super()
            .prepare(stream)
            .groupBy(*SENSOR_KEYS)
            .agg(
                F.max("ts").alias("last_ts"),
                F.max_by("value", F.struct("ts", "seq")).alias("last_value"),
                F.count("*").alias("readings"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        if self.table.has_load(tag):
            # The state store only commits when the batch is evaluated, so force it even if the rows are already stored.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, tag)

    def result(self) -> DataFrame:
        sensors = self.table.read()
        max_received_at = self.table.read().agg(F.max("last_received_at")).scalar()
        return sensors.withColumn(
            "silent", shift_time("last_received_at", self._patience) < max_received_at
        )


class SlidingLoad(StreamJob):
    """Aggregates each site's energy use over four-hour sliding windows that start every hour on the hour.

    Each batch is merged into the stored windows it affects. There is no watermark, so one site's backlog is
    counted no matter how far ahead the other sites are.
    """

    topics = ENERGY_DEVICES
    arrives_by = "received_at"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = "site_id long, window_start timestamp, energy_wh double, readings long, max_reading_wh double"
        self.table = UpsertTable(
            spark,
            f"{output}/windows",
            f"{schema}, day date",
            ["site_id", "window_start"],
            ["day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timely_readings(super().prepare(stream))

    def process(self, batch: DataFrame, tag: str) -> None:
        window_starts = F.array(
            *(shift_time(floor_time("ts", HOUR), -offset * HOUR) for offset in range(4))
        )
        metrics = {
            "energy_wh": F.col("value"),
            "readings": F.lit(1),
            "max_reading_wh": F.col("value"),
        }
        exploded = batch.withColumn(
            "window_start", F.explode(window_starts)
        ).withColumns(metrics)
        with cached(
            self._summed(exploded.withColumn("day", utc_day("window_start")))
        ) as updates:
            stored = self.table.read(before=tag).filter(
                F.col("day").isin(collect_distinct_days(updates))
            )
            self.table.upsert(
                self._summed(
                    updates.unionByName(
                        stored.join(updates, self.table.key, "left_semi")
                    )
                ),
                tag,
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")

    def _summed(self, windows: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("energy_wh", "readings"))
        return windows.groupBy(*self.table.key).agg(
            *sums, F.max("max_reading_wh").alias("max_reading_wh")
        )


class OverheatAlerts(StatefulJob):
    """Writes an alert when a thermometer overheats, and updates it until it clears.

    Readings at or before the thermometer's latest timestamp so far are ignored.
    """

    topics = (THERMO,)

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = "site_id long, sensor string, opened_at timestamp, cleared_at timestamp, readings long, peak_c double"
        self.alerts = UpsertTable(
            spark,
            f"{output}/alerts",
            f"{schema}, month date",
            ["site_id", "sensor", "opened_at"],
            ["month"],
        )
        self._active = SiteState(
            spark,
            f"{checkpoint}/active_alerts",
            schema,
            ["site_id", "sensor", "opened_at"],
        )
        self.progress = SensorProgressState(spark, output, checkpoint)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_plausible_temperatures(stream)

    def apply(self, batch: Batch) -> None:
        with_max_ts = self.progress.advance(batch.rows, batch, SENSOR_KEYS).preceding(
            batch.rows, newest=max_aggregate("ts")
        )
        in_order = with_max_ts.filter("newest IS NULL OR ts > newest")
        open_alerts = self._active.before(batch)
        events = in_order.select(
            "site_id", "sensor", "ts", "value", F.lit(1).alias("readings")
        ).unionByName(
            open_alerts.withColumnsRenamed({"opened_at": "ts", "peak_c": "value"}).drop(
                "cleared_at"
            )
        )
        with staged(events, "temperatures") as staged_events:
            alerts = self._active.update(
                overheat_alerts(staged_events),
                batch,
                forget=F.col("cleared_at").isNotNull(),
            )
        self.alerts.upsert(
            alerts.withColumn("month", month_start(utc_day("opened_at"))), batch.tag
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("month")
