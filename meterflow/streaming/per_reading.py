"""Jobs that enrich every reading with values derived from previous readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import EPOCH, HOUR, floor_time, shift_time, utc_day
from meterflow.operators.lateness import with_watermark, with_status
from meterflow.operators.meters import with_difference
from meterflow.operators.ordered import OrderedGroups, max_aggregate
from meterflow.operators.readings import (
    LOG_KEYS,
    READING_COLUMNS,
    READING_SCHEMA,
    SENSOR_KEYS,
)
from meterflow.operators.skew import (
    HotGroups,
    get_broadcast_limit,
    repartition_by_size,
    estimate_size_in_bytes,
)
from meterflow.session import cached
from meterflow.sources.tables import Table
from meterflow.streaming.carried import Batch, SensorProgressState
from meterflow.streaming.job import StatefulJob, StreamJob
from meterflow.topics import METERS

# Size of a 64-bit key in a broadcast hash table.
_BYTES_PER_KEY = 32


class LateRouting(StatefulJob):
    """Routes each reading to one of three partitions by lateness status, so nothing is silently dropped."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.routed = Table(
            spark,
            f"{output}/routed",
            f"{READING_SCHEMA}, clock timestamp, status string",
            ["status"],
        )
        self.progress = SensorProgressState(spark, output, checkpoint)

    def apply(self, batch: Batch) -> None:
        arrivals = self.progress.advance(batch.rows, batch)
        self.routed.append(with_status(with_watermark(batch.rows, arrivals)), batch.tag)

    def result(self) -> DataFrame:
        return self.routed.read()


class MeterDifferences(StatefulJob):
    """Appends each meter reading with its difference from that meter's previous reading."""

    topics = METERS

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.differences = Table(
            spark, f"{output}/differences", f"{READING_SCHEMA}, diff double"
        )
        self.progress = SensorProgressState(spark, output, checkpoint)

    def apply(self, batch: Batch) -> None:
        arrivals = self.progress.advance(batch.rows, batch, SENSOR_KEYS)
        self.differences.append(with_difference(batch.rows, arrivals), batch.tag)

    def result(self) -> DataFrame:
        return self.differences.read()


class ResendFilter(StreamJob):
    """Deduplicates readings that a gateway resent within `dedup_window`.

    A resend has the same sensor, timestamp and value as an earlier reading, which may itself be a resend. Originals
    and resends are both stored, partitioned by arrival date, so the recent output is the only state needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        dedup_window: timedelta = 24 * HOUR,
    ):
        super().__init__(spark, output, checkpoint)
        schema = (
            f"{READING_SCHEMA}, received_at timestamp, resend boolean, received_on date"
        )
        self.judged = Table(spark, f"{output}/readings", schema, ["received_on"])
        self._memory = dedup_window

    def process(self, batch: DataFrame, tag: str) -> None:
        log_stats = batch.groupBy(*LOG_KEYS).agg(
            F.count("*").alias("size"),
            F.min(F.unix_micros("received_at")).alias("first_arrival"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        with cached(
            log_stats.coalesce(self.spark.sparkContext.defaultParallelism)
        ) as log_stats:
            row_count, first_arrival = log_stats.agg(
                F.sum("size"), F.min("first_arrival")
            ).first()
            if row_count:
                recent = self._stored_since(
                    EPOCH + timedelta(microseconds=first_arrival) - self._memory, tag
                )
                self._judge(
                    batch,
                    self._repeatable(
                        recent,
                        batch,
                        row_count,
                        log_stats.drop("size", "first_arrival"),
                    ),
                    tag,
                )

    def _repeatable(
        self, recent: DataFrame, batch: DataFrame, row_count: int, ts_ranges: DataFrame
    ) -> DataFrame:
        """Prune stored readings that cannot match the batch, using the most selective filter that fits a broadcast."""
        if row_count * _BYTES_PER_KEY <= get_broadcast_limit(self.spark):
            log_hour = F.xxhash64(*LOG_KEYS, floor_time("ts", HOUR))
            batch_keys = F.broadcast(
                batch.select(log_hour.alias("log_hour")).distinct()
            )
            return recent.join(batch_keys, log_hour == F.col("log_hour"), "left_semi")
        if estimate_size_in_bytes(ts_ranges) <= get_broadcast_limit(self.spark):
            in_range = recent.join(F.broadcast(ts_ranges), list(LOG_KEYS)).filter(
                "ts BETWEEN first_ts AND last_ts"
            )
            return in_range.select(*recent.columns)
        return recent

    def _judge(self, batch: DataFrame, recent: DataFrame, tag: str) -> None:
        readings = batch.unionByName(recent, allowMissingColumns=True)
        hot_groups = HotGroups.find(readings, SENSOR_KEYS)
        if not hot_groups:
            # Readings compress much better when partitioned by sensor than when scattered across partitions.
            readings = repartition_by_size(readings, SENSOR_KEYS, hot_groups.all_rows)
        # New rows still have a null `resend` flag. Adding zero normalizes -0.0 to 0.0.
        readings = readings.withColumn("number", F.col("value") + 0.0)
        duplicate_groups = OrderedGroups(
            readings if hot_groups else None, [*SENSOR_KEYS, "ts", "number"], "seq"
        )
        with_last_seen = duplicate_groups.preceding(
            readings, last_seen=max_aggregate("received_at")
        )
        is_resend = F.coalesce(
            F.col("last_seen") >= shift_time("received_at", -self._memory), F.lit(False)
        )
        new_readings = with_last_seen.filter(F.col("resend").isNull())
        self.judged.append(
            new_readings.withColumns(
                {"resend": is_resend, "received_on": utc_day("received_at")}
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.judged.read().filter(~F.col("resend")).select(*READING_COLUMNS)

    def _stored_since(self, cutoff: datetime, tag: str) -> DataFrame:
        stored = self.judged.read(before=tag).filter(
            F.col("received_on") >= cutoff.date()
        )
        return stored.filter(F.col("received_at") >= cutoff)
