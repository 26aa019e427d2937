"""Streaming jobs based on motion events.

A late event can change published results: it may merge two sessions or clear a flagged water draw.
Spark's session windows and stream-stream joins would delay each row until the watermark passes. These
jobs publish immediately and correct their tables later, rereading only the day partitions a batch can affect.
Input may arrive in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.times import HOUR, shift_time, utc_day
from meterflow.operators.presence import (
    SESSION_GAP,
    events_to_sessions,
    merge_sessions,
    motion_events,
    with_presence,
)
from meterflow.operators.readings import collect_distinct_days, with_day
from meterflow.session import cached
from meterflow.sources.feeds import read_readings_stream
from meterflow.sources.tables import Table
from meterflow.sources.upserts import UpsertTable
from meterflow.streaming.job import StreamJob, filter_timely_readings
from meterflow.topics import MOTION, WATER


class MotionSessions(StreamJob):
    """Sessionizes each site's motion events, with a maximum gap of 30 minutes between events."""

    topics = (MOTION,)
    arrives_by = "received_at"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = "site_id long, first_ts timestamp, last_ts timestamp, events long, motion double, last_day date"
        self.sessions = UpsertTable(
            spark, f"{output}/sessions", schema, ["site_id", "last_ts"], ["last_day"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return events_to_sessions(filter_timely_readings(motion_events(stream)))

    def process(self, batch: DataFrame, tag: str) -> None:
        cutoff = shift_time(F.min("first_ts"), -SESSION_GAP).alias("earliest")
        with cached(
            batch.groupBy(F.col("site_id").alias("heard")).agg(cutoff)
        ) as sites:
            if first_day := sites.agg(utc_day(F.min("earliest"))).first()[0]:
                recent = self.sessions.read(before=tag).filter(
                    F.col("last_day") >= first_day
                )
                self._merge(
                    batch,
                    recent.join(
                        sites, F.expr("site_id = heard AND last_ts >= earliest"), "semi"
                    ),
                    tag,
                )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_day")

    def _merge(self, batch: DataFrame, stored: DataFrame, tag: str) -> None:
        """Merge the batch with `stored`, which holds only the sessions that each site's new events could affect."""
        key = self.sessions.key
        sessions = merge_sessions(
            batch.unionByName(stored.drop("last_day"))
        ).withColumn("last_day", utc_day("last_ts"))
        with cached(sessions) as merged:
            changed = merged.join(stored, [*key, "events"], "left_anti")
            self.sessions.upsert(
                changed, tag, delete=stored.join(merged, key, "left_anti")
            )


class WaterWithoutMotion(StreamJob):
    """Flags water draws above `min_litres` with no motion event at the site within `reach` before or after."""

    topics = (MOTION, WATER)
    arrives_by = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        min_litres: float = 0.5,
        reach: timedelta = HOUR,
    ):
        super().__init__(spark, output, checkpoint)
        schema = "site_id long, seq long, sensor string, ts timestamp, litres double, day date"
        self.flagged = UpsertTable(
            spark, f"{output}/draws", schema, ["site_id", "seq"], ["day"]
        )
        self._events = Table(
            spark,
            f"{checkpoint}/events",
            "site_id long, ts timestamp, day date",
            ["day"],
        )
        self._min_litres = min_litres
        self._reach = reach

    def watch(
        self, folder: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Read water and motion as two streams with their own offsets. For separate sources, pass both to `start`."""
        streams = (
            read_readings_stream(self.spark, folder, **options).filter(
                F.col("topic") == topic
            )
            for topic in self.topics
        )
        return self.start(*streams, every=every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_day(filter_timely_readings(super().prepare(stream)))

    def process(self, batch: DataFrame, tag: str) -> None:
        self._events.append(motion_events(batch), tag)
        affected_days = F.sequence(
            utc_day(shift_time("ts", -self._reach)),
            utc_day(shift_time("ts", self._reach)),
        )
        day_filter = F.col("day").isin(
            collect_distinct_days(batch.select(F.explode(affected_days).alias("day")))
        )

        draws = batch.filter(
            (F.col("topic") == WATER) & (F.col("value") > self._min_litres)
        )
        new_draws = self._judge(
            draws.withColumnRenamed("value", "litres"),
            self._events.read().filter(day_filter),
        )
        stored_draws = self._judge(
            self.flagged.read(before=tag).filter(day_filter), motion_events(batch)
        )
        self.flagged.upsert(
            new_draws.filter(~F.col("occupied")),
            tag,
            delete=stored_draws.filter("occupied"),
        )

    def result(self) -> DataFrame:
        return self.flagged.read().drop("day")

    def _judge(self, draws: DataFrame, events: DataFrame) -> DataFrame:
        return with_presence(draws, events, self._reach, self._reach)
