"""Daily aggregates over a stream of readings, emitted when each site's own watermark closes the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import month_start
from meterflow.functions.values import utility_of_topic
from meterflow.operators.balances import (
    BALANCE_KEY,
    BALANCED_TOPICS,
    to_ledger_entries,
    topic_count,
)
from meterflow.operators.lateness import (
    ON_TIME,
    REJECTED,
    is_on_time,
    with_watermark,
    with_status,
)
from meterflow.operators.readings import READING_SCHEMA
from meterflow.sources.tables import Table
from meterflow.sources.upserts import UpsertTable
from meterflow.streaming.carried import Batch, OpenDayState, SensorProgressState
from meterflow.streaming.job import StatefulJob
from meterflow.topics import ELECTRICAL, HVAC, LATENESS_DAYS, MOTION, THERMO, WATER


class DailyRollup(StatefulJob):
    """Appends each sensor's daily total, or mean temperature, once. Late readings for a closed day are dropped."""

    topics = (ELECTRICAL, HVAC, MOTION, THERMO)

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        schema = "site_id long, topic string, sensor string, day date, value double, readings long"
        self.days = Table(spark, f"{output}/days", schema)
        self.progress = SensorProgressState(spark, output, checkpoint)
        self._open = OpenDayState(
            spark,
            checkpoint,
            keys="site_id long, topic string, sensor string",
            figures="total double, readings long",
        )

    def apply(self, batch: Batch) -> None:
        arrival_order = self.progress.advance(batch.rows, batch)
        on_time_df = with_watermark(batch.rows, arrival_order).filter(is_on_time())
        increments = on_time_df.withColumns(
            {"total": F.col("value"), "readings": F.lit(1)}
        )
        closed_days = self._open.advance(increments, arrival_order.open_days(), batch)
        value = F.when(
            F.col("topic") == THERMO, F.col("total") / F.col("readings")
        ).otherwise(F.col("total"))
        self.days.append(closed_days.withColumn("value", value), batch.tag)

    def result(self) -> DataFrame:
        return self.days.read()


class WaterTotals(StatefulJob):
    """Upserts a day's water total when it closes and whenever it is revised. Rejected readings go to a side table."""

    topics = (WATER,)

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        metrics_ddl = "litres double, on_time_litres double, revisions long"
        schema = f"site_id long, day date, {metrics_ddl}, month date"
        self.totals = UpsertTable(
            spark, f"{output}/totals", schema, ["site_id", "day"], ["month"]
        )
        self.rejected = Table(
            spark, f"{output}/rejected", f"{READING_SCHEMA}, clock timestamp"
        )
        self.progress = SensorProgressState(spark, output, checkpoint)
        self._open = OpenDayState(
            spark,
            checkpoint,
            "site_id long, topic string",
            metrics_ddl,
            LATENESS_DAYS[WATER],
        )

    def apply(self, batch: Batch) -> None:
        arrival_order = self.progress.advance(batch.rows, batch)
        rejected = F.col("status") == REJECTED
        on_time = F.col("status") == ON_TIME
        classified_df = batch.cached(
            with_status(with_watermark(batch.rows, arrival_order))
        )
        batch.meanwhile(
            lambda: self.rejected.append(classified_df.filter(rejected), batch.tag)
        )
        increments = classified_df.filter(~rejected).withColumns(
            {
                "litres": F.col("value"),
                "on_time_litres": F.when(on_time, F.col("value")).otherwise(0.0),
                "revisions": (~on_time).cast("long"),
            }
        )
        updated_totals = self._open.advance(
            increments, arrival_order.open_days(), batch
        )
        self.totals.upsert(
            updated_totals.withColumn("month", month_start("day")), batch.tag
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("month")


class LeakBalance(StatefulJob):
    """Appends each day's energy and water balance once, when the watermarks of all its topics have passed midnight."""

    topics = BALANCED_TOPICS

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        self.balances = Table(
            spark,
            f"{output}/balances",
            "site_id long, utility string, day date, balance double",
        )
        self.progress = SensorProgressState(spark, output, checkpoint)
        self._open = OpenDayState(
            spark,
            checkpoint,
            keys="site_id long, utility string",
            figures="balance double",
        )

    def apply(self, batch: Batch) -> None:
        arrival_order = self.progress.advance(batch.rows, batch)
        entries = to_ledger_entries(with_watermark(batch.rows, arrival_order))
        increments = entries.filter("counted").withColumnRenamed("amount", "balance")
        min_open_days = (
            arrival_order.open_days()
            .withColumn("utility", utility_of_topic())
            .groupBy(*BALANCE_KEY)
            .agg(
                F.when(F.count("*") == topic_count(), F.min("open_day")).alias(
                    "open_day"
                )
            )
        )
        self.balances.append(
            self._open.advance(increments, min_open_days, batch), batch.tag
        )

    def result(self) -> DataFrame:
        return self.balances.read()
