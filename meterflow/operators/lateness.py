"""Event-time watermarks and late data handling.

Each (site, topic) log has its own watermark, the `clock` column: the maximum event time among earlier
arrivals. A day closes when the watermark reaches its end. A reading for a closed day is late, but is
accepted until the watermark is past that end by the topic's allowed lateness. Lateness is therefore
measured from the end of the day, not by the reading's age, and one site never closes another's day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    HOUR,
    MINUTE,
    day_start,
    micros,
    micros_between,
    shift_time,
    utc_day,
)
from meterflow.functions.values import map_lookup, sum_if
from meterflow.operators.ordered import OrderedGroups, max_aggregate, total
from meterflow.operators.readings import (
    LOG_KEYS,
    SENSOR_KEYS,
    ArrivalOrder,
    filter_valid_readings,
    with_day,
)
from meterflow.session import materialize

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
REJECTED = "rejected"
CANDIDATE_ALLOWANCES = (0, 1, 2, 3, 5, 7, 10, 14)


def with_watermark(
    readings: DataFrame, arrival_order: ArrivalOrder | None = None
) -> DataFrame:
    """Add `day` and the watermark at arrival (`clock`, null for a log's first reading) to valid readings."""
    return with_day(
        (arrival_order or ArrivalOrder(readings)).preceding(
            readings, clock=max_aggregate("ts")
        )
    )


def days_behind_watermark(watermark_column: str = "clock") -> Column:
    """Return the number of calendar days the reading is behind the watermark; 0 or less is on time."""
    return F.coalesce(F.datediff(utc_day(watermark_column), "day"), F.lit(0))


def aggregate_by_lateness(
    watermarked: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Sum and count readings per sensor, day and `days_late`, so any allowed lateness can be applied downstream."""
    grouped = watermarked.groupBy(
        *SENSOR_KEYS,
        "day",
        F.greatest(days_behind_watermark(), F.lit(0)).alias("days_late"),
    )
    return grouped.agg(
        F.sum("value").alias("total"), F.count("*").alias("readings"), *extra_aggregates
    )


def topic_allowed_lateness() -> Column:
    return map_lookup("topic", topics.LATENESS_DAYS, 0)


def is_on_time() -> Column:
    return days_behind_watermark() <= 0


def with_status(
    watermarked: DataFrame, allowed_days: Column | None = None
) -> DataFrame:
    """Add the lateness `status` to watermarked readings. `allowed_days` defaults to each topic's allowed lateness."""
    allowed_days = topic_allowed_lateness() if allowed_days is None else allowed_days
    status = (
        F.when(is_on_time(), ON_TIME)
        .when(days_behind_watermark() <= allowed_days, LATE_ACCEPTED)
        .otherwise(REJECTED)
    )
    return watermarked.withColumn("status", status)


def classify_lateness(
    readings: DataFrame, allowed_days: Column | None = None
) -> DataFrame:
    """Return the valid readings with `day`, `clock` and `status`. Invalid rows do not advance the watermark."""
    return with_status(with_watermark(filter_valid_readings(readings)), allowed_days)


def _later_days_window() -> WindowSpec:
    """Return a window over later days, given one row per log and day. Their earliest arrival closes the current day."""
    return (
        Window.partitionBy(*LOG_KEYS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def compute_closing_delays(readings: DataFrame) -> DataFrame:
    """Return when each log's days with on-time readings closed, and the delay from end of day (negative if early)."""
    first_arrivals = (
        with_day(filter_valid_readings(readings))
        .groupBy(*LOG_KEYS, "day")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received_at", "seq").alias("received_at"),
        )
    )
    delay = micros_between(
        day_start(F.date_add("day", 1)), "closer.received_at"
    ) / micros(MINUTE)
    return (
        first_arrivals.withColumn(
            "closer", F.min(F.struct("seq", "received_at")).over(_later_days_window())
        )
        .filter("seq < closer.seq")
        .select(
            *LOG_KEYS,
            "day",
            F.col("closer.seq").alias("closing_seq"),
            F.col("closer.received_at").alias("closed_at"),
            delay.alias("delay_minutes"),
        )
    )


def build_publication_history(classified: DataFrame) -> DataFrame:
    """Return every published version of each log's daily totals.

    A day with on-time readings is first published by the reading that closes it (cause 'closed').
    Each accepted late reading triggers a new version (cause 'late'), which may be the day's first.
    """
    # A single aggregation yields one row per day, plus one row per accepted late reading.
    late_seq = F.when(F.col("status") == LATE_ACCEPTED, F.col("seq")).alias("late_seq")
    increments = classified.filter(F.col("status") != REJECTED).groupBy(
        *LOG_KEYS, "day", late_seq
    )
    increments = materialize(
        increments.agg(F.min("seq").alias("first_seq"), F.sum("value").alias("amount")),
        "day-steps",
    )

    closings = increments.filter(F.col("late_seq").isNull()).withColumns(
        {
            "trigger_seq": F.min("first_seq").over(_later_days_window()),
            "cause": F.lit("closed"),
        }
    )
    revisions = increments.filter(F.col("late_seq").isNotNull()).withColumns(
        {"trigger_seq": F.col("late_seq"), "cause": F.lit("late")}
    )
    published = closings.filter(F.col("trigger_seq").isNotNull()).unionByName(revisions)
    history = OrderedGroups(revisions, [*LOG_KEYS, "day"], "trigger_seq").preceding(
        published, earlier_versions=total(F.lit(1)), earlier_total=total("amount")
    )
    return history.select(
        *LOG_KEYS,
        "day",
        (F.zeroifnull("earlier_versions") + 1).alias("version"),
        "trigger_seq",
        "cause",
        (F.zeroifnull("earlier_total") + F.col("amount")).alias("total"),
    )


def compare_lateness_allowances(
    readings: DataFrame, allowances: Sequence[int] = CANDIDATE_ALLOWANCES
) -> DataFrame:
    """Count late-accepted readings, rejected readings and revised days per topic and candidate allowed lateness."""
    lateness_counts = aggregate_by_lateness(
        with_watermark(filter_valid_readings(readings))
    )
    scenarios = lateness_counts.withColumn(
        "allowed_days", F.explode(F.lit(list(allowances)))
    )
    days_late = F.col("days_late")
    allowed_days = F.col("allowed_days")
    daily = scenarios.groupBy(*LOG_KEYS, "day", "allowed_days").agg(
        F.sum("readings").alias("readings"),
        sum_if(days_late.between(1, allowed_days), "readings").alias("late_accepted"),
        sum_if(days_late > allowed_days, "readings").alias("rejected"),
    )
    return daily.groupBy("topic", "allowed_days").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("readings", "late_accepted", "rejected")
        ),
        F.count("late_accepted").alias("revised_days"),
    )


def detect_watermark_jumps(
    readings: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """Find logs with readings dated more than `tolerance` after their arrival, and measure the impact.

    `wrongly_rejected` counts the other readings that are rejected only because of those watermark jumps.
    """
    flagged = filter_valid_readings(readings).withColumn(
        "jump", F.col("ts") > shift_time("received_at", tolerance)
    )
    is_jump = F.col("jump")
    watermarked = OrderedGroups(flagged, LOG_KEYS, "seq").preceding(
        flagged,
        clock=max_aggregate("ts"),
        sound_clock=max_aggregate(F.when(~is_jump, F.col("ts"))),
    )
    is_wrongly_rejected = (
        ~is_jump
        & (days_behind_watermark() > topic_allowed_lateness())
        & (days_behind_watermark("sound_clock") <= topic_allowed_lateness())
    )
    per_log = (
        with_day(watermarked)
        .groupBy(*LOG_KEYS)
        .agg(
            F.count_if(is_jump).alias("jumps"),
            F.min(F.when(is_jump, F.col("seq"))).alias("first_jump_seq"),
            F.max(F.when(is_jump, F.col("ts"))).alias("furthest_ts"),
            F.count_if(is_wrongly_rejected).alias("wrongly_rejected"),
        )
    )
    return per_log.filter(F.col("jumps") > 0)
