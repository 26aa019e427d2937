"""Building occupancy detection from motion sensor readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import HOUR, MINUTE, floor_time, shift_time
from meterflow.functions.values import sum_if
from meterflow.operators.ordered import OrderedGroups, max_aggregate
from meterflow.operators.readings import LOG_KEYS, filter_valid_readings
from meterflow.operators.rollups import aggregate_daily
from meterflow.operators.skew import salted_join
from meterflow.session import materialize

SESSION_GAP = 30 * MINUTE


def motion_events(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings, [topics.MOTION]).filter(F.col("value") > 0)


def with_presence(
    df: DataFrame, events: DataFrame, before: timedelta, after: timedelta = timedelta()
) -> DataFrame:
    """Add `occupied`: whether the site has an event in the inclusive window [ts - `before`, ts + `after`].

    Events are bucketed by the window length, so a window covers the end of one bucket and the start of
    the next. It contains an event if and only if it contains the earlier bucket's last event or the later
    bucket's first. This turns a range join into an equi-join with one match per row, regardless of event density.
    """
    bucket_width = before + after
    bucket = floor_time("ts", bucket_width)
    ts = F.col("ts")
    null_ts = F.lit(None).cast("timestamp")
    bucket_entries = F.array(
        F.struct(bucket.alias("bucket"), ts.alias("inside"), null_ts.alias("earlier")),
        F.struct(
            shift_time(bucket, bucket_width).alias("bucket"),
            null_ts.alias("inside"),
            ts.alias("earlier"),
        ),
    )
    boundary_events = (
        events.select("site_id", F.inline(bucket_entries))
        .groupBy("site_id", "bucket")
        .agg(
            F.min("inside").alias("first_inside"),
            F.max("earlier").alias("last_earlier"),
        )
    )
    window_start = shift_time("ts", -before)
    window_end = shift_time("ts", after)
    joined = salted_join(
        df.withColumn("bucket", floor_time(window_end, bucket_width)),
        boundary_events,
        ["site_id", "bucket"],
    )
    has_event = (F.col("first_inside") <= window_end) | (
        F.col("last_earlier") >= window_start
    )
    return joined.select(
        *df.columns, F.coalesce(has_event, F.lit(False)).alias("occupied")
    )


def unoccupied_energy(
    readings: DataFrame, idle_timeout: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute daily energy use and the portion used after `idle_timeout` without motion. Sites with no events are excluded."""
    events = materialize(
        motion_events(readings).select("site_id", "ts"), "motion-events"
    )
    energy = filter_valid_readings(readings, topics.ENERGY_DEVICES).select(
        *LOG_KEYS, "seq", "ts", "value"
    )
    is_unoccupied = ~F.col("occupied")
    daily_energy = aggregate_daily(
        with_presence(energy, events, before=idle_timeout),
        LOG_KEYS,
        total_wh=F.sum("value"),
        unoccupied_wh=F.zeroifnull(sum_if(is_unoccupied)),
        unoccupied_readings=F.count_if(is_unoccupied),
    )
    return daily_energy.join(
        events.select("site_id").distinct(), "site_id", "left_semi"
    )


def events_to_sessions(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event session for `merge_sessions`."""
    return events.selectExpr(
        "site_id", "ts AS first_ts", "ts AS last_ts", "1L AS events", "value AS motion"
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each site's sessions that overlap or are at most `max_gap` apart."""
    agg_exprs = (
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("motion").alias("motion"),
    )
    time_order = OrderedGroups(sessions, ["site_id"], "first_ts")
    sessions_by_start = (
        time_order.colocated(sessions)
        .groupBy(*time_order.slice_keys, "first_ts")
        .agg(*agg_exprs)
    )
    with_previous_end = time_order.preceding(
        sessions_by_start, reached=max_aggregate("last_ts")
    )
    is_new_session = F.col("reached").isNull() | (
        F.col("first_ts") > shift_time("reached", max_gap)
    )
    session_start = F.when(is_new_session, F.col("first_ts"))
    with_session_start = time_order.preceding(
        with_previous_end, last_opening=max_aggregate(session_start)
    )
    return with_session_start.groupBy(
        "site_id", F.coalesce(session_start, "last_opening").alias("first_ts")
    ).agg(*agg_exprs)
