"""Reconciliation of main meters against their downstream devices, to detect energy and water losses.

There are three methods. The *leak balance* is the stored leak series: the cumulative reading minus
the day's usage. The *interval balance* uses the meter delta instead, which gives the actual loss.
*Daily losses* use only meter readings taken exactly at midnight, and feed the leak detectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import micros_into_day, utc_day
from meterflow.functions.values import (
    FLOAT_TOLERANCE,
    is_meter,
    map_lookup,
    sum_if,
    utility_of_topic,
)
from meterflow.operators.lateness import is_on_time, with_watermark
from meterflow.operators.meters import with_difference
from meterflow.operators.readings import (
    LOG_KEYS,
    SENSOR_KEYS,
    filter_valid_readings,
    with_day,
)
from meterflow.session import materialize

BALANCE_KEY = ("site_id", "utility")
BALANCED_TOPICS = (*topics.METERS, *topics.DEVICES)


def to_ledger_entries(watermarked: DataFrame) -> DataFrame:
    """Add `utility`, a signed `amount` (meters add, devices subtract) and `counted`, which flags on-time readings."""
    # Start from 0.0 to avoid producing negative zero.
    amount = F.when(is_meter(), 0.0 + F.col("value")).otherwise(0.0 - F.col("value"))
    return watermarked.withColumns(
        {"utility": utility_of_topic(), "amount": amount, "counted": is_on_time()}
    )


def build_ledger(readings: DataFrame) -> DataFrame:
    """Return all valid meter and device readings as signed ledger entries for the leak balances."""
    return to_ledger_entries(
        with_watermark(filter_valid_readings(readings, BALANCED_TOPICS))
    )


def topic_count() -> Column:
    """Return the number of topics that feed the row's utility."""
    return map_lookup(
        "utility", {utility.name: len(utility.topics) for utility in topics.UTILITIES}
    )


def _aggregate_days_with_progress(
    readings: DataFrame, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate per site, utility and day, adding the `slowest` and `fastest` (ts, topic) among the utility's topics.

    A topic's progress is its maximum event time at the site. A topic with no readings counts as the slowest.
    """
    max_ts_by_topic = (
        F.max(F.when(F.col("topic") == topic, F.col("ts"))).alias(topic)
        for topic in BALANCED_TOPICS
    )
    daily = readings.groupBy(*BALANCE_KEY, "day").agg(*max_ts_by_topic, *aggregates)
    balance_window = Window.partitionBy(*BALANCE_KEY)

    def get_topic_progress(topic: str) -> Column:
        return F.struct(
            F.max(topic).over(balance_window).alias("ts"), F.lit(topic).alias("topic")
        )

    progress_by_utility = {
        utility.name: F.array(*map(get_topic_progress, utility.topics))
        for utility in topics.UTILITIES
    }
    daily_progress = daily.withColumn(
        "progress", map_lookup("utility", progress_by_utility)
    )
    progress_bounds = {
        "slowest": F.array_min("progress"),
        "fastest": F.array_max("progress"),
    }
    return daily_progress.withColumns(progress_bounds).drop(
        "progress", *BALANCED_TOPICS
    )


def _is_closed_by(progress_column: str) -> Column:
    return F.coalesce(utc_day(f"{progress_column}.ts") > F.col("day"), F.lit(False))


def leak_balance(readings: DataFrame) -> DataFrame:
    """Compute on-time cumulative meter readings minus on-time device usage, per site, utility and day.

    A day is `closed`, and therefore final, once every topic of the utility has advanced past it.
    """
    on_time = F.col("counted")
    daily = _aggregate_days_with_progress(
        build_ledger(readings),
        [
            sum_if(on_time & is_meter()).alias("metered"),
            sum_if(on_time & ~is_meter()).alias("used"),
        ],
    )
    metered = F.zeroifnull("metered")
    used = F.zeroifnull("used")
    return daily.filter(F.coalesce("metered", "used").isNotNull()).select(
        *BALANCE_KEY,
        "day",
        metered.alias("metered"),
        used.alias("used"),
        (metered - used).alias("balance"),
        _is_closed_by("slowest").alias("closed"),
    )


def compute_restatements(readings: DataFrame) -> DataFrame:
    """Return the leak balances that dropped late readings, as `published` (if at all) and as `restated` with them."""
    on_time = F.col("counted")
    daily = (
        build_ledger(readings)
        .groupBy(*BALANCE_KEY, "day")
        .agg(
            F.count_if(~on_time).alias("dropped_readings"),
            sum_if(on_time, "amount").alias("published"),
            F.sum("amount").alias("restated"),
        )
    )
    return daily.filter(F.col("dropped_readings") > 0)


def find_stalled_balances(readings: DataFrame) -> DataFrame:
    """Find balances with days closed by only some of their topics, and report the slowest topic."""
    daily = _aggregate_days_with_progress(
        with_day(filter_valid_readings(readings, BALANCED_TOPICS)).withColumn(
            "utility", utility_of_topic()
        )
    )
    return (
        daily.filter(_is_closed_by("fastest") & ~_is_closed_by("slowest"))
        .groupBy(
            *BALANCE_KEY,
            F.col("slowest.topic").alias("slowest_topic"),
            F.col("slowest.ts").alias("slowest_ts"),
        )
        .agg(
            F.count("*").alias("waiting_days"), F.min("day").alias("first_waiting_day")
        )
    )


def _preaggregate_daily(readings: DataFrame, meter_keys: Sequence[str]) -> DataFrame:
    """Compute each device topic's daily sum and the last meter value per day and `meter_keys` in a single scan."""
    meter_only_keys = {name: F.when(is_meter(), F.col(name)) for name in meter_keys}
    return (
        with_day(filter_valid_readings(readings, BALANCED_TOPICS))
        .withColumns(meter_only_keys)
        .groupBy(*LOG_KEYS, "day", *meter_keys)
        .agg(
            F.when(is_meter(), F.max_by("value", "seq"))
            .otherwise(F.sum("value"))
            .alias("value"),
            F.count("*").alias("readings"),
        )
    )


def _sum_meters_and_devices(entries: DataFrame) -> DataFrame:
    """Sum meter and device entries separately for each day. A sum with no entries is null."""
    return entries.groupBy("site_id", utility_of_topic().alias("utility"), "day").agg(
        sum_if(is_meter()).alias("metered"),
        sum_if(~is_meter()).alias("used"),
        F.count_if(is_meter()).alias("meters"),
        F.zeroifnull(sum_if(~is_meter(), "readings")).alias("device_readings"),
    )


def compute_interval_balance(readings: DataFrame) -> DataFrame:
    """Compute meter deltas minus device usage. Each delta is attributed to the day before its reading's date."""
    entries = materialize(
        _preaggregate_daily(readings, ["sensor", "seq"]), "balance-entries"
    )
    meter_deltas = with_difference(entries.filter(is_meter())).withColumns(
        {"day": F.date_sub("day", 1), "value": F.col("diff")}
    )
    daily = _sum_meters_and_devices(
        entries.filter(~is_meter()).unionByName(meter_deltas.drop("diff"))
    )
    metered = F.col("metered")
    used = F.zeroifnull("used")
    return daily.select(
        *BALANCE_KEY,
        "day",
        metered,
        used.alias("used"),
        F.round(metered - used, 6).alias("loss"),
    )


def compute_midnight_balance(readings: DataFrame) -> DataFrame:
    """Compute daily `metered` and `used` totals, with counts of the contributing `meters` and `device_readings`.

    Each meter contributes its midnight-to-midnight delta, unless either reading is missing or the delta is negative.
    """
    entries = _preaggregate_daily(
        readings.filter(~is_meter() | (micros_into_day("ts") == 0)), ["sensor"]
    )
    # Each meter has at most one row per calendar day, so this window has no hot keys.
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("day")
    next_midnight_value = F.when(
        F.lead("day").over(sensor_window) == F.date_add("day", 1),
        F.lead("value").over(sensor_window),
    )
    daily_usage = entries.withColumn(
        "value",
        F.when(is_meter(), next_midnight_value - F.col("value")).otherwise(
            F.col("value")
        ),
    )
    return _sum_meters_and_devices(
        daily_usage.filter(~is_meter() | (F.col("value") >= 0))
    )


def compute_daily_losses(readings: DataFrame) -> DataFrame:
    """Return the days from `compute_midnight_balance` that have device readings and a positive meter delta."""
    return compute_midnight_balance(readings).filter(
        (F.col("metered") > 0) & F.col("used").isNotNull()
    )


def leak_episodes(
    readings: DataFrame, loss_share_threshold: float = 0.25, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days that each lost more than `loss_share_threshold` of the metered amount."""
    losses = compute_daily_losses(readings).withColumn(
        "loss", F.col("metered") - F.col("used")
    )
    leak_days = losses.filter(
        F.col("loss") - loss_share_threshold * F.col("metered") > FLOAT_TOLERANCE
    )
    # Gaps and islands: the day minus its row number is constant within a run of consecutive days.
    run_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*BALANCE_KEY).orderBy("day"))
    )
    episodes = (
        leak_days.withColumn("run", run_id)
        .groupBy(*BALANCE_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.sum("loss").alias("loss"),
        )
    )
    return episodes.filter(F.col("days") >= min_days).drop("run")


def detect_loss_drift(
    readings: DataFrame, slack: float = 0.05, threshold: float = 0.5
) -> DataFrame:
    """Compute a CUSUM chart (Page, 1954) of each day's loss share above the site's median share.

    The score is floored at 0 and resets after an alarm.
    """
    loss_share = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("used") / F.col("metered"))
    )
    # The collected list has at most one entry per calendar day, regardless of the site's reading volume.
    histories = (
        compute_daily_losses(readings)
        .groupBy(*BALANCE_KEY)
        .agg(
            F.median(loss_share).alias("usual"),
            F.sort_array(
                F.collect_list(F.struct("day", loss_share.alias("loss_share")))
            ).alias("days"),
        )
    )

    def is_alarm(score: Column) -> Column:
        return score > threshold + FLOAT_TOLERANCE

    def append_score(scores: Column, day: Column) -> Column:
        previous_score = F.try_element_at(scores, F.lit(-1))
        base_score = F.when(~is_alarm(previous_score), previous_score).otherwise(0.0)
        return F.array_append(
            scores,
            F.greatest(
                base_score + day["loss_share"] - F.col("usual") - slack, F.lit(0.0)
            ),
        )

    scores = F.aggregate("days", F.array().cast("array<double>"), append_score)
    scored = histories.select(
        *BALANCE_KEY, "days.day", "days.loss_share", scores.alias("score")
    )
    daily = scored.select(
        *BALANCE_KEY, F.inline(F.arrays_zip("day", "loss_share", "score"))
    )
    return daily.withColumn("alarm", is_alarm(F.col("score")))
