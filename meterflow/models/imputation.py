"""Imputation of missing energy and water readings, so that an offline device is not mistaken for a leak.

An estimate starts from the device's own history, is scaled by the concurrent activity of the site's other
devices, and is then adjusted towards the daily shortfall implied by the main meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_start,
    floor_time,
    is_weekend,
    micros,
    micros_between,
    micros_into_day,
    utc_day,
    utc_hour,
)
from meterflow.functions.values import (
    FLOAT_TOLERANCE,
    clamp,
    is_meter,
    sum_if,
    utility_of_topic,
)
from meterflow.functions.wire import is_valid_name
from meterflow.operators.balances import BALANCE_KEY, compute_midnight_balance
from meterflow.operators.ordered import OrderedGroups, max_aggregate, min_aggregate
from meterflow.operators.readings import LOG_KEYS, SENSOR_KEYS, filter_valid_readings
from meterflow.operators.sites import with_local_time, with_site_columns
from meterflow.operators.skew import lookup, salted_join
from meterflow.session import materialize, staged

# A reading that arrives later or earlier than this indicates a clock fault and must not extend a device's lifetime.
LONGEST_DELAY, LONGEST_LEAD = 14 * DAY, HOUR
# A device with fewer readings has too little history for a reliable estimate, so its estimates are flagged as sparse.
SPARSE_READINGS_THRESHOLD = 12
MAX_NAME_LENGTH = 64
# Cap on both the neighbour and meter scale factors, so that imputation does not hide a real leak.
MAX_SCALE = 2.0
# Typical relative errors of an estimate and of the daily device total predicted from the meter.
ESTIMATE_ERROR, METER_ERROR = 0.2, 0.05
# Grouping key for a device's history. It gives about a hundred buckets per device, regardless of history length.
PROFILE_KEY = (*SENSOR_KEYS, "weekend", "local_hour", "utc_hour")


def _aggregate_by_minute(readings: DataFrame) -> DataFrame:
    """Return the latest value per sensor and minute, flagged `credible` if any reading had a plausible arrival time."""
    is_credible = micros_between("ts", "received_at").between(
        -micros(LONGEST_LEAD), micros(LONGEST_DELAY)
    )
    valid_df = filter_valid_readings(readings, topics.SUBSCRIBED).withColumns(
        {"credible": is_credible, "ts": floor_time("ts", MINUTE)}
    )
    # Rows partitioned by sensor and sorted by time compress far better, here and in every later shuffle.
    ordered_groups = OrderedGroups(valid_df, SENSOR_KEYS, "ts")
    return (
        ordered_groups.colocated(valid_df)
        .groupBy(*ordered_groups.slice_keys, "ts")
        .agg(
            F.max_by("value", "seq").alias("value"),
            F.bool_or("credible").alias("credible"),
        )
        .sortWithinPartitions(*SENSOR_KEYS, "ts")
        .select(*SENSOR_KEYS, "ts", "value", "credible")
    )


def _summarize_sensors(minutes: DataFrame, ordered_groups: OrderedGroups) -> DataFrame:
    """Summarize each sensor's credible readings: first (`born`) and `last` timestamp, count and modal spacing."""
    lagged = ordered_groups.preceding(
        ordered_groups.colocated(minutes.filter("credible")),
        previous=max_aggregate("ts"),
    )
    return (
        lagged.withColumn("spacing", micros_between("previous", "ts"))
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.min("ts").alias("born"),
            F.max(F.unix_micros("ts")).alias("last"),
            F.count("*").alias("readings"),
            F.mode("spacing", deterministic=True).alias("spacing"),
        )
    )


def _build_device_metadata(sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each device's reporting interval (`step`), `sparse` flag and lifetime (`born` to its site's last reading).

    The step is the interval in the site register, falling back to the modal spacing of the device, or of its site if
    the device is sparse. A sparse device is dropped as corrupt if its name is malformed or is a case variant of a
    more frequent name.
    """
    is_device = F.col("topic").isin(*topics.DEVICES)
    is_sparse = F.col("readings") < SPARSE_READINGS_THRESHOLD
    # A meter reading at midnight shows that the site was active until then, but not that a new slot started.
    site_stats = sensors.groupBy("site_id").agg(
        F.max(F.col("last") - (~is_device).cast("long")).alias("site_until"),
        F.mode(
            F.when(is_device & ~is_sparse, F.col("spacing")), deterministic=True
        ).alias("site_spacing"),
    )
    is_case_variant = F.col("readings") < F.max("readings").over(
        Window.partitionBy(*LOG_KEYS, F.lower("sensor"))
    )
    is_corrupt = is_sparse & (
        is_case_variant
        | ~is_valid_name(F.col("sensor"))
        | (F.length("sensor") > MAX_NAME_LENGTH)
    )
    configured_step = F.when(
        F.col("interval_minutes") > 0,
        F.col("interval_minutes").cast("long") * micros(MINUTE),
    )
    step = F.coalesce(
        configured_step, F.when(is_sparse, F.col("site_spacing")), "spacing"
    )
    devices = (
        sensors.filter(is_device)
        .withColumn("garbled", is_corrupt)
        .filter("NOT garbled")
        .join(site_stats, "site_id")
    )
    return (
        with_site_columns(devices, sites, "interval_minutes", summed=True)
        .select(
            *SENSOR_KEYS,
            "born",
            "site_until",
            step.alias("step"),
            is_sparse.alias("sparse"),
        )
        .filter(F.col("step").isNotNull())
    )


def _build_reporting_slots(
    minutes: DataFrame, ordered_groups: OrderedGroups, devices: DataFrame
) -> DataFrame:
    """Build every reporting slot in each device's lifetime. `value` is null if no reading arrived, even a late one."""
    slotted = (
        lookup(minutes, devices, SENSOR_KEYS, "inner")
        .filter(
            (F.col("ts") >= F.col("born"))
            & (F.unix_micros("ts") <= F.col("site_until"))
        )
        .withColumn(
            "ts",
            F.timestamp_micros(
                F.unix_micros("ts") - micros_into_day("ts") % F.col("step")
            ),
        )
    )
    observed_slots = (
        ordered_groups.colocated(slotted)
        .groupBy(*ordered_groups.slice_keys, "step", "sparse", "site_until", "ts")
        .agg(F.sum("value").alias("value"))
        .withColumn("slot", F.unix_micros("ts"))
    )

    # Explode each observed slot to generate the missing slots before the next one. The slot grid resets at midnight.
    slot = F.col("slot")
    until = F.col("until")
    midnight = F.unix_micros(day_start("day"))
    days = F.sequence(
        utc_day(F.timestamp_micros(slot)), utc_day(F.timestamp_micros(until))
    )
    slot_starts = F.sequence(
        F.greatest(slot, midnight), F.least(until, midnight + micros(DAY) - 1), "step"
    )
    return (
        ordered_groups.following(observed_slots, next_slot=min_aggregate("slot"))
        .withColumn("until", F.coalesce(F.col("next_slot") - 1, "site_until"))
        .withColumn("day", F.explode(days))
        .withColumn("tick", F.explode(slot_starts))
        .withColumns(
            {
                "ts": F.timestamp_micros("tick"),
                "value": F.when(F.col("tick") == slot, F.col("value")),
            }
        )
        .select(*SENSOR_KEYS, "sparse", "day", "ts", "value")
    )


def _filter_slots_at_gaps(slots: DataFrame) -> DataFrame:
    """Return the missing slots and the concurrent slots of neighbouring devices. Only these need a profile lookup."""
    ordered_groups = OrderedGroups(slots, BALANCE_KEY, "ts")
    any_missing = F.bool_or(F.col("value").isNull()).over(
        Window.partitionBy(*ordered_groups.slice_keys, "ts")
    )
    return (
        ordered_groups.colocated(slots)
        .withColumn("any_lost", any_missing)
        .filter("any_lost")
        .select(*slots.columns)
    )


def impute_missing_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per missing slot with its `estimate` and the last `basis` applied: history, neighbours or meter.

    A device that stops reporting is imputed for as long as its site keeps reporting. Devices with very few readings
    have the basis 'sparse'.
    """
    with staged(_aggregate_by_minute(readings), "minutes") as minutes:
        ordered_groups = OrderedGroups(minutes, SENSOR_KEYS, "ts")
        with (
            staged(_summarize_sensors(minutes, ordered_groups), "sensors") as sensors,
            staged(_build_device_metadata(sensors, sites), "devices") as devices,
        ):
            slots = materialize(
                _with_profile_key(
                    _build_reporting_slots(minutes, ordered_groups, devices), sites
                ),
                "slots",
            )
    slots_at_gaps = materialize(_filter_slots_at_gaps(slots), "moments-of-loss")
    profiled = lookup(
        slots_at_gaps,
        materialize(_build_median_profiles(slots), "profiles"),
        PROFILE_KEY,
        "inner",
    )
    observed = profiled.filter(F.col("value").isNotNull())
    missing = profiled.filter(F.col("value").isNull())
    # Clip spikes and negative values, which do not reflect building activity.
    clipped_value = clamp(F.col("value"), 0.0, MAX_SCALE * F.col("usual"))
    activity = observed.groupBy(*BALANCE_KEY, "ts").agg(
        F.sum(clipped_value).alias("seen"), F.sum("usual").alias("expected")
    )
    # Include the device itself at its usual level so that a single neighbour cannot dominate the ratio.
    activity_ratio = F.coalesce(
        F.try_divide(
            F.col("seen") + F.col("usual"), F.col("expected") + F.col("usual")
        ),
        F.lit(1.0),
    )
    initial_estimates = salted_join(missing, activity, [*BALANCE_KEY, "ts"]).withColumn(
        "guess", F.col("usual") * activity_ratio
    )
    initial_estimates = materialize(initial_estimates, "guesses")

    scaled = salted_join(
        initial_estimates,
        _compute_meter_scales(readings, slots, initial_estimates),
        [*BALANCE_KEY, "day"],
    )
    basis = (
        F.when(F.col("sparse"), "sparse")
        .when(F.col("scale").isNotNull(), "meter")
        .when(F.col("expected") > 0, "neighbours")
        .otherwise("history")
    )
    estimate = F.col("guess") * F.coalesce("scale", F.lit(1.0))
    return scaled.select(
        *SENSOR_KEYS, "ts", estimate.alias("estimate"), basis.alias("basis")
    )


def _with_profile_key(slots: DataFrame, sites: DataFrame) -> DataFrame:
    key_cols = {
        "weekend": is_weekend("local_day"),
        "utc_hour": utc_hour("ts"),
        "utility": utility_of_topic(),
    }
    return with_local_time(slots, sites).withColumns(key_cols).drop("local_day")


def _build_median_profiles(slots: DataFrame) -> DataFrame:
    """Compute each profile bucket's `usual` value: the device's median for that local hour and day type.

    Falls back to the median for the UTC hour, then to the device's overall median. Bucket medians are approximate
    to bound memory. Coarser medians weight the bucket medians by their reading counts.
    """
    median_bounds = F.percentile_approx("value", [0.5, 0.5 + FLOAT_TOLERANCE])
    buckets = slots.groupBy(*PROFILE_KEY).agg(
        ((median_bounds[0] + median_bounds[1]) / 2).alias("median"),
        F.count("value").alias("n"),
    )
    fallback_windows = (
        Window.partitionBy(*SENSOR_KEYS, *keys)
        for keys in (["weekend", "local_hour"], ["utc_hour"], [])
    )
    baseline = F.coalesce(
        *(
            F.percentile("median", 0.5, F.col("n")).over(window)
            for window in fallback_windows
        )
    )
    return buckets.repartition(*SENSOR_KEYS).select(
        *PROFILE_KEY, F.greatest(baseline, F.lit(0.0)).alias("usual")
    )


def _compute_meter_scales(
    readings: DataFrame, slots: DataFrame, initial_estimates: DataFrame
) -> DataFrame:
    """Compute the daily `scale` for the initial estimates, on days when all of a site's meters have a delta.

    Devices usually account for a stable fraction of the meter delta. Their shortfall against that fraction is a
    second estimate of the missing total, and the two are combined by inverse-variance weighting: the meter
    dominates for long gaps and barely affects a single missing reading.
    """
    daily_key = [*BALANCE_KEY, "day"]
    balance_window = Window.partitionBy(*BALANCE_KEY)
    meter_deltas = compute_midnight_balance(readings.filter(is_meter())).select(
        *daily_key, "metered", "meters"
    )
    usage = slots.select(*daily_key, "value").unionByName(
        initial_estimates.select(*daily_key, "guess"), allowMissingColumns=True
    )
    totals = usage.groupBy(*daily_key).agg(
        F.zeroifnull(sum_if(F.col("value") > 0)).alias("heard"),
        F.zeroifnull(F.sum("guess")).alias("guessed"),
    )
    metered = F.col("metered")
    observed = F.col("heard")
    estimated = F.col("guessed")
    days = (
        meter_deltas.withColumn("all_meters", F.median("meters").over(balance_window))
        .filter(F.col("meters") >= F.col("all_meters"))
        .join(totals, daily_key)
        .withColumn(
            "implied",
            metered
            * F.median(F.try_divide(observed + estimated, metered)).over(
                balance_window
            ),
        )
    )
    estimate_variance = (ESTIMATE_ERROR * estimated) ** 2
    meter_variance = (METER_ERROR * F.col("implied")) ** 2
    meter_weight = F.try_divide(estimate_variance, estimate_variance + meter_variance)
    implied_scale = clamp(
        F.try_divide(F.col("implied") - observed, estimated), 0.0, MAX_SCALE
    )
    return days.select(
        *daily_key, (1 + meter_weight * (implied_scale - 1)).alias("scale")
    )
