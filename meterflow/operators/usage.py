"""Energy and water usage over time and across the fleet. Late and resent readings are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import HOUR, floor_div, floor_time, utc_day, week_start
from meterflow.functions.values import is_finite, utility_of_topic
from meterflow.operators.ordered import value_at_rank, compute_value_ranks
from meterflow.operators.readings import apply_corrections, filter_valid_readings
from meterflow.operators.rollups import aggregate_daily
from meterflow.operators.sites import with_labels, with_local_time
from meterflow.operators.skew import salted_join
from meterflow.session import materialize

ALL_LABEL = "(all)"


def _get_usage_readings(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings, topics.DEVICES).withColumn(
        "utility", utility_of_topic()
    )


def compute_hourly_load(readings: DataFrame) -> DataFrame:
    """Compute each site's energy usage, `load_wh`, for every UTC hour that has readings."""
    by_site_hour = filter_valid_readings(readings, topics.ENERGY_DEVICES).groupBy(
        "site_id", floor_time("ts", HOUR).alias("hour_start")
    )
    return by_site_hour.agg(F.sum("value").alias("load_wh"))


def compute_rolling_weekly_usage(readings: DataFrame) -> DataFrame:
    """Compute daily usage with rolling totals for the trailing seven calendar days and the seven before those."""
    daily_usage = aggregate_daily(
        _get_usage_readings(readings), ["site_id", "utility"], day_total=F.sum("value")
    )
    day_window = Window.partitionBy("site_id", "utility").orderBy(F.unix_date("day"))
    return daily_usage.withColumns(
        {
            "week_total": F.sum("day_total").over(day_window.rangeBetween(-6, 0)),
            "days_present": F.count("*").over(day_window.rangeBetween(-6, 0)),
            "previous_week_total": F.sum("day_total").over(
                day_window.rangeBetween(-13, -7)
            ),
        }
    )


def aggregate_by_local_day(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate usage by site, utility and local calendar day, which may last 23 or 25 hours due to DST."""
    by_local_day = with_local_time(_get_usage_readings(readings), sites).groupBy(
        "site_id", "utility", "local_day"
    )
    return by_local_day.agg(
        F.sum("value").alias("total"), F.count("*").alias("readings")
    )


def compute_fleet_rollup(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up weekly usage by district and building type, by each separately, and for the whole fleet."""
    # Pre-aggregate per site and week, so row counts equal distinct site counts and grouping sets expand less data.
    site_weeks = (
        _get_usage_readings(readings)
        .groupBy("site_id", "utility", week_start(utc_day("ts")).alias("week_start"))
        .agg(F.sum("value").alias("total"), F.count("*").alias("readings"))
    )
    week_keys = ["utility", "week_start"]
    label_cols = ["district", "building_type"]
    grains = {
        "district_type": label_cols,
        "district": ["district"],
        "type": ["building_type"],
        "fleet": [],
    }
    subtotals = (
        with_labels(site_weeks, sites, *label_cols, summed=True)
        .groupingSets(
            [week_keys + grain_cols for grain_cols in grains.values()],
            *week_keys,
            *label_cols,
        )
        .agg(
            F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
            F.sum("total").alias("total"),
            F.sum("readings").alias("readings"),
            F.count("*").alias("sites"),
        )
    )
    return subtotals.fillna(ALL_LABEL, label_cols).select(
        *week_keys, "grain", *label_cols, "total", "readings", "sites"
    )


def rank_by_energy_intensity(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank buildings within their type by median daily energy per square metre, highest first."""
    daily_energy = aggregate_daily(
        filter_valid_readings(readings, topics.ENERGY_DEVICES),
        ["site_id"],
        energy=F.sum("value"),
    )
    area = F.col("floor_area_m2")
    eligible_sites = sites.filter(
        F.col("building_type").isNotNull() & is_finite(area) & (area > 0)
    )
    site_medians = (
        daily_energy.groupBy("site_id")
        .agg(F.median("energy").alias("energy"))
        .join(eligible_sites, "site_id")
    )
    intensity = F.col("energy") / area
    buildings = materialize(
        site_medians.select(
            "site_id",
            "building_type",
            intensity.alias("wh_per_m2"),
            F.round(intensity, 6).alias("level"),
        ),
        "intensities",
    )

    # One type can cover a third of all buildings, so the median and rank must not shuffle a whole type to one task.
    size = F.col("size")
    median = (
        value_at_rank("wh_per_m2", floor_div(size + 1, 2))
        + value_at_rank("wh_per_m2", floor_div(size, 2) + 1)
    ) / 2
    by_type = compute_value_ranks(buildings, ["building_type"], "wh_per_m2").groupBy(
        "building_type"
    )
    peer_medians = by_type.agg(median.alias("peer_median"))
    ranks = compute_value_ranks(buildings, ["building_type"], "level").select(
        "building_type",
        "level",
        size.alias("peers"),
        (F.col("above") + 1).alias("type_rank"),
    )
    ranked = salted_join(
        salted_join(buildings, ranks, ["building_type", "level"]),
        peer_medians,
        ["building_type"],
    )
    return ranked.select(
        "site_id", "building_type", "wh_per_m2", "peers", "peer_median", "type_rank"
    )


def find_coincident_peaks(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each district's daily peak hour and load, along with the sum of its sites' individual peaks."""
    # Each window partition has at most 24 rows, so flagging the peak hour is skew-safe and avoids a second pass.
    hourly_load = with_labels(
        compute_hourly_load(readings), sites, "district", summed=True
    ).withColumn("day", utc_day("hour_start"))
    peak_window = Window.partitionBy("site_id", "day").orderBy(
        F.desc("load_wh"), "hour_start"
    )
    is_site_peak = F.col("place") == 1
    district_hours = (
        hourly_load.withColumn("place", F.row_number().over(peak_window))
        .groupBy("district", "day", "hour_start")
        .agg(
            F.sum("load_wh").alias("load_wh"),
            F.sum(F.when(is_site_peak, F.col("load_wh"))).alias("own_peaks"),
            F.count_if(is_site_peak).alias("sites"),
        )
    )
    peak_sort_key = F.struct(-F.round("load_wh", 4), "hour_start")
    return district_hours.groupBy("district", "day").agg(
        F.min_by("hour_start", peak_sort_key).alias("peak_hour"),
        F.min_by("load_wh", peak_sort_key).alias("peak_wh"),
        F.sum("own_peaks").alias("site_peaks_wh"),
        F.sum("sites").alias("sites"),
    )


def compute_weekly_profile(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each site's mean, median and maximum energy usage for every local hour of the week."""
    local_readings = with_local_time(
        filter_valid_readings(readings, topics.ENERGY_DEVICES), sites
    )
    hourly_energy = local_readings.groupBy("site_id", "local_day", "local_hour").agg(
        F.sum("value").alias("energy")
    )
    return hourly_energy.groupBy(
        "site_id", (F.weekday("local_day") + 1).alias("iso_weekday"), "local_hour"
    ).agg(
        F.count("*").alias("days"),
        F.avg("energy").alias("mean_wh"),
        F.median("energy").alias("median_wh"),
        F.max("energy").alias("max_wh"),
    )


def find_night_flows(
    readings: DataFrame, sites: DataFrame, end_hour: int = 6, min_readings: int = 3
) -> DataFrame:
    """Find the nights (local midnight to `end_hour`) on which all of a flow sensor's readings were positive."""
    night_readings = with_local_time(
        filter_valid_readings(readings, [topics.WATER]), sites
    ).filter(F.col("local_hour") < end_hour)
    nightly_stats = (
        apply_corrections(night_readings, ["site_id", "sensor", "local_day"])
        .groupBy("site_id", "sensor", F.col("local_day").alias("night"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_litres"),
            F.sum("value").alias("litres"),
        )
    )
    return nightly_stats.filter(
        (F.col("readings") >= min_readings) & (F.col("min_litres") > 0)
    )
