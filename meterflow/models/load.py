"""Models of a building's expected energy use, based on temperature or historical load profiles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    EPOCH,
    HOUR,
    floor_time,
    is_weekend,
    micros,
    utc_hour,
)
from meterflow.functions.values import is_finite, sum_if
from meterflow.operators.readings import filter_valid_readings
from meterflow.operators.sites import with_local_time
from meterflow.operators.temperature import HIGHEST_C, LOWEST_C
from meterflow.operators.usage import compute_hourly_load

MIN_TRAINING_HOURS = 24
MIN_TEMPERATURE_SPAN_C = 0.001


def regress_hvac_on_temperature(readings: DataFrame, test_from: datetime) -> DataFrame:
    """Regress hourly HVAC use on temperature per site (OLS), and compare with actual use from `test_from` onwards."""
    topic, value = F.col("topic"), F.col("value")
    hourly_df = (
        filter_valid_readings(readings, [topics.HVAC, topics.THERMO])
        .groupBy("site_id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            sum_if(topic == topics.HVAC).alias("energy"),
            F.avg(
                F.when(
                    (topic == topics.THERMO) & value.between(LOWEST_C, HIGHEST_C), value
                )
            ).alias("temperature"),
        )
        .dropna()
    )
    is_train = F.col("hour_start") < test_from
    x_train = F.when(is_train, F.col("temperature"))
    fits = hourly_df.groupBy("site_id").agg(
        F.count(x_train).alias("train_hours"),
        F.regr_slope("energy", x_train).alias("slope"),
        F.regr_intercept("energy", x_train).alias("intercept"),
        F.count_if(~is_train).alias("test_hours"),
        sum_if(~is_train, "energy").alias("actual_wh"),
        sum_if(~is_train, "temperature").alias("test_degrees"),
        (F.max(x_train) - F.min(x_train)).alias("span"),
    )
    return (
        fits.filter(
            (F.col("train_hours") >= MIN_TRAINING_HOURS)
            & (F.col("span") > MIN_TEMPERATURE_SPAN_C)
        )
        .withColumn(
            "expected_wh",
            F.col("slope") * F.col("test_degrees")
            + F.col("intercept") * F.col("test_hours"),
        )
        .drop("test_degrees", "span")
    )


def forecast_hourly_load(
    readings: DataFrame, sites: DataFrame, start: datetime, horizon_hours: int = 168
) -> DataFrame:
    """Forecast each site's hourly load from `start` using only earlier data, and return it with the actual load.

    The forecast is the site's median load for the same local hour and day type (weekday or weekend). The median
    is robust to spikes and missing readings. If the site has no history for that hour, such as after a clock
    change on a two-hour cadence, the forecast falls back to progressively coarser groupings.
    """
    loads = compute_hourly_load(readings).filter(
        F.col("hour_start") < start + horizon_hours * HOUR
    )
    is_past = F.col("hour_start") < start
    start_micros = micros(start - EPOCH)
    step_micros = micros(HOUR)
    horizon = F.transform(
        F.sequence(F.lit(0), F.lit(horizon_hours - 1)),
        lambda hour: F.timestamp_micros(start_micros + hour * step_micros),
    )

    # Attach the full horizon to each site's first hour, so hours without readings also get a row.
    by_site = Window.partitionBy("site_id")
    current_hour = F.array("hour_start")
    hour_starts = F.when(
        F.col("hour_start") == F.col("first_hour"), F.concat(current_hour, horizon)
    ).otherwise(current_hour)
    timeline = (
        loads.withColumns(
            {
                "known": F.count_if(is_past).over(by_site),
                "first_hour": F.min("hour_start").over(by_site),
            }
        )
        .filter(F.col("known") >= MIN_TRAINING_HOURS)
        .select(
            "site_id", "load_wh", F.posexplode(hour_starts).alias("place", "hour_start")
        )
        .groupBy("site_id", "hour_start")
        .agg(sum_if(F.col("place") == 0, "load_wh").alias("actual_wh"))
    )

    past_load = F.when(is_past & is_finite("actual_wh"), F.col("actual_wh"))
    weekend = is_weekend("local_day")
    hour = utc_hour("hour_start")
    fallback_keys = ([weekend, "local_hour"], [weekend, hour], [hour], [])
    median_load = F.coalesce(
        *(
            F.median(past_load).over(Window.partitionBy("site_id", *keys))
            for keys in fallback_keys
        )
    )
    local_timeline = with_local_time(timeline, sites, "hour_start", summed=True)
    forecast = local_timeline.withColumn(
        "forecast_wh", F.greatest(median_load, F.lit(0.0))
    )
    return forecast.filter(~is_past).select(
        "site_id", "hour_start", "actual_wh", "forecast_wh"
    )
