"""Occupancy prediction from energy, water and temperature readings. Motion is used only as the label."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import HOUR, floor_time, is_weekend
from meterflow.functions.values import clamp
from meterflow.models.logistic import build_piecewise_linear_features, with_probability
from meterflow.operators.readings import filter_valid_readings
from meterflow.operators.sites import with_local_time
from meterflow.operators.temperature import HIGHEST_C, LOWEST_C
from meterflow.session import materialize

LEVEL_KNOTS = (0.0, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
TEMPERATURE_KNOTS = (-2.0, 0.0, 2.0)


def build_hourly_features(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per site and hour with an electrical reading, normalized to be comparable across buildings.

    `electrical`, `hvac` and `water` are the hourly mean divided by the site's mean, `habit` is the mean
    electrical level for that local hour and day type (weekday or weekend), and `warmth` is degrees above the
    site's mean. `occupied` indicates whether motion was detected, and is null for sites that never report any.
    """
    topic, value = F.col("topic"), F.col("value")
    hourly = (
        filter_valid_readings(readings, [*topics.PERIODIC, topics.MOTION])
        .groupBy("site_id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            *(
                F.avg(F.when((topic == name) & (value >= 0), value)).alias(name)
                for name in topics.DEVICES
            ),
            F.avg(
                F.when(
                    (topic == topics.THERMO) & value.between(LOWEST_C, HIGHEST_C), value
                )
            ).alias("warmth"),
            F.bool_or(topic == topics.ELECTRICAL).alias("is_sample"),
            F.bool_or((topic == topics.MOTION) & (value > 0)).alias("occupied"),
        )
    )
    site_window = Window.partitionBy("site_id")

    def normalize_by_site_mean(name: str) -> Column:
        return clamp(
            F.try_divide(name, F.avg(name).over(site_window)),
            LEVEL_KNOTS[0],
            LEVEL_KNOTS[-1],
        )

    normalized = hourly.withColumns(
        {
            **{name: normalize_by_site_mean(name) for name in topics.DEVICES},
            "warmth": F.col("warmth") - F.avg("warmth").over(site_window),
            "occupied": F.when(
                F.bool_or("occupied").over(site_window), F.col("occupied")
            ),
        }
    )
    time_slot_window = Window.partitionBy(
        "site_id", is_weekend("local_day"), "local_hour"
    )
    samples = with_local_time(
        normalized.filter("is_sample"), sites, "hour_start", summed=True
    )
    time_slot_mean = F.avg(topics.ELECTRICAL).over(time_slot_window)
    return samples.withColumn("habit", time_slot_mean).drop(
        "is_sample", "local_day", "local_hour"
    )


def estimate_presence(
    readings: DataFrame, sites: DataFrame, score_from: datetime
) -> DataFrame:
    """Train on the hours before `score_from` at sites with motion sensors, and score the later hours of all sites."""
    samples = materialize(build_hourly_features(readings, sites), "occupancy-samples")
    training = samples.filter(
        (F.col("hour_start") < score_from) & F.col("occupied").isNotNull()
    )
    features = [
        feature
        for name in (*topics.DEVICES, "habit")
        for feature in build_piecewise_linear_features(F.col(name), LEVEL_KNOTS)
    ]
    features += build_piecewise_linear_features(F.col("warmth"), TEMPERATURE_KNOTS)
    scored = with_probability(
        samples.filter(F.col("hour_start") >= score_from),
        training,
        features,
        "occupied",
    )
    return scored.select("site_id", "hour_start", "occupied", "probability")
