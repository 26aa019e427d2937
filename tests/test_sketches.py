import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.jobs.exports import store_sensor_sketches
from meterflow.operators import sketches
from meterflow.sources import inputs
from tests.helpers import make_df, make_log, march, make_readings_df, collect_rows


def _assert_quantiles(values, estimates, probabilities, rank_error):
    values = np.array(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (values < estimate).mean() <= probability + rank_error and (
            values <= estimate
        ).mean() >= probability - rank_error


def test_value_quantiles_are_within_rank_error(spark):
    rng = random.Random(1)
    entries = [
        (
            march(rng.randrange(9, 13), "23:59"),
            rng.choice((0.0, rng.lognormvariate(0, 2))),
        )
        for _ in range(30_000)
    ]
    entries.append((march(20), 5.0))
    invalid_entries = [(None, 1.0), (march(9), None), (march(9), float("nan"))]
    values_by_period = defaultdict(list)
    for ts, value in entries:
        values_by_period["day", ts.date()].append(value)
        values_by_period["week", ts.date() - timedelta(ts.weekday())].append(value)

    result = collect_rows(
        sketches.estimate_value_quantiles(
            make_readings_df(spark, make_log("water", "W1", entries + invalid_entries))
        )
    )
    assert {row[1:4] for row in result} == {
        (*period, len(values)) for period, values in values_by_period.items()
    }
    for _, grain, start, _, *estimates in result:
        _assert_quantiles(
            values_by_period[grain, start], estimates, (0.05, 0.5, 0.95), 0.002
        )


def test_arrival_delay_quantiles_are_within_rank_error(spark):
    rng = random.Random(2)
    delays_by_site = {
        1: [round(rng.paretovariate(0.6) % 10**6) - 30 for _ in range(40_000)],
        2: [86_400],
        3: [86_401],
    }
    rows = [
        {
            "site_id": site,
            "topic": "hvac",
            "ts": march(1),
            "received_at": march(1) + timedelta(seconds=delay),
        }
        for site, delays in delays_by_site.items()
        for delay in delays
    ]
    sites = make_df(
        spark,
        inputs.SITES_SCHEMA,
        [{"site_id": 1, "district": "North"}, {"site_id": 2}],
    )
    unknown_row, north_row = collect_rows(
        sketches.estimate_arrival_delays(
            make_readings_df(spark, rows, [rows[0] | {"ts": None}]), sites
        )
    )
    assert unknown_row == ("(none)", "hvac", 2, 1, 86_400, 86_401, 86_401)
    assert north_row[:4] == (
        "North",
        "hvac",
        40_000,
        sum(delay > 86_400 for delay in delays_by_site[1]),
    )
    _assert_quantiles(delays_by_site[1], north_row[4:], (0.5, 0.99, 0.999), 0.0002)


def test_small_fleets_are_counted_exactly(spark, odd_dir, tmp_path):
    readings = inputs.readings(spark, odd_dir)
    sensors_by_topic_day = defaultdict(list)
    readings_with_sensor = readings.dropna(subset="sensor")
    for topic, received_at, *sensor_key in collect_rows(
        readings_with_sensor, "topic", "received_at", "site_id", "sensor"
    ):
        sensors_by_topic_day[topic, received_at.date()].append(tuple(sensor_key))

    def get_trailing_week_sensors(topic, day):
        return {
            sensor_key
            for days_ago in range(7)
            for sensor_key in sensors_by_topic_day.get(
                (topic, day - timedelta(days_ago)), []
            )
        }

    store_sensor_sketches(
        readings.filter(F.col("received_at") < march(26)), str(tmp_path)
    )
    stored_sketches = store_sensor_sketches(
        readings.filter(F.col("received_at") >= march(24)), str(tmp_path)
    )
    expected = [
        (*key, len(sensors), len(set(sensors)), len(get_trailing_week_sensors(*key)))
        for key, sensors in sorted(sensors_by_topic_day.items())
    ]
    assert collect_rows(sketches.estimate_active_sensors(stored_sketches)) == expected


def test_large_fleet_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    day = F.col("id") % 2
    readings = spark.range(200_000).select(
        (F.floor(F.col("id") / 2) + day * 50_000).alias("site_id"),
        F.lit("hvac").alias("topic"),
        F.lit("HVAC1").alias("sensor"),
        F.timestamp_seconds(day * 86_400).alias("received_at"),
    )

    def estimate_sensor_counts(df):
        return collect_rows(
            sketches.estimate_active_sensors(sketches.build_sensor_sketches(df)),
            "day",
            "sensors_day",
            "sensors_week",
        )

    assert estimate_sensor_counts(readings)[1][1:] == pytest.approx(
        (100_000, 150_000), rel=0.03
    )
    assert estimate_sensor_counts(
        readings.unionByName(readings).repartition(3)
    ) == estimate_sensor_counts(readings)
