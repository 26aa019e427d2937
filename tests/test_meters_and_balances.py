import math
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators import balances, meters
from tests.helpers import (
    WATER_EDGE_CASES,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
)

ENERGY_LOGS = (
    make_log(
        "totalenergy",
        "Etot",
        [(march(2), 1000.0), (march(3), 2100.0), (march(4), 3150.0)],
    ),
    make_log("hvac", "HVAC1", [(march(1, "09:00"), 300.0), (march(2, "09:00"), 400.0)]),
    make_log(
        "electrical", "MiAC9", [(march(1, "10:00"), 200.0), (march(2, "10:00"), 250.0)]
    ),
)
WATER_LOGS = (
    WATER_EDGE_CASES,
    make_log("totalwater", "Wtot", [(march(2), 100.0), (march(3), 210.0)]),
)


def _collect_values_by_day(df, column):
    return [value for _, value in collect_rows(df, "day", column)]


def test_differences_use_arrival_order_and_preserve_resets(spark):
    readings = make_readings_df(
        spark,
        make_log(
            "totalwater",
            "Wtot",
            [(march(3), 100.0), (march(1), 210.0), (march(2), 5.0)],
        ),
    )
    assert collect_rows(meters.with_difference(readings), "seq", "diff") == [
        (1, 100),
        (2, 110),
        (3, -205),
    ]


def test_differences_invert_running_total(spark, either_plan):
    rng = random.Random(2)
    usage_df = make_readings_df(
        spark,
        make_log(
            "water", "W1", [(march(1), rng.randrange(-8, 64) / 8) for _ in range(500)]
        ),
    )
    cumulative_df = meters.with_running_total(usage_df).withColumn(
        "value", F.col("running_total")
    )
    assert collect_rows(
        meters.with_difference(cumulative_df), "seq", "diff"
    ) == collect_rows(usage_df, "seq", "value")


def test_leak_balance_uses_cumulative_readings_and_on_time_usage(spark):
    energy_balance_df = balances.leak_balance(make_readings_df(spark, *ENERGY_LOGS))
    assert _collect_values_by_day(energy_balance_df, "balance") == [
        -500,
        350,
        2100,
        3150,
    ]
    assert _collect_values_by_day(energy_balance_df, "closed") == [
        True,
        False,
        False,
        False,
    ]
    assert _collect_values_by_day(
        balances.leak_balance(make_readings_df(spark, *WATER_LOGS)), "balance"
    ) == [-3, 96, 210, -16, -64]


def test_interval_balance_uses_meter_delta_and_all_usage(spark):
    assert _collect_values_by_day(
        balances.compute_interval_balance(make_readings_df(spark, *ENERGY_LOGS)), "loss"
    ) == [500, 450, 1050]
    assert _collect_values_by_day(
        balances.compute_interval_balance(make_readings_df(spark, *WATER_LOGS)), "loss"
    ) == [-327, 106, None, None, None]


def test_ledger_normalises_negative_zero(spark):
    zeros = [(march(1), 0.0), (march(1), -0.0)]
    ledger = balances.build_ledger(
        make_readings_df(
            spark, make_log("water", "W1", zeros), make_log("totalwater", "Wtot", zeros)
        )
    )
    assert [
        math.copysign(1, amount) for (amount,) in collect_rows(ledger, "amount")
    ] == [1, 1, 1, 1]


def test_stalled_balance_reports_topic_without_readings(spark):
    stalled_df = balances.find_stalled_balances(
        make_readings_df(spark, ENERGY_LOGS[0], ENERGY_LOGS[2])
    )
    assert collect_rows(stalled_df) == [(1, "energy", "hvac", None, 3, march_day(1))]


def test_allocation_prorates_intervals_and_handles_resets(spark):
    entries = [
        (march(1, "12:00"), 100.0),
        (march(3), 130.0),
        (march(3, "06:00"), 4.0),
        (march(11), 90.0),
    ]
    daily_df = meters.allocate_to_days(
        make_readings_df(spark, make_log("totalwater", "Wtot", entries))
    )
    assert collect_rows(daily_df, "day", "allocated", "covered_hours", "had_reset") == [
        (march_day(1), pytest.approx(10), 12, False),
        (march_day(2), pytest.approx(20), 24, False),
        (march_day(3), 4, 6, True),
    ]


def test_injected_leak_forms_one_episode_and_raises_alarms(spark):
    daily_usage = [90.0] * 8 + [50.0] * 4 + [90.0] * 3
    readings = make_readings_df(
        spark,
        make_log(
            "totalwater",
            "Wtot",
            [(march(day + 1), 100.0 * day) for day in range(len(daily_usage) + 1)],
        ),
        make_log(
            "water",
            "W1",
            [
                (march(day + 1, "12:00"), litres)
                for day, litres in enumerate(daily_usage)
            ],
        ),
    )
    assert collect_rows(balances.leak_episodes(readings)) == [
        (1, "water", march_day(9), march_day(12), 4, 200)
    ]
    assert collect_rows(
        balances.detect_loss_drift(readings).filter("alarm"), "day"
    ) == [(march_day(10),), (march_day(12),)]
