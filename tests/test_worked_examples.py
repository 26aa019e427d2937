"""Edge-case tests for batch operators, using small inputs and hand-computed expected rows."""

import math

import pytest

from meterflow.operators import accounting, rollups
from meterflow.plans import discover_queries
from meterflow.sources import inputs
from meterflow.sources.catalog import build_standard_catalog
from tests.helpers import (
    WATER_EDGE_CASES,
    at,
    make_df,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
)
from tests.odd_tables import HOUR, write_tables

INVALID_READINGS = [
    (march(1), None),
    (march(1), math.nan),
    (march(1), math.inf),
    (None, 1.0),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a predefined query against tables containing only the given rows."""

    def run_query(name: str, *logs, **other_tables):
        write_tables(
            tmp_path,
            sensor_readings=[row for rows in logs for row in rows],
            **other_tables,
        )
        return collect_rows(discover_queries()[name](spark, str(tmp_path)))

    return run_query


def make_hourly_readings(*values: float, day: int = 4):
    return [
        (march(day) + hour * HOUR, float(value)) for hour, value in enumerate(values)
    ]


def writes(*entries):
    """Build a write log with one batch per ("tier.series", ts, value, write day in April) entry."""
    return [
        (
            1,
            name.partition(".")[0],
            f"root.{name}.value",
            ts,
            value,
            batch_id,
            -batch_id,
            at(f"2024-04-0{day}"),
        )
        for batch_id, (name, ts, value, day) in enumerate(entries)
    ]


def test_daily_energy_includes_late_and_resent_readings_for_declared_devices_only(
    spark,
):
    usage = [
        (march(1), 1.0),
        (march(2), 2.0),
        (march(1, "23:59:59.999999"), 4.0),
        (march(1), 1.0),
        (march(2), -0.5),
    ]
    readings_df = make_readings_df(
        spark,
        make_log(
            "hvac", "HVAC1", [*usage, (at("1969-12-31 23:59"), 8.0), *INVALID_READINGS]
        ),
        make_log("hvac", "hvac1", usage, first_seq=20),
        make_log("electrical", "HVAC1", usage),
    )
    assert collect_rows(rollups.aggregate_device_energy(readings_df)) == [
        (1, "HVAC1", at("1969-12-31").date(), 8, 1),
        (1, "HVAC1", march_day(1), 6, 3),
        (1, "HVAC1", march_day(2), 1.5, 2),
    ]


def test_daily_mean_temperature_is_not_time_weighted(spark):
    temperatures = [
        (march(1), 10.0),
        (march(1, "00:01"), 20.0),
        (march(1, "23:00"), 60.0),
        *INVALID_READINGS,
    ]
    readings_df = make_readings_df(
        spark,
        make_log("thermo", "TH2", temperatures),
        make_log("thermo", "TH3", temperatures, first_seq=20),
    )
    assert collect_rows(rollups.aggregate_mean_temperature(readings_df)) == [
        (1, "TH2", march_day(1), 30, 3)
    ]


def test_daily_motion_sums_values_across_all_sensors(spark):
    mov1_log = make_log(
        "motion",
        "Mov1",
        [(march(1, "09:00"), 3.0), (march(1, "07:00"), 0.0), *INVALID_READINGS],
    )
    readings_df = make_readings_df(
        spark,
        mov1_log,
        make_log("motion", "other", [(march(1, "08:00"), 1.0)], first_seq=20),
    )
    assert collect_rows(rollups.aggregate_motion(readings_df)) == [
        (1, march_day(1), 4, 3, march(1, "07:00"), march(1, "09:00"))
    ]


def test_site_report_uses_latest_corrected_meter_value_and_nulls_for_missing_topics(
    spark,
):
    meter = make_log(
        "totalwater",
        "Wtot",
        [(march(1, "12:00"), 50.0), (march(1, "12:00"), 51.0), (march(1), 40.0)],
    )
    readings_df = make_readings_df(
        spark, meter, make_log("water", "W1", [(march(1), 0.25), (march(1), 0.5)])
    )
    assert collect_rows(rollups.aggregate_site_days(readings_df)) == [
        (1, march_day(1), None, None, 0.75, None, None, None, 51)
    ]


def test_each_delivery_has_exactly_one_outcome(spark):
    valid_entries = [
        (row["seq"], f"('W1', '{row['ts']:%Y-%m-%d %H:%M}', 1)")
        for row in WATER_EDGE_CASES
    ]
    # The malformed payloads are synthetic test data.
    deliveries = [
        *valid_entries,
        valid_entries[7],
        (11, "noise"),
        (11, "noise"),
        (12, None),
    ]
    messages_df = make_df(
        spark,
        inputs.MESSAGES_SCHEMA,
        [(1, "sensors.water", seq, payload, march(5)) for seq, payload in deliveries],
    )
    assert collect_rows(accounting.count_message_outcomes(messages_df)) == [
        (1, "water", 14, 2, 2, 5, 3, 2)
    ]


def test_undeclared_sensors_are_dropped_or_routed_to_another_series(spark):
    sensor_keys = [
        ("hvac", "HVAC1"),
        ("hvac", "HVAC9"),
        ("thermo", "TH3"),
        ("water", "W2"),
        ("airquality", "A1"),
    ]
    readings_df = make_readings_df(
        spark,
        *(
            make_log(*key, [(march(1), 2.0)], first_seq=seq)
            for seq, key in enumerate(sensor_keys)
        ),
    )
    undeclared_df = accounting.find_undeclared_sensors(
        readings_df, build_standard_catalog()
    )
    assert collect_rows(
        undeclared_df, "sensor", "stored_as", "in_balance", "total"
    ) == [
        ("HVAC9", None, True, 2),
        ("TH3", None, False, 2),
        ("W2", "root.raw.water.W1.value", True, 2),
    ]


def test_missing_days_do_not_extend_rolling_week_window(run):
    water = make_log(
        "water",
        "W1",
        [(march(1), 1.0), (march(7), 2.0), (march(8), 4.0), (march(22), 8.0)],
    )
    assert [row[3:] for row in run("rolling_week_usage", water)] == [
        (1, 1, 1, None),
        (2, 3, 2, None),
        (4, 6, 2, 1),
        (8, 8, 1, None),
    ]


def test_local_day_has_23_hours_at_dst_start(run):
    times = [
        march(30, "22:59"),
        march(30, "23:00"),
        march(31, "21:59"),
        march(31, "22:00"),
    ]
    water = make_log("water", "W1", zip(times, (1.0, 2.0, 4.0, 8.0)))
    sites = [{"site_id": 1, "time_zone": "Europe/Berlin"}]
    daily_usage = run("local_day_usage", water, sites=sites)
    assert [(day.day, total) for _, _, day, total, _ in daily_usage] == [
        (30, 1),
        (31, 6),
        (1, 8),
    ]


def test_rollup_subtotals_include_site_missing_from_sites_table(run):
    sites = [{"site_id": 1, "district": "north", "building_type": "shop"}]
    actual = run(
        "fleet_usage_rollup",
        make_log("hvac", "A", make_hourly_readings(1, 2)),
        make_log("hvac", "A", make_hourly_readings(4), 2),
        sites=sites,
    )
    assert [row[2:] for row in actual] == [
        ("district", "(none)", "(all)", 4, 1, 1),
        ("district", "north", "(all)", 3, 2, 1),
        ("district_type", "(none)", "(none)", 4, 1, 1),
        ("district_type", "north", "shop", 3, 2, 1),
        ("fleet", "(all)", "(all)", 7, 3, 2),
        ("type", "(all)", "(none)", 4, 1, 1),
        ("type", "(all)", "shop", 3, 2, 1),
    ]


def test_buildings_of_equal_intensity_share_a_rank(run):
    sites = [
        {"site_id": n, "building_type": "shop", "floor_area_m2": area}
        for n, area in enumerate((10.0, 10, 40, 0))
    ]
    actual = run(
        "energy_intensity_ranking",
        *(make_log("hvac", "A", make_hourly_readings(50, 30), n) for n in range(4)),
        sites=sites,
    )
    assert actual == [
        (0, "shop", 8, 3, 8, 1),
        (1, "shop", 8, 3, 8, 1),
        (2, "shop", 2, 3, 8, 3),
    ]


def test_district_peak_is_earliest_max_hour_and_below_sum_of_site_peaks(run):
    actual = run(
        "district_coincident_peak",
        make_log("hvac", "A", make_hourly_readings(1, 5, 2)),
        make_log("hvac", "A", make_hourly_readings(3, 1, 4), 2),
    )
    assert actual == [("(none)", march_day(4), march(4, "01:00"), 6, 9, 2)]


def test_weekly_profile_takes_median_of_hourly_sums(run):
    monday_readings = [
        (march(4), 1.0),
        (march(4, "00:59"), 1.0),
        (march(11), 3.0),
        (march(18), 10.0),
    ]
    assert run("weekly_load_profile", make_log("hvac", "A", monday_readings)) == [
        (1, 1, 0, 3, 5, 3, 10)
    ]


def test_duplicate_reading_does_not_increase_filled_slots(run):
    water = make_log(
        "water",
        "W1",
        [(march(1), 1.0), (march(1), 1.0), (march(1, "21:00"), 1.0), *INVALID_READINGS],
    )
    actual = run(
        "sensor_completeness", water, sites=[{"site_id": 1, "interval_minutes": 420}]
    )
    assert actual == [(1, "water", "W1", march_day(1), 4, 2, 3, 1)]


def test_gap_must_exceed_two_intervals_and_is_closed_by_late_reading(run):
    times = ["00:00", "02:00", "03:01", "01:00"]
    actual = run(
        "reporting_gaps",
        make_log("water", "W1", [(march(1, time), 1.0) for time in times]),
    )
    assert actual == [(1, "water", "W1", march(1, "02:00"), march(1, "03:01"), 2)]


def test_stuck_run_requires_six_consecutive_equal_values(run):
    actual = run(
        "stuck_sensor_runs",
        make_log("hvac", "A", make_hourly_readings(*[7] * 5, 1, *[7] * 6)),
    )
    assert actual == [(1, "hvac", "A", march(4, "06:00"), march(4, "11:00"), 6, 7)]


def test_spike_must_exceed_typical_range_by_more_than_its_width(run):
    actual = run(
        "reading_spikes",
        *(
            make_log("hvac", "A", make_hourly_readings(*range(1, 20), peak), peak)
            for peak in (37, 38)
        ),
    )
    assert actual == [(38, "hvac", 20, "A", march(4, "19:00"), 38, 1, 19)]


def test_large_outlier_masks_smaller_outlier_for_one_iteration(run):
    assert run(
        "clipped_baseline",
        make_log("hvac", "A", make_hourly_readings(*[4, 6] * 10, 30, 1000)),
    ) == [(1, "hvac", "A", 2, 20, 2, 5, pytest.approx(1))]


def test_drift_compares_only_readings_with_matching_timestamps(run):
    th1_log = make_log("thermo", "TH1", make_hourly_readings(*[20, 22] * 7))
    th2_log = make_log("thermo", "TH2", make_hourly_readings(*[21, 25] * 6), 1, 50)
    assert run("thermometer_drift", th1_log, th2_log) == [
        (1, march_day(4), 12, 2, 3, pytest.approx(1))
    ]


def test_temperature_is_forward_filled_up_to_two_hours_and_split_at_midnight(run):
    temperatures = make_log(
        "thermo",
        "TH1",
        [
            (march(1, "12:00"), 21.0),
            (march(1, "23:00"), 30.0),
            (march(1, "23:30"), 36.0),
        ],
    )
    assert [row[2:] for row in run("time_weighted_temperature", temperatures)] == [
        (march_day(1), 3, 24, 4),
        (march_day(2), 1, 30, 4),
    ]


def test_resampling_interpolates_short_gaps_only(run):
    temperatures = make_log(
        "thermo",
        "TH1",
        [
            (march(1, "00:15"), 20.0),
            (march(1, "01:00"), 23.0),
            (march(1, "05:01"), 30.0),
        ],
    )
    assert [row[2:] for row in run("temperature_resample", temperatures)] == [
        (march(1, "00:30"), 21, True),
        (march(1, "01:00"), 23, False),
    ]


def test_daily_metrics_handle_late_water_readings(run):
    on_time = [
        (day.day, total) for *_, day, total, _ in run("daily_on_time", WATER_EDGE_CASES)
    ]
    assert on_time == [(1, 3), (2, 4), (4, 16), (5, 64)]
    assert [row[3:] for row in run("late_rejected", WATER_EDGE_CASES)] == [
        (march(1), 256)
    ]
    restatements = [row[2:] for row in run("leak_restatements", WATER_EDGE_CASES)]
    assert restatements == [(march_day(1), 4, -3, -427), (march_day(3), 1, None, -512)]
    closing_delays = [
        (day.day, seq, delay)
        for _, _, day, seq, _, delay in run("day_closing_delay", WATER_EDGE_CASES)
    ]
    assert closing_delays == [(1, 3, 0), (2, 5, 2879), (4, 7, 0)]


def test_night_flow_requires_three_positive_readings_before_6am(run):
    times = [march(4, time) for time in ("00:00", "02:00", "05:59", "06:00", "02:00")]
    corrected_to_positive = zip(times, (1.0, 0.0, 2.0, 0.0, 4.0))
    corrected_to_zero = zip(times, (1.0, 4.0, 2.0, 8.0, 0.0))
    actual = run(
        "night_flow_screen",
        make_log("water", "W1", corrected_to_positive),
        make_log("water", "W1", corrected_to_zero, 2),
    )
    assert actual == [(1, "W1", march_day(4), 3, 1, 7)]


def test_building_is_occupied_for_exactly_two_hours_after_motion(run):
    motion = make_log(
        "motion",
        "Mov1",
        [(march(3, "23:00"), 1.0), (march(4, "02:00"), 0.0), (march(4, "03:00"), 1.0)],
    )
    actual = run(
        "unoccupied_energy",
        motion,
        *(
            make_log("hvac", "A", make_hourly_readings(1, 2, 4, 8), site)
            for site in (1, 2)
        ),
    )
    assert actual == [(1, "hvac", march_day(4), 15, 4, 1)]


def test_longer_allowed_lateness_rejects_fewer_readings_and_revises_more_days(run):
    actual = [row[1:] for row in run("lateness_allowance_tradeoff", WATER_EDGE_CASES)]
    assert actual[:5] == [
        (0, 10, 0, 5, 0),
        (1, 10, 1, 4, 1),
        (2, 10, 2, 3, 2),
        (3, 10, 3, 2, 2),
        (5, 10, 5, 0, 2),
    ]


def test_log_audit_counts_bytes_and_deduplicates_redeliveries(run):
    # The payloads are synthetic test data.
    deliveries = [(1, 1, "é"), (1, 1, "é"), (1, 2, ""), (2, 1, None)]
    messages = [
        (site, "sensors.Water", seq, payload, march(4))
        for site, seq, payload in deliveries
    ]
    assert run("topic_log_audit", sensor_messages=messages) == [
        ("sensors.Water", march_day(4), False, 4, 3, 2, 2, 2)
    ]


def test_store_changes_ignore_rewrites_with_unchanged_value(run):
    history = [
        (1, 1.0, 4),
        (2, math.nan, 4),
        (3, 3.0, 4),
        (1, 2.0, 5),
        (2, math.nan, 5),
        (3, 3.0, 5),
        (4, 4.0, 5),
    ]
    points = writes(
        *(
            ("raw.water.W1", march(day), value, write_day)
            for day, value, write_day in history
        )
    )
    actual = run("store_changes_since", series_points=points)
    assert [row[2:] for row in actual] == [
        (march(1), "revised", 1, 2),
        (march(4), "added", None, 4),
    ]


def test_store_audit_flags_missing_and_mismatched_totals_but_tolerates_rounding(run):
    raw = [("raw.water.W1", march(day, "10:00"), 2.0, 1) for day in (1, 2, 3)]
    totals = [
        ("processed.water.W1", march(day), total, 1)
        for day, total in enumerate((2.00004, 2.5, math.nan, 1), 1)
    ]
    assert [
        row[2:]
        for row in run("store_totals_audit", series_points=writes(*raw, *totals))
    ] == [
        (march_day(2), "differs", 2.5, 2),
        (march_day(3), "no_total", None, 2),
        (march_day(4), "no_raw", 1, None),
    ]
