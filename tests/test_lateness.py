from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from meterflow.operators import lateness, series
from meterflow.sources.catalog import build_standard_catalog
from tests.helpers import (
    WATER_EDGE_CASES,
    at,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
)


def _collect_statuses(classified_df):
    return [status for _, status in collect_rows(classified_df, "seq", "status")]


def test_lateness_is_measured_from_end_of_day(spark):
    on_time = lateness.ON_TIME
    accepted = lateness.LATE_ACCEPTED
    rejected = lateness.REJECTED
    readings_df = make_readings_df(spark, WATER_EDGE_CASES)
    expected = [
        on_time,
        on_time,
        on_time,
        accepted,
        on_time,
        accepted,
        on_time,
        rejected,
        rejected,
        accepted,
    ]
    assert _collect_statuses(lateness.classify_lateness(readings_df)) == expected
    expected_without_grace_period = [
        rejected if status == accepted else status for status in expected
    ]
    assert (
        _collect_statuses(
            lateness.classify_lateness(readings_df, allowed_days=F.lit(0))
        )
        == expected_without_grace_period
    )


def test_watermark_is_shared_across_sensors_but_not_sites_or_topics(spark):
    readings_df = make_readings_df(
        spark,
        make_log("hvac", "HVAC1", [(march(2), 1.0)]),
        make_log("hvac", "HVAC2", [(march(1, "23:30"), 1.0)], first_seq=2),
        make_log("hvac", "HVAC2", [(march(1, "23:30"), 1.0)], first_seq=3, site_id=2),
        make_log(
            "thermo", "TH1", [(march(9), None), (march(1, "23:30"), 20.0)], first_seq=4
        ),
    )
    assert _collect_statuses(lateness.classify_lateness(readings_df)) == [
        "on_time",
        "rejected",
        "on_time",
        "on_time",
    ]


def test_each_day_close_and_late_reading_publishes_a_version(spark):
    versions_df = lateness.build_publication_history(
        lateness.classify_lateness(make_readings_df(spark, WATER_EDGE_CASES))
    )
    assert collect_rows(
        versions_df, "day", "version", "trigger_seq", "cause", "total"
    ) == [
        (march_day(1), 1, 3, "closed", 3),
        (march_day(1), 2, 4, "late", 11),
        (march_day(1), 3, 6, "late", 43),
        (march_day(2), 1, 5, "closed", 4),
        (march_day(3), 1, 10, "late", 512),
        (march_day(4), 1, 7, "closed", 16),
    ]


def test_five_weeks_of_water_data_with_readings_two_and_ten_days_late(spark):
    timestamps = []
    for step in range(1757):
        event_time = at("2023-01-21 20:30") + step * timedelta(minutes=30)
        timestamps.append(event_time)
        if step % 96 == 94:
            timestamps.append(event_time + timedelta(days=-2, minutes=15))
        if step % 480 == 478:
            timestamps.append(event_time + timedelta(days=-10, minutes=15))
    readings_df = make_readings_df(
        spark, make_log("water", "W1", [(ts, 1.0) for ts in timestamps])
    )
    assert Counter(_collect_statuses(lateness.classify_lateness(readings_df))) == {
        "on_time": 1757,
        "late_accepted": 18,
        "rejected": 3,
    }

    def get_series_values(path, points):
        return {
            ts: value
            for point_path, ts, value in points
            if point_path == f"root.{path}.value"
        }

    all_points = collect_rows(
        series.build_all_points(readings_df, build_standard_catalog()),
        "path",
        "ts",
        "value",
    )
    daily_totals = get_series_values("processed.water.W1", all_points)
    assert Counter(daily_totals.values()) == {8: 1, 49: 17, 48: 19, 22: 1}
    rejected_days = (at("2023-01-21"), at("2023-01-31"), at("2023-02-10"))
    assert get_series_values("processed.water.Waterlate", all_points) == dict.fromkeys(
        rejected_days, 1
    )
    assert len(get_series_values("raw.water.W1", all_points)) == 1775

    closed_points = collect_rows(
        series.build_all_points(
            readings_df, build_standard_catalog(), closed_only=True
        ),
        "path",
        "ts",
        "value",
    )
    assert daily_totals.keys() - get_series_values(
        "processed.water.W1", closed_points
    ).keys() == {at("2023-02-27")}
    assert get_series_values(
        "processed.water.Wleak", all_points
    ) and not get_series_values("processed.water.Wleak", closed_points)


def test_future_dated_reading_causes_valid_readings_to_be_rejected(spark):
    rows = make_log("hvac", "HVAC1", [(march(day), 1.0) for day in (2, 20, 3, 1, 4)])
    rows[1]["received_at"] = march(2)
    assert collect_rows(
        lateness.detect_watermark_jumps(make_readings_df(spark, rows))
    ) == [(1, "hvac", 1, 2, march(20), 2)]
