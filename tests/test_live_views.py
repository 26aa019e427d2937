"""Tests for each streaming view, using small inputs and hand-computed expected rows."""

import pyarrow.parquet as pq
import pytest

from meterflow.streaming import carried, daily, monitors, per_reading
from tests.helpers import WATER_EDGE_CASES, make_log, march, march_day, collect_rows


def test_daily_rollup_is_emitted_once_when_log_watermark_passes_midnight(
    spark, folders, deliver
):
    job = daily.DailyRollup(spark, *folders)
    first_day_rows = make_log(
        "thermo", "TH1", [(march(1), 20.0), (march(1, "23:59"), 23.0)]
    )
    first_day_rows += make_log(
        "hvac", "HVAC1", [(march(1), 5.0), (march(1, "12:00"), 6.0)]
    )
    assert (
        deliver(
            job,
            first_day_rows + make_log("hvac", "HVAC1", [(march(9), 1.0)], site_id=2),
        )
        == []
    )
    day_closing_rows = make_log(
        "thermo", "TH1", [(march(2), 30.0), (march(1, "10:00"), 99.0)], first_seq=3
    )
    day_closing_rows += make_log("hvac", "HVAC2", [(march(2), 7.0)], first_seq=3)
    assert deliver(job, day_closing_rows) == [
        ("hvac", "HVAC1", march_day(1), 11, 2),
        ("thermo", "TH1", march_day(1), 21.5, 2),
    ]


def test_leak_balance_waits_for_slowest_topic_and_ignores_late_usage(
    spark, folders, deliver
):
    job = daily.LeakBalance(spark, *folders)
    meter_readings = make_log(
        "totalwater", "Wtot", [(march(1), 100.0), (march(3), 150.0)]
    )
    assert deliver(job, WATER_EDGE_CASES + meter_readings[:1]) == []
    assert deliver(job, meter_readings[1:]) == [
        ("water", march_day(1), 97),
        ("water", march_day(2), -4),
    ]


def test_late_routing_uses_watermark_from_previous_batches(spark, folders, deliver):
    deliver(per_reading.LateRouting(spark, *folders), WATER_EDGE_CASES[:5])
    routed_rows = deliver(
        per_reading.LateRouting(spark, *folders), WATER_EDGE_CASES[5:]
    )
    assert [
        (seq, watermark, status)
        for _, seq, *_, watermark, status in routed_rows
        if status != "on_time"
    ] == [
        (4, march(2), "late_accepted"),
        (6, march(4, "23:59"), "late_accepted"),
        (8, march(5), "rejected"),
        (9, march(5), "rejected"),
        (10, march(5), "late_accepted"),
    ]
    assert len(routed_rows) == 10


def test_out_of_order_readings_are_quarantined_not_dropped(spark, folders, deliver):
    job = per_reading.LateRouting(spark, *folders)
    deliver(job, WATER_EDGE_CASES[3:6])
    assert [row[1] for row in deliver(job, WATER_EDGE_CASES[:3] * 2)] == [4, 5, 6]
    quarantined_rows = collect_rows(
        job.progress.set_aside.read(), "seq", "value", "passed", "reason"
    )
    assert quarantined_rows == [
        (seq, value, 6, carried.SEQ_PASSED) for seq, value in ((1, 1), (2, 2), (3, 4))
    ]


@pytest.mark.parametrize("option", ["maxFilesPerTrigger", "maxbytespertrigger"])
def test_options_that_split_input_across_micro_batches_are_rejected(
    spark, folders, inbox, option
):
    with pytest.raises(ValueError, match=option):
        daily.DailyRollup(spark, *folders).watch(str(inbox), **{option: "1"})


def test_meter_differences_track_last_value_per_meter(spark, folders, deliver):
    first_batch = make_log(
        "totalenergy", "Etot", [(march(1), 100.0), (march(2), 130.0)]
    )
    deliver(per_reading.MeterDifferences(spark, *folders), first_batch)
    second_batch = make_log("totalenergy", "Etot2", [(march(3), 7.0)], first_seq=3)
    second_batch += make_log("totalenergy", "Etot", [(march(3), 10.0)], first_seq=4)
    differences = deliver(per_reading.MeterDifferences(spark, *folders), second_batch)
    assert [(row[2], row[-1]) for row in differences] == [
        ("Etot", 100),
        ("Etot", 30),
        ("Etot2", 7),
        ("Etot", -120),
    ]


def test_resends_are_deduplicated_within_one_day_of_last_arrival(
    spark, folders, deliver
):
    job = per_reading.ResendFilter(spark, *folders)
    arrival_times = [march(1), march(2), march(2), march(3, "00:01")]
    readings = make_log(
        "water", "W1", [(march(1), value) for value in (1.0, 1.0, 2.0, 1.0)]
    )
    readings = [
        row | {"received_at": received_at}
        for row, received_at in zip(readings, arrival_times)
    ]
    deliver(job, readings[:1])
    assert [row[1] for row in deliver(job, readings[1:])] == [1, 3, 4]


def test_sliding_windows_include_lagging_site_regardless_of_other_sites_progress(
    spark, folders, deliver
):
    job = monitors.SlidingLoad(spark, *folders)
    deliver(job, make_log("hvac", "HVAC1", [(march(20), 1.0), (march(21), 1.0)]))
    backlog = make_log(
        "hvac",
        "HVAC1",
        [(march(10, "01:59"), 5.0), (march(10, "02:00"), 3.0)],
        site_id=2,
    )
    assert len(deliver(job, backlog[:1])) == 12
    assert deliver(job, backlog[1:])[:5] == [
        (march(9, "22:00"), 5, 1, 5),
        (march(9, "23:00"), 8, 2, 5),
        (march(10, "00:00"), 8, 2, 5),
        (march(10, "01:00"), 8, 2, 5),
        (march(10, "02:00"), 3, 1, 3),
    ]


def test_single_site_batch_in_large_fleet_writes_state_only_for_that_site(
    spark, tmp_path, folders, deliver
):
    job = daily.DailyRollup(spark, *folders)
    for seq in (1, 2):
        deliver(
            job,
            [
                row
                for site in range(-9, 10_000)
                for row in make_log("hvac", "HVAC1", [(march(1), 1.0)], site, seq)
            ],
        )
    assert deliver(job, make_log("hvac", "HVAC1", [(march(2), 5.0)], -7, 3)) == [
        ("hvac", "HVAC1", march_day(1), 2, 2)
    ]
    for table, expected_count in (("progress", 1), ("open_days", 2)):
        latest_load_dir = max((tmp_path / "checkpoint" / table).glob("load=*"))
        assert (
            pq.read_table(latest_load_dir)["site_id"].to_pylist()
            == [-7] * expected_count
        )
