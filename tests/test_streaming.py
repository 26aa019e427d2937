"""The streaming jobs give the exact result whatever the batches, and wherever they fail."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterflow.cli import main
from meterflow.jobs.ingest import quarantine_table
from meterflow.operators.skew import HOT_ROWS_SETTING
from meterflow.plans import discover_queries
from meterflow.plans.live import queries as live
from meterflow.sources import inputs
from meterflow.sources.catalog import build_standard_catalog
from meterflow.sources.series_store import SeriesStore
from meterflow.streaming import carried, daily, monitors, presence
from meterflow.streaming.job import StreamJob
from meterflow.streaming.telemetry import start_telemetry
from tests.helpers import (
    WATER_EDGE_CASES,
    Crash,
    make_arrow_table,
    assert_matches_sql,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
    settings,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == live.__name__
}


@pytest.fixture
def supervised(monkeypatch):
    """Restart a job from its checkpoint whenever it crashes, and count the restarts."""
    start, restarts = StreamJob.start, []

    def run_to_the_end(job, *streams, **options):
        while True:
            try:
                start(job, *streams, **options).awaitTermination()
                return SimpleNamespace(awaitTermination=lambda: None)
            except StreamingQueryException as failure:
                if Crash.__name__ not in str(failure):
                    raise
                restarts.append(failure)

    monkeypatch.setattr(StreamJob, "start", run_to_the_end)
    return restarts


@pytest.mark.parametrize("name", ["telemetry_stream_job", "stream_overheat_alerts"])
def test_odd_rows_with_hot_groups(spark, odd_dir, cluster_like, name):
    assert_matches_sql(
        STREAMING_QUERIES[name](spark, odd_dir), STREAMING_QUERIES[name], odd_dir
    )


def test_a_water_total_appears_when_its_day_closes_and_is_then_revised(
    spark, folders, deliver
):
    job = daily.WaterTotals(spark, *folders)
    assert deliver(job, WATER_EDGE_CASES[:2]) == []
    assert deliver(job, WATER_EDGE_CASES[2:3]) == [(march_day(1), 3, 3, 0)]
    assert deliver(job, WATER_EDGE_CASES[1:4]) == [(march_day(1), 11, 3, 1)]
    assert deliver(job, WATER_EDGE_CASES[4:]) == [
        (march_day(1), 43, 3, 2),
        (march_day(2), 4, 4, 0),
        (march_day(3), 512, 0, 1),
        (march_day(4), 16, 16, 0),
    ]
    assert collect_rows(job.rejected.read(), "seq", "value") == [(8, 128), (9, 256)]


def test_a_large_batch_of_small_sites_is_not_searched_for_hot_logs(
    spark, folders, deliver, monkeypatch
):
    monkeypatch.delattr("meterflow.operators.ordered.sampled")
    fleet = [
        row | {"site_id": site} for site in range(3) for row in WATER_EDGE_CASES[:4]
    ]
    with settings(spark, {HOT_ROWS_SETTING: 4}):
        assert (
            deliver(daily.WaterTotals(spark, *folders), fleet)
            == [(march_day(1), 11, 3, 1)] * 3
        )


def test_a_hot_site_is_noticed_among_more_sites_than_a_batch_lists(spark, monkeypatch):
    monkeypatch.setattr(carried, "LISTED_SITES", 2)
    fleet = (
        make_log("water", "W1", [(march(1), 1.0)] * (5 if site == 17 else 1), site)
        for site in range(40)
    )
    with settings(spark, {HOT_ROWS_SETTING: 4}):
        assert carried.Batch(make_readings_df(spark, *fleet), "first").may_be_hot


def test_scheduled_runs_survive_compaction_and_housekeeping_between_them(
    spark, folders, deliver, capsys, monkeypatch
):
    monkeypatch.setattr(carried, "BATCHES_PER_COMPACTION", 2)
    expired = []
    for first in range(0, len(WATER_EDGE_CASES), 2):
        job = daily.WaterTotals(spark, *folders)
        job.totals.compact_every = 3
        totals = deliver(job, WATER_EDGE_CASES[first : first + 2])
        main(["stale-state", "--checkpoint", job.checkpoint])
        for folder in capsys.readouterr().out.split() + job.totals.obsolete_folders():
            shutil.rmtree(folder)
            expired.append(folder)
    assert [litres for _, litres, *_ in totals] == [43, 4, 512, 16]
    assert all(
        any(f"/{table}/" in folder for folder in expired)
        for table in ("progress", "open_days", "totals")
    )


def test_an_alert_is_written_when_it_opens_and_updated_when_it_clears(
    spark, folders, deliver
):
    job = monitors.OverheatAlerts(spark, *folders)
    readings = make_log(
        "thermo",
        "TH1",
        zip(map(march, (1, 2, 3, 1, 4, 5)), (27.0, 28.0, 26.5, 20.0, 31.0, 26.0)),
    )
    assert deliver(job, readings[:3]) == [("TH1", march(2), None, 2, 28)]
    assert deliver(job, readings[3:]) == [("TH1", march(2), march(5), 3, 31)]


def test_a_late_event_joins_two_sessions_across_midnight(spark, folders, deliver):
    job = presence.MotionSessions(spark, *folders)
    events = make_log(
        "motion",
        "Mov1",
        [(march(1, "23:40"), 1.0), (march(2, "00:40"), 2.0), (march(2, "00:10"), 3.0)],
    )
    assert len(deliver(job, events[:2])) == 2
    assert deliver(job, events[2:]) == [(march(1, "23:40"), march(2, "00:40"), 3, 6)]


def test_motion_explains_a_draw_whichever_arrives_first(spark, folders, deliver):
    job = presence.WaterWithoutMotion(spark, *folders)
    draws = make_log(
        "water",
        "W1",
        [
            (march(1, "23:30"), 0.75),
            (march(2, "01:30"), 0.75),
            (march(2, "01:31"), 0.75),
        ],
    )
    assert deliver(job, draws[:1]) == [(1, "W1", march(1, "23:30"), 0.75)]
    assert deliver(job, make_log("motion", "Mov1", [(march(2, "00:30"), 1.0)])) == []
    assert deliver(job, draws[1:]) == [(3, "W1", march(2, "01:31"), 0.75)]


def test_messages_delivered_again_in_a_later_batch_change_nothing(
    spark, tmp_path, folders
):
    # The cut-off payload is made up for the test.
    payloads = [
        "('Wtot', '2024-03-01 00:00', 100)",
        "('Wtot', '2024-03-01 00:00', 101)",
        "('Wtot', '2024-03-0",
        "('Wtot', '2024-03-02 00:00', 150)",
    ]
    messages = [
        (1, "sensors.totalwater", seq, payload, march(2))
        for seq, payload in enumerate(payloads)
    ]
    messages += [
        (1, "sensors.water", day, f"('W1', '2024-03-0{day} 10:00', 7.0)", march(2))
        for day in (1, 2)
    ]
    store, checkpoint = folders
    (inbox := tmp_path / "inbox").mkdir()
    for number, batch in enumerate(([0, 1, 2, 4], [0, 2, 3, 4, 5])):
        pq.write_table(
            make_arrow_table(
                inputs.MESSAGES_SCHEMA, [messages[index] for index in batch]
            ),
            inbox / f"{number}.parquet",
        )
        start_telemetry(
            spark, str(inbox), build_standard_catalog(), store, checkpoint
        ).awaitTermination()

    points = collect_rows(
        SeriesStore(spark, store).read().filter("tier = 'processed'"),
        "path",
        "ts",
        "value",
    )
    assert [(path.split(".")[3], ts, value) for path, ts, value in points] == [
        ("W1", march(1), 7),
        ("Wdiff", march(1), 1),
        ("Wdiff", march(2), 49),
        ("Wleak", march(1), 194),
        ("Wtot", march(1), 101),
        ("Wtot", march(2), 150),
    ]
    assert collect_rows(quarantine_table(spark, store).read(), "seq", "reason") == [
        (2, "no_match")
    ]
