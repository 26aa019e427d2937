"""Tests for streaming jobs that read raw feeds. The corrupt payloads and invalid record keys are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from meterflow.cli import main
from meterflow.jobs.ingest import UndecodableMessage
from meterflow.session import LISTING_TASKS_SETTING
from meterflow.sources import feeds, inputs
from meterflow.sources.catalog import build_standard_catalog
from meterflow.streaming.loaders import CaptureLoader, RecordLoader
from meterflow.streaming.replay import replay_files
from meterflow.streaming.telemetry import RawArchive, Telemetry
from tests.helpers import at, crash_after_writes, make_df, march, collect_rows, settings


def water(site_id: int, seq: int, timestamp: str, value: object) -> tuple:
    return site_id, "sensors.water", seq, f"('W1', '{timestamp}', {value})", march(9)


def test_archive_accepts_any_lateness_and_keeps_highest_seq(spark, folders, deliver):
    job = RawArchive(spark, build_standard_catalog(), *folders)
    deliver(job, [water(1, 5, "2024-03-09 10:00", 2)], inputs.MESSAGES_SCHEMA)
    deliver(
        job,
        [water(1, 4, "2024-03-09 10:00", 1), water(1, 6, "1969-12-31 23:59", 3)],
        inputs.MESSAGES_SCHEMA,
    )
    assert collect_rows(job.result(), "path", "ts", "value") == [
        ("root.raw.water.W1.value", at("1969-12-31 23:59"), 3),
        ("root.raw.water.W1.value", march(9, "10:00"), 2),
    ]


def test_strict_job_permanently_halts_affected_log_and_reports_invalid_message(
    spark, folders, inbox, deliver
):
    def create_job() -> Telemetry:
        return Telemetry(spark, build_standard_catalog(), *folders, strict=True)

    values = [
        (1, 1, 1),
        (1, 2, "1.2.3"),
        (1, 3, 4),
        (2, 1, 8),
        (1, 4, 16),
        (1, 5, "-"),
        (2, 2, 32),
        (None, 9, 64),
    ]
    messages = [
        water(site_id, seq, f"2024-03-0{seq} 10:00", value)
        for site_id, seq, value in values
    ]
    deliver(create_job(), messages[:4], inputs.MESSAGES_SCHEMA)
    deliver(create_job(), messages[4:], inputs.MESSAGES_SCHEMA)
    stored_points = collect_rows(create_job().result(), "site_id", "tier", "value")
    assert stored_points == [
        (1, "raw", 1),
        (2, "processed", 8),
        (2, "raw", 8),
        (2, "raw", 32),
    ]
    assert collect_rows(create_job().halted.read()) == [
        (1, "sensors.water", 2, "bad_value")
    ]

    store_dir, checkpoint_dir = folders
    with pytest.raises(
        UndecodableMessage, match="site 1, topic sensors.water, seq 2: bad_value"
    ):
        main(
            f"stream --strict --source {inbox} --store {store_dir} --checkpoint {checkpoint_dir}".split()
        )
    with pytest.raises(UndecodableMessage):
        main(f"rebuild --strict --source {inbox} --store {store_dir}".split())
    assert (
        collect_rows(create_job().result(), "site_id", "tier", "value") == stored_points
    )


def test_lines_are_numbered_across_splits_files_and_crashes(spark, folders, inbox):
    def write_capture_file(site_id: int, file_number: int, *lines: str) -> None:
        (inbox / f"site_id={site_id}").mkdir(exist_ok=True)
        (inbox / f"site_id={site_id}" / f"{file_number}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )

    def run_loader() -> None:
        main(
            f"follow captures --source {inbox} --output {folders[0]} --checkpoint {folders[1]}".split()
        )

    def format_line(sensor: str, value: int) -> str:
        return f"('{sensor}', '2024-03-01 08:30', {value})"

    write_capture_file(1, 8, format_line("Wtot2", 1), "")
    run_loader()
    write_capture_file(1, 10, format_line("w1", 3), format_line("w1", 3), "noise")
    write_capture_file(
        1, 9, *(format_line("TH12", line_no) for line_no in range(3, 103))
    )
    write_capture_file(2, 0, format_line("MiAC", 4))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1k"}
    ), crash_after_writes():
        for _ in ("line counts", "rejected", "readings"):
            with pytest.raises(StreamingQueryException, match="Crash"):
                run_loader()
        run_loader()

    job = CaptureLoader(spark, *folders)
    assert collect_rows(job.result(), "site_id", "line_no", "topic", "value") == [
        (1, 1, "totalwater", 1),
        *((1, line_no, "thermo", line_no) for line_no in range(3, 103)),
        (1, 103, None, 3),
        (1, 104, None, 3),
        (2, 1, "electrical", 4),
    ]
    assert collect_rows(job.rejected.read(), "site_id", "line_no", "payload") == [
        (1, 2, ""),
        (1, 105, "noise"),
    ]


def test_replay_limits_listing_parallelism_and_numbers_files_in_shared_directories(
    spark, folders
):
    schema = "delivery int, number int, site_id int, value string"
    capture_rows = [
        (0, n, site, f"('W1', '2024-03-01 08:30', {n})")
        for site in range(40)
        for n in (9, 10)
    ]
    job = CaptureLoader(spark, *folders)
    listing_task_counts = []

    def start_query(inbox: str):
        listing_task_counts.append(int(spark.conf.get(LISTING_TASKS_SETTING)))
        return job.watch(inbox)

    with settings(spark, {LISTING_TASKS_SETTING: 1}):
        spark.conf.unset(LISTING_TASKS_SETTING)
        replay_files(
            spark,
            make_df(spark, schema, capture_rows)
            .write.partitionBy("delivery", "number", "site_id")
            .text,
            start_query,
        )
        assert spark.conf.get(LISTING_TASKS_SETTING, None) is None
    assert listing_task_counts == [spark.sparkContext.defaultParallelism]
    assert collect_rows(job.result(), "site_id", "line_no", "value") == [
        (site, n - 8, n) for _, n, site, _ in capture_rows
    ]


def test_malformed_records_are_quarantined_unchanged_and_duplicates_are_dropped(
    spark, folders, deliver
):
    body = b"\xff('W1', '2024-03-01 00:00', 2)"
    contents = [
        (b"-12", body),
        (None, body),
        (b"gw\xff", body),
        (b"", None),
        (b"3", b"\xfe"),
        (b"3", None),
    ]
    records = [
        (*content, "sensors.water", 0, offset, march(1), None)
        for offset, content in enumerate(contents)
    ]
    deliver(RecordLoader(spark, *folders), records[:3] * 2, feeds.KAFKA_RECORD_SCHEMA)
    job = RecordLoader(spark, *folders)
    deliver(job, records, feeds.KAFKA_RECORD_SCHEMA)
    assert collect_rows(
        job.result(), "record_offset", "site_id", "outcome", "value"
    ) == [
        (0, -12, "reading", 2),
        (1, 0, "reading", 2),
        (2, None, "bad_key", None),
        (3, None, "bad_key", None),
        (4, 3, "bad_payload", None),
        (5, 3, "bad_payload", None),
    ]
    assert [
        row[1:]
        for row in collect_rows(job.quarantine.read(), "record_offset", "key", "body")
    ] == contents[2:]
