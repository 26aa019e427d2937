"""Tests that streaming jobs read each micro-batch only once. The corrupt payloads and invalid keys are synthetic."""

import pyarrow.parquet as pq
import pytest

from meterflow.operators.skew import HOT_ROWS_SETTING, HotGroups
from meterflow.sources import feeds, inputs
from meterflow.sources.catalog import build_standard_catalog
from meterflow.streaming import carried
from meterflow.streaming.loaders import RecordLoader
from meterflow.streaming.telemetry import Telemetry
from tests.helpers import make_arrow_table, make_df, march, collect_rows, settings

MESSAGES = [
    (site_id, "sensors.water", seq, payload, march(9))
    for site_id, seq, payload in [
        (1, 1, "('W1', '2024-03-01 10:00', 1)"),
        (1, 1, "('W1', '2024-03-01 10:00', 1)"),
        (1, 2, None),
        (1, 3, "('W1', '2024-03-02 10:00', 2)"),
        (2, 1, "('W1', '2024-03-01 10:00', 4)"),
        (2, 2, "('W1', '2024-03-01 10:00', 8)"),
        (2, 3, "('W1', '2024-03-02 10:00', 16)"),
        (3, 1, ""),
        (None, 1, "('W1', '2024-03-01 10:00', 32)"),
    ]
]
POINTS = [
    (1, "processed", 1),
    (1, "raw", 1),
    (1, "raw", 2),
    (2, "processed", 12),
    (2, "raw", 8),
    (2, "raw", 16),
]
QUARANTINED = [
    (1, None, "no_match"),
    (3, "", "no_match"),
    (None, MESSAGES[-1][3], "bad_key"),
]

BODY = b"('W1', '2024-03-01 10:00', 2)"
CONTENTS = [
    (b"1", BODY),
    (None, BODY),
    (b"gw", BODY),
    (b"", None),
    (None, b"\xff"),
    (b"1", None),
]
RECORDS = [
    (*content, "sensors.water", 0, offset, march(9), None)
    for offset, content in enumerate(CONTENTS)
]


@pytest.fixture
def rows_fetched(inbox):
    """Return a helper that writes rows to the inbox, runs the job to completion and returns its input row count."""

    def run_job(job, rows, schema=inputs.MESSAGES_SCHEMA) -> int:
        pq.write_table(
            make_arrow_table(schema, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        query = job.watch(str(inbox))
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run_job


@pytest.fixture(
    params=[(100, 100), (3, 100), (4, 2)], ids=["small", "hot_site", "unlisted_sites"]
)
def any_batch(request, spark, monkeypatch):
    hot_rows_threshold, max_listed_sites = request.param
    monkeypatch.setattr(carried, "LISTED_SITES", max_listed_sites)
    with settings(spark, {HOT_ROWS_SETTING: hot_rows_threshold}):
        yield


def test_telemetry_job_reads_each_message_once(spark, folders, rows_fetched, any_batch):
    job = Telemetry(spark, build_standard_catalog(), *folders)
    num_input_rows = rows_fetched(job, MESSAGES)
    assert collect_rows(job.result(), "site_id", "tier", "value") == POINTS
    assert (
        collect_rows(job.quarantine.read(), "site_id", "payload", "reason")
        == QUARANTINED
    )
    assert num_input_rows == len(MESSAGES)


def test_strict_job_reads_each_message_once(spark, folders, rows_fetched, any_batch):
    job = Telemetry(spark, build_standard_catalog(), *folders, strict=True)
    num_input_rows = rows_fetched(job, MESSAGES)
    assert collect_rows(job.result(), "site_id", "tier", "value") == [
        (1, "raw", 1),
        *POINTS[3:],
    ]
    assert collect_rows(job.halted.read(), "site_id", "seq", "reason") == [
        (1, 2, "no_match"),
        (3, 1, "no_match"),
    ]
    assert (
        collect_rows(job.quarantine.read(), "site_id", "payload", "reason")
        == QUARANTINED
    )
    assert num_input_rows == len(MESSAGES)


def test_large_batch_of_small_sites_skips_hot_key_detection(
    spark, folders, rows_fetched, monkeypatch
):
    monkeypatch.delattr(HotGroups, "find")
    job = Telemetry(spark, build_standard_catalog(), *folders)
    with settings(spark, {HOT_ROWS_SETTING: 4}):
        assert rows_fetched(job, MESSAGES) == len(MESSAGES)
    assert collect_rows(job.result(), "site_id", "tier", "value") == POINTS


def test_empty_batch_writes_nothing(spark, folders, rows_fetched):
    job = Telemetry(spark, build_standard_catalog(), *folders)
    assert rows_fetched(job, []) == 0
    assert job.store.loads() == job.quarantine.loads() == []


def test_raw_bytes_are_shuffled_only_for_quarantined_records(spark, folders):
    prepared_df = RecordLoader(spark, *folders).prepare(
        make_df(spark, feeds.KAFKA_RECORD_SCHEMA, RECORDS)
    )
    assert [
        row[1:] for row in collect_rows(prepared_df, "record_offset", "key", "body")
    ] == [(None, None)] * 2 + CONTENTS[2:]
    assert "payload" not in prepared_df.columns


def test_duplicate_and_malformed_records_are_read_once_and_stored_once(
    spark, folders, rows_fetched
):
    job = RecordLoader(spark, *folders)
    assert rows_fetched(job, RECORDS * 2, feeds.KAFKA_RECORD_SCHEMA) == 2 * len(RECORDS)
    assert collect_rows(job.readings.read(), "record_offset", "site_id", "value") == [
        (0, 1, 2),
        (1, 0, 2),
    ]
    assert [
        row[1:]
        for row in collect_rows(job.quarantine.read(), "record_offset", "key", "body")
    ] == CONTENTS[2:]
