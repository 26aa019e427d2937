"""Tests for batch job outputs, including idempotency and crash recovery."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.jobs import backfill, exports, ingest, maintenance, publish, rebuild
from meterflow.jobs.refresh import DailySensorStats
from meterflow.plans.daily.queries import incremental_daily_refresh
from meterflow.plans.store import queries
from meterflow.sources import inputs
from meterflow.sources.catalog import Catalog, build_standard_catalog
from meterflow.sources.series_store import POINT_KEYS, SeriesStore
from tests.helpers import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_after_writes,
    make_df,
    make_log,
    march,
    make_readings_df,
    collect_rows,
)

UPSERTED_COLUMNS = (*POINT_KEYS, "tier", "value", "batch_id", "writes")


def _list_folders(path, pattern):
    return {entry.name for entry in path.glob(pattern)}


@pytest.fixture
def store(spark, odd_dir, tmp_path):
    series_store = SeriesStore(spark, str(tmp_path / "store"))
    maintenance.import_write_log(inputs.writes(spark, odd_dir), series_store, loads=1)
    return series_store


def test_republishing_appends_only_new_readings(spark, odd_dir, tmp_path):
    readings_df = inputs.readings(spark, odd_dir)
    output_dir = str(tmp_path)
    publish.publish(readings_df.filter("seq < 1000"), output_dir)
    published_df = publish.publish(readings_df, output_dir)
    assert (
        published_df.count()
        == published_df.select("site_id", "topic", "seq").distinct().count()
    )
    assert (
        published_df.count()
        + publish.unpublishable_table(spark, output_dir).read().count()
        == readings_df.count()
    )
    assert _list_folders(tmp_path, "topics/*/topic=*") == {
        f"topic={name}" for name in topics.full_names()
    }


def test_quarantine_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(
        ingest.quarantine(inputs.messages(spark, odd_dir), str(tmp_path))
    )
    first_run_files = set(tmp_path.rglob("*.parquet"))
    assert (
        collect_rows(ingest.quarantine(inputs.messages(spark, odd_dir), str(tmp_path)))
        == first_run_rows
    )
    assert set(tmp_path.rglob("*.parquet")) == first_run_files
    assert _list_folders(tmp_path, "quarantine/*/reason=*") == {
        "reason=no_match",
        "reason=bad_time",
        "reason=bad_value",
    }


def test_strict_load_reports_invalid_message_and_leaves_no_partial_table(
    spark, tmp_path
):
    # The invalid date is synthetic.
    valid_messages = [
        (7, "sensors.water", seq, "('W1', '2024-03-01 08:30', 1.0)", march(1))
        for seq in range(20)
    ]
    invalid_message = (
        7,
        "sensors.water",
        41,
        "('W1', '2024-04-31 08:30', 1.0)",
        march(1),
    )
    with pytest.raises(
        ingest.UndecodableMessage, match="site 7, topic sensors.water, seq 41: bad_time"
    ):
        ingest.ingest_strictly(
            make_df(spark, inputs.MESSAGES_SCHEMA, [*valid_messages, invalid_message]),
            str(tmp_path),
        )
    assert ingest.readings_table(spark, str(tmp_path)).read().isEmpty()
    assert _list_folders(tmp_path, "*") == {"verdicts"}

    unsubscribed = (7, "sensors.airquality", 1, "anything", march(1))
    validation_df = ingest.validate_strict_load(
        make_df(
            spark,
            inputs.MESSAGES_SCHEMA,
            [*valid_messages, *valid_messages, unsubscribed],
        ),
        str(tmp_path),
    )
    assert collect_rows(validation_df) == [
        (7, "sensors.water", 20, 0, None, 20, True, None)
    ]
    validation_df = ingest.validate_strict_load(
        make_df(spark, inputs.MESSAGES_SCHEMA, [*valid_messages[:5], invalid_message]),
        str(tmp_path),
    )
    assert collect_rows(validation_df) == [
        (7, "sensors.water", 6, 1, 41, 5, False, "bad_time")
    ]
    assert ingest.readings_table(spark, str(tmp_path)).read().count() == 20


def test_rebuild_is_idempotent_after_failed_or_completed_run(spark, odd_dir, tmp_path):
    def run_rebuild():
        source_path = inputs.table_path(odd_dir, "sensor_messages")
        return rebuild.rebuild_store(
            spark, source_path, build_standard_catalog(), str(tmp_path)
        )

    with crash_after_writes():
        for _ in ("quarantine", "points"):
            with pytest.raises(Crash):
                run_rebuild()
    assert_matches_sql(
        run_rebuild().select("site_id", "tier", "path", "ts", "value"),
        queries.telemetry_replay_job,
        odd_dir,
    )
    assert "day=2024-03-21" in _list_folders(tmp_path, "points/*/tier=processed/*")
    assert not ingest.quarantine_table(spark, str(tmp_path)).read().isEmpty()


def test_interrupted_or_repeated_import_does_not_double_count_writes(
    spark, odd_dir, tmp_path
):
    writes_df = inputs.writes(spark, odd_dir)
    store = SeriesStore(spark, str(tmp_path))
    with crash_after_writes():
        for _ in ("record of batches", "points"):
            with pytest.raises(Crash):
                maintenance.import_write_log(writes_df, store)
    maintenance.import_write_log(writes_df, store)
    loads_before = store.loads()
    maintenance.import_write_log(writes_df, store)
    assert store.loads() == loads_before
    compacted_df = spark.read.option("basePath", store.path).parquet(
        *store.read().inputFiles()
    )
    assert_matches_sql(
        compacted_df.select(*UPSERTED_COLUMNS), queries.series_store_upsert, odd_dir
    )


def test_write_batches_may_be_applied_in_any_order(spark, odd_dir, tmp_path):
    store = SeriesStore(spark, str(tmp_path))
    for remainder in (2, 0, 1, 0):
        store.import_writes(
            inputs.writes(spark, odd_dir).filter(F.col("batch_id") % 3 == remainder),
            f"part_{remainder}",
        )
    assert_matches_sql(
        store.read().select(*UPSERTED_COLUMNS), queries.series_store_upsert, odd_dir
    )


def test_out_of_order_partial_imports_match_full_import(spark, odd_dir, tmp_path):
    writes_df = inputs.writes(spark, odd_dir)
    store = SeriesStore(spark, str(tmp_path))
    is_later_half = F.col("batch_id") >= writes_df.agg(F.median("batch_id")).first()[0]
    for half_df in (writes_df.filter(is_later_half), writes_df.filter(~is_later_half)):
        assert not half_df.isEmpty()
        maintenance.import_write_log(half_df, store, loads=1)
    loads_before = store.loads()
    maintenance.import_write_log(writes_df.union(writes_df), store)
    assert store.loads() == loads_before
    assert_matches_sql(
        store.read().select(*UPSERTED_COLUMNS), queries.series_store_upsert, odd_dir
    )
    with pytest.raises(ValueError, match="whole batches"):
        maintenance.import_write_log(
            writes_df.withColumn("site_id", F.col("site_id") + 100), store
        )


def test_skewed_log_is_published_in_checkpointed_chunks_in_seq_order(
    spark, tmp_path, cluster_like, monkeypatch
):
    readings_df = make_readings_df(
        spark, make_log("water", "W1", [(march(1), 1.0)] * 100)
    ).coalesce(1)
    sent_chunks = []

    def fake_send_to_kafka(messages, brokers, **options):
        assert options == {"kafka.acks": "all"}
        sent_chunks.append([seq for (seq,) in collect_rows(messages, "seq")])
        if len(sent_chunks) == 3:
            raise Crash

    monkeypatch.setattr(publish, "send_to_kafka", fake_send_to_kafka)
    with pytest.raises(Crash):
        publish.publish(
            readings_df, str(tmp_path), "kafka://nowhere", **{"kafka.acks": "all"}
        )
    publish.publish(
        readings_df, str(tmp_path), "kafka://nowhere", **{"kafka.acks": "all"}
    )
    assert (
        sum(sent_chunks[:2] + sent_chunks[3:], []) == list(range(1, 101))
        and max(map(len, sent_chunks)) <= 40
    )


def test_expiry_that_drops_unexpired_points_fails_and_leaves_store_unchanged(
    store, tmp_path, monkeypatch
):
    def remove_all_rows(predicate, *args):
        SeriesStore.remove(store, F.lit(True), *args)

    keys_before = collect_rows(store.read(), *POINT_KEYS)
    monkeypatch.setattr(store, "remove", remove_all_rows)
    with pytest.raises(RuntimeError, match="do not add up"):
        maintenance.expire_raw_points(
            store, at("2024-04-04 02:00"), str(tmp_path / "summaries")
        )
    assert collect_rows(store.read(), *POINT_KEYS) == keys_before


def test_repeated_backfill_leaves_values_unchanged(spark, odd_dir, store):
    first_run_df = backfill.backfill(
        inputs.readings(spark, odd_dir), build_standard_catalog(), store
    )
    second_run_df = backfill.backfill(
        inputs.readings(spark, odd_dir), build_standard_catalog(), store
    )
    assert_same_rows(
        collect_rows(second_run_df, *POINT_KEYS, "value"),
        collect_rows(first_run_df, *POINT_KEYS, "value"),
    )
    assert_same_rows(
        collect_rows(second_run_df, *POINT_KEYS, "old_value"),
        collect_rows(first_run_df, *POINT_KEYS, "value"),
    )
    assert collect_rows(second_run_df.select("action").distinct()) == [
        ("kept",),
        ("replaced",),
    ]


def test_refresh_records_cutoff_and_writes_only_affected_partitions(
    spark, odd_dir, tmp_path
):
    readings_df = inputs.readings(spark, odd_dir)
    daily_stats = DailySensorStats(spark, str(tmp_path))
    with crash_after_writes(), pytest.raises(Crash):
        daily_stats.refresh(readings_df, march(25))
    for cutoff in (march(25), march(22), march(31, "12:00"), at("2024-05-01")):
        DailySensorStats(spark, str(tmp_path)).refresh(readings_df, cutoff)
    assert daily_stats.loaded_until() == at("2024-05-01")
    assert len(daily_stats.table.loads()) == 3
    assert "day=2024-03-22" not in _list_folders(
        tmp_path / daily_stats.table.loads()[-1].folder, "*"
    )
    assert_matches_sql(daily_stats.table.read(), incremental_daily_refresh, odd_dir)


def test_expiry_point_counts_reconcile_after_crash(spark, odd_dir, store, tmp_path):
    def expire(cutoff=queries.RETAINED_FROM):
        return maintenance.expire_raw_points(store, cutoff, str(tmp_path / "summaries"))

    initial_count = store.read().count()
    expire(at("2024-04-04 02:00"))
    with crash_after_writes(), pytest.raises(Crash):
        expire()
    expire()
    loads_before = store.loads()
    summaries_df = expire()
    assert store.loads() == loads_before
    assert (
        summaries_df.agg(F.sum("points")).first()[0] + store.read().count()
        == initial_count
    )
    assert_matches_sql(
        summaries_df.drop("open_ts", "close_ts"),
        queries.store_retention_downsample,
        odd_dir,
    )


def test_expiry_does_not_rewrite_partitions_after_cutoff(store, tmp_path):
    def list_retained_files():
        return {name for name in store.read().inputFiles() if "day=2024-04-05" in name}

    files_before = list_retained_files()
    maintenance.expire_raw_points(
        store, queries.RETAINED_FROM, str(tmp_path / "summaries")
    )
    assert list_retained_files() == files_before != set()


def test_series_are_registered_once_and_misnamed_paths_reported(
    spark, odd_dir, tmp_path, caplog
):
    sites_df = inputs.sites(spark, odd_dir)
    standard_catalog = build_standard_catalog()
    assert (
        maintenance.register_series(sites_df, standard_catalog, str(tmp_path)).count()
        == 25 * sites_df.count()
    )
    assert not caplog.messages
    extended_catalog = Catalog(
        [
            *standard_catalog.series,
            replace(standard_catalog.series[0], path="root.raw.MiAC3", series="MiAC3"),
        ]
    )
    assert (
        maintenance.register_series(sites_df, extended_catalog, str(tmp_path)).count()
        == 26 * sites_df.count()
    )
    assert caplog.messages == [
        "The catalog path root.raw.MiAC3 should be root.raw.electrical.MiAC3.value."
    ]


def test_export_writes_csv_with_header_partitioned_by_day(spark, odd_dir, tmp_path):
    exports.export_aligned_series(inputs.writes(spark, odd_dir), str(tmp_path))
    header, *lines = (
        next(tmp_path.glob("*/day=1969-12-31/*.csv")).read_text().splitlines()
    )
    assert header == "site_id,ts,etot,miac1,miac2,hvac1,hvac2,th1,th2,mov1,w1,wtot"
    assert all(",1969-12-31T23:00:00.000000Z," in line for line in lines)
