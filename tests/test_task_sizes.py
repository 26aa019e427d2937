"""Task count scales with row count, so task size stays bounded and results are unchanged."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterflow.functions.times import MINUTE
from meterflow.jobs import maintenance
from meterflow.models import imputation
from meterflow.operators import quality
from meterflow.operators.readings import build_timelines
from meterflow.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    estimate_task_count,
)
from meterflow.sources import inputs
from meterflow.sources.catalog import build_standard_catalog
from meterflow.sources.series_store import SeriesStore
from meterflow.streaming.per_reading import ResendFilter
from meterflow.streaming.replay import replay
from meterflow.streaming.telemetry import Telemetry
from tests.helpers import (
    make_df,
    make_log,
    march,
    physical_plan,
    make_readings_df,
    collect_rows,
    settings,
)

ROWS_PER_TASK = 100
SITES = range(40)
# Two days of half-hourly readings with one spike, one stuck run and one gap.
VALUES_BY_SLOT = {
    slot: 1000.0 if slot == 5 else float(min(slot, 90))
    for slot in range(96)
    if slot not in (20, 21, 22)
}


def slot_to_timestamp(slot: int):
    return march(4) + slot * 30 * MINUTE


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark,
        {
            TASK_ROWS_SETTING: ROWS_PER_TASK,
            HOT_ROWS_SETTING: 200,
            "spark.sql.shuffle.partitions": 2,
        },
    ):
        yield


@pytest.fixture
def fleet(spark):
    entries = [
        (slot_to_timestamp(slot), value) for slot, value in VALUES_BY_SLOT.items()
    ]
    return make_readings_df(
        spark, *(make_log("hvac", "HVAC1", entries, site_id) for site_id in SITES)
    )


def writes(batch_id: int, values: dict[int, float]) -> list[tuple]:
    return [
        (
            site_id,
            "raw",
            "root.raw.electrical.HVAC1.value",
            slot_to_timestamp(slot),
            value,
            batch_id,
            slot,
            march(9),
        )
        for site_id in SITES
        for slot, value in values.items()
    ]


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle in the physical plan."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\)", physical_plan(df)
        )
    ]


def assert_one_bounded_shuffle(df) -> None:
    (num_partitions,) = get_shuffle_partition_counts(df)
    assert num_partitions * ROWS_PER_TASK >= len(SITES) * len(VALUES_BY_SLOT)


def capture_writes(monkeypatch, module, function_name: str) -> dict:
    """Patch a module's write function and return a dict that collects the written DataFrames by name."""
    original_write = getattr(module, function_name)
    captured = {}
    monkeypatch.setattr(
        module,
        function_name,
        lambda df, name: original_write(captured.setdefault(name, df), name),
    )
    return captured


@pytest.fixture
def shuffles_into(monkeypatch):
    """Return a function that maps a table name to the shuffle partition counts of each load appended to it."""
    original_save, loads = DataFrameWriter.save, []

    def save_spy(writer, path, *args, **options):
        loads.append((path, get_shuffle_partition_counts(writer._df)))
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return lambda table: [
        counts
        for path, counts in loads
        if re.search(rf"/{table}/load=\d+\.append", path)
    ]


def test_task_count_scales_with_rows_in_multiples_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert estimate_task_count(spark, ROWS_PER_TASK) is None
    assert estimate_task_count(spark, 3 * cores * ROWS_PER_TASK) == 3 * cores
    assert estimate_task_count(spark, 3 * cores * ROWS_PER_TASK + 1) == 4 * cores


def test_spike_detection_ranks_values_in_bounded_tasks(fleet, monkeypatch):
    materialized = capture_writes(monkeypatch, quality, "materialize")
    actual = collect_rows(
        quality.find_spikes(fleet), "site_id", "value", "usual_low", "usual_high"
    )
    assert actual == [(site_id, 1000, 4, 90) for site_id in SITES]
    assert_one_bounded_shuffle(materialized["usual-ranges"])


def test_imputation_shuffles_once_per_step_and_profiles_only_missing_slots(
    spark, fleet, monkeypatch
):
    staged = capture_writes(monkeypatch, imputation, "staged")
    materialized = capture_writes(monkeypatch, imputation, "materialize")
    estimates_df = imputation.impute_missing_readings(
        fleet, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    medians = {20: 68.5, 21: 68.5, 22: 70.0}
    expected = [
        (site_id, slot_to_timestamp(slot), median)
        for site_id in SITES
        for slot, median in medians.items()
    ]
    assert collect_rows(estimates_df, "site_id", "ts", "estimate") == expected
    for step_df in (
        staged["minutes"],
        staged["sensors"],
        materialized["slots"],
        materialized["moments-of-loss"],
    ):
        assert_one_bounded_shuffle(step_df)
    assert materialized["moments-of-loss"].count() == len(expected)


def test_stuck_runs_are_found_in_bounded_tasks(fleet, monkeypatch):
    materialized = capture_writes(monkeypatch, quality, "materialize")
    actual = collect_rows(
        quality.find_stuck_runs(fleet),
        "site_id",
        "first_ts",
        "last_ts",
        "readings",
        "value",
    )
    assert actual == [
        (site_id, slot_to_timestamp(90), slot_to_timestamp(95), 6, 90)
        for site_id in SITES
    ]
    assert_one_bounded_shuffle(materialized["repeats"])


def test_series_exceeding_task_size_is_sliced_despite_small_share_of_rows(spark):
    spark.conf.unset(HOT_ROWS_SETTING)
    series_rows, max_task_rows = 150_000, 100_000
    scale_factor = 3 * max(2, spark.sparkContext.defaultParallelism)
    readings_df = spark.range(scale_factor * series_rows).selectExpr(
        f"if(id < {series_rows}, 0, 1 + id DIV 1000) AS site_id",
        "'hvac' AS topic",
        "'HVAC1' AS sensor",
        "timestamp_seconds(id) AS ts",
        "double(id) AS value",
        "id AS seq",
    )
    with settings(spark, {TASK_ROWS_SETTING: max_task_rows}):
        timeline_df, time_order = build_timelines(readings_df)
    sizes = [
        size
        for (size,) in collect_rows(
            timeline_df.filter("site_id = 0").groupBy(*time_order.slice_keys).count(),
            "count",
        )
    ]
    assert sum(sizes) == series_rows and max(sizes) <= max_task_rows


def test_timeline_tasks_stay_bounded_with_duplicate_timestamps(spark, fleet):
    duplicate_ts_log = make_log(
        "hvac",
        "HVAC2",
        [(slot_to_timestamp(0), float(n)) for n in range(1000)]
        + [(slot_to_timestamp(1), -1.0)],
    )
    timeline_df, _ = build_timelines(
        fleet.unionByName(make_readings_df(spark, duplicate_ts_log))
    )
    assert collect_rows(timeline_df.filter("sensor = 'HVAC2'"), "ts", "value") == [
        (slot_to_timestamp(0), 999),
        (slot_to_timestamp(1), -1),
    ]
    sizes = [
        size
        for (size,) in collect_rows(
            timeline_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(sizes) == len(SITES) * len(VALUES_BY_SLOT) + 2
        and max(sizes) <= 6 * ROWS_PER_TASK
    )


def test_stuck_runs_merge_across_slices_and_duplicate_timestamps_in_bounded_tasks(
    spark, fleet
):
    values = [1.0] * 300 + [2.0] * 5 + [float(n // 6) for n in range(18, 318)]
    overwritten = [(slot_to_timestamp(150), float(n)) for n in range(500)]
    long_log = make_log(
        "hvac",
        "HVAC2",
        overwritten
        + [(slot_to_timestamp(slot), value) for slot, value in enumerate(values)],
        99,
    )
    runs_df = quality.find_stuck_runs(
        fleet.unionByName(make_readings_df(spark, long_log))
    )
    last_shuffle_partitions, *_ = get_shuffle_partition_counts(runs_df)
    assert collect_rows(
        runs_df, "site_id", "first_ts", "last_ts", "readings", "value"
    ) == [
        *(
            (site_id, slot_to_timestamp(90), slot_to_timestamp(95), 6, 90)
            for site_id in SITES
        ),
        (99, slot_to_timestamp(0), slot_to_timestamp(299), 300, 1),
        *(
            (99, slot_to_timestamp(slot), slot_to_timestamp(slot + 5), 6, values[slot])
            for slot in range(305, 605, 6)
        ),
    ]
    assert last_shuffle_partitions * ROWS_PER_TASK >= len(SITES) * len(VALUES_BY_SLOT)


def test_telemetry_job_writes_batch_directly_from_deduplication_shuffle(
    spark, folders, shuffles_into
):
    messages = [
        (
            site_id,
            "sensors.hvac",
            slot,
            f"('HVAC1', '{slot_to_timestamp(slot):%Y-%m-%d %H:%M}', {value})",
            slot_to_timestamp(slot),
        )
        for site_id in SITES
        for slot, value in VALUES_BY_SLOT.items()
    ]
    job = Telemetry(spark, build_standard_catalog(), *folders)
    replay(
        make_df(spark, inputs.MESSAGES_SCHEMA, messages), "seq", job.watch, batches=1
    )
    first_day_total = (
        "processed",
        march(4),
        sum(value for slot, value in VALUES_BY_SLOT.items() if slot < 48),
    )
    points = [
        first_day_total,
        *(
            ("raw", slot_to_timestamp(slot), value)
            for slot, value in VALUES_BY_SLOT.items()
        ),
    ]
    expected = [(site_id, *point) for site_id in SITES for point in points]
    assert collect_rows(job.result(), "site_id", "tier", "ts", "value") == expected
    ((last_shuffle_partitions, *_),) = shuffles_into("points")
    assert last_shuffle_partitions * ROWS_PER_TASK >= len(messages)


def test_write_log_is_imported_in_one_bounded_shuffle(spark, tmp_path, shuffles_into):
    store = SeriesStore(spark, str(tmp_path))
    maintenance.import_write_log(
        make_df(
            spark,
            inputs.WRITES_SCHEMA,
            writes(1, VALUES_BY_SLOT) + 2 * writes(2, {0: -1.0}),
        ),
        store,
        1,
    )
    points = [
        (slot_to_timestamp(slot), value, 1) if slot else (slot_to_timestamp(0), -1, 2)
        for slot, value in VALUES_BY_SLOT.items()
    ]
    expected = [(site_id, *point) for site_id in SITES for point in points]
    assert collect_rows(store.read(), "site_id", "ts", "value", "writes") == expected
    ((num_partitions,),) = shuffles_into("points")
    assert num_partitions * ROWS_PER_TASK >= len(expected)


def test_shuffle_partitions_are_sized_per_load_before_retention(
    spark, tmp_path, shuffles_into
):
    store = SeriesStore(spark, str(tmp_path))
    maintenance.import_write_log(
        make_df(
            spark,
            inputs.WRITES_SCHEMA,
            writes(1, VALUES_BY_SLOT) + writes(2, {0: -1.0}),
        ),
        store,
    )
    (large_load_partitions,), small_load_partition_counts = shuffles_into("points")
    assert (
        large_load_partitions * ROWS_PER_TASK >= len(SITES) * len(VALUES_BY_SLOT)
        and max(small_load_partition_counts) == 2
    )
    summaries_df = maintenance.expire_raw_points(
        store, slot_to_timestamp(12), str(tmp_path / "summaries")
    )
    actual = collect_rows(
        summaries_df, "site_id", "points", "open_value", "max_value", "close_value"
    )
    assert actual == [(site_id, 12, -1, 1000, 11) for site_id in SITES]


def test_large_batch_is_deduplicated_against_only_overlapping_stored_readings(
    spark, fleet, folders, shuffles_into
):
    job = ResendFilter(spark, *folders)
    entries = [(slot_to_timestamp(slot), 90.0) for slot in range(95, 105)]
    next_batch_df = make_readings_df(
        spark,
        *(
            make_log("hvac", "HVAC1", entries, site_id, first_seq=100)
            for site_id in SITES
        ),
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: 5000}):
        job.process(fleet, "first")
        job.process(next_batch_df, "second")
    assert collect_rows(job.judged.read().filter("resend"), "site_id", "seq") == [
        (site_id, 100) for site_id in SITES
    ]
    assert job.result().count() == len(SITES) * (len(VALUES_BY_SLOT) + 9)
    sizes = len(SITES) * len(VALUES_BY_SLOT), len(SITES) * (len(entries) + 1)
    assert [max(counts) for counts in shuffles_into("readings")] == [
        estimate_task_count(spark, size) for size in sizes
    ]


def test_completeness_is_computed_in_bounded_tasks(spark, fleet):
    completeness_df = quality.compute_completeness(
        fleet, make_df(spark, inputs.SITES_SCHEMA, [])
    )
    assert_one_bounded_shuffle(completeness_df)
    assert collect_rows(completeness_df, "site_id", "filled_slots") == [
        (site_id, filled) for site_id in SITES for filled in (45, 48)
    ]


def test_gaps_are_found_in_bounded_tasks(spark, fleet):
    gaps_df = quality.find_gaps(fleet, make_df(spark, inputs.SITES_SCHEMA, []))
    assert_one_bounded_shuffle(gaps_df)
    assert collect_rows(gaps_df, "site_id", "gap_start", "missed") == [
        (site_id, slot_to_timestamp(19), 3) for site_id in SITES
    ]
