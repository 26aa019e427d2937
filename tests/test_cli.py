"""End-to-end CLI tests, from the producer to the series store."""

import pytest

from meterflow.cli import STREAMING_VIEWS, main
from meterflow.functions.values import is_finite
from meterflow.jobs.ingest import readings_table
from meterflow.jobs.refresh import DailySensorStats
from meterflow.operators.series import POINT_COLUMNS, build_all_points
from meterflow.sources import inputs
from meterflow.sources.catalog import build_standard_catalog
from meterflow.sources.series_store import SeriesStore
from tests.helpers import assert_same_rows, march, collect_rows


def run(command: str) -> None:
    main(command.split())


def test_published_readings_reach_the_store(spark, odd_dir, tmp_path):
    source_arg = f"--source {tmp_path}/published/topics"
    run(
        f"publish --readings {inputs.table_path(odd_dir, 'sensor_readings')} --output {tmp_path}/published"
    )
    run(
        f"stream {source_arg} --store {tmp_path}/store --checkpoint {tmp_path}/checkpoint --source-option maxFileAge 30d"
    )
    run(f"ingest {source_arg} --output {tmp_path}/ingested --strict")

    readings_df = readings_table(spark, f"{tmp_path}/ingested").read()
    streamed_points = collect_rows(
        SeriesStore(spark, f"{tmp_path}/store").read(), *POINT_COLUMNS
    )
    assert_same_rows(
        streamed_points,
        collect_rows(
            build_all_points(readings_df, build_standard_catalog(), closed_only=True),
            *POINT_COLUMNS,
        ),
    )
    assert {point[2] for point in streamed_points} == {
        series.path for series in build_standard_catalog().series
    }


def test_store_maintenance_commands(spark, odd_dir, tmp_path, capsys):
    run(
        f"rebuild --source {inputs.table_path(odd_dir, 'sensor_messages')} --store {tmp_path}"
    )
    run(
        f"import --writes {inputs.table_path(odd_dir, 'series_points')} --store {tmp_path}"
    )
    run(f"expire --before 2024-03-25 --store {tmp_path}")
    run(
        f"backfill --readings {inputs.table_path(odd_dir, 'sensor_readings')} --store {tmp_path}"
    )
    run(f"compact --store {tmp_path}")

    store = SeriesStore(spark, str(tmp_path))
    assert collect_rows(store.read().select("origin").distinct()) == [
        ("backfill",),
        ("rebuild",),
        ("store",),
    ]
    assert collect_rows(
        store.read().filter("tier = 'raw'").filter(is_finite("value")), "ts"
    )[0] == (march(25),)
    assert capsys.readouterr().out.split() == store.obsolete_folders() != []


def test_malformed_capture_line_is_quarantined_unless_parsing_is_lenient(
    spark, tmp_path
):
    # The capture is synthetic. Its second line has an unpadded timestamp and a value in scientific notation.
    (partition_dir := tmp_path / "capture" / "site_id=3" / "topic=sensors.water").mkdir(
        parents=True
    )
    (partition_dir / "lines.txt").write_text(
        "('W1', '2024-03-01 08:00', 1.5)\n('W1', '2024-3-1 8:30', 2e0)\n"
    )
    store_dir = f"{tmp_path}/store"
    series_path = "root.processed.water.W1.value"

    def rebuild_and_read_total(output_name: str, options: str = ""):
        run(
            f"rebuild --source {tmp_path}/capture --format text --store {store_dir} {options}"
        )
        date_range_args = "--start 2024-03-01 --end 2024-03-02"
        run(
            f"points --store {store_dir} --site 3 --path {series_path} {date_range_args} --save {tmp_path}/{output_name}"
        )
        return collect_rows(spark.read.parquet(f"{tmp_path}/{output_name}"))

    assert rebuild_and_read_total("exact") == [(3, series_path, march(1), 1.5)]
    run(f"repair --output {store_dir}")
    assert collect_rows(spark.read.parquet(f"{store_dir}/repaired"), "ts", "value") == [
        (march(1, "08:30"), 2)
    ]
    assert rebuild_and_read_total("forgiving", "--forgiving") == [
        (3, series_path, march(1), 3.5)
    ]


def test_watch_and_refresh_report_the_same_reading_count(spark, odd_dir, tmp_path):
    inputs.readings(spark, odd_dir).write.parquet(f"{tmp_path}/inbox")
    source_arg = f"--readings {tmp_path}/inbox"
    run(
        f"watch sensor-status {source_arg} --output {tmp_path}/status --checkpoint {tmp_path}/checkpoint"
    )
    run(f"refresh {source_arg} --output {tmp_path}/daily --until 2025-01-01")
    status_df = STREAMING_VIEWS["sensor-status"](
        spark, f"{tmp_path}/status", f"{tmp_path}/checkpoint"
    ).result()
    daily_stats_df = DailySensorStats(spark, f"{tmp_path}/daily").table.read()
    assert (
        status_df.groupBy().sum("readings").first()[0]
        == daily_stats_df.groupBy().sum("readings").first()[0]
        > 0
    )


def test_queries_are_listed_shown_and_saved(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "daily_motion_total" in capsys.readouterr().out
    run(f"query daily_motion_total --tables {odd_dir}")
    assert "first_ts" in capsys.readouterr().out
    run(f"query daily_motion_total --tables {odd_dir} --save {tmp_path}/saved")
    assert not spark.read.parquet(f"{tmp_path}/saved").isEmpty()
