"""Queries that build or inspect a series store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.jobs import backfill, exports, maintenance, rebuild
from meterflow.operators import accounting, points, series
from meterflow.operators.readings import filter_valid_readings
from meterflow.session import new_work_path
from meterflow.sources import inputs
from meterflow.sources.catalog import COPY, PROCESSED, RAW, Catalog
from meterflow.sources.series_store import POINT_KEYS, SeriesStore

LAST_SYNC = datetime(2024, 4, 4, tzinfo=UTC)
RETAINED_FROM = datetime(2024, 4, 5, tzinfo=UTC)


def _create_working_store(
    spark: SparkSession, writes_df: DataFrame, loads: int = 1
) -> SeriesStore:
    store = SeriesStore(spark, new_work_path(spark, "store"))
    maintenance.import_write_log(writes_df, store, loads)
    return store


def route_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each valid reading to the path of every series that stores a copy of it, before deduplication."""
    routed_df = series.route_readings(
        filter_valid_readings(inputs.readings(spark, data_dir)),
        Catalog.read(spark, data_dir).derived_by(COPY),
    )
    return routed_df.select(*series.POINT_COLUMNS, "seq")


def undeclared_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors missing from the catalog, whose readings are dropped or stored in another sensor's series."""
    return accounting.find_undeclared_sensors(
        inputs.readings(spark, data_dir), Catalog.read(spark, data_dir)
    )


def telemetry_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every site's raw and derived series from the full message log in one batch run."""
    source_path = inputs.table_path(data_dir, "sensor_messages")
    catalog = Catalog.read(spark, data_dir)
    return rebuild.rebuild_store(
        spark, source_path, catalog, new_work_path(spark, "store")
    ).select(*series.POINT_COLUMNS)


def backfill_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily sums and means from all readings and merge them into the store's processed tier."""
    store = _create_working_store(
        spark, inputs.writes(spark, data_dir).filter(F.col("tier") == PROCESSED)
    )
    return backfill.backfill(
        inputs.readings(spark, data_dir), Catalog.read(spark, data_dir), store
    )


def series_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into a store in several loads, with last-write-wins semantics per point."""
    store = _create_working_store(spark, inputs.writes(spark, data_dir), loads=3)
    return store.read().select(*POINT_KEYS, "tier", "value", "batch_id", "writes")


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalog's series for every site and list which series are active, empty or undeclared."""
    catalog = Catalog.read(spark, data_dir)
    declared_df = maintenance.register_series(
        inputs.sites(spark, data_dir), catalog, new_work_path(spark, "register")
    )
    return points.build_series_inventory(
        inputs.writes(spark, data_dir), declared_df, catalog
    )


def store_changes_since(
    spark: SparkSession, data_dir: str, last_sync: datetime = LAST_SYNC
) -> DataFrame:
    """Return the changes since `last_sync` that a consumer must apply to match the current store."""
    return points.get_changes_since(inputs.writes(spark, data_dir), last_sync)


def store_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sums and means that are missing from the store or do not match the raw archive."""
    return points.audit_daily_aggregates(
        inputs.writes(spark, data_dir), Catalog.read(spark, data_dir)
    )


def store_retention_downsample(
    spark: SparkSession, data_dir: str, before: datetime = RETAINED_FROM
) -> DataFrame:
    """Replace raw points older than `before` with six-hour summaries."""
    store = _create_working_store(
        spark, inputs.writes(spark, data_dir).filter(F.col("tier") == RAW)
    )
    return maintenance.expire_raw_points(
        store, before, new_work_path(spark, "summaries")
    ).drop("open_ts", "close_ts")


def aligned_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each building's ten raw series as wide-format CSV files."""
    return exports.export_aligned_series(
        inputs.writes(spark, data_dir), new_work_path(spark, "export")
    ).drop("day")


def series_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the archived temperature series to the points needed to reconstruct them within half a degree."""
    return maintenance.write_downsampled_archive(
        inputs.writes(spark, data_dir), new_work_path(spark, "thinned-archive")
    )
