"""Export tables and files for dashboards and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.models.shapes import cluster_shapes, compute_load_shapes
from meterflow.operators.points import pivot_series
from meterflow.operators.readings import with_day
from meterflow.operators.rollups import aggregate_site_days
from meterflow.operators.sites import with_site_columns
from meterflow.operators.sketches import build_sensor_sketches
from meterflow.sources.catalog import RAW, series_path
from meterflow.sources.tables import TEXT_OPTIONS, Table
from meterflow.sources.upserts import UpsertTable

# Raw series of a standard building by category, in export column order.
EXPORTED_SERIES = {
    "electrical": ("Etot", "MiAC1", "MiAC2", "HVAC1", "HVAC2"),
    "thermo": ("TH1", "TH2"),
    "motion": ("Mov1",),
    "water": ("W1", "Wtot"),
}


def write_site_report(readings: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Write and return a wide table with one row per site and day, partitioned by day."""
    site_days = aggregate_site_days(readings)
    dimension_cols = ("district", "building_type")
    metric_cols = site_days.drop("site_id", "day").columns
    report = with_site_columns(site_days, sites, *dimension_cols, summed=True).select(
        "site_id", "day", *dimension_cols, *metric_cols
    )
    table = Table(readings.sparkSession, path, report.schema, ["day"])
    table.replace(report)
    return table.read()


def export_aligned_series(writes: DataFrame, path: str) -> DataFrame:
    """Pivot each site's raw series into columns, write them as CSV partitioned by day, and return the exported rows."""
    columns = {
        name.lower(): series_path(RAW, category, name)
        for category, names in EXPORTED_SERIES.items()
        for name in names
    }
    aligned = with_day(pivot_series(writes, columns))
    table = Table(
        writes.sparkSession,
        path,
        aligned.schema,
        ["day"],
        "csv",
        {**TEXT_OPTIONS, "header": "true"},
    )
    table.replace(aligned)
    return table.read()


def store_sensor_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Upsert one sketch per topic and arrival day, and return all stored sketches. `readings` must cover whole days."""
    schema = "topic string, day date, readings long, sketch binary"
    table = UpsertTable(readings.sparkSession, path, schema, ["topic", "day"])
    table.upsert(build_sensor_sketches(readings))
    return table.read()


def write_typical_shapes(readings: DataFrame, path: str) -> DataFrame:
    """Cluster the load shapes of all site-days, write the centroids, and return the cluster assignments."""
    assignments, centroids = cluster_shapes(compute_load_shapes(readings))
    Table(readings.sparkSession, path, centroids.schema).replace(centroids)
    return assignments
