"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "site_id long, topic string, sensor string, ts timestamp, value double, seq long, received_at timestamp"
MESSAGES_SCHEMA = (
    "site_id long, topic string, seq long, payload string, received_at timestamp"
)
WRITES_SCHEMA = "site_id long, tier string, path string, ts timestamp, value double, batch_id long, seq long, written_at timestamp"
CATALOG_SCHEMA = (
    "path string, tier string, category string, series string, topic string, sensor string, derivation string, "
    "minus_topics array<string>, lateness_days int, kind string, unit string"
)
SITES_SCHEMA = (
    "site_id long, site_name string, district string, building_type string, floor_area_m2 double, "
    "time_zone string, interval_minutes int, fed_by_site_id long"
)
INSPECTIONS_SCHEMA = "inspection_id long, site_id long, utility string, inspected_on date, leak_found boolean, remarks string"

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "series_points": WRITES_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "sites": SITES_SCHEMA,
    "leak_inspections": INSPECTIONS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed sensor readings. Within a site and topic, `seq` is unique and gives the arrival order."""
    return read_table(spark, data_dir, "sensor_readings")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message log. Messages are keyed by site, topic and seq, and may be delivered more than once."""
    return read_table(spark, data_dir, "sensor_messages")


def writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the series store's write log. For each point, the write with the highest (batch_id, seq) is current."""
    return read_table(spark, data_dir, "series_points")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the building dimension table, one row per site. Readings may reference sites that are missing from it."""
    return read_table(spark, data_dir, "sites")


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leak inspections (spot checks). The table may contain duplicate rows."""
    return read_table(spark, data_dir, "leak_inspections")
