"""Enrich rows with site registry attributes. Rows for unregistered sites are always kept, with default values.

The registry grows with the fleet, so it is only broadcast after a size check. Input that is pre-aggregated
(`summed`) to a few rows per site and hour cannot have hot keys, so it uses a plain join without further checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import utc_day, utc_hour
from meterflow.functions.values import map_lookup
from meterflow.operators.skew import lookup

UNKNOWN_LABEL = "(none)"
DEFAULT_INTERVAL_MINUTES = 30
# IANA names missing from Java's available zone IDs, mapped to their equivalents.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def with_site_columns(
    df: DataFrame, sites: DataFrame, *columns: Column | str, summed: bool = False
) -> DataFrame:
    site_attributes = sites.select("site_id", *columns)
    return (
        df.join(site_attributes, "site_id", "left")
        if summed
        else lookup(df, site_attributes, ["site_id"])
    )


def with_labels(
    df: DataFrame, sites: DataFrame, *label_cols: str, summed: bool = False
) -> DataFrame:
    """Add string columns from the site registry for grouping, filling missing values with '(none)'."""
    return with_site_columns(df, sites, *label_cols, summed=summed).fillna(
        UNKNOWN_LABEL, list(label_cols)
    )


def with_interval(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `interval_minutes`, the reporting interval of the site's periodic sensors."""
    site_interval = F.col("interval_minutes")
    interval = (
        F.when(site_interval > 0, site_interval)
        .otherwise(DEFAULT_INTERVAL_MINUTES)
        .cast("long")
    )
    return with_site_columns(df, sites, "interval_minutes").withColumn(
        "interval_minutes", interval
    )


def with_local_time(
    df: DataFrame, sites: DataFrame, ts_col: str = "ts", summed: bool = False
) -> DataFrame:
    """Add DST-aware `local_day` and `local_hour` from `ts_col`. Sites without a valid IANA zone fall back to UTC."""
    site_zone = F.col("time_zone")
    zone = map_lookup(
        "time_zone",
        _ZONE_ALIASES,
        F.when(_is_iana_zone(sites.sparkSession, site_zone), site_zone),
    )
    local_ts = F.from_utc_timestamp(ts_col, F.coalesce("time_zone", F.lit("UTC")))
    return (
        with_site_columns(df, sites, zone.alias("time_zone"), summed=summed)
        .withColumn("wall_clock", local_ts)
        .withColumns(
            {"local_day": utc_day("wall_clock"), "local_hour": utc_hour("wall_clock")}
        )
        .drop("time_zone", "wall_clock")
    )


def _is_iana_zone(spark: SparkSession, zone: Column) -> Column:
    """Check `zone` against the JVM's zone IDs, since Spark fails on unknown zones and accepts some non-IANA names."""
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    iana_zones = sorted(name for name in jvm_zones if not name.startswith("SystemV/"))
    return F.array_contains(F.split(F.lit(",".join(iana_zones)), ","), zone)
