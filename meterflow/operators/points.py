"""Queries over the write log of a series store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import floor_time, micros_into_day
from meterflow.functions.values import is_finite
from meterflow.operators.readings import with_day
from meterflow.operators.skew import colocated
from meterflow.sources.catalog import MEAN, SUM, Catalog
from meterflow.sources.series_store import POINT_KEYS

SERIES_KEYS = ("site_id", "path")


def _write_order() -> Column:
    return F.struct("batch_id", "seq")


def _aggregate_by_point(writes: DataFrame, *agg_exprs: Column) -> DataFrame:
    # Selecting the latest write forces a sort-based aggregation, which is fastest with the highest-cardinality key first.
    return writes.groupBy("ts", *SERIES_KEYS).agg(*agg_exprs)


def get_latest_points(writes: DataFrame) -> DataFrame:
    """Return the value and tier of each point's latest write."""
    latest = _aggregate_by_point(
        writes,
        *(F.max_by(name, _write_order()).alias(name) for name in ("tier", "value")),
    )
    return latest.select(*POINT_KEYS, "tier", "value")


def get_changes_since(writes: DataFrame, since: datetime) -> DataFrame:
    """Return the points added or revised by writes committed after `since`."""
    versions = _aggregate_by_point(
        writes,
        F.max_by("value", F.when(F.col("written_at") <= since, _write_order())).alias(
            "old_value"
        ),
        F.max_by("value", _write_order()).alias("new_value"),
    )
    change_type = F.when(F.col("old_value").isNull(), "added").otherwise("revised")
    changed = versions.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select(
        *POINT_KEYS, change_type.alias("change_type"), "old_value", "new_value"
    )


def audit_daily_aggregates(
    writes: DataFrame, catalog: Catalog, tolerance: float = 0.00005
) -> DataFrame:
    """Find days whose stored sum or mean is missing, has no raw points, or does not match the raw points."""
    audited_catalog = catalog.derived_by(SUM, MEAN)
    paths = [
        path
        for series in audited_catalog.series
        for path in (series.path, series.raw_path)
    ]
    points = get_latest_points(writes.filter(F.col("path").isin(paths))).filter(
        is_finite("value")
    )
    source_structs = F.array(
        F.struct(F.col("path").alias("source"), F.lit(False).alias("is_raw")),
        F.struct(F.col("raw_path").alias("source"), F.lit(True).alias("is_raw")),
    )
    sources = audited_catalog.table(writes.sparkSession).select(
        "path", "derivation", F.inline(source_structs)
    )

    is_raw = F.col("is_raw")
    raw_value = F.when(is_raw, F.col("value"))
    daily_values = (
        with_day(points.withColumnRenamed("path", "source").join(sources, "source"))
        .filter(is_raw | (micros_into_day("ts") == 0))
        .groupBy(*SERIES_KEYS, "day", "derivation")
        .agg(
            F.max(F.when(~is_raw, F.col("value"))).alias("stored_value"),
            F.when(F.col("derivation") == MEAN, F.avg(raw_value))
            .otherwise(F.sum(raw_value))
            .alias("raw_value"),
        )
    )
    finding = (
        F.when(F.col("stored_value").isNull(), "no_total")
        .when(F.col("raw_value").isNull(), "no_raw")
        .when(F.abs(F.col("stored_value") - F.col("raw_value")) > tolerance, "differs")
    )
    return daily_values.filter(finding.isNotNull()).select(
        *SERIES_KEYS, "day", finding.alias("finding"), "stored_value", "raw_value"
    )


def get_declared_series(sites: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row for each combination of site and catalog path."""
    paths = F.lit([series.path for series in catalog.series]).cast("array<string>")
    return sites.select("site_id", F.explode(paths).alias("path"))


def build_series_inventory(
    writes: DataFrame, declared_series: DataFrame, catalog: Catalog
) -> DataFrame:
    """Classify each series as 'active' (declared and written), 'empty' (declared only) or 'undeclared' (written only)."""
    written_series = (
        writes.select(*POINT_KEYS)
        .distinct()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    status = (
        F.when(F.isnull("declared"), "undeclared")
        .when(F.isnull("points"), "empty")
        .otherwise("active")
    )
    return (
        written_series.join(
            declared_series.withColumn("declared", F.lit(True)),
            list(SERIES_KEYS),
            "full",
        )
        .join(catalog.table(writes.sparkSession), "path", "left")
        .select(
            *SERIES_KEYS,
            status.alias("status"),
            "unit",
            F.zeroifnull("points").alias("points"),
            "first_ts",
            "last_ts",
        )
    )


def downsample(points: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Compute the mean and the first, last, min and max values per series and bucket. Those four preserve a chart's shape."""
    point_summaries = points.select(
        *SERIES_KEYS,
        floor_time("ts", bucket_width).alias("bucket_start"),
        F.lit(1).alias("points"),
        *(
            F.col("value").alias(f"{stat}_value")
            for stat in ("min", "max", "mean", "open", "close")
        ),
        *(F.col("ts").alias(f"{endpoint}_ts") for endpoint in ("open", "close")),
    )
    return merge_summaries(point_summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine `downsample` rows that cover different points of the same bucket."""
    return summaries.groupBy(*SERIES_KEYS, "bucket_start").agg(
        F.sum("points").alias("points"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(F.col("mean_value") * F.col("points")) / F.sum("points")).alias(
            "mean_value"
        ),
        F.min_by("open_value", "open_ts").alias("open_value"),
        F.max_by("close_value", "close_ts").alias("close_value"),
        F.min("open_ts").alias("open_ts"),
        F.max("close_ts").alias("close_ts"),
    )


def pivot_series(writes: DataFrame, paths_by_column: Mapping[str, str]) -> DataFrame:
    """Pivot the given series into columns, with one row per site and timestamp at which any of them has a point."""
    selected_writes = writes.filter(F.col("path").isin(list(paths_by_column.values())))
    points = get_latest_points(colocated(selected_writes, ["site_id", "ts"]))
    return points.groupBy("site_id", "ts").agg(
        *(
            F.max(F.when(F.col("path") == path, F.col("value"))).alias(name)
            for name, path in paths_by_column.items()
        )
    )
