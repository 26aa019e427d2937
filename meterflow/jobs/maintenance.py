"""Series store maintenance: write log import, series registration, and raw tier retention and downsampling."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import EPOCH, HOUR, micros
from meterflow.functions.values import is_finite
from meterflow.operators.ordered import OrderedGroups, compute_range_bounds
from meterflow.operators.points import (
    SERIES_KEYS,
    get_latest_points,
    get_declared_series,
    downsample,
    merge_summaries,
)
from meterflow.operators.skew import HotGroups, get_hot_group_threshold, lookup
from meterflow.operators.thinning import mark_retained_points
from meterflow.session import cached
from meterflow.sources.catalog import RAW, Catalog
from meterflow.sources.series_store import POINT_KEYS, SeriesStore
from meterflow.sources.tables import Table, validate_row_counts

logger = logging.getLogger(__name__)

RAW_TEMPERATURE_PREFIX = "root.raw.thermo."
_IMPORT_TAG = "import_"


def import_write_log(write_log: DataFrame, store: SeriesStore, loads: int = 3) -> None:
    """Apply the batches of a write log that the store lacks, in loads of whole batches, then compact the store.

    Batches may come in any order and over any number of runs. The loads' batches are recorded first, and each
    record counts once the store has that load. A batch that comes again with other rows raises an error.
    """
    manifest = store.imported_batches
    batch_id = F.col("batch_id")
    last_step = store.highest_tag(_IMPORT_TAG) or 0
    committed_batches = manifest.read().filter(F.col("step") <= last_step)
    # Fingerprint each batch by its min/max row hash and seq, so duplicate rows do not affect the digest.
    row_hash = F.xxhash64("site_id", "path", "seq")
    digest = F.xxhash64(F.min(row_hash), F.max(row_hash), F.min("seq"), F.max("seq"))
    incoming_batches = write_log.groupBy("batch_id").agg(
        digest.alias("digest"), F.count("*").alias("size")
    )
    with cached(
        incoming_batches.join(committed_batches, ["batch_id", "digest"], "left_anti")
    ) as new_batches:
        if last_step and (
            conflict := new_batches.join(
                committed_batches, "batch_id", "left_semi"
            ).first()
        ):
            raise ValueError(
                f"Batch {conflict.batch_id} was imported with other rows. Import whole batches."
            )
        row_count = new_batches.agg(F.sum("size")).first()[0] or 0
        may_be_skewed = row_count > get_hot_group_threshold(
            write_log.sparkSession
        ) and bool(HotGroups.find(write_log, POINT_KEYS))
        pending = (
            lookup(write_log, new_batches.select("batch_id"), ["batch_id"], "inner")
            if last_step
            else write_log
        )
        if bounds := compute_range_bounds(new_batches, batch_id, loads):
            load_step = sum(
                ((batch_id > bound).cast("long") for bound in bounds),
                F.lit(last_step + 1),
            )
            manifest.replace(
                committed_batches.unionByName(
                    new_batches.select("batch_id", "digest", load_step.alias("step"))
                )
            )
            rows_per_step = (
                dict(new_batches.groupBy(load_step).sum("size").collect())
                if len(bounds) > 1
                else {last_step + 1: row_count}
            )
            for step, bound in enumerate(bounds, last_step + 1):
                store.import_writes(
                    pending.filter(batch_id <= bound),
                    f"{_IMPORT_TAG}{step:06d}",
                    may_be_skewed,
                    rows_per_step[step],
                )
                pending = pending.filter(batch_id > bound)
    store.compact()


def find_misnamed_paths(catalog: Catalog) -> dict[str, str]:
    """Map each catalog path that violates the naming convention to its expected path."""
    paths = {series.path: series.conventional_path for series in catalog.series}
    return {
        actual: expected for actual, expected in paths.items() if actual != expected
    }


def register_series(sites: DataFrame, catalog: Catalog, path: str) -> DataFrame:
    """Register any missing catalog series for each site and return the registry."""
    for actual, expected in find_misnamed_paths(catalog).items():
        logger.warning("The catalog path %s should be %s.", actual, expected)
    registry = Table(sites.sparkSession, path, "site_id long, path string")
    registry.append_missing(get_declared_series(sites, catalog), SERIES_KEYS)
    return registry.read()


def expire_raw_points(
    store: SeriesStore,
    cutoff: datetime,
    summaries_path: str,
    bucket: timedelta = 6 * HOUR,
) -> DataFrame:
    """Replace finite raw points older than `cutoff` with summaries and return all summaries to date.

    Only days containing expired points are rewritten. The summaries and rewritten days are read back, and the
    points are deleted only if the row counts reconcile. Both writes are tagged with the cutoff, so reruns
    with the same cutoff are idempotent.
    """
    tag = f"before_{micros(cutoff - EPOCH)}"
    points = store.read().filter(F.col("day") <= cutoff.astimezone(UTC).date())
    is_expired = (F.col("tier") == RAW) & (F.col("ts") < cutoff) & is_finite("value")
    new_summaries = downsample(points.filter(is_expired), bucket).withColumn(
        "expired_before", F.lit(cutoff)
    )
    summary_table = Table(store.spark, summaries_path, new_summaries.schema)
    if not store.has_load(tag):
        summary_table.append(new_summaries, tag)
        summarised_count = (
            summary_table.read()
            .filter(F.col("expired_before") == cutoff)
            .agg(F.sum("points"))
            .first()[0]
        )
        daily_counts = points.groupBy("day").agg(
            F.count("*").alias("points"), F.count_if(is_expired).alias("expired")
        )
        affected_day_counts = dict(
            daily_counts.filter("expired > 0")
            .select(F.col("day").cast("string"), "points")
            .collect()
        )

        def validate_rewrite(rewritten: DataFrame) -> None:
            validate_row_counts(
                sum(affected_day_counts.values()),
                summarised=summarised_count or 0,
                remaining=rewritten.count(),
            )

        store.remove(is_expired, affected_day_counts, tag, validate_rewrite)
    return merge_summaries(summary_table.read())


def write_downsampled_archive(
    writes: DataFrame,
    path: str,
    prefix: str = RAW_TEMPERATURE_PREFIX,
    tolerance: float = 0.5,
) -> DataFrame:
    """Archive only the points needed to reconstruct the series under `prefix` within `tolerance`.

    Returns all finite points of those series, with a `kept` column flagging the archived ones.
    """
    matching_writes = writes.filter(F.col("path").startswith(prefix))
    points = get_latest_points(matching_writes).filter(is_finite("value"))
    # Add an epsilon so floating-point error does not retain a value exactly at the tolerance.
    flagged_points = mark_retained_points(
        points, OrderedGroups(matching_writes, SERIES_KEYS, "ts"), tolerance + 1e-9
    )
    Table(writes.sparkSession, path, flagged_points.drop("kept").schema).replace(
        flagged_points.filter("kept")
    )
    return flagged_points
