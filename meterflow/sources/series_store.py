"""Time series store with one value per site, path and timestamp, partitioned by tier and UTC day."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import utc_day
from meterflow.operators.skew import (
    get_hot_group_threshold,
    repartition_by_size,
    estimate_task_count,
)
from meterflow.sources.tables import Validator, Table
from meterflow.sources.upserts import MergeOnReadTable

POINT_KEYS = ("site_id", "path", "ts")
# The `origin` of points imported from the write log of an earlier store.
IMPORTED_ORIGIN = "store"

_SCHEMA = (
    "site_id long, path string, ts timestamp, value double, origin string, batch_id long, seq long, writes long, "
    "tier string, day date"
)


def repartition_for_write(points: DataFrame, estimated_rows: float) -> DataFrame:
    """Add `day` and range-partition the points into tasks of bounded size that each cover few days.

    Assumes there are no hot keys. The same shuffle is used to resolve each point's value and to write the files.
    """
    spark = points.sparkSession
    num_partitions = (
        estimate_task_count(spark, estimated_rows)
        or spark.sparkContext.defaultParallelism
    )
    return points.withColumn("day", utc_day("ts")).repartitionByRange(
        num_partitions, "day", *POINT_KEYS
    )


def merge_point_writes(writes: DataFrame) -> DataFrame:
    """Merge rows in the store's schema, keeping the highest-precedence write per point and summing write counts."""
    is_computed = F.col("origin") != IMPORTED_ORIGIN
    precedence = F.struct(
        is_computed, F.when(is_computed, F.col("seq")), "batch_id", "seq"
    )
    winning_write = F.max_by(
        F.struct("value", "origin", "batch_id", "seq", "tier"), precedence
    )
    return (
        writes.groupBy("ts", "site_id", "path", "day")
        .agg(winning_write.alias("winner"), F.sum("writes").alias("writes"))
        .select(*POINT_KEYS, "winner.*", "writes", "day")
    )


class SeriesStore(MergeOnReadTable):
    """Table of time series points with last-write-wins semantics.

    Jobs `upsert` points. A point derived from a single message has that message's seq, and the highest
    seq wins, so a redelivered message cannot undo a correction. Otherwise the later upsert wins.
    Imported writes are ordered by the batch_id and seq from their log, and never override a job's point.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(
            spark, f"{base_path}/points", _SCHEMA, partition_by=("tier", "day")
        )
        self.imported_batches = Table(
            spark,
            f"{base_path}/imported_batches",
            "batch_id long, digest long, step long",
        )

    def upsert(
        self,
        points: DataFrame,
        origin: str,
        tag: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Upsert points (site_id, tier, path, ts, value, seq), which must have unique keys.

        Set `arranged` if they have already been partitioned by `repartition_for_write`.
        """
        self.append(self._as_writes(points, origin), tag, arranged)

    def rebuild(self, points: DataFrame, origin: str) -> None:
        """Replace the store's contents with `points`."""
        self.replace(self._as_writes(points, origin))

    def import_writes(
        self,
        log_df: DataFrame,
        tag: str,
        may_be_skewed: bool = True,
        row_count: int = 0,
    ) -> None:
        """Deduplicate and import a chunk of a write log. All duplicates of a row must be in the same chunk.

        Without hot keys, one shuffle handles both deduplication and selecting the latest writes.
        Given the `row_count` of a large chunk, it also bounds task size and determines the file layout.
        """
        log_df = log_df.withColumn("day", utc_day("ts"))
        arranged = not may_be_skewed and row_count > get_hot_group_threshold(self.spark)
        if not may_be_skewed:
            log_df = (
                repartition_for_write(log_df, row_count)
                if arranged
                else log_df.repartition(*POINT_KEYS)
            )
        deduped_df = log_df.dropDuplicates(
            [*POINT_KEYS, "day", "tier", "batch_id", "seq"]
        )
        self.append(
            merge_point_writes(
                deduped_df.withColumns(
                    {"origin": F.lit(IMPORTED_ORIGIN), "writes": F.lit(1)}
                )
            ),
            tag,
            arranged,
        )

    def points(
        self,
        site_ids: Sequence[int] | None = None,
        paths: Sequence[str] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return current values for the given sites and series in [start, end), pruning other day partitions."""
        points = self.read()
        if site_ids is not None:
            points = points.filter(F.col("site_id").isin(list(site_ids)))
        if paths is not None:
            points = points.filter(F.col("path").isin(list(paths)))
        if start is not None:
            points = points.filter(
                (F.col("ts") >= start) & (F.col("day") >= start.astimezone(UTC).date())
            )
        if end is not None:
            points = points.filter(
                (F.col("ts") < end) & (F.col("day") <= end.astimezone(UTC).date())
            )
        return points.select(*POINT_KEYS, "value")

    def remove(
        self,
        condition: Column,
        days: Iterable[str],
        tag: str,
        validator: Validator | None = None,
    ) -> None:
        """Delete points matching `condition` on the given days (yyyy-MM-dd). Other partitions are not rewritten."""
        parts = self._live_parts()
        self._rewrite(
            [parts[f"day={day}"] for day in days],
            ~condition.eqNullSafe(True),
            tag,
            validator,
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        # Points are unique within a load, so there are no hot keys and map-side aggregation would only add a sort.
        # The count reads only the Parquet footers.
        return merge_point_writes(
            repartition_by_size(versions, POINT_KEYS, versions.count())
        )

    def _as_writes(self, points: DataFrame, origin: str) -> DataFrame:
        metadata = {"origin": origin, "batch_id": self.next_number(), "writes": 1}
        return points.withColumns(
            {
                "day": utc_day("ts"),
                **{name: F.lit(value) for name, value in metadata.items()},
            }
        )
