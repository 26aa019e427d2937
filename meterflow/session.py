"""Spark session setup and helpers for storing intermediate tables in a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# These settings affect only performance and timestamp display, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch compiles more classes than the default cache holds, and the next batch needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default Spark starts one listing task per folder, and captures have one folder per site.
    LISTING_TASKS_SETTING: "200",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "meterflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. On a cluster, let spark-submit set `master`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/meterflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but write to a staging table that is deleted when the context exits."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/meterflow", f"{name}-")
    try:
        rows.write.mode("append").parquet(
            folder.location, partitionBy=list(partition_by) or None
        )
        yield spark.read.schema(rows.schema).parquet(folder.location)
    finally:
        folder.remove()


class IterativeMaterializer:
    """Materializes each iteration of a loop, deleting the previous table as soon as the next one is written."""

    def __init__(self, name: str):
        self._name = name
        self._last: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, f"{get_shared_folder(spark)}/meterflow", f"{self._name}-"
        )
        rows.write.mode("append").parquet(folder.location)
        if self._last:
            self._last.remove()
        self._last = folder
        return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def bulk_listings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one listing task per core instead of one per folder, unless the session already sets a limit."""
    if spark.conf.get(LISTING_TASKS_SETTING, None):
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run `work` in a background thread, concurrently with the `with` block, which must not depend on it.

    The context exits only when both finish, and raises if either fails. The background Spark jobs inherit the
    caller's job group, so stopping a query cancels them too.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()
