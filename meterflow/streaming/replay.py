"""Replay a stored table through a streaming job, to backfill history or test the job before deployment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.ordered import compute_range_bounds
from meterflow.session import bulk_listings, new_work_path
from meterflow.sources import filesystem
from meterflow.streaming.job import StreamJob

DEFAULT_BATCHES = 3


def replay(
    df: DataFrame,
    order_col: str,
    start: Callable[[str], StreamingQuery],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Write the rows, unchanged, to a job's input folder in batches of consecutive `order_col` ranges.

    `start` takes that folder and starts a query that stops once all available data is processed. It is called once
    per batch, so the job restarts from its checkpoint each time, like a scheduled job.
    """
    spark = df.sparkSession
    sort_key = F.col(order_col).cast("long")
    bounds = compute_range_bounds(df, sort_key, batches)[:-1]
    batch_id_col = F.zeroifnull(
        sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
    )

    def write_batches(folder: str) -> None:
        # A partitioned write would sort each task's entire input, which costs more than one scan per batch.
        for batch_id in range(len(bounds) + 1):
            df.filter(batch_id_col == batch_id).write.parquet(
                f"{folder}/delivery={batch_id}"
            )

    if bounds or not df.isEmpty():
        replay_files(spark, write_batches, start)


def replay_files(
    spark: SparkSession,
    write: Callable[[str], None],
    start: Callable[[str], StreamingQuery],
) -> None:
    """Replay files of any format. `write` receives a new folder and writes each batch to ``delivery=<number>``."""
    work_dir = new_work_path(spark, "replay")
    staging_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    write(staging_dir)
    filesystem.make_folder(spark, input_dir)
    for batch_id in sorted(
        int(name.partition("=")[2])
        for name in filesystem.matching(spark, staging_dir, "delivery=*")
    ):
        filesystem.move(
            spark, f"{staging_dir}/delivery={batch_id}", f"{input_dir}/{batch_id:06d}"
        )
        with bulk_listings(spark):
            start(input_dir).awaitTermination()


def replay_readings(
    readings: DataFrame, job: StreamJob, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the topics that a job consumes, in the order that it expects, and return its result."""
    if job.topics is not None:
        readings = readings.filter(F.col("topic").isin(*job.topics))
    replay(readings, job.arrives_by, job.watch, batches)
    return job.result()
