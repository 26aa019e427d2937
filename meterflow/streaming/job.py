"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.times import HOUR, micros, micros_between
from meterflow.operators.readings import filter_valid_readings
from meterflow.sources.feeds import read_readings_stream, require_no_rate_limit
from meterflow.streaming.carried import Batch

# Maximum gap between event time and arrival time in live views, to filter out readings from faulty clocks.
LIVE_TOLERANCE = 72 * HOUR


def filter_timely_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.abs(micros_between("ts", "received_at")) <= micros(LIVE_TOLERANCE)
    )


class StreamJob(ABC):
    """A streaming query that keeps the tables in `output` up to date.

    Writes are idempotent: each carries its micro-batch's tag, and tables skip tags they have already committed.
    A batch retried after a failure therefore performs only the missing writes.
    """

    # The topic families that the job consumes; None means all.
    topics: Sequence[str] | None = None
    # The column by which the job expects its input to be ordered.
    arrives_by = "seq"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'. Without one, process available data and stop."""
        stream = self.prepare(reduce(DataFrame.unionByName, sources))
        return (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/query")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._process_tagged)
            .start()
        )

    def watch(
        self, input_path: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start the query on files of typed readings in `input_path`. `options` are passed to Spark's file source."""
        return self.start(
            read_readings_stream(self.spark, input_path, **options), every=every
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before `foreachBatch`."""
        return filter_valid_readings(stream, self.topics)

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def _process_tagged(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so starting from a new checkpoint never reuses a tag.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.process(batch_df, f"{query_id}_{batch_id}")


class StatefulJob(StreamJob):
    """A job that maintains per-site state across batches, and so requires each log to arrive in order."""

    def watch(
        self, input_path: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        require_no_rate_limit(options)
        return super().watch(input_path, every, **options)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        with Batch(batch_df, tag) as batch:
            if not batch.is_empty:
                self.apply(batch)

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Apply one non-empty micro-batch to the state and output tables."""
