"""Jobs that parse a raw stream into a table of typed readings and store invalid records separately."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.values import map_lookup
from meterflow.operators.messages import BAD_KEY, decode, subscribed
from meterflow.operators.readings import with_day
from meterflow.operators.skew import get_target_task_count
from meterflow.session import cached
from meterflow.sources import captures, feeds
from meterflow.sources.tables import Table
from meterflow.sources.upserts import UpsertTable
from meterflow.streaming.carried import Batch, SiteState
from meterflow.streaming.job import StreamJob
from meterflow.topics import FAMILY_BY_SENSOR_PREFIX, SUBSCRIBED

_READING_SCHEMA = "sensor string, ts timestamp, value double, day date"


class CaptureLoader(StreamJob):
    """Ingests each site's rotating capture files, numbering lines from 1 across files, batches and restarts.

    Decoded lines are stored as readings, with the topic inferred from the sensor name (null if unknown). Other lines
    go to `rejected` with a reason. A file that arrives out of order continues from the site's current line count.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        key_schema = "site_id long, line_no long"
        self.readings = Table(
            spark,
            f"{output}/readings",
            f"{key_schema}, topic string, {_READING_SCHEMA}",
            ["day"],
        )
        self.rejected = Table(
            spark,
            f"{output}/rejected",
            f"{key_schema}, file string, payload string, reason string",
        )
        self._lines = SiteState(
            spark,
            f"{checkpoint}/lines",
            "site_id long, lines long, earlier long",
            ["site_id"],
        )

    def watch(
        self, folder: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start a streaming query on the capture files under `folder`."""
        feeds.require_no_rate_limit(options)
        return self.start(
            feeds.read_capture_stream(self.spark, folder, **options), every=every
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Derive site_id per split later, to avoid parsing the file path for every line.
        return stream.drop("site_id")

    def process(self, batch: DataFrame, tag: str) -> None:
        # Coalesce because Spark assigns only a few dozen files to each task, however small they are.
        lines = captures.counted(batch).coalesce(get_target_task_count(self.spark))
        split_sizes = captures.compute_split_sizes(
            lines, {"site_id": captures.extract_site_id(F.col("file"))}
        )
        with cached(split_sizes) as splits, Batch(splits, tag) as split_batch:
            if not split_batch.is_empty:
                self._store(
                    captures.with_line_numbers(
                        lines, self._continued(split_batch), "site_id"
                    ),
                    tag,
                )

    def _continued(self, splits: Batch) -> DataFrame:
        """Update each site's line count and offset `lines_before` by the count from previous batches."""
        previous = self._lines.before(splits).withColumn("earlier", F.col("lines"))
        counts = splits.rows.select("site_id", "lines").unionByName(
            previous, allowMissingColumns=True
        )
        totals = counts.groupBy("site_id").agg(
            F.sum("lines").alias("lines"), F.sum("earlier").alias("earlier")
        )
        with_offsets = splits.rows.join(
            self._lines.update(totals, splits).drop("lines"), "site_id", "left"
        )
        return with_offsets.withColumn(
            "lines_before", F.col("lines_before") + F.zeroifnull("earlier")
        )

    def _store(self, lines: DataFrame, tag: str) -> None:
        messages = lines.withColumns(
            {"seq": F.col("line_no"), "topic": F.lit(None).cast("string")}
        )
        file_if_invalid = F.when(F.col("reason").isNotNull(), F.col("file"))
        with cached(
            decode(messages, carried=["line_no", "file"]).withColumn(
                "file", file_if_invalid
            )
        ) as decoded:
            self.rejected.append(decoded.filter("reason IS NOT NULL"), tag)
            sensor_prefix = F.rtrim("sensor", F.lit(string.digits))
            valid = with_day(decoded.filter("reason IS NULL")).withColumn(
                "name", sensor_prefix
            )
            self.readings.append(
                valid.withColumn("topic", map_lookup("name", FAMILY_BY_SENSOR_PREFIX)),
                tag,
            )

    def result(self) -> DataFrame:
        return self.readings.read().drop("day")


class RecordLoader(StreamJob):
    """Ingests Kafka records with arbitrary keys and values, deduplicating redeliveries within and across batches.

    Records whose key is not a site id, or whose body fails to decode, are written unchanged to `quarantine`.
    """

    topics = SUBSCRIBED
    _KEY = ["topic", "partition_id", "record_offset"]

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        super().__init__(spark, output, checkpoint)
        base_schema = (
            "topic string, partition_id long, record_offset long, site_id long"
        )
        self.readings = UpsertTable(
            spark,
            f"{output}/readings",
            f"{base_schema}, seq long, {_READING_SCHEMA}",
            self._KEY,
            ["day"],
        )
        schema = f"{base_schema}, key binary, body binary, received_at timestamp, reason string"
        self.quarantine = UpsertTable(
            spark,
            f"{output}/quarantine",
            schema,
            self._KEY,
            ["reason"],
            compact_every=None,
        )

    def watch(
        self, source: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start on a broker, with client options such as ``kafka.group.id``, or on dumped records in a folder."""
        return self.start(
            feeds.read_record_stream(self.spark, source, self.topics, **options),
            every=every,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        aliases = {
            "partition": "partition_id",
            "offset": "record_offset",
            "key": "key",
            "value": "body",
        }
        raw_cols = (F.col(name).alias(alias) for name, alias in aliases.items())
        decoded = decode(
            feeds.from_kafka_records(subscribed(stream, self.topics), *raw_cols),
            list(aliases.values()),
        )
        # Only the quarantine stores raw bytes, so readings are sorted, shuffled and cached without them.
        bytes_if_invalid = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in ("key", "body")
        }
        return decoded.withColumns(bytes_if_invalid).drop("payload")

    def process(self, batch: DataFrame, tag: str) -> None:
        with cached(batch.dropDuplicates(self._KEY)) as records:
            self.quarantine.upsert(records.filter("reason IS NOT NULL"), tag)
            self.readings.upsert(with_day(records.filter("reason IS NULL")), tag)

    def result(self) -> DataFrame:
        """Return every record with its `outcome`: a reading, a bad key or a bad payload."""
        error_type = F.when(F.col("reason") == BAD_KEY, BAD_KEY).otherwise(
            "bad_payload"
        )
        valid = self.readings.read().withColumn("outcome", F.lit("reading"))
        records = valid.unionByName(
            self.quarantine.read().withColumn("outcome", error_type),
            allowMissingColumns=True,
        )
        return records.select(*self._KEY, "site_id", "outcome", "sensor", "ts", "value")
