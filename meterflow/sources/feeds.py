"""Message logs and live feeds backed by Kafka or files.

A location is either ``kafka://host:port[,host:port]`` or a path. Kafka requires Spark's connector,
``spark-sql-kafka-0-10``, on the classpath. Files may store the topic as a column or be partitioned into
``topic=<name>`` folders, as written by the publishing job.

When streaming, messages must arrive in `seq` order within each site and topic. Kafka guarantees this.
With files, publish each delivery atomically by staging it elsewhere and moving its folder into place, or run
the job only between deliveries. Options that would split a delivery's files across micro-batches are rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import topics
from meterflow.session import materialize
from meterflow.sources import captures, inputs
from meterflow.sources.tables import TEXT_OPTIONS

KAFKA_SCHEME = "kafka://"
LOG_FORMATS = ("parquet", "json", "text")
# Records without a key come from a single-building installation.
DEFAULT_SITE = 0
# Producers put a message's seq in this header, so resending it at a new offset is idempotent.
SEQ_HEADER = "seq"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition long, offset long, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
_RATE_LIMIT_OPTIONS = {"maxfilespertrigger", "maxbytespertrigger"}


def is_kafka(location: str) -> bool:
    return location.startswith(KAFKA_SCHEME)


def build_kafka_options(
    spark: SparkSession, location: str, topic_families: Sequence[str], **options: str
) -> dict[str, str]:
    """The source's settings. The user's `options`, such as ``kafka.group.id``, go above the defaults."""
    return {
        "kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics.full_names(topic_families)),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        # A large site's log is in a single Kafka partition. This lets multiple tasks read it in parallel.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **options,
    }


def from_kafka_records(records_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert Kafka records to messages. The key is the site, so its records share a partition, ordered by offset.

    A key that is not a decimal site ID yields a null `site_id`, which causes the message to be quarantined.
    """
    site_id = F.when(F.col("key").isNull(), DEFAULT_SITE).otherwise(
        _parse_long(F.col("key"))
    )
    seq = F.col("offset")
    if "headers" in records_df.columns:
        seq_header = F.get(
            F.filter("headers", lambda header: header.key == SEQ_HEADER), 0
        )
        seq = F.coalesce(_parse_long(seq_header["value"]), seq)
    return records_df.select(
        site_id.alias("site_id"),
        "topic",
        seq.alias("seq"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        F.col("timestamp").alias("received_at"),
        *extra_cols,
    )


def _parse_long(raw_value: Column) -> Column:
    text = F.make_valid_utf8(raw_value.cast("string"))
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Each log is sorted in a single task, or the broker cannot preserve order."""
    sorted_df = messages_df.repartition("site_id", "topic").sortWithinPartitions(
        "site_id", "topic", "seq"
    )
    seq_header = F.struct(
        F.lit(SEQ_HEADER).alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    key = F.col("site_id").cast("string").alias("key")
    return sorted_df.select(
        "topic",
        key,
        F.col("payload").alias("value"),
        F.array(seq_header).alias("headers"),
    )


def send_to_kafka(messages_df: DataFrame, location: str, **options: str) -> None:
    kafka_options = {
        "kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME),
        **options,
    }
    to_kafka_records(messages_df).write.format("kafka").options(**kafka_options).save()


def read_message_log(
    spark: SparkSession,
    location: str,
    topic_families: Sequence[str] = topics.SUBSCRIBED,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Batch-read all available messages for `topic_families`. Files must use one of the `LOG_FORMATS`.

    Text files are `captures` under ``site_id=<id>/topic=<name>`` folders. `options` are passed to the source.
    """
    if is_kafka(location):
        reader = spark.read.format("kafka").options(
            **build_kafka_options(spark, location, topic_families, **options)
        )
        return from_kafka_records(reader.load())
    if file_format == "text":
        messages_df = _assign_line_seq(
            spark.read.options(recursiveFileLookup="true", **options).text(location)
        )
    else:
        messages_df = (
            spark.read.format(file_format)
            .schema(inputs.MESSAGES_SCHEMA)
            .load(location, **{**TEXT_OPTIONS, **options})
        )
    return _filter_topics(
        messages_df.select(*StructType.fromDDL(inputs.MESSAGES_SCHEMA).names),
        topic_families,
    )


def _assign_line_seq(text_df: DataFrame) -> DataFrame:
    """Set `seq` to the line number within each log, counted across all of the log's files."""
    lines_df = captures.counted(captures.extract_capture_lines(text_df))
    log_keys = {
        "site_id": captures.extract_site_id(F.col("file")),
        "topic": captures.extract_partition_value(F.col("file"), "topic"),
    }
    lines_df = lines_df.withColumns(log_keys)
    splits_df = materialize(captures.compute_split_sizes(lines_df, log_keys), "splits")
    return captures.with_line_numbers(lines_df, splits_df).withColumnRenamed(
        "line_no", "seq"
    )


def read_message_stream(
    spark: SparkSession,
    location: str,
    topic_families: Sequence[str] = topics.SUBSCRIBED,
    **options: str,
) -> DataFrame:
    """Stream the messages for `topic_families`, starting from the earliest.

    `options`, such as ``maxOffsetsPerTrigger`` or ``kafka.group.id``, are passed to the source.
    """
    if is_kafka(location):
        return from_kafka_records(
            read_record_stream(spark, location, topic_families, **options)
        )
    topic = F.coalesce(
        "topic", captures.extract_partition_value(F.col("_metadata.file_path"), "topic")
    )
    return _filter_topics(
        _read_file_stream(spark, location, inputs.MESSAGES_SCHEMA, options).withColumn(
            "topic", topic
        ),
        topic_families,
    )


def read_record_stream(
    spark: SparkSession,
    location: str,
    topic_families: Sequence[str] = topics.SUBSCRIBED,
    **options: str,
) -> DataFrame:
    """Stream raw Kafka records from a broker, or from Parquet dumps that use `KAFKA_RECORD_SCHEMA`."""
    if is_kafka(location):
        return (
            spark.readStream.format("kafka")
            .options(**build_kafka_options(spark, location, topic_families, **options))
            .load()
        )
    return _filter_topics(
        _read_file_stream(spark, location, KAFKA_RECORD_SCHEMA, options), topic_families
    )


def read_capture_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the lines of the `captures` that arrive under `folder`."""
    return captures.extract_capture_lines(
        _read_file_stream(spark, folder, "value string", options, "text")
    )


def read_readings_stream(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Stream typed readings from Parquet files in a folder and its subfolders."""
    return _read_file_stream(spark, location, inputs.READINGS_SCHEMA, options)


def require_no_rate_limit(options: Mapping[str, str]) -> None:
    """Reject file rate limits for jobs that depend on log order: Spark picks files by modification time, not `seq`."""
    if rate_limit_options := [
        name for name in options if name.lower() in _RATE_LIMIT_OPTIONS
    ]:
        raise ValueError(
            f"{rate_limit_options[0]} would read a delivery's files out of order. Make smaller deliveries instead."
        )


def _filter_topics(messages_df: DataFrame, topic_families: Sequence[str]) -> DataFrame:
    return messages_df.filter(F.col("topic").isin(topics.full_names(topic_families)))


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    options: dict[str, str],
    file_format: str = "parquet",
) -> DataFrame:
    return spark.readStream.load(
        folder, file_format, schema, recursiveFileLookup="true", **options
    )
