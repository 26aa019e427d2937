"""Queries on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import ingest, publish
from meterflow.operators import accounting, messages
from meterflow.operators.readings import deduplicate_deliveries
from meterflow.operators.skew import ensure_parallelism
from meterflow.session import new_work_path
from meterflow.sources import feeds, inputs


def scan_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivery on the seven subscribed topics, like a consumer starting from the earliest offset."""
    return feeds.read_message_log(spark, inputs.table_path(data_dir, "sensor_messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode subscribed messages from the log into readings, dropping duplicate and undecodable messages."""
    return deduplicate_deliveries(
        messages.select_decoded_readings(
            messages.decode(ensure_parallelism(scan_topics(spark, data_dir)))
        )
    )


def publish_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every publishable reading as a wire-format message, partitioning the output by topic."""
    return publish.publish(
        ensure_parallelism(inputs.readings(spark, data_dir)),
        new_work_path(spark, "published"),
    )


def ingest_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the topics as JSON Lines, load them into a typed table partitioned by day, and quarantine bad records."""
    work_dir = new_work_path(spark, "ingest")
    ingest.dump_topics(scan_topics(spark, data_dir), f"{work_dir}/dump")
    return ingest.ingest(
        feeds.read_message_log(spark, f"{work_dir}/dump", file_format="json"), work_dir
    ).drop("day")


def strict_ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing load and report, for each log, whether it passed or where it failed."""
    return ingest.validate_strict_load(
        inputs.messages(spark, data_dir), new_work_path(spark, "strict-ingest")
    ).drop("reason")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages, partitioned by failure reason, for repair and replay."""
    return ingest.quarantine(
        inputs.messages(spark, data_dir), new_work_path(spark, "quarantine")
    ).drop("received_at")


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from quarantined messages with malformed whitespace, timestamps or numbers."""
    quarantine_dir = new_work_path(spark, "quarantine")
    ingest.quarantine(inputs.messages(spark, data_dir), quarantine_dir)
    return ingest.repair_quarantine(spark, quarantine_dir)


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's deliveries by outcome: duplicate, undecodable, on time, accepted late or rejected."""
    return accounting.count_message_outcomes(
        ensure_parallelism(inputs.messages(spark, data_dir))
    )


def topic_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, duplicate deliveries and empty messages for every topic, subscribed or not."""
    return messages.compute_daily_traffic(inputs.messages(spark, data_dir))
