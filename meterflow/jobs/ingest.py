"""Consumer-side ingestion: decode topic logs into a typed readings table and quarantine bad messages for repair."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.messages import (
    decode,
    decode_strictly,
    select_decoded_readings,
    repair,
    validate_logs,
    subscribed,
    undecodable,
)
from meterflow.operators.readings import (
    LOG_KEYS,
    MESSAGE_KEYS,
    READING_SCHEMA,
    deduplicate_deliveries,
    with_day,
)
from meterflow.session import staged
from meterflow.sources.tables import TEXT_OPTIONS, Table, validate_row_counts
from meterflow.sources.upserts import UpsertTable

logger = logging.getLogger(__name__)


class UndecodableMessage(ValueError):
    """Raised when a strict load stops at a message that cannot be decoded."""

    def __init__(self, site_id: int, topic: str, seq: int, reason: str):
        super().__init__(
            f"Undecodable message at site {site_id}, topic {topic}, seq {seq}: {reason}"
        )
        self.site_id = site_id
        self.topic = topic
        self.seq = seq
        self.reason = reason


def dump_topics(messages: DataFrame, path: str) -> None:
    """Write messages as JSON Lines to a new directory, partitioned by topic."""
    messages.write.options(**TEXT_OPTIONS).partitionBy("topic").json(path)


def readings_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/readings", f"{READING_SCHEMA}, day date", ["day"])


def quarantine_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "site_id long, topic string, seq long, payload string, reason string, received_at timestamp"
    # Messages without a site may share a seq, so the key is the whole row. Every batch touches every reason
    # partition, so compaction would rewrite the full history each time; incremental loads are merged instead.
    key_cols = [*MESSAGE_KEYS, "payload", "received_at"]
    return UpsertTable(
        spark, f"{output}/quarantine", schema, key_cols, ["reason"], compact_every=None
    )


def verdicts_table(spark: SparkSession, output: str) -> Table:
    schema = (
        "site_id long, topic string, messages long, bad_messages long, stop_seq long, accepted long, "
        "passed boolean, reason string"
    )
    return Table(spark, f"{output}/verdicts", schema)


def quarantine(messages: DataFrame, output: str) -> DataFrame:
    """Append undecodable subscribed messages to the quarantine table, skipping existing ones, and return the table."""
    table = quarantine_table(messages.sparkSession, output)
    table.append_missing(undecodable(decode(subscribed(messages))), MESSAGE_KEYS)
    return table.read()


def repair_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Write and return the readings recovered from quarantine by lenient parsing. The quarantine table is unchanged."""
    repaired = Table(spark, f"{output}/repaired", READING_SCHEMA)
    repaired.replace(
        select_decoded_readings(repair(decode(quarantine_table(spark, output).read())))
    )
    return repaired.read()


def ingest(messages: DataFrame, output: str) -> DataFrame:
    """Load subscribed messages into the readings and quarantine tables, reconcile row counts, and return the readings."""
    spark = messages.sparkSession
    readings = readings_table(spark, output)
    rejects = quarantine_table(spark, output)
    with staged(decode(subscribed(messages)), "decoded") as decoded:
        readings.replace(
            with_day(deduplicate_deliveries(select_decoded_readings(decoded)))
        )
        rejects.replace(undecodable(decoded))
        received_count = decoded.select(*MESSAGE_KEYS).distinct().count()
    loaded_readings = readings.read()
    validate_row_counts(
        received_count,
        readings=loaded_readings.count(),
        quarantined=rejects.read().count(),
    )
    return loaded_readings


def ingest_strictly(messages: DataFrame, output: str) -> DataFrame:
    """Load all subscribed messages or none, and return the readings.

    The validation result for each log is written first. If any log fails, this raises `UndecodableMessage`
    for that log's first undecodable message and leaves the readings table unchanged.
    """
    spark = messages.sparkSession
    messages = subscribed(messages)
    validation_results = verdicts_table(spark, output)
    readings = readings_table(spark, output)
    validation_results.replace(validate_logs(messages))
    if (
        failure := validation_results.read()
        .filter("NOT passed")
        .orderBy(*LOG_KEYS)
        .select(*LOG_KEYS, "stop_seq", "reason")
        .first()
    ):
        raise UndecodableMessage(*failure)
    # A live topic may have received new messages since validation, so the load validates each message again.
    readings.replace(with_day(deduplicate_deliveries(decode_strictly(messages))))
    return readings.read()


def validate_strict_load(messages: DataFrame, output: str) -> DataFrame:
    """Attempt a strict load and return each log's validation result. Logs `UndecodableMessage` instead of raising it."""
    try:
        ingest_strictly(messages, output)
    except UndecodableMessage as error:
        logger.warning("Nothing was loaded. %s", error)
    return verdicts_table(messages.sparkSession, output).read()
