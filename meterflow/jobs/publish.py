"""Producer job: encode typed readings as wire messages and publish them to their family's topic."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.messages import encode, find_unencodable_readings
from meterflow.operators.ordered import compute_range_bounds
from meterflow.operators.readings import LOG_KEYS, MESSAGE_KEYS, READING_SCHEMA
from meterflow.operators.skew import HotGroups, lookup
from meterflow.session import alongside, materialize, staged
from meterflow.sources.feeds import send_to_kafka
from meterflow.sources.tables import Table


def topics_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark,
        f"{output}/topics",
        "site_id long, topic string, seq long, payload string",
        ["topic"],
    )


def unpublishable_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, f"{output}/unpublishable", f"{READING_SCHEMA}, reason string")


def publish(
    readings: DataFrame, output: str, brokers: str | None = None, **options: str
) -> DataFrame:
    """Publish new readings, quarantine those that cannot be encoded, and return the full message log.

    If `brokers` (a kafka:// URI) is set, new messages are sent in batches using the client `options`, and each
    batch is appended to the topics table after it is sent. A failure between the two steps causes the next run to
    resend that batch; consumers can deduplicate on the seq in each record's header.
    """
    message_log = topics_table(readings.sparkSession, output)
    quarantine = unpublishable_table(readings.sparkSession, output)
    with alongside(
        readings.sparkSession,
        lambda: quarantine.append_missing(
            find_unencodable_readings(readings), MESSAGE_KEYS
        ),
    ):
        unpublished = _filter_unpublished(encode(readings), message_log)
        if brokers:
            _send_and_log(unpublished, message_log, brokers, options)
        else:
            message_log.append(unpublished)
    return message_log.read()


def _send_and_log(
    messages: DataFrame, message_log: Table, brokers: str, options: dict[str, str]
) -> None:
    with staged(messages, "outbox") as outbox:
        for batch in _iter_message_batches(outbox):
            send_to_kafka(batch, brokers, **options)
            message_log.append(batch)


def _iter_message_batches(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield all non-hot logs as one batch, then the hot logs in consecutive seq ranges that each fit in a task."""
    hot_groups = HotGroups.find(messages, LOG_KEYS)
    yield messages.filter(~hot_groups.holds_row)
    pending = messages.filter(hot_groups.holds_row)
    for bound in (
        compute_range_bounds(
            pending, F.col("seq"), math.ceil(hot_groups.rows / hot_groups.threshold)
        )
        if hot_groups
        else ()
    ):
        yield pending.filter(F.col("seq") <= bound)
        pending = messages.filter(hot_groups.holds_row & (F.col("seq") > bound))


def _filter_unpublished(messages: DataFrame, message_log: Table) -> DataFrame:
    """Return messages not yet in `message_log`, without shuffling history before each log's first incoming seq."""
    if not message_log.loads():
        return messages
    first_seqs = materialize(
        messages.groupBy(*LOG_KEYS).agg(F.min("seq").alias("first_seq")),
        "first-messages",
    )
    published_keys = lookup(
        message_log.read().select(*MESSAGE_KEYS), first_seqs, LOG_KEYS, "inner"
    ).filter("seq >= first_seq")
    return messages.join(published_keys, list(MESSAGE_KEYS), "left_anti")
