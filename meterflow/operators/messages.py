"""Conversion between wire messages and typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions import wire
from meterflow.functions.times import utc_day
from meterflow.functions.values import is_finite
from meterflow.operators.readings import LOG_KEYS, MESSAGE_KEYS, READING_COLUMNS
from meterflow.operators.skew import lookup
from meterflow.session import materialize

BAD_KEY = "bad_key"
_ERROR_CONTEXT_COLUMNS = ("payload", "received_at")


def subscribed(
    messages: DataFrame, families: Sequence[str] = topics.SUBSCRIBED
) -> DataFrame:
    return messages.filter(F.col("topic").isin(topics.full_names(families)))


def decode(messages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Parse `sensor`, `ts` and `value` from the first tuple of each payload, or set a failure `reason`.

    The reasons, in order of precedence, are bad_key (no site), no_match, bad_time and bad_value. Only
    failed messages keep their payload and `received_at`, so the result is narrow enough to store and
    to shuffle. The columns in `carried` pass through.
    """
    if "received_at" not in messages.columns:
        messages = messages.withColumn("received_at", F.lit(None).cast("timestamp"))
    passthrough_columns = (*MESSAGE_KEYS, *_ERROR_CONTEXT_COLUMNS, *carried)
    # Exploding a single-element array stops the optimizer from inlining the parsing into every downstream filter.
    extracted = messages.select(
        *passthrough_columns,
        F.explode(F.array(wire.extract_first_tuple("payload"))).alias("found"),
    )
    extracted = extracted.withColumns(
        {
            "time": wire.extract_tuple_time(F.col("found")),
            "number": wire.extract_tuple_number(F.col("found")),
        }
    )
    fields = F.struct(
        wire.extract_tuple_name(F.col("found")).alias("sensor"),
        wire.parse_utc_minute(F.col("time")).alias("ts"),
        F.when(is_finite("number"), F.col("number")).alias("value"),
    )
    reason = (
        F.when(F.col("site_id").isNull(), BAD_KEY)
        .when(F.col("sensor") == "", "no_match")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("value").isNull(), "bad_value")
    )
    parsed = extracted.select(*passthrough_columns, F.inline(F.array(fields)))
    error_context = (
        F.when(reason.isNotNull(), F.col(name)).alias(name)
        for name in _ERROR_CONTEXT_COLUMNS
    )
    return parsed.select(
        *READING_COLUMNS, reason.alias("reason"), *error_context, *carried
    )


def repair(decoded: DataFrame) -> DataFrame:
    """Retry undecodable messages with a lenient parser, clearing `reason` for those that parse.

    Repairs are heuristic. One dated after the message's arrival is discarded, as it would close days early.
    """
    reparsed = decoded.withColumn(
        "repaired", F.explode(F.array(wire.parse_reading_lenient("payload")))
    )
    is_invalid = F.col("site_id").isNull() | (
        F.col("repaired.ts") > F.col("received_at")
    )
    validated = reparsed.withColumn(
        "repaired", F.when(is_invalid, None).otherwise(F.col("repaired"))
    )
    reading_fields = {
        name: F.coalesce(f"repaired.{name}", name) for name in ("sensor", "ts", "value")
    }
    error_fields = {
        name: F.when(F.col("repaired").isNull(), F.col(name))
        for name in ("reason", *_ERROR_CONTEXT_COLUMNS)
    }
    return validated.withColumns(reading_fields | error_fields).drop("repaired")


def strip_topic_prefix(messages: DataFrame) -> DataFrame:
    """Strip the prefix from the topic."""
    return messages.withColumn(
        "topic", F.substr("topic", F.lit(len(topics.PREFIX) + 1))
    )


def _to_readings(valid_messages: DataFrame) -> DataFrame:
    return strip_topic_prefix(valid_messages).select(*READING_COLUMNS)


def select_decoded_readings(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded readings, with the family as their topic. Duplicate deliveries are kept."""
    return _to_readings(decoded.filter(F.col("reason").isNull()))


def decode_strictly(messages: DataFrame) -> DataFrame:
    """Decode messages into readings. An undecodable one fails the job with an error naming its site, topic and seq."""
    error_message = F.format_string(
        "Undecodable message at site %d, topic %s, seq %d: %s", *MESSAGE_KEYS, "reason"
    )
    return _to_readings(
        decode(messages).filter(
            F.assert_true(F.col("reason").isNull(), error_message).isNull()
        )
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the distinct undecodable messages with their original payload and failure reason."""
    return (
        decoded.filter(F.col("reason").isNotNull())
        .select(*MESSAGE_KEYS, "payload", "reason", "received_at")
        .distinct()
    )


def find_first_undecodable(decoded: DataFrame) -> DataFrame:
    """Return the `seq` and `reason` of the first undecodable message in each log."""
    failures_by_log = decoded.filter(F.col("reason").isNotNull()).groupBy(*LOG_KEYS)
    return failures_by_log.agg(
        F.min("seq").alias("seq"), F.min_by("reason", "seq").alias("reason")
    )


def validate_logs(messages: DataFrame) -> DataFrame:
    """Report whether a strict consumer could decode each log in full, and if not, where and why it would fail."""
    failures = (
        decode(messages)
        .filter(F.col("reason").isNotNull())
        .select(*MESSAGE_KEYS, "reason")
        .distinct()
    )
    failure_summary = failures.groupBy(*LOG_KEYS).agg(
        F.count("*").alias("bad_messages"),
        F.min("seq").alias("stop_seq"),
        F.min_by("reason", "seq").alias("reason"),
    )
    passed = F.col("stop_seq").isNull()
    per_log = (
        lookup(
            messages.select(*MESSAGE_KEYS).distinct(),
            materialize(failure_summary, "stops"),
            LOG_KEYS,
        )
        .groupBy(*failure_summary.columns)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(passed | (F.col("seq") < F.col("stop_seq"))).alias("accepted"),
        )
    )
    return per_log.fillna({"bad_messages": 0}).select(
        *LOG_KEYS,
        "messages",
        "bad_messages",
        "stop_seq",
        "accepted",
        passed.alias("passed"),
        "reason",
    )


def _encoding_failure_reason() -> Column:
    """Return the reason a reading could not be decoded from its encoded message, or null if it could."""
    topic, sensor, ts, value = (
        F.col(name) for name in ("topic", "sensor", "ts", "value")
    )
    return (
        F.when(~topic.isin(*topics.SUBSCRIBED), "unknown_topic")
        .when(sensor.isNull() | ~wire.is_valid_name(sensor), "bad_name")
        .when(ts.isNull(), "no_time")
        .when(value.isNull() | (F.abs(value) >= wire.MAGNITUDE_LIMIT), "bad_value")
    )


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each encodable reading as a wire message addressed to its family's topic."""
    payload = wire.format_payload(
        *(F.col(name) for name in ("topic", "sensor", "ts", "value"))
    )
    topic = F.concat(F.lit(topics.PREFIX), "topic")
    return readings.filter(_encoding_failure_reason().isNull()).select(
        "site_id", topic.alias("topic"), "seq", payload.alias("payload")
    )


def find_unencodable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that `encode` drops, with the failure `reason`."""
    return readings.select(
        *READING_COLUMNS, _encoding_failure_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())


def compute_daily_traffic(messages: DataFrame) -> DataFrame:
    """Compute message volume per topic and arrival day. Only `deliveries` includes duplicates."""
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0))
    deduplicated = messages.groupBy(
        *MESSAGE_KEYS, utc_day("received_at").alias("day")
    ).agg(F.count("*").alias("deliveries"), F.max(payload_size).alias("size"))
    return deduplicated.groupBy(
        "topic", "day", F.col("topic").isin(topics.full_names()).alias("subscribed")
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_distinct("site_id").alias("sites"),
        F.count_if(F.col("size") == 0).alias("empty_messages"),
        F.sum("size").alias("payload_bytes"),
    )
