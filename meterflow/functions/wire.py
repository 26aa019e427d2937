"""Parse and serialize readings in the wire format, such as ``('TH2', '2024-04-09 06:30', 21.375)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import (
    MINUTE,
    day_start,
    floor_div,
    micros,
    micros_into_day,
    utc_day,
    utc_hour,
)
from meterflow.functions.values import is_finite

# Strict grammar shared by gateways and consumers.
NAME_PATTERN = r"[A-Za-z0-9_]+"
TUPLE_PATTERN = rf"\('{NAME_PATTERN}', '[0-9 :-]+', [0-9.-]+\)"
MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
# Lenient grammar for non-conforming gateways: irregular spacing, unpadded fields, a T or seconds in the timestamp, and
# numbers with an exponent or a NumPy wrapper. Captures the name, the five timestamp fields and the number.
LENIENT_TUPLE_PATTERN = (
    rf"\( *'({NAME_PATTERN})' *, *"
    r"' *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]+([0-9]{1,2}):([0-9]{1,2})(?::[0-9]{1,2})? *' *, *"
    r"(?:np\.[a-z0-9]+\()?([0-9.eE+-]+) *\)"
)
DECIMALS = 4
MAGNITUDE_LIMIT = 1e14
# Below this magnitude, the error from scaling a double by 10**DECIMALS is under the margin and cannot affect rounding.
SCALABLE_MAGNITUDE, TIE_MARGIN = 1e9, 0.01
# Topics whose integer values are serialized without a decimal point.
COUNTING_TOPICS = (topics.MOTION, topics.TOTAL_ENERGY, topics.TOTAL_WATER)


def extract_first_tuple(payload: Column | str) -> Column:
    """Extract the first tuple from a payload. Returns an empty string if there is no match or the payload is null."""
    return F.coalesce(F.regexp_extract(payload, TUPLE_PATTERN, 0), F.lit(""))


def extract_tuple_name(tuple_text: Column) -> Column:
    return F.substring_index(F.substring_index(tuple_text, "'", 2), "'", -1)


def extract_tuple_time(tuple_text: Column) -> Column:
    return F.substring_index(F.substring_index(tuple_text, "'", 4), "'", -1)


def extract_tuple_number(tuple_text: Column) -> Column:
    """Extract the tuple's number as a double. Returns infinity on overflow and null if it is not a valid decimal."""
    return F.substring_index(F.substring_index(tuple_text, " ", -1), ")", 1).try_cast(
        "double"
    )


def parse_utc_minute(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm as a UTC timestamp. Returns null if it is invalid or any field is not zero-padded."""
    # Casting to a timestamp would require a time zone in the string, which Spark would resolve for every row.
    hour, minute = (F.substring(text, start, 2).cast("long") for start in (12, 15))
    midnight = F.unix_micros(day_start(F.substring(text, 1, 10).try_cast("date")))
    ts = F.timestamp_micros(midnight + (60 * hour + minute) * micros(MINUTE))
    return F.when(text.rlike(MINUTE_PATTERN), ts)


def parse_reading_lenient(payload: Column | str) -> Column:
    """Leniently parse the first tuple into (sensor, ts, value). Returns null for no match or a non-finite value.

    Seconds are dropped, and out-of-range fields roll over: 24:00 becomes the next midnight, 31 April becomes 1 May.
    """
    name, *time_fields, number = (
        F.regexp_extract(payload, LENIENT_TUPLE_PATTERN, group) for group in range(1, 8)
    )
    year, month, day, hour, minute = (field.try_cast("int") for field in time_fields)
    midnight = day_start(
        F.date_add(
            F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
        )
    )
    ts = F.timestamp_micros(
        F.unix_micros(midnight) + (60 * hour + minute).cast("long") * micros(MINUTE)
    )
    value = number.try_cast("double")
    return F.when(
        is_finite(value),
        F.struct(name.alias("sensor"), ts.alias("ts"), value.alias("value")),
    )


def is_valid_name(sensor: Column) -> Column:
    return sensor.rlike(rf"\A{NAME_PATTERN}\z")


def format_utc_minute(ts: Column) -> Column:
    """Format `ts` as yyyy-MM-dd HH:mm in UTC."""
    hour = utc_hour(ts).cast("string")
    minute = (floor_div(micros_into_day(ts), micros(MINUTE)) % 60).cast("string")
    return F.concat(
        utc_day(ts).cast("string"),
        F.lit(" "),
        F.lpad(hour, 2, "0"),
        F.lit(":"),
        F.lpad(minute, 2, "0"),
    )


def format_number(value: Column, omit_zero_fraction: Column) -> Column:
    """Format a value to at most four decimals, rounding half to even, with no exponent, trailing zeros or negative zero.

    Most values are rounded as doubles. Very large values and near-ties fall back to a high-precision decimal, which
    is slower but preserves every digit of the double's shortest representation, so they are also rounded only once.
    """
    scaled = value * 10**DECIMALS
    use_fast_path = (F.abs(value) < SCALABLE_MAGNITUDE) & (
        F.abs(scaled - F.rint(scaled)) < 0.5 - TIE_MARGIN
    )
    scaled_int = F.abs(F.rint(scaled)).try_cast("long")
    fast_path_text = F.concat(
        F.when(scaled < -0.5, "-").otherwise(""),
        F.call_function("div", scaled_int, F.lit(10**DECIMALS)).cast("string"),
        F.lit("."),
        F.lpad((scaled_int % 10**DECIMALS).cast("string"), DECIMALS, "0"),
    )
    formatted = F.when(use_fast_path, fast_path_text).otherwise(
        F.bround(value.cast("decimal(38,23)"), DECIMALS).cast("string")
    )
    trimmed = F.rtrim(F.rtrim(formatted, F.lit("0")), F.lit("."))
    return F.when(omit_zero_fraction | trimmed.contains("."), trimmed).otherwise(
        F.concat(trimmed, F.lit(".0"))
    )


def format_payload(topic: Column, sensor: Column, ts: Column, value: Column) -> Column:
    number = format_number(value, topic.isin(*COUNTING_TOPICS))
    return F.concat(
        F.lit("('"),
        sensor,
        F.lit("', '"),
        format_utc_minute(ts),
        F.lit("', "),
        number,
        F.lit(")"),
    )
