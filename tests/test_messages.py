"""Tests for message encoding and decoding. The corrupt payloads are synthetic."""

import math
import random
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterflow.operators import messages
from meterflow.sources import feeds, inputs
from tests.helpers import (
    at,
    make_df,
    make_log,
    march,
    make_readings_df,
    collect_rows,
    settings,
)

HALF_PAST = march(1, "08:30")
VALID_PAYLOADS = {
    "('W1', '2024-03-01 08:30', 0.25)": ("W1", HALF_PAST, 0.25),
    "('Mov1', '2024-03-01 08:30', 1)": ("Mov1", HALF_PAST, 1.0),
    "x\n('TH1', '2024-03-01 08:30', -3.5) y": ("TH1", HALF_PAST, -3.5),
    "('a_1', '2024-02-29 00:00', 5.)": ("a_1", at("2024-02-29"), 5.0),
    "('W1', '1969-12-31 23:59', -.5)": ("W1", at("1969-12-31 23:59"), -0.5),
    "('W1', '2024-03-01 08:30', 007)('W2', '2024-03-01 08:30', 8)": (
        "W1",
        HALF_PAST,
        7.0,
    ),
    "('" * 15_000 + "('W1', '2024-03-01 08:30', 2)": ("W1", HALF_PAST, 2.0),
    "('W1', '2024-03-01 08:30', 1e-05) ('W2', '2024-03-01 08:30', 3)": (
        "W2",
        HALF_PAST,
        3.0,
    ),
}
CORRUPT_PAYLOADS = {
    None: "no_match",
    "": "no_match",
    "('W1', '2024-03-01 08:30', 1e-05)": "no_match",
    "('W1', '2024-03-01 08:30', nan)": "no_match",
    "('W1','2024-03-01 08:30',1.0)": "no_match",
    "('W-1', '2024-03-01 08:30', 1.0)": "no_match",
    "('Wä', '2024-03-01 08:30', 1.0)": "no_match",
    "('W1', '2024-03-01', 1.0)": "bad_time",
    "('W1', '2024-02-30 08:30', 1.2.3)": "bad_time",
    "('W1', '2024-03-01 24:00', 1.0)": "bad_time",
    "('W1', '2024-03-01 08:30:45', 1.0)": "bad_time",
    "('W1', '2024-3-1 8:30', 1.0) ('W1', '2024-03-01 08:30', 1.0)": "bad_time",
    "('W1', '2024-03-01 08:30', 1.2.3)": "bad_value",
    "('W1', '2024-03-01 08:30', .)": "bad_value",
    f"('W1', '2024-03-01 08:30', {'9' * 400})": "bad_value",
}
REPAIRABLE_PAYLOADS = {
    "('W1','2024-03-01 08:30',1e-05)": ("W1", HALF_PAST, 0.00001),
    "('W1', '2024-3-1 8:30 ', np.float64(0.5))": ("W1", HALF_PAST, 0.5),
    "('W1', '2024-03-01T08:30:45', 2)": ("W1", HALF_PAST, 2.0),
    "('W1', '2024-02-30 08:30', 3)": ("W1", HALF_PAST, 3.0),
    "('W1', '2023-14-29 24:00', 4)": ("W1", march(1), 4.0),
    "('W1', '--', -)('W2', '2024-03-01 08:30', 5)": ("W2", HALF_PAST, 5.0),
}


def _make_messages_df(spark, payloads):
    rows = [
        (1, "sensors.water", seq, payload, HALF_PAST)
        for seq, payload in enumerate(payloads)
    ]
    return make_df(spark, inputs.MESSAGES_SCHEMA, rows)


def test_decodes_first_matching_tuple(spark):
    readings = messages.select_decoded_readings(
        messages.decode(_make_messages_df(spark, VALID_PAYLOADS))
    )
    assert collect_rows(readings) == [
        (1, "water", seq, *reading)
        for seq, reading in enumerate(VALID_PAYLOADS.values())
    ]


def test_undecodable_messages_keep_payload_and_report_first_error(spark):
    undecodable_df = messages.undecodable(
        messages.decode(_make_messages_df(spark, CORRUPT_PAYLOADS))
    )
    assert [row[3:5] for row in collect_rows(undecodable_df)] == list(
        CORRUPT_PAYLOADS.items()
    )


def test_repair_recovers_repairable_messages_and_leaves_others_unchanged(spark):
    unrepairable = [
        None,
        "('W1', '2024-03-01', 1.0)",
        "('W1', '2024-03-01 08:30', 1e999)",
        "('W1', '2024-03-01 08:30', 1",
    ]
    parseable = VALID_PAYLOADS | REPAIRABLE_PAYLOADS
    repaired_df = messages.repair(
        messages.decode(_make_messages_df(spark, [*parseable, *unrepairable]))
    )
    assert [
        row[3:] for row in collect_rows(messages.select_decoded_readings(repaired_df))
    ] == list(parseable.values())
    assert [
        row[3] for row in collect_rows(messages.undecodable(repaired_df))
    ] == unrepairable


def test_text_log_preserves_line_order_across_splits(spark, tmp_path):
    lines = [f"('W1', '2024-03-01 08:30', {number})" for number in range(2000)]
    (partition_dir := tmp_path / "site_id=7" / "topic=sensors.water").mkdir(
        parents=True
    )
    (partition_dir / "capture.txt").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = collect_rows(
            feeds.read_message_log(spark, str(tmp_path), file_format="text")
        )
    assert [row[3] for row in rows] == lines
    assert {row[:2] for row in rows} == {(7, "sensors.water")}
    assert len({row[2] for row in rows}) == len(lines)


def test_rotated_files_are_read_as_one_log_in_numeric_order(spark, tmp_path):
    (partition_dir := tmp_path / "site_id=7" / "topic=sensors.water").mkdir(
        parents=True
    )
    for number in (9, 10):
        (partition_dir / f"out.{number}").write_text(
            f"first of {number}\n\nlast of {number}\n"
        )
    lines = ["first of 9", "", "last of 9", "first of 10", "", "last of 10"]
    log_df = feeds.read_message_log(spark, str(tmp_path), file_format="text")
    assert collect_rows(log_df, "seq", "payload") == list(enumerate(lines, 1))


def test_repair_rejects_timestamps_after_arrival_time(spark):
    payloads = [
        "('W1', '2024-02-30 08:30', 1)",
        "('W1', '2024-02-30 08:31', 2)",
        "('W1', '2024-03-32 08:30', 3)",
    ]
    repaired_df = messages.repair(messages.decode(_make_messages_df(spark, payloads)))
    assert collect_rows(repaired_df, "seq", "reason") == [
        (0, None),
        (1, "bad_time"),
        (2, "bad_time"),
    ]


def test_strict_decoding_raises_error_identifying_invalid_message(spark):
    with pytest.raises(
        PySparkException,
        match=f"site 1, topic sensors.water, seq {len(VALID_PAYLOADS)}: no_match",
    ):
        messages.decode_strictly(
            _make_messages_df(spark, [*VALID_PAYLOADS, None])
        ).collect()


def _format_number(value: float, omit_zero_fraction: bool) -> str:
    rounded = Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN) + 0
    text = f"{rounded:f}".rstrip("0").rstrip(".")
    return text if omit_zero_fraction or "." in text else f"{text}.0"


def test_values_are_rounded_half_even_and_round_trip(spark):
    rng = random.Random(5)
    values = [
        0.0,
        -0.0,
        -1e-9,
        5e-324,
        0.0001,
        0.00005,
        0.00015,
        100.0,
        12_480_000.0,
        2.675,
        math.nextafter(1e14, 0),
    ]
    values += [
        float(f"{rng.randrange(10 ** rng.randrange(12))}.{rng.randrange(10_000):04d}5")
        for _ in range(2000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 15) for _ in range(2000)]
    values += [
        -0.00004,
        -0.00006,
        0.99996,
        -9.99996,
        999_999_999.99994,
        999_999_999.99996,
        1e9,
    ]
    values += [
        float(f"{rng.randrange(10**9)}.{rng.randrange(10_000):04d}{near_tie}")
        for near_tie in range(4850, 5150)
    ]
    for topic, omit_zero_fraction in (("water", False), ("totalwater", True)):
        readings = make_readings_df(
            spark,
            make_log(
                topic, "W1", [(at("1969-12-31 23:59:59.9"), value) for value in values]
            ),
        )
        encoded_df = messages.encode(readings)
        formatted_values = [
            _format_number(value, omit_zero_fraction) for value in values
        ]
        assert [row[-1] for row in collect_rows(encoded_df)] == [
            f"('W1', '1969-12-31 23:59', {text})" for text in formatted_values
        ]
        decoded_df = messages.decode_strictly(encoded_df)
        assert [row[3:] for row in collect_rows(decoded_df)] == [
            ("W1", at("1969-12-31 23:59"), float(text)) for text in formatted_values
        ]


def test_encode_excludes_readings_that_cannot_round_trip(spark):
    valid_row = make_log("water", "W1", [(HALF_PAST, 1.0)])[0]
    invalid_cases = [
        ({"topic": "airquality"}, "unknown_topic"),
        ({"sensor": "W1\n"}, "bad_name"),
        ({"sensor": ""}, "bad_name"),
        ({"sensor": None}, "bad_name"),
        ({"ts": None}, "no_time"),
        ({"value": None}, "bad_value"),
        ({"value": math.nan}, "bad_value"),
        ({"value": -1e14}, "bad_value"),
    ]
    readings = make_readings_df(
        spark,
        [
            valid_row | overrides | {"seq": seq}
            for seq, (overrides, _) in enumerate(invalid_cases)
        ],
    )
    assert messages.encode(readings).isEmpty()
    assert collect_rows(
        messages.find_unencodable_readings(readings), "seq", "reason"
    ) == list(enumerate(reason for _, reason in invalid_cases))


KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, offset long, timestamp timestamp"
)


def test_converts_kafka_records_to_messages(spark):
    records = [
        (b"12", b"text", "sensors.water", 5, HALF_PAST),
        (None, b"\xff", "sensors.hvac", 6, HALF_PAST),
    ]
    assert collect_rows(
        feeds.from_kafka_records(make_df(spark, KAFKA_RECORD_SCHEMA, records))
    ) == [
        (feeds.DEFAULT_SITE, "sensors.hvac", 6, "\N{REPLACEMENT CHARACTER}", HALF_PAST),
        (12, "sensors.water", 5, "text", HALF_PAST),
    ]


def test_record_with_invalid_key_is_quarantined_and_not_repaired(spark):
    keys = [b"north", b"", b" 12", b"1.0", b"\xff", b"9" * 20]
    records = [
        (key, next(iter(VALID_PAYLOADS)).encode(), "sensors.water", seq, HALF_PAST)
        for seq, key in enumerate(keys)
    ]
    decoded_df = messages.repair(
        messages.decode(
            feeds.from_kafka_records(make_df(spark, KAFKA_RECORD_SCHEMA, records))
        )
    )
    assert collect_rows(messages.undecodable(decoded_df), "site_id", "reason") == [
        (None, "bad_key")
    ] * len(keys)


def test_message_resent_at_new_offset_keeps_seq(spark):
    sent_df = feeds.to_kafka_records(_make_messages_df(spark, ["a", "b"]))
    records = sent_df.union(sent_df).withColumns(
        {"offset": F.monotonically_increasing_id(), "timestamp": F.lit(HALF_PAST)}
    )
    assert collect_rows(
        feeds.from_kafka_records(records).distinct(), "seq", "payload"
    ) == [(0, "a"), (1, "b")]


def test_converts_messages_to_ordered_kafka_records_keyed_by_site(spark):
    shuffled_df = _make_messages_df(
        spark, [str(number) for number in range(50)]
    ).repartition(4)
    records = feeds.to_kafka_records(shuffled_df).collect()
    assert [record[:3] for record in records] == [
        ("sensors.water", "1", str(number)) for number in range(50)
    ]


def test_kafka_options_use_earliest_offset_and_default_parallelism(spark):
    assert feeds.build_kafka_options(
        spark, "kafka://a:9092,b:9092", ["water", "hvac"], **{"kafka.group.id": "g"}
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "sensors.water,sensors.hvac",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "kafka.group.id": "g",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
