"""Small input tables that cover the edge cases of every rule. All data is synthetic, including the corrupt payloads.

Values are multiples of 1/16, so that floating-point sums are exact in any order.
"""

import math
import random
from dataclasses import asdict
from datetime import timedelta

import pyarrow.parquet as pq

from meterflow.sources import inputs
from meterflow.sources.catalog import build_standard_catalog
from tests.helpers import make_arrow_table, at

MICROSECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "minutes", "hours", "days")
)
FIRST_DAY, DAYS = at("2024-03-20"), 13

# Site 9 is missing from this table, and site 8 has no readings.
SITES = [
    (1, "Campus", "North", "office", 100.0, "Europe/Berlin", 120, None),
    (2, 'Mill, "old"', "north ", "office", 50.0, "Asia/Kolkata", 0, 1),
    (3, None, None, None, None, None, None, 3),
    (4, "Depot", "North", "office", math.nan, "+02:00", 7, 5),
    (5, "Depot", "(all)", "plant", 0.0, "PST", 2000, 6),
    (6, "Yard", "", "plant", 25.0, "CET", -5, 4),
    (7, "Annex", "Süd", "office", 75.0, "America/St_Johns", 120, 4),
    (8, "Shed", "Süd", "plant", math.inf, "unknown", 60, 99),
]
SENSORS = {
    "electrical": ("MiAC1", "MiAC2"),
    "hvac": ("HVAC1", "HVAC2"),
    "thermo": ("TH1", "TH2"),
    "water": ("W1",),
    "motion": ("Mov1",),
    "airquality": ("CO2",),
    "totalenergy": ("Etot", "Etot2"),
    "totalwater": ("Wtot",),
}
SILENT_TOPICS = {
    (2, "hvac"),
    (3, "motion"),
    (4, "totalwater"),
    (5, "water"),
    (5, "thermo"),
    (6, "thermo"),
}
OUTAGE_DAYS = {
    1: {8},
    2: {3, 8},
    3: {8},
    4: {4, 8},
    5: {4, 8},
    6: {8},
    7: {4, 8},
    9: {8},
}
FIRST_SEQ = {1: 2**62, 2: -500}
EDGE_CASE_NAMES = (None, "", "W1\n", " TH1", "miac1", "HVAC1_Süd", "x" * 300)
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, -0.0, 0.0, -3.5, 4096.0)
CORRUPT_PAYLOADS = (
    None,
    "",
    "('W1', '2024-03-21 08:30', 0.2",
    "('W1', '2024-03-21 08:30', 1e-05)",
    "('W1','2024-03-21 08:30',1.0)",
    "('Wä', '2024-03-21 08:30', 1.0)",
    "('W1', '2024-03-21 08:30', ٣)",
    "('W1', '2024-02-30 08:30', 1.0) ('W1', '2024-03-21 08:30', 1.0)",
    "('W1', '2024-03-21 24:00', 1.0)",
    "('W1', '2024-3-21 8:30', 1.0)",
    "('W1', '2024-03-21 08:30 ', 6-2)",
    "('W1', '2024-03-21 08:30', 4.0.7)",
    "('W1', '2024-03-21 08:30', -)",
    "('W1', '2024-03-21 08:30', " + "9" * 400 + ")",
    "noise\n\"(' ('W1', '2024-03-21 08:30', 5.) ('W2', '2024-03-22 08:30', .5)",
)


def _value(rng: random.Random, topic: str, step: int, meter_total: float) -> float:
    if topic.startswith("total"):
        return meter_total
    if topic == "thermo":
        return (
            20.0
            if step % 40 < 8
            else rng.choice((11.5, 12, 25.5, 26, 27, 27.5, 28, 30.25, 35, 35.5))
        )
    if topic == "motion":
        return rng.choice((0, 1, 1, 1, 3))
    return rng.randrange(17) / 16 if topic == "water" else rng.randrange(160, 320) / 16


def _generate_measurements(rng: random.Random, site: int, topic: str, sensor: str):
    meter_total = 0.0
    interval = DAY if topic.startswith("total") else 2 * HOUR
    for step in range(DAYS * DAY // interval):
        ts = FIRST_DAY + step * interval
        increment = rng.choice((0, 1, 1, 1.25, 1.25, 4, 4)) * (
            256 if topic == "totalenergy" else 6
        )
        meter_total = increment if rng.random() < 0.05 else meter_total + increment
        if (ts - FIRST_DAY).days in OUTAGE_DAYS[site] or rng.random() < (
            0.7 if topic == "motion" else 0.05
        ):
            continue
        yield ts, float(_value(rng, topic, step, meter_total))
        if topic == "motion":
            yield ts + rng.choice(
                (
                    0 * MINUTE,
                    30 * MINUTE,
                    30 * MINUTE + MICROSECOND,
                    HOUR,
                    HOUR + MICROSECOND,
                )
            ), 1.0


def _generate_log(rng: random.Random, site: int, topic: str) -> list[dict]:
    rows = []
    for sensor in SENSORS[topic]:
        for ts, value in _generate_measurements(rng, site, topic, sensor):
            row = {
                "site_id": site,
                "topic": topic,
                "sensor": sensor,
                "ts": ts,
                "value": value,
                "received_at": ts,
            }
            faults = (
                {"sensor": rng.choice(EDGE_CASE_NAMES)},
                {"value": rng.choice(EDGE_CASE_VALUES)},
                {
                    "ts": rng.choice(
                        (
                            None,
                            at("1969-12-31 23:59:59.5"),
                            ts - MICROSECOND,
                            ts + 7 * MINUTE,
                            ts + HOUR,
                        )
                    )
                },
                {"ts": ts + DAY} if site in (3, 9) else {},
                {
                    "received_at": ts
                    + rng.choice((DAY, 3 * DAY, 3 * DAY + MICROSECOND, 4 * DAY))
                },
            )
            rows.append(row | rng.choice(faults) if rng.random() < 0.15 else row)
            if rng.random() < 0.05:
                delay = rng.choice((0 * DAY, DAY, DAY + MICROSECOND))
                rows.append(
                    row
                    | {
                        "received_at": ts + delay,
                        "value": value + rng.choice((0, 0, 1)),
                    }
                )

    # Add jitter so that seq order only approximates arrival order.
    rows.sort(key=lambda row: row["received_at"] + rng.randrange(4) * HOUR)
    seq = FIRST_SEQ.get(site, 0)
    for row in rows:
        row["seq"] = seq = seq + rng.randrange(1, 2000 // len(rows) + 2)
    return rows


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    messages = []
    for reading in readings:
        formatted_ts = reading["ts"] and f"{reading['ts']:%Y-%m-%d %H:%M}"
        original_payload = str((reading["sensor"], formatted_ts, reading["value"]))
        payload = (
            rng.choice(CORRUPT_PAYLOADS)
            if reading["site_id"] != 7 and rng.random() < 0.03
            else original_payload
        )
        delivery_count = rng.choice((1,) * 20 + (2, 3))
        messages += [
            reading | {"topic": f"sensors.{reading['topic']}", "payload": payload}
        ] * delivery_count
    return messages


def _generate_writes(rng: random.Random) -> list[tuple]:
    paths = [series.path for series in build_standard_catalog().series]
    paths += ["root.raw.thermo.TH9.value", "root.raw.water.w1.value"]
    timestamps = [at("2024-04-03") + step * 3 * HOUR for step in range(24)]
    timestamps += [at("1969-12-31 23:00"), at("2024-04-04 23:59:59.999999")]
    writes = []
    for seq in rng.sample(range(10**6), 3000):
        path = rng.choice(paths)
        batch_id = rng.randrange(12)
        value = (
            rng.choice((math.nan, math.inf, -math.inf))
            if rng.random() < 0.05
            else rng.randrange(8) / 4
        )
        written_at = at("2024-04-03 20:00") + (batch_id ^ 1) * HOUR
        tier = path.split(".")[1]
        write = (
            rng.choice((1, 1, 2, 9)),
            tier,
            path,
            rng.choice(timestamps),
            value,
            batch_id,
            seq,
            written_at,
        )
        writes += [write] * rng.choice((1, 1, 1, 2))
    return writes


def _generate_inspections(rng: random.Random) -> list[tuple]:
    inspections = []
    for inspection_id in range(120):
        day = (
            None
            if inspection_id % 30 == 0
            else (FIRST_DAY + rng.randrange(-1, 5) * DAY).date()
        )
        utility = rng.choice(("energy", "water", "water", "Water", None))
        leak_found = rng.choice((True, False, False, None))
        inspections += [
            (inspection_id, rng.randrange(1, 11), utility, day, leak_found, None)
        ] * rng.choice((1, 1, 2))
    return inspections


def write_edge_case_tables(output_dir, seed: int = 1) -> None:
    rng = random.Random(seed)
    log_keys = [
        (site, topic)
        for site in OUTAGE_DAYS
        for topic in SENSORS
        if (site, topic) not in SILENT_TOPICS
    ]
    readings = [
        row for site, topic in log_keys for row in _generate_log(rng, site, topic)
    ]
    write_tables(
        output_dir,
        sensor_readings=rng.sample(readings, len(readings)),
        sensor_messages=_generate_messages(rng, readings),
        series_points=_generate_writes(rng),
        sites=SITES,
        leak_inspections=_generate_inspections(rng),
    )


def write_tables(output_dir, **rows_by_table) -> None:
    """Write all input tables. Omitted tables are empty, except series_catalog, which defaults to the standard catalog."""
    catalog = [
        asdict(series) | {"kind": "usage"} for series in build_standard_catalog().series
    ]
    rows_by_table = {"series_catalog": catalog, **rows_by_table}
    for name, schema in inputs.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            inputs.table_path(output_dir, name),
        )
