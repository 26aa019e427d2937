"""Topics for each sensor family, and their grouping into the energy and water utilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

PREFIX = "sensors."

ELECTRICAL = "electrical"
HVAC = "hvac"
MOTION = "motion"
THERMO = "thermo"
TOTAL_ENERGY = "totalenergy"
TOTAL_WATER = "totalwater"
WATER = "water"

SUBSCRIBED = (ELECTRICAL, HVAC, MOTION, THERMO, TOTAL_ENERGY, TOTAL_WATER, WATER)
METERS = (TOTAL_ENERGY, TOTAL_WATER)
ENERGY_DEVICES = (ELECTRICAL, HVAC)
DEVICES = (ELECTRICAL, HVAC, WATER)
PERIODIC = (ELECTRICAL, HVAC, THERMO, WATER)
# Sensors whose values vary continuously. Water is excluded because it stays at zero for hours.
VARYING = (ELECTRICAL, HVAC, THERMO)

# Allowed lateness in days, counted from the end of the reading's day. Other topics default to zero.
LATENESS_DAYS = {WATER: 3}

# Sensors that have their own series. Other topics are stored at topic level, regardless of sensor name.
ENERGY_SENSORS = {ELECTRICAL: ("MiAC1", "MiAC2"), HVAC: ("HVAC1", "HVAC2")}
THERMOMETERS = {THERMO: ("TH1", "TH2")}
# Maps a sensor name without its trailing digits to its family, for lines that have no topic.
FAMILY_BY_SENSOR_PREFIX = {
    "MiAC": ELECTRICAL,
    "HVAC": HVAC,
    "TH": THERMO,
    "Mov": MOTION,
    "W": WATER,
    "Etot": TOTAL_ENERGY,
    "Wtot": TOTAL_WATER,
}


@dataclass(frozen=True)
class Utility:
    """A utility with one topic for its cumulative main meters and others for the downstream devices."""

    name: str
    meter_topic: str
    device_topics: tuple[str, ...]

    @property
    def topics(self) -> tuple[str, ...]:
        return (self.meter_topic, *self.device_topics)


UTILITIES = (
    Utility("energy", TOTAL_ENERGY, ENERGY_DEVICES),
    Utility("water", TOTAL_WATER, (WATER,)),
)


def full_names(families: Sequence[str] = SUBSCRIBED) -> list[str]:
    """Return the fully qualified topic name for each sensor family."""
    return [PREFIX + family for family in families]
