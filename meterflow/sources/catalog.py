"""The series catalog: which series are stored for every site and how each is derived from the topics."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow import topics
from meterflow.operators.skew import get_broadcast_limit
from meterflow.sources.inputs import read_table

RAW, PROCESSED = "raw", "processed"
COPY = "copy"
DIFF = "diff"
SUM = "sum"
MEAN = "mean"
LATE = "late"
BALANCE = "balance"

# Up to this many routes are inlined in the query plan, saving a Spark job. Larger sets use a lookup join.
MAX_INLINE_ROUTES = 200

_ROUTE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "only_sensor": pa.string(),
        "tier": pa.string(),
        "path": pa.string(),
        "derivation": pa.string(),
        "lateness_days": pa.int32(),
        "sign": pa.float64(),
        "inputs": pa.int32(),
    }
)
_SERIES_SCHEMA = pa.schema(
    {name: pa.string() for name in ("path", "raw_path", "derivation", "unit")}
)


def series_path(tier: str, category: str, series: str) -> str:
    return f"root.{tier}.{category}.{series}.value"


@dataclass(frozen=True)
class Series:
    """A series definition. Its input is the readings on `topic`, filtered to `sensor` if set."""

    path: str
    tier: str
    category: str
    series: str
    topic: str
    sensor: str | None
    derivation: str
    minus_topics: tuple[str, ...]
    lateness_days: int
    unit: str | None

    @property
    def conventional_path(self) -> str:
        return series_path(self.tier, self.category, self.series)

    @property
    def raw_path(self) -> str:
        return series_path(RAW, self.category, self.series)


class Catalog:
    """Series configuration shared by all sites. Its size does not grow with the number of sites or over time."""

    def __init__(self, series: Iterable[Series]):
        self.series = tuple(series)

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> Catalog:
        cleaned_df = catalog_df.withColumn(
            "minus_topics", F.array_distinct(F.array_compact("minus_topics"))
        ).drop("kind")
        return cls(
            Series(**{**row.asDict(), "minus_topics": tuple(row.minus_topics)})
            for row in cleaned_df.collect()
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        return cls.from_table(read_table(spark, data_dir, "series_catalog"))

    def derived_by(self, *derivations: str) -> Catalog:
        return Catalog(
            series for series in self.series if series.derivation in derivations
        )

    def in_tier(self, tier: str) -> Catalog:
        return Catalog(series for series in self.series if series.tier == tier)

    @property
    def topics(self) -> list[str]:
        """The distinct input topics of all series, sorted."""
        return sorted(
            {
                topic
                for series in self.series
                for topic in (series.topic, *series.minus_topics)
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per series, with a broadcast hint if the table is small enough."""
        rows = [
            {name: getattr(series, name) for name in _SERIES_SCHEMA.names}
            for series in self.series
        ]
        return _create_lookup_df(spark, pa.Table.from_pylist(rows, _SERIES_SCHEMA))

    def with_routes(self, df: DataFrame) -> DataFrame:
        """Fan out each row to every series that consumes its `topic`, adding the route columns.

        `sign` is -1 for topics that a balance subtracts, and `inputs` is the number of routes into the series.
        """
        routes = self._routes()
        if len(routes) > MAX_INLINE_ROUTES:
            return df.join(_create_lookup_df(df.sparkSession, routes), "topic")
        routes_by_topic: dict[str, list[dict]] = {}
        for route in routes.to_pylist():
            routes_by_topic.setdefault(route.pop("topic"), []).append(route)
        route_type = from_arrow_schema(
            routes.drop_columns("topic").schema
        ).simpleString()
        route_map = F.from_json(
            F.lit(json.dumps(routes_by_topic)), f"map<string, array<{route_type}>>"
        )
        return df.select("*", F.inline(route_map[F.col("topic")]))

    def _routes(self) -> pa.Table:
        rows = []
        for series in self.series:
            minus_topics = series.minus_topics if series.derivation == BALANCE else ()
            inputs = [
                (series.topic, series.sensor, 1.0),
                *((topic, None, -1.0) for topic in minus_topics),
            ]
            rows += [
                {
                    **vars(series),
                    "topic": topic,
                    "only_sensor": sensor,
                    "sign": sign,
                    "inputs": len(inputs),
                }
                for topic, sensor, sign in inputs
            ]
        return pa.Table.from_pylist(rows, _ROUTE_SCHEMA)


def _create_lookup_df(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    lookup_df = spark.createDataFrame(arrow_table)
    # Spark rows use about twice as much memory as the Arrow equivalent.
    return (
        F.broadcast(lookup_df)
        if 2 * arrow_table.nbytes <= get_broadcast_limit(spark)
        else lookup_df
    )


# Standard sensors: category, series, topic, whether the sensor name must match, daily derivation, unit.
_STANDARD_SENSORS = (
    ("electrical", "MiAC1", topics.ELECTRICAL, True, SUM, "Wh"),
    ("electrical", "MiAC2", topics.ELECTRICAL, True, SUM, "Wh"),
    ("electrical", "HVAC1", topics.HVAC, True, SUM, "Wh"),
    ("electrical", "HVAC2", topics.HVAC, True, SUM, "Wh"),
    ("electrical", "Etot", topics.TOTAL_ENERGY, False, COPY, "Wh"),
    ("thermo", "TH1", topics.THERMO, True, MEAN, "°C"),
    ("thermo", "TH2", topics.THERMO, True, MEAN, "°C"),
    ("motion", "Mov1", topics.MOTION, False, SUM, None),
    ("water", "W1", topics.WATER, False, SUM, "litre"),
    ("water", "Wtot", topics.TOTAL_WATER, False, COPY, "litre"),
)
# Standard derived series: category, series, topic, derivation, subtracted topics, unit.
_STANDARD_DERIVED_SERIES = (
    ("electrical", "Ediff", topics.TOTAL_ENERGY, DIFF, (), "Wh"),
    ("electrical", "Eleak", topics.TOTAL_ENERGY, BALANCE, topics.ENERGY_DEVICES, "Wh"),
    ("water", "Wdiff", topics.TOTAL_WATER, DIFF, (), "litre"),
    ("water", "Wleak", topics.TOTAL_WATER, BALANCE, (topics.WATER,), "litre"),
    ("water", "Waterlate", topics.WATER, LATE, (), "litre"),
)


def build_standard_catalog() -> Catalog:
    """Build the catalog of 10 raw and 15 processed series for a standard building."""

    def build_series(
        tier, category, name, topic, sensor, derivation, minus_topics, unit
    ) -> Series:
        path = series_path(tier, category, name)
        lateness_days = topics.LATENESS_DAYS.get(topic, 0)
        return Series(
            path,
            tier,
            category,
            name,
            topic,
            sensor,
            derivation,
            minus_topics,
            lateness_days,
            unit,
        )

    sensor_series = [
        build_series(
            tier,
            category,
            name,
            topic,
            name if match_by_name else None,
            derivation,
            (),
            unit,
        )
        for category, name, topic, match_by_name, daily_derivation, unit in _STANDARD_SENSORS
        for tier, derivation in ((RAW, COPY), (PROCESSED, daily_derivation))
    ]
    derived_series = [
        build_series(
            PROCESSED, category, name, topic, None, derivation, minus_topics, unit
        )
        for category, name, topic, derivation, minus_topics, unit in _STANDARD_DERIVED_SERIES
    ]
    return Catalog(sensor_series + derived_series)
