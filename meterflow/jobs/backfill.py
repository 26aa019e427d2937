"""Recompute daily sums and means from historical readings and upsert them into a live store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.readings import SENSOR_KEYS, filter_valid_readings
from meterflow.operators.rollups import aggregate_daily
from meterflow.operators.series import (
    build_daily_points,
    route_readings,
    sum_contributions,
)
from meterflow.sources.catalog import MEAN, SUM, Catalog
from meterflow.sources.series_store import POINT_KEYS, SeriesStore


def backfill(readings: DataFrame, catalog: Catalog, store: SeriesStore) -> DataFrame:
    """Upsert the daily sums and means of all valid readings, including late arrivals. Other points are unchanged.

    Returns the store's points with their `old_value` and an `action`: inserted, replaced or kept.
    """
    old_points = store.read().select(
        *POINT_KEYS,
        F.col("value").alias("old_value"),
        F.col("writes").alias("old_writes"),
    )
    daily_totals = aggregate_daily(
        filter_valid_readings(readings),
        SENSOR_KEYS,
        total=F.sum("value"),
        readings=F.count("*"),
    )
    store.upsert(
        build_daily_points(
            sum_contributions(
                route_readings(daily_totals, catalog.derived_by(SUM, MEAN))
            )
        ),
        origin="backfill",
    )
    action = (
        F.when(F.col("old_writes").isNull(), "inserted")
        .when(F.col("writes") > F.col("old_writes"), "replaced")
        .otherwise("kept")
    )
    return (
        store.read()
        .join(old_points, list(POINT_KEYS), "left")
        .select(*POINT_KEYS, "value", "old_value", action.alias("action"))
    )
