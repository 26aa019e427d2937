"""Derive the points of the declared series from readings.

A single join with the catalog's routes feeds all series of a derivation, so the number of passes over the
readings does not grow with the number of series. The batch rebuild and the streaming job share these steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import day_start, utc_day
from meterflow.operators.lateness import (
    days_behind_watermark,
    aggregate_by_lateness,
    with_watermark,
)
from meterflow.operators.meters import with_difference
from meterflow.operators.readings import LOG_KEYS, ArrivalOrder, truncate_to_day
from meterflow.session import materialize
from meterflow.sources.catalog import BALANCE, COPY, DIFF, LATE, MEAN, SUM, Catalog
from meterflow.sources.series_store import repartition_for_write

POINT_COLUMNS = ("site_id", "tier", "path", "ts", "value")
DAILY_DERIVATIONS = (SUM, MEAN, BALANCE)
DAILY_TOTAL_KEYS = ("site_id", "tier", "path", "derivation", "lateness_days")


def filter_catalog_topics(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep readings from the catalog's source topics."""
    return readings.filter(F.col("topic").isin(catalog.topics))


def route_readings(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Join readings to the catalog's routes, producing one row per reading and target series."""
    routed = catalog.with_routes(filter_catalog_topics(readings, catalog))
    return routed.filter(
        F.col("only_sensor").isNull() | (F.col("only_sensor") == F.col("sensor"))
    )


def deduplicate_points(*routed_dfs: DataFrame, size: float = 0) -> DataFrame:
    """Deduplicate routed readings to one point per series and timestamp, keeping the last to arrive.

    Pass `size`, if known, to get the result partitioned for writing to the store. Only do so if no point is a hot key.
    """
    candidates = reduce(
        DataFrame.unionByName, (df.select(*POINT_COLUMNS, "seq") for df in routed_dfs)
    )
    keys = "site_id", "tier", "path", "ts"
    grouped = (
        repartition_for_write(candidates, size).groupBy(*keys, "day")
        if size
        else candidates.groupBy(*keys)
    )
    return grouped.agg(
        F.max_by("value", F.zeroifnull("seq")).alias("value"), F.max("seq").alias("seq")
    ).drop("day")


def copies(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Route every reading, regardless of lateness, to the series that store it at its original timestamp."""
    return route_readings(readings, catalog.derived_by(COPY))


def differences(
    readings: DataFrame, arrival_order: ArrivalOrder, catalog: Catalog
) -> DataFrame:
    """Route each meter reading with its value replaced by the difference from the previous reading."""
    diff_catalog = catalog.derived_by(DIFF)
    diffs = with_difference(
        filter_catalog_topics(readings, diff_catalog), arrival_order.refined("sensor")
    )
    return route_readings(diffs.withColumn("value", F.col("diff")), diff_catalog)


def route_rejected_readings(watermarked: DataFrame, catalog: Catalog) -> DataFrame:
    """Route readings that exceed the allowed lateness to their late-data series, with `ts` truncated to the day."""
    return truncate_to_day(
        route_readings(watermarked, catalog.derived_by(LATE)).filter(
            days_behind_watermark() > F.col("lateness_days")
        )
    )


def allowed_lateness_days() -> Column:
    """Return a series' allowed lateness in days. It is always zero for a balance, so nothing is subtracted twice."""
    return F.when(F.col("derivation") == BALANCE, 0).otherwise(F.col("lateness_days"))


def compute_contributions(partials: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each `aggregate_by_lateness` row's contribution to the daily sums, means and balances that allow its lateness."""
    accepted = route_readings(partials, catalog.derived_by(*DAILY_DERIVATIONS)).filter(
        F.col("days_late") <= allowed_lateness_days()
    )
    return accepted.select(
        *DAILY_TOTAL_KEYS,
        "day",
        (F.col("sign") * F.col("total")).alias("total"),
        "readings",
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the output of `compute_contributions` into one signed `total` and `readings` count per series and day."""
    return contributions.groupBy(*DAILY_TOTAL_KEYS, "day").agg(
        F.sum("total").alias("total"), F.sum("readings").alias("readings")
    )


def build_daily_points(daily_totals: DataFrame) -> DataFrame:
    """Convert each daily total to a point at the start of its day. It has no single source message, so its seq is null."""
    value = F.when(
        F.col("derivation") == MEAN, F.col("total") / F.col("readings")
    ).otherwise(F.col("total"))
    points = daily_totals.withColumns(
        {"ts": day_start("day"), "value": value, "seq": F.lit(None)}
    )
    return points.select(*POINT_COLUMNS, "seq")


def get_first_open_days(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the slowest input topic's current day as `open_day`, per site and daily series. No row if any input has no data."""
    watermarks = readings.groupBy(*LOG_KEYS).agg(F.max("ts").alias("ts"))
    input_watermarks = catalog.derived_by(*DAILY_DERIVATIONS).with_routes(watermarks)
    min_watermarks = input_watermarks.groupBy("site_id", "path", "inputs").agg(
        F.min("ts").alias("ts"), F.count("*").alias("heard")
    )
    return min_watermarks.filter(F.col("heard") == F.col("inputs")).select(
        "site_id", "path", utc_day("ts").alias("open_day")
    )


def day_parts(readings: DataFrame, arrival_order: ArrivalOrder) -> DataFrame:
    """Compute all watermark-dependent aggregates: `aggregate_by_lateness` plus each group's last `value` and `seq`."""
    last_reading_exprs = F.max_by("value", "seq").alias("value"), F.max("seq").alias(
        "seq"
    )
    return aggregate_by_lateness(
        with_watermark(readings, arrival_order), *last_reading_exprs
    )


def build_per_reading_candidates(
    readings: DataFrame,
    arrival_order: ArrivalOrder,
    partials: DataFrame,
    catalog: Catalog,
) -> list[DataFrame]:
    """Build the candidate points derived from a single reading each. Rejected readings come from the `day_parts` output."""
    rejected = route_readings(partials, catalog.derived_by(LATE)).filter(
        "days_late > lateness_days"
    )
    routed_dfs = copies(readings, catalog), differences(
        readings, arrival_order, catalog
    )
    return [*routed_dfs, rejected.withColumn("ts", day_start("day"))]


def build_all_points(
    readings: DataFrame, catalog: Catalog, closed_only: bool = False
) -> DataFrame:
    """Build every declared series for every site from valid readings, which may include duplicate deliveries.

    With `closed_only`, a daily aggregate is emitted only once all its topics have advanced past that day, as in streaming.
    """
    arrival_order = ArrivalOrder(readings)
    partials = materialize(day_parts(readings, arrival_order), "day-parts")
    points = deduplicate_points(
        *build_per_reading_candidates(readings, arrival_order, partials, catalog)
    )
    daily_totals = sum_contributions(compute_contributions(partials, catalog))
    if closed_only:
        daily_totals = daily_totals.join(
            get_first_open_days(readings, catalog), ["site_id", "path"]
        ).filter("day < open_day")
    return points.unionByName(build_daily_points(daily_totals))
