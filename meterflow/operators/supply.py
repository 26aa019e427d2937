"""Supply network analysis for buildings that are supplied through other buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import topics
from meterflow.functions.times import utc_day
from meterflow.operators.chains import resolve_chains
from meterflow.operators.readings import filter_valid_readings
from meterflow.session import materialize


def compute_subtree_usage(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each registered site's supply root, its own energy usage and the total for its subtree."""
    site_energy = (
        filter_valid_readings(readings, topics.ENERGY_DEVICES)
        .groupBy("site_id")
        .agg(F.sum("value").alias("energy"))
    )
    edges = sites.join(site_energy, "site_id", "left").select(
        F.col("site_id").alias("node"),
        F.col("fed_by_site_id").alias("parent"),
        F.zeroifnull("energy").alias("weight"),
    )
    edges = materialize(edges, "supply-links")
    return (
        resolve_chains(edges)
        .join(edges.select("node", F.col("weight").alias("own_wh")), "node")
        .select(
            F.col("node").alias("site_id"),
            F.col("root").alias("root_site_id"),
            F.col("depth").cast("int"),
            (F.col("members") - 1).alias("downstream_sites"),
            "own_wh",
            F.col("weight").alias("tree_wh"),
        )
    )


def find_outage_days(readings: DataFrame) -> DataFrame:
    """Find the days strictly between a site's first and last delivery that have no readings, valid or not."""
    # The collected set stays small because it has at most one entry per calendar day.
    site_activity = readings.groupBy("site_id").agg(
        utc_day(F.min("received_at")).alias("first_day"),
        utc_day(F.max("received_at")).alias("last_day"),
        F.collect_set(utc_day("ts")).alias("days"),
    )
    missing_days = F.array_except(
        F.sequence("first_day", "last_day"),
        F.concat("days", F.array("first_day", "last_day")),
    )
    return site_activity.select("site_id", F.explode(missing_days).alias("day"))


def find_outage_origins(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Trace each outage day of a registered site to the furthest upstream site in its chain of same-day outages."""
    edges = (
        find_outage_days(readings)
        .join(sites, "site_id")
        .select(
            F.struct("site_id", "day").alias("node"),
            F.struct(F.col("fed_by_site_id").alias("site_id"), "day").alias("parent"),
            F.lit(0.0).alias("weight"),
        )
    )
    return resolve_chains(materialize(edges, "outages")).selectExpr(
        "node.site_id",
        "node.day",
        "root.site_id AS origin_site_id",
        "CAST(depth AS int) AS hops",
    )
