"""Downsample time series by dropping points that linear interpolation can reconstruct."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.kernels import (
    simplify_polyline,
    outline,
    assign_vertex_roles,
    find_redundant_boundary_roles,
)
from meterflow.operators.ordered import OrderedGroups
from meterflow.operators.skew import get_target_task_count
from meterflow.session import IterativeMaterializer

# Longer series are simplified in segments of this many points.
SEGMENT_POINTS = 32_768
_SEGMENT_KEYS = ["site_id", "path", "piece_start"]
_SEGMENT_SCHEMA = "site_id long, path string, piece_start long"


def mark_retained_points(
    points: DataFrame, ordered_groups: OrderedGroups, tolerance: float
) -> DataFrame:
    """Materialize `points`, flagging as `kept` a small subset that reconstructs the rest within `tolerance`.

    `points` has columns (site_id, path, ts, value), and `ordered_groups` orders each series by ts. Each segment is
    reduced to the fewest possible points, which is inherently sequential and so runs in Python. A second pass reads
    only an outline of a few dozen rows per segment and drops points that are redundant across segment boundaries.
    """

    def simplify_segment(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("micros")
        times = segment["micros"].to_numpy()
        values = segment["value"].to_numpy()
        roles = assign_vertex_roles(simplify_polyline(times, values, tolerance))
        outlines = [None] * len(segment)
        if segment["is_cut"].iloc[0]:
            outlines[0] = outline(times, values, roles).ravel()
        result = segment[["site_id", "path", "micros", "value"]]
        return result.assign(
            piece_start=times[0],
            role=roles,
            outline=pd.Series(outlines, segment.index, object),
        )

    def simplify_boundaries(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("piece_start")
        redundant_roles = find_redundant_boundary_roles(
            [flat_outline.reshape(-1, 4) for flat_outline in series["outline"]],
            tolerance,
        )
        return series[_SEGMENT_KEYS].assign(spared=redundant_roles)

    slice_window = Window.partitionBy(*ordered_groups.slice_keys).orderBy("ts")
    slice_size = F.count("*").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_number = F.row_number().over(slice_window)
    materializer = IterativeMaterializer("thinned")
    segments = materializer.store(
        ordered_groups.sliced(points)
        .repartition(
            get_target_task_count(points.sparkSession), *ordered_groups.slice_keys
        )
        .withColumns(
            {
                "piece": F.ceil(row_number / SEGMENT_POINTS),
                "is_cut": ordered_groups.is_sliced | (slice_size > SEGMENT_POINTS),
            }
        )
        .select(
            *ordered_groups.slice_keys,
            "piece",
            "is_cut",
            F.unix_micros("ts").alias("micros"),
            "value",
        )
        .groupBy(*ordered_groups.slice_keys, "piece")
        .applyInPandas(
            simplify_segment,
            f"{_SEGMENT_SCHEMA}, micros long, value double, role int, outline array<double>",
        )
    )
    outlines = segments.where(F.col("outline").isNotNull()).select(
        *_SEGMENT_KEYS, "outline"
    )
    if not outlines.isEmpty():
        boundaries = outlines.groupBy("site_id", "path").applyInPandas(
            simplify_boundaries, f"{_SEGMENT_SCHEMA}, spared int"
        )
        remaining_roles = F.col("role").bitwiseAND(
            F.bitwise_not(F.zeroifnull("spared"))
        )
        segments = materializer.store(
            segments.drop("outline")
            .join(boundaries, _SEGMENT_KEYS, "left")
            .withColumn("role", remaining_roles)
        )
    is_retained = (F.col("role") != 0).alias("kept")
    return segments.select(
        "site_id",
        "path",
        F.timestamp_micros("micros").alias("ts"),
        "value",
        is_retained,
    )
