import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions.kernels import (
    simplify_polyline,
    outline,
    assign_vertex_roles,
    find_redundant_boundary_roles,
)
from meterflow.jobs.maintenance import write_downsampled_archive
from meterflow.operators.skew import HOT_ROWS_SETTING
from meterflow.sources import inputs
from tests import helpers
from tests.helpers import make_df, march, collect_rows
from tests.odd_tables import MINUTE


def _max_interpolation_error(times, values, retained):
    return np.abs(np.interp(times, times[retained], values[retained]) - values).max()


def _brute_force_min_points(times, values, tolerance):
    min_points = [1]
    for end in range(1, len(times)):
        spans = (slice(start, end + 1) for start in range(end))
        valid_spans = (
            span
            for span in spans
            if _max_interpolation_error(times[span], values[span], [0, -1]) <= tolerance
        )
        min_points.append(1 + min(min_points[span.start] for span in valid_spans))
    return min_points[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(-6, 6)), min_size=1, max_size=40)
)
def test_simplify_polyline_keeps_minimum_number_of_points(steps):
    times = np.cumsum([step for step, _ in steps])
    values = np.array([value / 4 for _, value in steps])
    tolerance = 0.5 + 1e-9
    keep_mask = simplify_polyline(times, values, tolerance)
    assert (
        keep_mask[0]
        and keep_mask[-1]
        and _max_interpolation_error(times, values, keep_mask) <= tolerance
    )
    assert keep_mask.sum() == _brute_force_min_points(times, values, tolerance)


def test_long_linear_series_keeps_only_endpoints():
    times = np.arange(30_000)
    assert simplify_polyline(times, times / 100, 0.5).sum() == 2


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3), min_size=2, max_size=120),
    st.integers(1, 30),
    st.integers(1, 9),
)
def test_points_dropped_at_chunk_boundaries_interpolate_within_tolerance(
    steps, chunk_size, roughness
):
    times = np.arange(len(steps))
    values = np.cumsum(steps) * roughness / 32
    chunks = [
        slice(start, start + chunk_size) for start in range(0, len(steps), chunk_size)
    ]
    roles = [
        assign_vertex_roles(simplify_polyline(times[chunk], values[chunk], 0.5))
        for chunk in chunks
    ]
    redundant_roles = find_redundant_boundary_roles(
        [
            outline(times[chunk], values[chunk], chunk_roles)
            for chunk, chunk_roles in zip(chunks, roles)
        ],
        0.5,
    )
    keep_mask = (
        np.concatenate(
            [
                chunk_roles & ~redundant
                for chunk_roles, redundant in zip(roles, redundant_roles)
            ]
        )
        != 0
    )
    assert (
        keep_mask[0]
        and keep_mask[-1]
        and _max_interpolation_error(times, values, keep_mask) <= 0.500001
    )


@pytest.mark.parametrize("hot_rows", [10**7, 50_000])
def test_long_constant_and_linear_series_keep_only_endpoints_regardless_of_chunking(
    spark, tmp_path, hot_rows
):
    minute = F.col("id") % 300_000
    writes_df = spark.range(600_000).select(
        (F.col("id") / 300_000).cast("long").alias("site_id"),
        F.lit("raw").alias("tier"),
        F.lit("root.raw.thermo.TH1.value").alias("path"),
        F.timestamp_seconds(1_700_000_000 + 60 * minute).alias("ts"),
        F.when(F.col("id") < 300_000, 20.0)
        .otherwise(12 + minute / 15_000)
        .alias("value"),
        F.lit(1).alias("batch_id"),
        minute.alias("seq"),
    )
    with helpers.settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        flagged_df = write_downsampled_archive(writes_df, str(tmp_path))
    counts_df = flagged_df.groupBy("site_id").agg(
        F.count("*").alias("points"), F.count_if("kept").alias("kept")
    )
    assert collect_rows(counts_df) == [(0, 300_000, 2), (1, 300_000, 2)]


def test_archive_reconstructs_all_current_finite_points_within_tolerance(
    spark, tmp_path, either_plan
):
    def make_write(series, minute, value, batch_id=1):
        return (
            1,
            "raw",
            f"root.raw.{series}.value",
            march(1) + minute * MINUTE,
            value,
            batch_id,
            minute,
            march(2),
        )

    sine_wave = [
        make_write("thermo.TH1", minute, 20 + 3 * math.sin(minute / 4))
        for minute in range(200)
    ]
    conflicting_writes = [
        make_write("thermo.TH1", 7, 99.0, batch_id=0),
        make_write("thermo.TH1", 199, math.nan, batch_id=2),
    ]
    other_series = [make_write("thermo.TH2", 0, 21.0), make_write("water.W1", 0, 1.0)]
    flagged_df = write_downsampled_archive(
        make_df(
            spark,
            inputs.WRITES_SCHEMA,
            sine_wave + sine_wave[:9] + conflicting_writes + other_series,
        ),
        str(tmp_path),
    )

    *th1_rows, th2_row = collect_rows(flagged_df, "path", "ts", "value", "kept")
    assert th2_row == ("root.raw.thermo.TH2.value", march(1), 21, True)
    times = np.arange(199)
    values = np.array([row[2] for row in th1_rows])
    keep_mask = np.array([row[3] for row in th1_rows])
    assert values.tolist() == [row[4] for row in sine_wave[:199]]
    assert (
        keep_mask[0]
        and keep_mask[-1]
        and _max_interpolation_error(times, values, keep_mask) <= 0.500001
    )
    assert keep_mask.sum() <= 2 * _brute_force_min_points(times, values, 0.5)
    assert spark.read.parquet(str(tmp_path)).count() == keep_mask.sum() + 1
