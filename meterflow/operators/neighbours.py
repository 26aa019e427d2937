"""Nearest neighbour search over site-day vectors, without an all-pairs comparison.

A k-d tree partitions the space into *cells* holding a bounded number of vectors. Each level is a DataFrame, so
the tree scales with the data. A vector is first matched within its home cell. The distance to the farthest of those
matches becomes the search radius, and every other cell within that radius is searched for closer matches.
Each cell probe costs a shuffled row, so cells are large, and a task prunes the regions of its cell that are out of range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterflow.functions.kernels import find_nearest_within_radius, split_into_boxes
from meterflow.operators.skew import lookup, get_target_task_count
from meterflow.session import IterativeMaterializer, materialize, staged

SITE_DAY_KEY = ("site_id", "day")
# Each tree level bisects a cell up to this many times, choosing split points from a sample of this size.
HALVINGS_PER_LEVEL = 6
SAMPLE_PER_CELL = 8_192
PROBES_PER_TASK = 20_000
_ROOT = 1


def find_nearest_at_other_sites(
    vectors: DataFrame,
    dimensions: int,
    k: int = 5,
    reach: float = 1.0,
    cell_rows: int = 32_768,
) -> DataFrame:
    """Find the `k` nearest neighbours at other sites for each row of `vectors` (site_id, day, vector), with exact distances.

    Cells are searched up to `reach` times the distance to the farthest home-cell match. At 1 the result is
    exact at any scale. Below 1 far fewer cells are searched, and no match is more than 1 / `reach` times as
    far as the true neighbour. `vectors` is read several times, so materialize it first.
    """
    candidates, levels = _build_tree(
        _prune_duplicate_vectors(vectors, k), dimensions, k + 1, cell_rows
    )
    unbounded_probes = vectors.withColumn("radius", F.lit(math.inf))
    matches = _find_nearest_in_cells(
        _assign_leaf_cells(
            unbounded_probes, levels, dimensions, _box_contains_vector(dimensions)
        ),
        candidates,
        k,
    )
    if levels:
        matches = materialize(matches, "home-matches")
        radii = matches.groupBy(*SITE_DAY_KEY, F.col("cell").alias("home")).agg(
            F.max("distance").alias("radius")
        )
        bounded_probes = vectors.join(radii, list(SITE_DAY_KEY)).where(
            F.col("radius") > 0
        )
        nearby_probes = _assign_leaf_cells(
            bounded_probes,
            levels,
            dimensions,
            _distance_to_box(dimensions) <= reach * F.col("radius"),
        )
        matches = matches.unionByName(
            _find_nearest_in_cells(
                nearby_probes.where(F.col("cell") != F.col("home")), candidates, k
            )
        )

    rank = F.row_number().over(
        Window.partitionBy(*SITE_DAY_KEY).orderBy(
            "distance", "match_site_id", "match_day"
        )
    )
    ranked = matches.select(
        *SITE_DAY_KEY,
        rank.alias("match_rank"),
        "match_site_id",
        "match_day",
        "distance",
    )
    return ranked.where(F.col("match_rank") <= k)


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can never rank in the top `k`, given that ties are broken by site and day.

    Keeps `k` per site and 2 * `k` overall, since the probe's own site is excluded. Results are unaffected.
    """
    # The string cast preserves full precision, and Spark compares it far faster than an array of doubles.
    vectors = vectors.withColumn("digits", F.col("vector").cast("string"))
    for keys, limit in ((["digits", "site_id"], k), (["digits"], 2 * k)):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*SITE_DAY_KEY))
        vectors = (
            vectors.withColumn("place", rank)
            .where(F.col("place") <= limit)
            .drop("place")
        )
    return vectors.drop("digits")


def _axis_column_names(prefix: str, dimensions: int) -> list[str]:
    """Return one column name per axis. With array elements, the box predicates would be too large for the JVM to compile."""
    return [f"{prefix}_{axis}" for axis in range(dimensions)]


def _box_contains_vector(dimensions: int) -> Column:
    return F.expr(
        " AND ".join(
            f"low_{axis} <= at_{axis} AND at_{axis} < high_{axis}"
            for axis in range(dimensions)
        )
    )


def _distance_to_box(dimensions: int) -> Column:
    gaps = (
        f"greatest(low_{axis} - at_{axis}, at_{axis} - high_{axis}, 0D)"
        for axis in range(dimensions)
    )
    return F.sqrt(F.expr(" + ".join(f"power({gap}, 2)" for gap in gaps)))


def _assign_child_cells(
    df: DataFrame, level: DataFrame, dimensions: int, predicate: Column
) -> DataFrame:
    """Assign each row to the child cells that satisfy `predicate`. Rows keep their cell if this level does not split it."""
    with_coordinates = df.selectExpr(
        "*", *(f"vector[{axis}] AS at_{axis}" for axis in range(dimensions))
    )
    children = lookup(with_coordinates, level, ["cell"]).where(
        F.col("child").isNull() | predicate
    )
    return children.withColumn("cell", F.coalesce("child", "cell")).select(*df.columns)


def _assign_leaf_cells(
    df: DataFrame, levels: list[DataFrame], dimensions: int, predicate: Column
) -> DataFrame:
    df = df.withColumn("cell", F.lit(_ROOT).cast("long"))
    for level in levels:
        df = _assign_child_cells(df, level, dimensions, predicate)
    return df


def _build_tree(
    vectors: DataFrame, dimensions: int, min_sites: int, cell_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the vectors with their leaf `cell`, and the tree levels listing each cell's children and their bounds.

    Every cell retains at least `min_sites` sites, so each vector finds a full set of matches in its home cell.
    """
    bound_columns = [
        *_axis_column_names("low", dimensions),
        *_axis_column_names("high", dimensions),
    ]
    schema = ", ".join(
        ["cell long", "child long", *(f"{name} double" for name in bound_columns)]
    )

    def split_cell(sample: pd.DataFrame) -> pd.DataFrame:
        cell = int(sample["cell"].iloc[0])
        size = int(sample["size"].iloc[0])
        split_depth = min(
            HALVINGS_PER_LEVEL, math.ceil(math.log2(1.25 * size / cell_rows))
        )
        boxes = split_into_boxes(
            np.stack(sample["vector"]),
            sample["site_id"].to_numpy(),
            split_depth,
            min_sites,
        )
        children = [
            (cell, (cell << HALVINGS_PER_LEVEL) + index, *box.flat)
            for index, box in enumerate(boxes)
        ]
        return pd.DataFrame(
            children if len(boxes) > 1 else [],
            columns=["cell", "child", *bound_columns],
        )

    levels: list[DataFrame] = []
    materializer = IterativeMaterializer("cells")
    assigned = materializer.store(vectors.withColumn("cell", F.lit(_ROOT).cast("long")))
    while True:
        cell_sizes = assigned.groupBy("cell").agg(F.count("*").alias("size"))
        with staged(
            cell_sizes.where(F.col("size") > cell_rows), "crowded-cells"
        ) as oversized_cells:
            if oversized_cells.isEmpty():
                return assigned, levels
            sample = lookup(assigned, oversized_cells, ["cell"], "inner").where(
                F.pmod(F.xxhash64(*SITE_DAY_KEY), "size") < SAMPLE_PER_CELL
            )
            level = materialize(
                sample.groupBy("cell").applyInPandas(split_cell, schema), "tree-level"
            )
        if level.isEmpty():
            return assigned, levels
        levels.append(level)
        assigned = materializer.store(
            _assign_child_cells(
                assigned, level, dimensions, _box_contains_vector(dimensions)
            )
        )


def _find_nearest_in_cells(
    probes: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find each probe's `k` nearest matches in its `cell` and within its `radius`. Hot cells are salted across tasks."""

    def search_cell(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by(
            [(name, "ascending") for name in SITE_DAY_KEY]
        )
        probe_arrays, candidate_arrays = (
            (
                np.asarray(table["vector"].combine_chunks().flatten()).reshape(
                    len(table), -1
                ),
                table["site_id"].to_numpy(),
            )
            for table in (probe_table, candidate_table)
        )
        probe_indices, match_indices, distances = find_nearest_within_radius(
            *probe_arrays, probe_table["radius"].to_numpy(), *candidate_arrays, k
        )
        probe_columns = {
            name: probe_table[name].take(probe_indices)
            for name in (*SITE_DAY_KEY, "cell")
        }
        return pa.table(
            {
                **probe_columns,
                **{
                    f"match_{name}": candidate_table[name].take(match_indices)
                    for name in SITE_DAY_KEY
                },
                "distance": distances,
            }
        )

    def group_by_salted_cell(df: DataFrame) -> GroupedData:
        # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
        return df.repartition(
            get_target_task_count(df.sparkSession), "cell", "share"
        ).groupBy("cell", "share")

    salt_counts = materialize(
        probes.groupBy("cell").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("shares")
        ),
        "shares",
    )
    probe_salt = F.pmod(F.xxhash64(*SITE_DAY_KEY), "shares").alias("share")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    salted_probes = lookup(probes, salt_counts, ["cell"]).select(
        *SITE_DAY_KEY, "vector", "radius", "cell", probe_salt
    )
    replicated_candidates = lookup(candidates, salt_counts, ["cell"], "inner").select(
        *SITE_DAY_KEY, "vector", "cell", all_salts
    )
    schema = "site_id long, day date, cell long, match_site_id long, match_day date, distance double"
    return (
        group_by_salted_cell(salted_probes)
        .cogroup(group_by_salted_cell(replicated_candidates))
        .applyInArrow(search_cell, schema)
    )
