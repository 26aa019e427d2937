"""Tests for load shapes, nearest-neighbour search and clustering, validated against brute-force results."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.functions import kernels
from meterflow.jobs.exports import write_typical_shapes
from meterflow.models import shapes
from meterflow.operators import neighbours
from meterflow.sources import inputs
from tests.helpers import (
    make_df,
    make_log,
    march,
    march_day,
    make_readings_df,
    collect_rows,
)


def _make_vector_df(spark, sites, vectors):
    rows = [
        (int(sites[i]), march_day(1) + timedelta(i), list(vector))
        for i, vector in enumerate(vectors)
    ]
    return make_df(spark, "site_id long, day date, vector array<double>", rows)


def _make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.dirichlet([2] * 12, 5)[rng.integers(5, size=count)] + rng.normal(
        0, 0.005, (count, 12)
    )


def _validate_and_get_distances(result, sites, vectors):
    """Check result invariants and return the actual and brute-force top-five distances for each vector."""
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[sites[:, None] == sites] = np.inf
    matches = collect_rows(
        result, "day", "match_rank", "distance", "match_site_id", "match_day"
    )
    assert [row[1] for row in matches] == [1, 2, 3, 4, 5] * len(vectors)
    for i in range(len(vectors)):
        top_matches = [row[2:] for row in matches[5 * i : 5 * i + 5]]
        assert top_matches == sorted(set(top_matches))
        true_distances = [
            distances[i, (row[2] - march_day(1)).days] for row in top_matches
        ]
        assert [row[0] for row in top_matches] == pytest.approx(true_distances)
    return np.reshape([row[2] for row in matches], (-1, 5)), np.sort(distances)[:, :5]


def test_default_search_is_exact_with_duplicate_vectors_and_outlier_site(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "HALVINGS_PER_LEVEL", 2)
    monkeypatch.setattr(neighbours, "PROBES_PER_TASK", 100)
    vectors = _make_clustered_vectors(900)
    sites = np.arange(900) % 40
    vectors[:300] = vectors[0]
    vectors[300:400] += 1
    sites[300:400] = 77
    result = neighbours.find_nearest_at_other_sites(
        _make_vector_df(spark, sites, vectors), 12, cell_rows=60
    )
    actual, exact = _validate_and_get_distances(result, sites, vectors)
    assert actual == pytest.approx(exact)


def test_large_cell_search_is_exact_and_prunes_most_pairs(monkeypatch):
    vectors = _make_clustered_vectors(8000)
    sites = np.arange(8000) % 40
    vectors[:700] = vectors[0]
    vectors[700:1400] += 1
    sites[700:1400] = 77
    probes = vectors[::8]
    probe_sites = sites[::8]
    radii = np.tile([np.inf, 0.012], 500)
    brute_force_search = kernels.nearest_of_others
    calls = []
    probe_idx, _, distances = brute_force_search(probes, probe_sites, vectors, sites, 5)
    expected = sorted(
        pair for pair in zip(probe_idx, distances) if pair[1] <= radii[pair[0]]
    )

    monkeypatch.setattr(
        kernels,
        "nearest_of_others",
        lambda *args: calls.append(args) or brute_force_search(*args),
    )
    probe_idx, point_idx, distances = kernels.find_nearest_within_radius(
        probes, probe_sites, radii, vectors, sites, 5
    )
    assert sorted(zip(probe_idx, distances)) == expected
    assert (
        len(set(zip(probe_idx, point_idx))) == len(probe_idx)
        and (probe_sites[probe_idx] != sites[point_idx]).all()
    )
    assert (
        sum(len(args[0]) * len(args[2]) for args in calls)
        < len(probes) * len(vectors) / 3
    )


def test_search_with_half_radius_closely_approximates_exact_result(spark, cluster_like):
    vectors = _make_clustered_vectors(1500)
    sites = np.arange(1500) % 60
    result = neighbours.find_nearest_at_other_sites(
        _make_vector_df(spark, sites, vectors), 12, reach=0.5, cell_rows=40
    )
    actual, exact = _validate_and_get_distances(result, sites, vectors)
    assert (actual <= 1.1 * exact[:, 4:]).mean() > 0.99
    assert (actual <= 2 * exact + 1e-12).all()


def test_returns_all_shapes_from_other_sites_when_fewer_than_k(spark):
    result = neighbours.find_nearest_at_other_sites(
        _make_vector_df(spark, [1, 1, 1, 2], _make_clustered_vectors(4)), 12
    )
    assert collect_rows(result.groupBy("site_id", "match_site_id").count()) == [
        (1, 2, 3),
        (2, 1, 3),
    ]
    assert neighbours.find_nearest_at_other_sites(
        _make_vector_df(spark, [1, 1], _make_clustered_vectors(2)), 12
    ).isEmpty()


def test_load_shape_requires_energy_in_every_block(spark):
    def make_day_entries(day, values):
        return [
            (march(day, f"{2 * block + 1:02d}:59"), value)
            for block, value in enumerate(values)
        ]

    complete_day = make_day_entries(1, [1.0] * 12) + make_day_entries(
        1, [4.0, math.nan, None]
    )
    readings = make_readings_df(
        spark,
        make_log(
            "hvac",
            "any",
            complete_day
            + make_day_entries(2, [1.0] * 11)
            + make_day_entries(3, [0.0] + [1.0] * 11),
        ),
    )
    assert collect_rows(shapes.compute_load_shapes(readings)) == [
        (1, march_day(1), 16, [5 / 16] + [1 / 16] * 11)
    ]


def _run_clustering(spark, vectors):
    shapes_df = _make_vector_df(spark, [1] * len(vectors), vectors).withColumn(
        "total_wh", F.lit(1.0)
    )
    assignments, centroids = shapes.cluster_shapes(shapes_df)
    return collect_rows(assignments, "day", "cluster_id", "distance"), collect_rows(
        centroids
    )


def test_clusters_are_compact_and_days_are_assigned_to_nearest_centroid(spark):
    vectors = _make_clustered_vectors(400)
    assignments, centroids = _run_clustering(spark, vectors)
    labels = np.array([row[1] for row in assignments])
    expected_centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(vectors[:, None] - expected_centroids, axis=2)
    assert np.array([row[2] for row in centroids]) == pytest.approx(expected_centroids)
    assert [row[2] for row in assignments] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() < 0.3 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [0, 3, 5])
def test_cluster_count_matches_distinct_shape_count_up_to_k(spark, different):
    vectors = np.full((200 if different else 0, 12), 1 / 12)
    vectors[:different, 0] += 1e-13 * np.arange(different)
    assignments, _ = _run_clustering(spark, vectors)
    assert (
        len(assignments) == len(vectors)
        and len({row[1] for row in assignments}) == different
    )


def test_writes_cluster_centroids(spark, odd_dir, tmp_path):
    assignments = write_typical_shapes(inputs.readings(spark, odd_dir), str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path))
    assert collect_rows(written_df, "cluster_id", "days") == collect_rows(
        assignments.groupBy("cluster_id").count()
    )
