import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterflow.llm import queries
from meterflow.llm.permutation_index import InvertedIndex, PermutationIndex
from tests.helpers import make_df

SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def table(spark, rows):
    return make_df(
        spark, SCHEMA, [(vec_id, vector, "mine", "mine") for vec_id, vector in rows]
    ).coalesce(2)


def find_exact_neighbours(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbours = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, pytest.approx(distances[vec_id]))
            for rank, vec_id in enumerate(neighbours, 1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_inverted_index_computes_footrule_distance_of_truncated_permutations():
    permutations = np.array(
        [np.random.default_rng(seed).permutation(12)[:5] for seed in range(30)]
    )
    positions = np.full((30, 12), 5)
    np.put_along_axis(positions, permutations, np.arange(5), axis=1)
    distances = InvertedIndex(permutations, 12).footrule(permutations[3])
    assert distances.tolist() == np.abs(positions - positions[3]).sum(axis=1).tolist()


@pytest.mark.parametrize("clusters", [0, 30])
def test_recall_across_multiple_shards_and_blocks(spark, clusters):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 32))
    if clusters:
        vectors += (
            1000
            + 3 * rng.normal(size=(clusters, 32))[rng.integers(clusters, size=5000)]
        )
    df = table(spark, enumerate(vectors.tolist()))
    actual = (
        PermutationIndex.build(df)
        .search(df.filter("vec_id % 3 = 0"), task_rows=1500)
        .collect()
    )
    assert (
        len(actual) == 16_670
        and recall(actual, find_exact_neighbours(vectors, range(0, 5000, 30))) >= 0.9
    )


def test_exhaustive_search_is_exact_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(df, pivots=32, prefix=4)
    exact_df = index.search(df.filter("vec_id % 100 = 0"), first_share=1, task_rows=200)
    assert sorted(exact_df.collect()) == find_exact_neighbours(
        vectors, range(0, 600, 100)
    )
    assert sorted(
        index.search(df.filter("vec_id = 300")).collect()
    ) == find_exact_neighbours(vectors, [300])


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (None, [1.0, 0.1]),
    ]
    df = table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 2)])
    assert sorted(PermutationIndex.build(df).search(df).collect()) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


@pytest.mark.parametrize("indexed", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    assert (
        PermutationIndex.build(table(spark, indexed))
        .search(table(spark, [(0, [1.0])]))
        .collect()
        == []
    )


def test_nearest_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert (
        recall(actual, find_exact_neighbours(vectors, range(0, len(vectors), 100)))
        >= 0.9
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )
