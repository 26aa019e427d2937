"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots by distance in nearly the same order. Each vector is represented by an ordered
list of its nearest pivots and added to their posting lists with that position. A query reads the posting lists of its
own nearest pivots, ranks candidates by Spearman's footrule distance, and reranks them by exact distance in that order.

The index is sharded by a hash of the id, so duplicate vectors are distributed evenly. Each task holds one shard and one
block of queries. Every block is searched against every shard, and each search returns only its top k per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.corpus import bounded_sample, validate_broadcast_size
from meterflow.session import materialize


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index. `entries` is a materialized table of `vec_id`, `embedding` and nearest-pivot `permutation`."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 2048, prefix: int = 128
    ) -> PermutationIndex:
        """Index every valid row of `vec_id` and `embedding` by its `prefix` nearest pivots.

        The pivots are the distinct vectors in a sample of at most `pivots` rows. A row is skipped if its id is null,
        or if its vector is null, zero, not of the most common dimension, or has a null or non-finite component.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, row_count = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        validate_broadcast_size(
            vectors.sparkSession, 8 * pivots * dimension, "The pivots"
        )
        valid_vectors = _filter_valid_vectors(vectors, dimension)
        sample = bounded_sample(valid_vectors, "vec_id", pivots, row_count).collect()
        pivot_vectors = np.unique(
            np.array([row.embedding for row in sample], float).reshape(-1, dimension),
            axis=0,
        )
        prefix = min(prefix, len(pivot_vectors))
        entries = valid_vectors.withColumn(
            "permutation", _compute_permutation(pivot_vectors, prefix)
        )
        return cls(pivot_vectors, prefix, materialize(entries, "permutation-index"))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        first_share: float = 0.04,
        task_rows: int = 16_384,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and Euclidean `score` for the top `k` matches of each valid query.

        Queries use the same schema as the vectors and never match their own id. Ties go to the smaller id, and
        rows are deduplicated. Reranking starts with the fraction `first_share` of a shard, then doubles its depth
        while that finds a nearer vector, up to the whole shard. The search is exact if `first_share` is 1.
        """
        valid_queries = _filter_valid_vectors(queries, self.pivots.shape[1])
        num_shards, num_blocks = (
            max(1, math.ceil(df.count() / task_rows))
            for df in (self.entries, valid_queries)
        )
        valid_queries = valid_queries.withColumn(
            "permutation", _compute_permutation(self.pivots, self.prefix)
        )
        num_pivots = len(self.pivots)

        def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, num_pivots, k, first_share)

        candidates = (
            _partition_and_replicate(
                self.entries, "shard", num_shards, "block", num_blocks
            )
            .cogroup(
                _partition_and_replicate(
                    valid_queries, "block", num_blocks, "shard", num_shards
                )
            )
            .applyInArrow(search_cogroup, "query_id long, vec_id long, score double")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


class InvertedIndex:
    """Maps each pivot to a posting list of the rows whose permutation contains it, with its position in each."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._size, self._prefix = permutations.shape
        pivot_order = np.argsort(permutations.ravel(), kind="stable").astype(np.int32)
        self._rows, self._positions = np.divmod(pivot_order, self._prefix)
        self._offsets = batches.sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=pivots)
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to every row. A missing pivot ranks just past the end of the prefix."""
        starts = self._offsets[permutation]
        sizes = np.diff(self._offsets)[permutation]
        posting_offsets = batches.sizes_to_offsets(sizes)
        query_positions = batches.offsets_to_parent_indices(posting_offsets)
        postings = (
            np.arange(posting_offsets[-1])
            + (starts - posting_offsets[:-1])[query_positions]
        )
        overlap_weights = self._prefix - np.maximum(
            query_positions, self._positions[postings]
        )
        return self._prefix * (self._prefix + 1) - 2 * np.bincount(
            self._rows[postings], overlap_weights, self._size
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df if dimension is None else df.filter(F.size("embedding") == dimension)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition rows by id and replicate them for each partition on the other side of the cogroup."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return df.select(
        "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
    ).groupBy("shard", "block")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _compute_permutation(pivots: np.ndarray, prefix: int) -> Column:
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        centred = pivots - pivots.mean(axis=0)
        distances = (centred**2).sum(axis=1) - 2 * (
            _to_matrix(vectors) - pivots.mean(axis=0)
        ) @ centred.T
        nearest = np.sort(np.argpartition(distances, prefix - 1)[:, :prefix])
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), kind="stable"
        )
        permutations = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        return batches.pack(permutations.ravel(), np.arange(len(vectors) + 1) * prefix)

    rows_per_batch = max(1, 2**20 // max(1, len(pivots)))
    return batches.sliced_udf(
        find_nearest_pivots, "array<int>", rows_per_batch * pivots.shape[1]
    )(F.col("embedding"))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and permutations sorted by id, keeping the lexicographically smallest vector per id."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_matrix(table["embedding"]).astype(np.float64)
    order = (
        np.lexsort((*vectors.T[::-1], ids))
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    unique_indices = order[batches.find_run_boundaries(ids[order])[:-1]]
    return (
        ids[unique_indices],
        vectors[unique_indices],
        _to_matrix(table["permutation"])[unique_indices],
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, pivots: int, k: int, first_share: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(query_block):
        ids, vectors, permutations = _deduplicate_vectors(shard)
        inverted_index = InvertedIndex(permutations, pivots)
        depth = max(4 * k, math.ceil(first_share * len(ids)))
        for query_id, query_vector, permutation in zip(
            *_deduplicate_vectors(query_block)
        ):
            candidates = np.argsort(
                inverted_index.footrule(permutation) * len(ids) + np.arange(len(ids))
            )
            indices, scores = _rerank(
                candidates[ids[candidates] != query_id], vectors, query_vector, k, depth
            )
            results.append((np.full(len(indices), query_id), ids[indices], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _rerank(
    candidates: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int, depth: int
):
    indices = candidates[:0]
    scores = np.empty(0)
    offset = 0
    while offset < len(candidates):
        previous_count = len(indices)
        batch = candidates[offset:depth]
        indices = np.concatenate([indices, batch])
        scores = np.concatenate(
            [scores, np.sqrt(((vectors[batch] - query) ** 2).sum(axis=1))]
        )
        top_k = np.lexsort((indices, scores))[:k]
        indices = indices[top_k]
        scores = scores[top_k]
        offset = depth
        depth = 2 * depth
        if top_k.max() < previous_count:
            break
    return indices, scores
