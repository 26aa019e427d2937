"""Near-duplicate detection by SimHash, with meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given radius only if their Hamming balls of half that radius intersect. Every distinct
fingerprint therefore emits all its variants within half the radius, equal variants are grouped, and the colliding
pairs are deduplicated and verified. There are no false negatives.

A ball of radius 2 has 2,081 variants, which would be several times the size of a document. The shuffle key is
therefore a bit prefix of the variant: all variants of a fingerprint with the same prefix are shuffled as one row and
expanded afterwards. A bucket that would hold too many variants is split on a longer prefix, so neither a large
corpus nor a dense cluster of near-duplicates produces an oversized task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.components import EDGE_SCHEMA, components, build_star_edges
from meterflow.llm.corpus import sanitize_text
from meterflow.operators.skew import (
    get_broadcast_limit,
    lookup,
    salted_join,
    estimate_size_in_bytes,
    get_target_task_count,
)
from meterflow.session import materialize, staged

BITS = 64
SEED = 42
BUCKET_VARIANTS = 2**20
# Maximum number of bits added to the shuffle key per split.
SPLIT_BITS = 32


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the connected component) for every row.

    Fingerprints are connected if they differ in at most `radius` bits. Texts without words have fingerprint 0 and
    are matched like any other. Duplicate rows are preserved.
    """
    return assign_component_ids(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), radius
    )


def deduplicate(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are kept. So are repeats of a retained row, since they are the same document.
    """
    grouped = find_near_duplicates(docs, shingle_words, radius)
    duplicate_ids = materialize(
        grouped.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "copies",
    )
    can_broadcast = estimate_size_in_bytes(duplicate_ids) <= get_broadcast_limit(
        docs.sparkSession
    )
    return docs.join(
        F.broadcast(duplicate_ids) if can_broadcast else duplicate_ids,
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and a 64-bit `fingerprint` of the bits set in more than half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and including duplicates. A shorter text is a single shingle.
    """
    fingerprint_udf = batches.sliced_udf(
        lambda texts: _compute_majority_bits(*_hash_shingles(texts, shingle_words)),
        "long",
        2**20,
    )
    return docs.select("doc_id", fingerprint_udf(sanitize_text()).alias("fingerprint"))


def assign_component_ids(
    doc_fingerprints: DataFrame,
    radius: int = 4,
    max_bucket_variants: int = BUCKET_VARIANTS,
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`.

    A row with a null id creates no edges. It gets the component of rows with the same fingerprint, or null if none.
    """
    doc_fingerprints = doc_fingerprints.select("doc_id", "fingerprint")
    distinct_fingerprints = (
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    with ExitStack() as stack:
        nodes = stack.enter_context(
            staged(
                distinct_fingerprints.repartition(
                    get_target_task_count(doc_fingerprints.sparkSession)
                ),
                "nodes",
            )
        )
        edges = _build_collision_edges(
            dict(
                _iter_buckets(nodes, math.ceil(radius / 2), max_bucket_variants, stack)
            ),
            radius,
        )
        component_id = F.coalesce("component", "node").alias("component_id")
        component_lookup = materialize(
            nodes.join(components(edges), "node", "left").select(
                "fingerprint", component_id
            ),
            "groups",
        )
    return salted_join(doc_fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _iter_buckets(
    nodes: DataFrame, half_radius: int, max_variants: int, stack: ExitStack
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each prefix length with its rows of `node`, `fingerprint` and `bucket` (a variant prefix of that length).

    Together they cover every variant exactly once. Buckets over `max_variants` are split until the key uses all bits.
    """
    df, prefix_bits, max_load = (
        nodes.withColumn("bucket", F.lit(0).cast("long")),
        0,
        nodes.count() * _hamming_ball_size(BITS, half_radius),
    )
    while True:
        # The first split assumes uniformly distributed variants. Any bucket still oversized after it is a cluster.
        extra_bits = min(
            max(
                math.ceil(math.log2(max(2 * max_load / max_variants, 2))),
                12 if prefix_bits else 1,
            ),
            SPLIT_BITS,
            BITS - prefix_bits,
        )
        df, prefix_bits = (
            _split_buckets(df, prefix_bits, extra_bits, half_radius),
            prefix_bits + extra_bits,
        )
        if prefix_bits == BITS:
            yield prefix_bits, df
            return
        ball_sizes = F.lit(
            [
                _hamming_ball_size(BITS - prefix_bits, half_radius - flips)
                for flips in range(half_radius + 1)
            ]
        )
        bucket_loads = df.groupBy("bucket").agg(
            F.sum(ball_sizes[_count_flipped_bits(prefix_bits)]).alias("load")
        )
        oversized_buckets = stack.enter_context(
            staged(bucket_loads.filter(F.col("load") > max_variants), "crowded")
        )
        max_load = oversized_buckets.agg(F.max("load")).first()[0]
        if max_load is None:
            yield prefix_bits, df
            return
        flagged = lookup(df, oversized_buckets, ["bucket"])
        yield prefix_bits, flagged.filter(F.col("load").isNull()).drop("load")
        df = stack.enter_context(
            staged(flagged.filter(F.col("load").isNotNull()).drop("load"), "crowd")
        )


def _fingerprint_prefix(prefix_bits: int) -> Column:
    """Return the fingerprint with all but its leading `prefix_bits` bits cleared."""
    return F.col("fingerprint").bitwiseAND(
        -(1 << BITS - prefix_bits) if prefix_bits else 0
    )


def _count_flipped_bits(prefix_bits: int) -> Column:
    return F.bit_count(_fingerprint_prefix(prefix_bits).bitwiseXOR(F.col("bucket")))


def _split_buckets(
    df: DataFrame, prefix_bits: int, extra_bits: int, half_radius: int
) -> DataFrame:
    """Extend each bucket prefix by `extra_bits`, emitting one row per extension within the remaining bit-flip budget."""
    masks = [
        _hamming_ball_masks(extra_bits, half_radius - flips)
        << np.uint64(BITS - prefix_bits - extra_bits)
        for flips in range(half_radius + 1)
    ]
    masks_by_flips = F.array(
        *(
            F.expr(f"array({', '.join(f'{mask}L' for mask in ball.view(np.int64))})")
            for ball in masks
        )
    )
    extended_prefix = F.col("bucket").bitwiseOR(
        _fingerprint_prefix(prefix_bits + extra_bits).bitwiseXOR(
            _fingerprint_prefix(prefix_bits)
        )
    )
    exploded = df.withColumn(
        "flips", F.explode(masks_by_flips[_count_flipped_bits(prefix_bits)])
    )
    return exploded.select(
        "node",
        "fingerprint",
        extended_prefix.bitwiseXOR(F.col("flips")).alias("bucket"),
    )


def _build_collision_edges(
    buckets_by_prefix_bits: dict[int, DataFrame], radius: int
) -> DataFrame:
    """Build verified edges that give the same connected components as all colliding pairs within the radius.

    Fingerprints that share a variant are paired only with the one nearest to that variant. Any two within the
    radius share a variant halfway between them, whose nearest fingerprint is then within the radius of both.
    """
    half_radius = math.ceil(radius / 2)
    balls_by_prefix_bits = {
        prefix_bits: [
            _hamming_ball_masks(BITS - prefix_bits, half_radius - flips)
            for flips in range(half_radius + 1)
        ]
        for prefix_bits in buckets_by_prefix_bits
    }

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        prefix_bits = bucket["bits"][0].as_py()
        balls = balls_by_prefix_bits[prefix_bits]
        suffix_mask = np.uint64((1 << BITS - prefix_bits) - 1)
        node_ids = bucket["node"].to_numpy()
        simhashes = bucket["fingerprint"].to_numpy().view(np.uint64)
        centres = bucket["bucket"].to_numpy().view(np.uint64) | simhashes & suffix_mask
        rows_by_flips = [
            np.flatnonzero(np.bitwise_count(centres ^ simhashes) == flips)
            for flips in range(half_radius + 1)
        ]
        variants = np.concatenate(
            [
                (centres[rows, None] ^ ball).ravel()
                for rows, ball in zip(rows_by_flips, balls)
            ]
        )
        source_rows = np.concatenate(
            [np.repeat(rows, len(ball)) for rows, ball in zip(rows_by_flips, balls)]
        )

        order = np.argsort(variants)
        equals_next = np.diff(variants[order]) == 0
        collision_indices = order[
            np.append(equals_next, False) | np.insert(equals_next, 0, False)
        ]
        variants = variants[collision_indices]
        source_rows = source_rows[collision_indices]
        source_rows = source_rows[
            np.lexsort(
                (
                    node_ids[source_rows],
                    np.bitwise_count(variants ^ simhashes[source_rows]),
                    variants,
                )
            )
        ]
        run_boundaries = batches.find_run_boundaries(variants)
        nearest_rows = np.repeat(
            source_rows[run_boundaries[:-1]], np.diff(run_boundaries)
        )

        left, right = np.divmod(
            np.unique(nearest_rows * len(node_ids) + source_rows), len(node_ids)
        )
        within_radius = np.bitwise_count(simhashes[left] ^ simhashes[right]) <= radius
        return build_star_edges(
            node_ids[left[within_radius]], node_ids[right[within_radius]]
        )

    all_buckets = reduce(
        DataFrame.unionByName,
        (
            df.withColumn("bits", F.lit(prefix_bits))
            for prefix_bits, df in buckets_by_prefix_bits.items()
        ),
    )
    return all_buckets.groupBy("bucket", "bits").applyInArrow(
        build_bucket_edges, EDGE_SCHEMA
    )


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(radius + 1))


def _hamming_ball_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return every XOR mask that flips up to `radius` of the lowest `num_bits` bits."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return np.array(
        [
            sum(subset)
            for flips in range(radius + 1)
            for subset in combinations(bit_masks, flips)
        ],
        np.uint64,
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = batches.unpack(batches.lower_words(texts))
    word_bytes, byte_offsets = batches.unpack_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(word_offsets)
    shingle_offsets = batches.sizes_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_indices = batches.offsets_to_parent_indices(shingle_offsets)
    shingle_starts = (
        np.arange(shingle_offsets[-1]) + (word_offsets - shingle_offsets)[text_indices]
    )
    spans = zip(
        byte_offsets[shingle_starts].tolist(),
        (
            byte_offsets[
                np.minimum(
                    shingle_starts + shingle_words, word_offsets[text_indices + 1]
                )
            ]
            - 1
        ).tolist(),
    )
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    return (
        np.array([digest(data[start:end], SEED) for start, end in spans], "<u8"),
        shingle_offsets,
    )


def _compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the bitwise majority of each text's hashes, using one histogram for each of the eight byte positions."""
    hash_counts = np.diff(offsets)
    bin_offsets = 256 * batches.offsets_to_parent_indices(offsets)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    majority_bytes = np.empty((len(hash_counts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(hash_counts)
        ).reshape(-1, 256)
        majority_bytes[:, byte_index] = np.packbits(
            2 * histograms @ byte_to_bits > hash_counts[:, None]
        )
    return pa.array(majority_bytes.view("<i8").ravel())
