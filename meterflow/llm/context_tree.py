"""Language model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions. Each of the 255 possible decisions has a context tree over the
preceding bytes, and each node holds a Krichevsky-Trofimov (KT) estimate from the zero and one counts in its context.
A node mixes its own estimate with that of its children, weighted by their likelihoods on the training data, so every
prediction is a mixture over all depths.

The weights depend only on counts, not on document order, so the computation can be distributed with Spark:

1. Count n-grams across all documents. An n-gram is a byte and its full context, packed into one integer with the
   predicted byte in the most significant position.
2. Shard by two-byte context and compute subtree weights in parallel. Subtrees hold only distinct n-grams.
3. Aggregate the subtree roots into the top two levels, whose size is bounded by the alphabet.
4. Compute the code length of each distinct n-gram, then look these up to score the documents block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.blocks import BlockedCorpus
from meterflow.session import materialize, staged

# This byte never occurs in valid UTF-8. It terminates each text and pads the context before the first byte.
BOUNDARY = 0xFF
SUBTREE_DEPTH = 2
GRAMS_PER_SHARD = 250_000


def score(corpus: BlockedCorpus, depth: int = 4) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `bits_per_byte` and the log10 probability `score` for each row.

    The model uses up to `depth` bytes of context (2 to 6) and is not updated during scoring. A subtree has at most
    256 ** (depth - 1) n-grams regardless of corpus size. Text is normalized to ASCII-lowercased words joined by
    single spaces, plus a terminator byte; null or empty text is just the terminator. Duplicate rows are counted
    separately. With no training documents, every byte costs eight bits.
    """
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError("The depth must be from 2 to 6 bytes.")

    def extract_ngram_keys(texts: pa.Array) -> pa.Array:
        return batches.pack(*_extract_ngrams(texts, depth))

    def build_scorer(lengths_table: pa.Table) -> Callable[[pa.Array], dict]:
        index = pd.Index(lengths_table["key"].to_numpy())
        ngram_bits = lengths_table["bits"].to_numpy()

        def score_batch(texts: pa.Array) -> dict:
            ngrams, offsets = _extract_ngrams(texts, depth)
            n_bytes = np.diff(offsets)
            bits = batches.sums_between(ngram_bits[index.get_indexer(ngrams)], offsets)
            return {
                "n_bytes": n_bytes,
                "bits_per_byte": bits / n_bytes,
                "score": -bits * math.log10(2),
            }

        return score_batch

    with staged(corpus.counts(extract_ngram_keys, "long"), "gram-counts") as counts_df:
        lengths_df = materialize(code_lengths(counts_df, depth), "code-lengths")
    return corpus.score(
        extract_ngram_keys,
        lengths_df,
        build_scorer,
        "n_bytes long, bits_per_byte double, score double",
    )


def code_lengths(
    counts_df: DataFrame, depth: int, ngrams_per_shard: int = GRAMS_PER_SHARD
) -> DataFrame:
    """Compute the code length in `bits` of each n-gram `key`'s last byte given its context, from the counts `n`."""
    subtree = F.shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    shard_id = F.pmod(
        F.xxhash64(subtree),
        F.lit(max(1, math.ceil(counts_df.count() / ngrams_per_shard))),
    )
    shards = counts_df.withColumn("shard", shard_id).groupBy("shard")

    def aggregate_roots(ngrams: pa.Table) -> pa.Table:
        levels = [
            _compute_subtree_weights(ngrams, depth, bit_index)[0]
            for bit_index in range(8)
        ]
        return pa.concat_tables(pa.table(vars(level)) for level in levels)

    # Safe to collect: at most 255 decisions times 256 context bytes.
    nodes = shards.applyInArrow(
        aggregate_roots, "node long, zeros double, ones double, below double"
    ).groupBy("node")
    totals = (
        nodes.agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "below")))
        .toArrow()
        .sort_by("node")
    )
    second_level = TreeLevel(*(column.to_numpy() for column in totals.columns))
    root_level, root_idx = second_level.parents()

    def compute_shard_lengths(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(len(ngrams))
        for bit_index in range(8):
            partial_level, node_idx, bit, probability = _compute_subtree_weights(
                ngrams, depth, bit_index
            )
            node_idx = np.searchsorted(second_level.node, partial_level.node)[node_idx]
            bits -= np.log2(
                root_level.mix(
                    root_idx[node_idx],
                    bit,
                    second_level.mix(node_idx, bit, probability),
                )
            )
        return pa.table({"key": ngrams["key"], "bits": bits})

    return shards.applyInArrow(compute_shard_lengths, "key long, bits double")


@dataclass(frozen=True)
class TreeLevel:
    """The context-tree nodes at one depth. A node ID encodes the decision, then the context, most recent byte first.

    `below` is the sum of the weighted log probabilities of a node's children.
    """

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray

    def parents(self) -> tuple[TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        node, parent = np.unique(self.node >> 8, return_inverse=True)
        weighted = np.logaddexp(
            _kt_log_probability(self.zeros, self.ones), self.below
        ) - math.log(2)
        return (
            TreeLevel(
                node,
                *(
                    np.bincount(parent, values)
                    for values in (self.zeros, self.ones, weighted)
                ),
            ),
            parent,
        )

    def mix(
        self, idx: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | None
    ) -> np.ndarray:
        """Return the KT probability of each `bit` at the nodes `idx`, mixed with `child_prob` if provided."""
        kt_prob = (np.where(bit, self.ones[idx], self.zeros[idx]) + 0.5) / (
            (self.zeros + self.ones)[idx] + 1
        )
        if child_prob is None:
            return kt_prob
        weight = np.exp(
            -np.logaddexp(0, self.below - _kt_log_probability(self.zeros, self.ones))
        )[idx]
        return weight * kt_prob + (1 - weight) * child_prob


def _compute_subtree_weights(
    ngrams: pa.Table, depth: int, bit_index: int
) -> tuple[TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the weights of complete subtrees bottom-up for one of the eight bit positions.

    Return partial aggregates for the level above the subtrees and, for each n-gram, its node index in that level,
    its bit and the bit's probability.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["n"].to_numpy()
    byte, context = np.divmod(keys, 256**depth)
    decision = (256 + byte) >> (8 - bit_index)
    bit = (byte >> (7 - bit_index)) & 1
    node_ids, node_idx = np.unique(decision * 256**depth + context, return_inverse=True)
    zeros = np.bincount(node_idx, counts * (1 - bit))
    ones = np.bincount(node_idx, counts * bit)
    level = TreeLevel(node_ids, zeros, ones, _kt_log_probability(zeros, ones))
    probability = None
    for _ in range(SUBTREE_DEPTH, depth + 1):
        probability = level.mix(node_idx, bit, probability)
        level, parent_idx = level.parents()
        node_idx = parent_idx[node_idx]
    return level, node_idx, bit, probability


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given zero and one counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques])[codes]


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, including terminators, and each text's offset into that array."""
    data, offsets = batches.unpack_bytes(
        pc.binary_join(batches.lower_words(texts), " ")
    )
    padded = np.pad(
        np.insert(data, offsets[1:], BOUNDARY), (depth, 7), constant_values=BOUNDARY
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    for position in range(depth):
        prefix_idx = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_idx] |= 256 ** (depth - position) - 1
    return ngrams, offsets
