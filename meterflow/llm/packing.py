"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. Documents are hash-partitioned into groups of a fixed
target size and each group is packed independently, so the job needs one shuffle and group size does not grow with the
corpus or its longest document. A tournament tree over the remaining capacity of each sequence finds the first one
that fits in logarithmic time (Johnson, 1974).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm import batches
from meterflow.llm.bpe import Tokenizer
from meterflow.llm.corpus import sanitize_text

ID_BYTES = 4
CAPACITY = 2048
GROUP_DOCUMENTS = 8192
GROUP_BYTES = 16 * 2**20


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk with its `ids`, `sequence_id` and `offset`; see `cut` and `place`."""
    return place(
        cut(docs, tokenizer, end_id, capacity),
        estimate_group_count(docs),
        capacity,
        seed,
    )


def estimate_group_count(
    docs: DataFrame,
    group_documents: int = GROUP_DOCUMENTS,
    group_bytes: int = GROUP_BYTES,
) -> int:
    """Return the number of groups needed to keep the average group within both the document and byte limits."""
    doc_count, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length(F.col("text").cast("string")))
    ).first()
    return max(
        1,
        math.ceil(doc_count / group_documents),
        math.ceil((total_bytes or 0) / group_bytes),
    )


def cut(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of `capacity` plus any remainder.

    Returns `doc_id`, `doc_tokens`, `start`, `length` and `ids`, a binary column of little-endian 32-bit token IDs.
    Null or empty text yields one chunk containing only `end_id`. Input rows are not deduplicated.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = batches.unpack(tokenizer.encode(texts))
        terminated_ids = np.insert(np.asarray(ids).astype("<u4"), offsets[1:], end_id)
        return batches.pack_bytes(
            terminated_ids, ID_BYTES * (offsets + np.arange(len(offsets)))
        )

    def build_chunk(start):
        length = F.least(F.col("doc_tokens") - start, F.lit(capacity))
        ids = F.substring("document", start * ID_BYTES + 1, length * ID_BYTES)
        return F.struct(start.alias("start"), length.alias("length"), ids.alias("ids"))

    chunk_starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    return (
        docs.select(
            "doc_id",
            batches.sliced_udf(encode_batch, "binary")(sanitize_text()).alias(
                "document"
            ),
        )
        .withColumn("doc_tokens", (F.octet_length("document") / ID_BYTES).cast("long"))
        .select(
            "doc_id", "doc_tokens", F.inline(F.transform(chunk_starts, build_chunk))
        )
    )


def place(
    chunks: DataFrame, num_groups: int, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks that have a `doc_id`, a `start` and a `length` of up to `capacity`.

    Other columns are passed through, so drop `ids` first if only the packing plan is needed. Ties on length are
    broken by ascending `doc_id` and `start`. Groups are assigned by hashing `doc_id` and `seed`, so task retries are
    deterministic. Full chunks never share a sequence, so their hash is salted with `start` to spread a long document
    across all groups.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_chunks = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(sorted_chunks["length"].to_pylist(), capacity)
        sequence_ids = pa.array(sorted_chunks["sequence_id"].to_numpy() + bins)
        packed_chunks = sorted_chunks.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        return packed_chunks.append_column("offset", pa.array(offsets))

    full_chunk_salt = F.when(F.col("length") == capacity, F.col("start"))
    base_sequence_id = F.shiftleft(
        F.pmod(F.xxhash64("doc_id", full_chunk_salt, F.lit(seed)), F.lit(num_groups)),
        32,
    )
    return (
        chunks.withColumn("sequence_id", base_sequence_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_group, schema)
    )


def build_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `padding`, chunk start `offsets` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids,
        ((n_tokens + padding) * ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .withColumns(
            {"padding": padding, "offsets": F.col("pieces.offset"), "ids": padded_ids}
        )
        .drop("pieces")
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Each tree node stores the maximum remaining capacity in its subtree."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit a sequence of {capacity}."
        )
    num_leaves = 1 << len(lengths).bit_length()
    remaining_capacity = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining_capacity[2 * node] < length)
        bins[i], offsets[i] = node - num_leaves, capacity - remaining_capacity[node]
        remaining_capacity[node] -= length
        while node := node // 2:
            remaining_capacity[node] = max(
                remaining_capacity[2 * node], remaining_capacity[2 * node + 1]
            )
    return bins, offsets
