"""Block-wise token lookups against a table that grows with the corpus and so cannot be broadcast.

Joining one row per token would shuffle many times the corpus size and skew on common tokens. Instead, documents
are hash-partitioned into blocks of bounded size. The distinct keys of each block are joined with the lookup
table, and the matching rows are cogrouped with the block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm import batches
from meterflow.llm.corpus import sanitize_text

BLOCK_BYTES = 32 * 2**20
# A text can produce one key per byte, so intermediate arrays can be dozens of times larger than the slice.
SLICE_BYTES = 2**20

# Extracts a list of keys, such as words, from each text.
KeyExtractor = Callable[[pa.Array], pa.Array]
# Takes a block's lookup rows and returns a function that maps a batch of its texts to output columns.
Scorer = Callable[[pa.Table], Callable[[pa.Array], dict[str, np.ndarray]]]


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus to score in blocks. Documents flagged with `trains` also form the training set."""

    docs: DataFrame
    blocks: int

    @classmethod
    def of(
        cls, docs: DataFrame, trains: Column, block_bytes: int = BLOCK_BYTES
    ) -> BlockedCorpus:
        """Scan the corpus once to choose the block count. Rows where `trains` is null are scored but not trained on."""
        sanitized_docs = docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            F.coalesce(trains, F.lit(False)).alias("trains"),
        )
        total_bytes = (
            sanitized_docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
        )
        return cls(sanitized_docs, math.ceil(total_bytes / block_bytes))

    def counts(self, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
        """Return each distinct `key` in the corpus with its frequency `n` in the training documents."""

        def count_keys(
            doc_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in doc_batches:
                slice_counts = [
                    _count_training_keys(batch[row_slice], extract_keys)
                    for row_slice in batches.iter_slices(batch["text"], SLICE_BYTES)
                ]
                batch_counts = (
                    pa.concat_tables(slice_counts)
                    .group_by("key", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                yield from batch_counts.rename_columns({"n_sum": "n"}).select(
                    ["key", "n"]
                ).to_batches()

        partial_counts = self.docs.select("text", "trains").mapInArrow(
            count_keys, f"key {key_type}, n long"
        )
        return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))

    def score(
        self,
        extract_keys: KeyExtractor,
        lookup_table: DataFrame,
        scorer: Scorer,
        score_schema: str,
    ) -> DataFrame:
        """Score each block against its rows of `lookup_table`, returning `doc_id` and the `score_schema` columns."""

        def get_distinct_keys(block: pa.Table) -> pa.Table:
            keys = pa.chunked_array(
                [
                    extract_keys(batch["text"]).flatten().unique()
                    for batch in _iter_batches(block)
                ]
            ).unique()
            return pa.table(
                {"asker": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

        def score_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            score_texts = scorer(lookup_rows)
            return pa.concat_tables(
                pa.table({"doc_id": batch["doc_id"], **score_texts(batch["text"])})
                for batch in _iter_batches(block)
            )

        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.blocks)).alias("block")
        # All references to these blocks within one query plan reuse the same shuffle.
        blocks = (
            self.docs.select(block_id, "doc_id", "text")
            .repartition("block")
            .groupBy("block")
        )
        block_keys = blocks.applyInArrow(
            get_distinct_keys,
            f"asker long, key {lookup_table.schema['key'].dataType.simpleString()}",
        )
        lookups_by_block = block_keys.join(lookup_table, "key").groupBy("asker")
        id_type = self.docs.schema["doc_id"].dataType.simpleString()
        return blocks.cogroup(lookups_by_block).applyInArrow(
            score_block, f"doc_id {id_type}, {score_schema}"
        )


def _iter_batches(block: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in block.to_batches():
        yield from (
            batch[row_slice]
            for row_slice in batches.iter_slices(batch["text"], SLICE_BYTES)
        )
    pa.default_memory_pool().release_unused()


def _count_training_keys(docs: pa.RecordBatch, extract_keys: KeyExtractor) -> pa.Table:
    keys, offsets = batches.unpack(extract_keys(docs["text"]))
    encoded = keys.dictionary_encode()
    training_indices = np.asarray(encoded.indices)[
        np.repeat(np.asarray(docs["trains"]), np.diff(offsets))
    ]
    return pa.table(
        {
            "key": encoded.dictionary,
            "n": np.bincount(training_indices, minlength=len(encoded.dictionary)),
        }
    )
