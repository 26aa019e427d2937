"""Turn raw documents into training sequences: filter by toxicity and quality, remove near-duplicates, then pack."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import corpus, quality, queries, simhash
from meterflow.session import materialize, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model using the labels in `sf_dir` and keep the documents that score below the threshold."""
    return queries.fit_toxicity_model(docs, sf_dir).keep(docs)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the prose quality rules. Null, empty and very short texts are dropped."""
    return quality.keep(docs, quality.build_references(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest id in each group."""
    return simhash.deduplicate(docs, shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its position in a 2,048-token sequence."""
    return queries.packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Returns no rows if the input is empty or fully filtered out.

    Each stage's output is staged as Parquet in the shared directory and deleted once the next output is written.
    """
    *filters, (last_name, last_stage) = STAGES
    docs = corpus.read(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for name, stage in filters:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir), name))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
