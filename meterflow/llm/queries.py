"""Predefined corpus reports. Each takes a Spark session and a data directory, and covers every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    bpe,
    context_tree,
    corpus,
    licenses,
    packing,
    quality,
    simhash,
    word_baseline,
)
from meterflow.llm.blocks import BlockedCorpus
from meterflow.llm.chat import ChatTemplate
from meterflow.llm.language_id import LanguageIdentifier, read_pieces
from meterflow.llm.permutation_index import PermutationIndex
from meterflow.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        corpus.read(spark, data_dir, "documents"), _load_tokenizer()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    docs = corpus.read(spark, data_dir, "documents")
    is_holdout = corpus.in_fold(0, 5)
    model = LanguageIdentifier.fit(
        docs.filter(~is_holdout),
        read_pieces(corpus.resolve_vocabulary_path(LANGUAGE_PIECES_FILE)),
    )
    return model.predict(docs).select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under word-frequency and context-tree models, with a 20% holdout."""
    is_holdout = corpus.in_fold(1, 5)
    blocked_corpus = BlockedCorpus.of(
        corpus.read(spark, data_dir, "documents"), trains=~is_holdout
    )
    baseline = (
        word_baseline.score(blocked_corpus)
        .withColumnRenamed("doc_id", "scored")
        .distinct()
    )
    joined_scores = context_tree.score(blocked_corpus).join(
        baseline, F.col("doc_id").eqNullSafe(F.col("scored"))
    )
    columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return joined_scores.select("doc_id", is_holdout.alias("held_out"), *columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a 25% holdout."""
    docs = corpus.read(spark, data_dir, "documents")
    scored = fit_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels (key phrases only, and with matched notices) and maximum containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.detect_licenses(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.find_near_duplicates(
        corpus.read(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, distances from reference prose, and `kept` flag."""
    docs = corpus.read(spark, data_dir, "documents")
    return quality.assess_quality(docs, quality.build_references(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return packing_manifest(corpus.read(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the position of every chunk, with a checksum instead of its token ids."""
    chunks = packing.cut(docs, _load_tokenizer(), END_ID)
    chunk_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place(chunk_checksums, packing.estimate_group_count(docs))


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the `packing_manifest` plus the token `ids`, which `packing.build_sequences` turns into training rows."""
    chunks = packing.pack(docs, _load_tokenizer(), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` and the labels in `data_dir`, excluding the 25% holdout."""
    return ToxicityModel.fit(
        docs.filter(~_is_toxicity_holdout()),
        corpus.read(docs.sparkSession, data_dir, "labels"),
    )


def transcript_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered chats and return each conversation's sizes, with digests of its turns and masked text.

    Partial SHA-256 digests cannot be merged, so unlike rendering, this report needs each conversation in one row.
    """
    turns = template.turns(F.col("transcript"))
    parsed_parts = parts.select(
        "conv_id",
        "part",
        F.transform(
            turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
        ).alias("turns"),
        template.masked_text(F.col("transcript"), F.col("loss_spans")).alias("masked"),
        F.length("transcript").alias("characters"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "masked")))
    return parsed_parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.concat_ws("", F.flatten(sorted_parts["turns"])), 256).alias(
            "turns_sha256"
        ),
        F.sum(F.length("masked")).alias("loss_chars"),
        F.sha2(F.concat_ws("", sorted_parts["masked"]), 256).alias("loss_sha256"),
        F.sum("characters").alias("formatted_chars"),
    )


def _load_tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer(corpus.resolve_vocabulary_path(TOKENIZER_FILE))


def _is_toxicity_holdout() -> Column:
    return corpus.in_fold(2, 4)
