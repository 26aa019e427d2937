import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import context_tree, queries, word_baseline
from meterflow.llm.blocks import BlockedCorpus
from tests.llm.texts import (
    ascii_lower,
    sort_by_id,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix of the current byte, context bytes in reverse order, next bit) for each bit of the text."""
    data = b"\xff" * depth + " ".join(split_words(ascii_lower(text))).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def weighted(events: list[tuple[bytes, int]]) -> Fraction:
    """Compute the exact probability of (context, bit) pairs using the standard context tree weighting recursion."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def log_probability(
    text: str | None, train_texts: list[str | None], depth: int
) -> float:
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in iter_bit_contexts(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(weighted([*trees[prefix], (context, bit)]) / weighted(trees[prefix]))
        for prefix, context, bit in iter_bit_contexts(text, depth)
    )


def baseline(rows, is_train) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    scores = {
        n: math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for n in {0, *counts.values()}
    }
    return sort_by_id(
        (
            doc_id,
            len(tokens),
            sum(counts[t] > 0 for t in tokens),
            total,
            pytest.approx(sum(scores[counts[t]] for t in tokens)),
        )
        for doc_id, tokens in tokenized_docs
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference_implementation(spark, depth):
    texts = ["abab abac", "Abab\t baba", "é ab", None, "abab", "ba é", "zq", ""]
    corpus = BlockedCorpus.of(
        documents(spark, enumerate(texts)), F.col("doc_id") < 4, block_bytes=200
    )
    rows = sorted(context_tree.score(corpus, depth).collect())
    assert [row.score for row in rows] == pytest.approx(
        [log_probability(text, texts[:4], depth) for text in texts]
    )
    assert [row.n_bytes for row in rows] == [10, 10, 6, 1, 5, 6, 3, 1]
    assert rows[0].bits_per_byte == pytest.approx(-rows[0].score * math.log2(10) / 10)


def test_probabilities_sum_to_one_regardless_of_sharding(spark):
    rng = np.random.default_rng(0)
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"abc", b"xbc", b"azc", b"abd", b"qqq")
    ]
    ngrams = [
        (byte << 24 | context, int(rng.poisson(0.2)))
        for context in contexts
        for byte in range(256)
    ]
    counts_df = spark.createDataFrame(ngrams, "key long, n long").coalesce(1).cache()
    unsharded, sharded = (
        dict(context_tree.code_lengths(counts_df, 3, size).collect())
        for size in (10_000, 50)
    )
    assert sharded == pytest.approx(unsharded)
    for context in contexts:
        assert sum(
            2 ** -unsharded[byte << 24 | context] for byte in range(256)
        ) == pytest.approx(1)


def test_scores_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (100, generate_prose(2, 300)),
        (101, generate_prose(2, 300)[::-1]),
    ]
    corpus = BlockedCorpus.of(
        documents(spark, rows), F.col("doc_id") < 6, block_bytes=50_000
    )
    assert sort_by_id(word_baseline.score(corpus).collect()) == baseline(
        rows, lambda n: n is not None and n < 6
    )
    scored = context_tree.score(corpus).collect()
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert len(scored) == len(rows) and all(-math.inf < row.score < 0 for row in scored)
    assert bits_per_byte[100] < 2 < 6 < bits_per_byte[101]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    corpus = BlockedCorpus.of(documents(spark, [(1, "abc"), (2, None)]), F.lit(False))
    assert [
        row.bits_per_byte for row in context_tree.score(corpus).collect()
    ] == pytest.approx([8, 8])
    assert sort_by_id(word_baseline.score(corpus).collect()) == [
        (1, 2, 0, 0, 0.0),
        (2, 1, 0, 0, 0.0),
    ]


def test_empty_corpus_returns_no_rows(spark):
    corpus = BlockedCorpus.of(documents(spark, []), F.lit(True))
    assert (
        context_tree.score(corpus).collect()
        == word_baseline.score(corpus).collect()
        == []
    )


def test_document_likelihoods(spark, sample_dir, sample_docs):
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    texts = [(doc_id, row["text"]) for doc_id, row in sample_docs.items()]
    assert sort_by_id((row[0], *row[2:6]) for row in rows) == baseline(
        texts, lambda doc_id: assign_fold(doc_id, 5) != 1
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 1) for row in rows)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
