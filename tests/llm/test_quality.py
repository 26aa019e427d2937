"""The low-quality text and contact details in these tests are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import quality, queries
from tests.helpers import physical_plan
from tests.llm.texts import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def distance(p, q) -> float:
    return math.sqrt(
        sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x)
        / 2
    )


def test_base_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "a", "b", "#<>", "é|😀", "\r\n", "\n", "\n", " ", "\x85"]
    texts = [" ".join(rng.choices(fragments, k=size)) for size in range(90)]
    # The first text contains two distinct 5-grams whose checksums collide.
    texts += [
        "plumless b c d e buckeroo b c d e",
        "a a a a a",
        "a a a a a a",
        "x y z " * 40_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    actual = quality.assess_quality(
        documents(spark, rows), quality.BUILT_IN_REFERENCES
    ).collect()
    assert sort_by_id(row[:7] for row in actual) == sort_by_id(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_distances_match_jensen_shannon_definition(spark):
    char_distribution = [0.2, 0.6, 0.1, 0.0, 0.05, 0.05]
    reference = quality.LanguageReference(
        "en", char_distribution, {"the": 0.2, "of": 0.1, "a": 0.1}
    )
    row = quality.assess_quality(
        documents(spark, [(1, "the Cät of the 42, #1")]), [reference]
    ).first()
    assert row.character_distance == pytest.approx(
        distance([n / 21 for n in (5, 10, 1, 3, 1, 1)], char_distribution)
    )
    assert row.word_distance == pytest.approx(
        distance([2 / 6, 1 / 6, 0, 3 / 6], [0.2, 0.1, 0.1, 0.6])
    )


@pytest.mark.parametrize("lang", ["en", "de", None])
def test_keeps_only_clean_text_regardless_of_language_label(spark, lang):
    text = generate_prose(1, 200)
    long_words = [word for word in text.split() if len(word) > 4]
    clean = [
        text,
        " ".join(long_words[:20]),
        f"{generate_prose(2, 12)} Call +1 (555) 555-0100 or 4000000000000002.",
    ]
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        " | ".join(text.split()),
        " ".join(long_words),
        None,
        "Too short.",
    ]
    docs_df = documents(spark, enumerate(clean + low_quality), lang)
    assert (
        sorted(quality.keep(docs_df, quality.BUILT_IN_REFERENCES).collect())
        == documents(spark, enumerate(clean), lang).collect()
    )


def test_learned_reference_applies_only_to_its_language(spark):
    texts = [
        generate_prose(seed, 150).translate(str.maketrans("aeiot", "uaeik"))
        for seed in range(20)
    ]
    docs_df = documents(spark, [*enumerate(texts), (20, None)], "xx").union(
        documents(spark, [(21, texts[0])], "en")
    )
    references = quality.build_references(
        docs_df.union(documents(spark, [(22, "")], "wordless"))
    )
    (learned,) = references[len(quality.BUILT_IN_REFERENCES) :]
    word_counts = Counter(word for text in texts for word in text.split())
    assert learned.words["kha"] == pytest.approx(
        word_counts["kha"] / word_counts.total()
    )
    assert learned.characters[0] == pytest.approx(149 * 20 / sum(map(len, texts)))
    accepted = [
        (row.doc_id, row.nearest_lang)
        for row in quality.assess_quality(docs_df, references).collect()
        if row.kept
    ]
    assert sorted(accepted) == [(doc_id, "xx") for doc_id in range(20)]


def test_handles_empty_corpus_or_references(spark):
    assert (
        quality.assess_quality(
            documents(spark, []), quality.build_references(documents(spark, []))
        ).collect()
        == []
    )
    row = quality.assess_quality(
        documents(spark, [(1, generate_prose(1, 50).upper())]), []
    ).first()
    assert (row.kept, row.character_distance, row.word_distance) == (True, None, None)


def test_quality_verdicts(spark, sample_dir, sample_docs, sample_labels):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert not any(
        operator in physical_plan(verdicts_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    rows = verdicts_df.collect()
    assert sort_by_id(row[:7] for row in rows) == sort_by_id(
        (n, *compute_base_metrics(row["text"])) for n, row in sample_docs.items()
    )
    eval_rows = [
        row for row in rows if not row.base_failed and row.doc_id in sample_labels
    ]
    labels, accepted = np.array(
        [(sample_labels[row.doc_id]["quality"], row.kept) for row in eval_rows]
    ).T
    assert accepted[labels == 1].mean() >= 0.99 and accepted[labels == 0].mean() <= 0.1
