import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import batches, language_id, queries
from meterflow.llm.language_id import SMOOTHING, LanguageIdentifier
from meterflow.llm.trie import Trie
from meterflow.operators.skew import BROADCAST_BYTES_SETTING
from tests.helpers import settings
from tests.llm.texts import (
    sort_by_id,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_prose,
)

VOCABULARY = [b" a", b"ab", b"ba", b" ab", b"bab", b"aa"]
PIECES = sorted({*VOCABULARY, *(bytes([byte]) for byte in range(256))})


def segmentations(text: bytes) -> list[list[bytes]]:
    if not text:
        return [[]]
    return [
        [piece, *rest]
        for piece in PIECES
        if text.startswith(piece)
        for rest in segmentations(text[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    model = LanguageIdentifier(Trie(PIECES, 256), ("x", "y"), np.log(probs))
    normalized_by_text = {
        "ababa": b" ababa",
        "Ab, BAB! aaa": b" ab bab aaa",
        "É": " é".encode(),
        "12": b"",
    }
    expected = [
        np.log(
            sum(
                probs[[PIECES.index(piece) for piece in path]].prod(axis=0)
                for path in segmentations(normalized)
            )
        )
        for normalized in normalized_by_text.values()
    ]
    assert model.log_likelihoods(pa.array(list(normalized_by_text))) == pytest.approx(
        np.array(expected)
    )


def test_em_step_computes_expected_piece_counts(spark):
    model = LanguageIdentifier.fit(
        documents(spark, [(1, "abab aa"), (2, "abab")]), VOCABULARY, iterations=1
    )
    counts = Counter()
    for word, n in ((b" abab", 2), (b" aa", 1)):
        weighted_paths = [
            (path, len(PIECES) ** -len(path)) for path in segmentations(word)
        ]
        for path, weight in weighted_paths:
            for piece in path:
                counts[piece] += (
                    n * weight / sum(path_weight for _, path_weight in weighted_paths)
                )
    expected = [
        (1 - SMOOTHING) * counts[piece] / counts.total() + SMOOTHING / len(PIECES)
        for piece in PIECES
    ]
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(expected, rel=1e-5)


def test_log_space_is_used_only_for_long_words_and_matches_linear_space(monkeypatch):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    model = LanguageIdentifier(Trie(PIECES, 256), ("x", "y"), np.log(probs))
    words = pa.array(["a", "abba" * 500, "babab", "é", "ab" * 15, "zaab"])
    word_counts = pa.record_batch(
        {"lang": list("xyxyxy"), "word": words, "n": [1, 2, 3, 4, 5, 6]}
    )
    lattice_cls = language_id.Lattice
    log_space_words = []
    monkeypatch.setattr(
        language_id,
        "Lattice",
        lambda batch, trie: log_space_words.extend(batch.tolist())
        or lattice_cls(batch, trie),
    )

    def compute_outputs() -> np.ndarray:
        return np.append(
            model.log_likelihoods(words),
            next(model._expected_uses([word_counts]))["uses"],
        )

    default_outputs = compute_outputs()
    assert set(log_space_words) == {"abba" * 500} and np.isfinite(default_outputs).all()
    monkeypatch.setattr(language_id, "SHORT_WORD_BYTES", 0)
    assert default_outputs == pytest.approx(compute_outputs(), rel=1e-12)


def test_deduplicates_words_across_slices_before_scoring(monkeypatch):
    model = LanguageIdentifier(
        Trie(PIECES, 256), ("x",), np.full((len(PIECES), 1), -np.log(len(PIECES)))
    )
    texts = pa.array(["abab aa", "123456", "aa bab", "", "bab abab"])
    expected = model.log_likelihoods(texts)
    lattice_cls = language_id.ShortLattice
    scored_words = []
    monkeypatch.setattr(
        language_id,
        "ShortLattice",
        lambda batch, trie: scored_words.extend(batch) or lattice_cls(batch, trie),
    )
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    assert model.log_likelihoods(texts) == pytest.approx(expected)
    assert len(scored_words) == 3
    assert model.log_likelihoods(texts[:0]).shape == (0, 1)


def test_handles_edge_case_rows_and_tied_languages(spark):
    lang_dfs = [
        documents(spark, [(1, generate_prose(1, 200)), (2, None)], lang)
        for lang in ("b", "a", None)
    ]
    train_df = (
        lang_dfs[0]
        .union(lang_dfs[1])
        .union(lang_dfs[2])
        .union(documents(spark, [(3, "123")], "wordless"))
    )
    model = LanguageIdentifier.fit(train_df.coalesce(1), VOCABULARY, iterations=1)
    assert model.languages == ("a", "b")
    expected = [
        (
            (doc_id, "a", pytest.approx(0.5))
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_by_id(
        model.predict(documents(spark, make_edge_case_rows())).collect()
    ) == sort_by_id(expected)
    assert model.predict(documents(spark, [])).collect() == []


def test_untrained_model_predicts_undetermined_language(spark):
    model = LanguageIdentifier.fit(documents(spark, []), VOCABULARY)
    assert model.predict(documents(spark, [(1, "hello")])).collect() == [
        (1, "und", 0.0)
    ]


def test_rejects_model_exceeding_broadcast_limit(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: 100}), pytest.raises(
        ValueError, match="piece probabilities"
    ):
        LanguageIdentifier.fit(documents(spark, [(1, "hello")]), VOCABULARY)


def test_document_languages(spark, sample_dir, sample_docs):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (n, assign_fold(n, 5) == 0) for n in sorted(sample_docs)
    ]
    assert (
        np.mean(
            [
                row.lang_pred == sample_docs[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 and math.isfinite(row.score) for row in rows)
