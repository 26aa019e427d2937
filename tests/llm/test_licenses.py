"""The text surrounding the license notices in these tests is synthetic."""

import random
import re

import pytest

from meterflow.llm import licenses, queries
from tests.helpers import make_df
from tests.llm.texts import (
    ascii_lower,
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_prose,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_key_phrases(text: str | None) -> list[tuple[int, str]]:
    words = tokenize(text)
    phrases = [
        (phrase.split(), label) for phrase, label in licenses.KEY_PHRASES.items()
    ]
    return [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


def assert_join_is_exact(spark, threshold: float) -> None:
    rng = random.Random(0)

    def generate_token_lists(count: int, max_size: int) -> list[list[int]]:
        weights = [1 / (token + 2) for token in range(30)]
        return [
            rng.choices(range(30), weights, k=rng.randint(1, max_size))
            for _ in range(count)
        ]

    def make_tokens_df(id_col: str, token_lists: list[list[int]]):
        rows = [
            (set_id, token)
            for set_id, tokens in enumerate(token_lists)
            for token in (*tokens, None)
        ]
        return make_df(spark, f"{id_col} int, token int", rows).coalesce(2)

    blocks = generate_token_lists(200, 30)
    templates = generate_token_lists(25, 12)
    containment_scores = [
        (
            block_id,
            template_id,
            len(set(block_tokens) & set(template_tokens)) / len(set(template_tokens)),
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
    ]
    matches_df = licenses.containment_join(
        make_tokens_df("block", blocks),
        make_tokens_df("template", templates),
        threshold,
    )
    assert sorted(matches_df.collect()) == [
        row for row in containment_scores if row[2] >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    assert_join_is_exact(spark, threshold)


def test_containment_join_matches_brute_force_without_broadcast(spark, cluster_like):
    assert_join_is_exact(spark, 0.7)


def test_detects_and_classifies_notices_at_any_offset(spark):
    reworded = "Permission is hereby granted,\n * free of charge, to any company obtaining a copy of this software"
    cases = [
        (f"{'word ' * offset}{reworded} {generate_prose(offset, 40)}", {"mit"})
        for offset in range(45)
    ]
    cases += [
        (
            f"{generate_prose(0, 20_000)} Licensed under the APACHE License, Version 2.0.",
            {"apache-2.0"},
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
        ("See the GNU Lesser General Public License.", {"lgpl"}),
        ("Released under the Zeta License by a team at MIT.", set()),
        (" ".join(reversed(tokenize(reworded))), set()),
    ]
    rows = sorted(
        licenses.detect_licenses(
            documents(spark, enumerate(text for text, _ in cases))
        ).collect()
    )
    assert [{notice.label for notice in row.notices} for row in rows] == [
        labels for _, labels in cases
    ]
    assert max(notice.containment for notice in rows[0].notices) == 13 / 15


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *[(20, "CC_BY cc-by, All\nrights RESERVED; cc bye, cc\xa0by")] * 2,
    ]
    actual = sort_by_id(licenses.detect_licenses(documents(spark, rows)).collect())
    assert [row[:3] for row in actual] == sort_by_id(
        (n, len(tokenize(text)), find_key_phrases(text)) for n, text in rows
    )
    assert [row[3] for row in actual if row[3]] == [[(0, "reserved", 1.0)]] * 2
    assert licenses.detect_licenses(documents(spark, [])).collect() == []


def test_license_labels(spark, sample_dir, sample_docs):
    rows = queries.license_labels(spark, sample_dir).collect()
    assert len(rows) == len(sample_docs)
    for row in rows:
        text = sample_docs[row.doc_id]["text"]
        starts, labels = [*zip(*find_key_phrases(text))] or ((), ())
        assert row[1:5] == (
            len(tokenize(text)),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels))) and set(labels) <= set(
            row.labels.split(",")
        )
        assert ("mit" in row.labels.split(",")) == (
            "under the mit license" in " ".join(tokenize(text))
        )
        assert 0 <= row.score <= 1
