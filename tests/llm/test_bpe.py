import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import bpe, corpus, queries
from tests.helpers import make_df, physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, sort_by_id, documents, make_edge_case_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@cache
def both(name: str):
    path = corpus.resolve_vocabulary_path(name)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_edge_cases_and_long_words(name):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aeinrst", k=size)) for size in (47, 48, 49, 50, 20_000)
    ]
    assert_matches_reference_tokenizer(
        name, [*EDGE_CASE_TEXTS[1:], *words, "!" * 101, "ab" * 24, " " * 70]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_latin_characters_in_mixed_contexts(name):
    assert_matches_reference_tokenizer(
        name, [f"{c} A{c}b 1{c}2 !{c}'s '{c}" for c in map(chr, range(0x400))]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAbe'stl 1!\n<|>é́"), max_size=5))
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_splits_words_only_at_unmergeable_byte_pairs(tokenizer):
    fragments = tokenizer.fragments(pa.array([b"the", b"the\x01the"]))
    assert [
        [len(fragment) // 2 for fragment in word] for word in fragments.to_pylist()
    ] == [[3], [3, 1, 3]]


def test_encodes_and_decodes_dataframes(spark, tokenizer, library_tokenizer):
    expected = [
        (n, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in make_edge_case_rows()
    ]
    encoded_df = bpe.encode(documents(spark, make_edge_case_rows()), tokenizer)
    assert sort_by_id(encoded_df.collect()) == sort_by_id(expected)
    decoded = [
        (doc_id, library_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert sort_by_id(bpe.decode(encoded_df, tokenizer).collect()) == sort_by_id(
        decoded
    )
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, 0, -1, 10**6, 1])]
    ).coalesce(1)
    assert sort_by_id(bpe.decode(encoded_df, tokenizer).collect()) == [
        (1, ""),
        (2, '! "'),
    ]


def test_encodes_invalid_utf8_as_replacement_character(
    spark, tokenizer, library_tokenizer
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.encode(corrupt_df, tokenizer).first().ids
        == library_tokenizer.encode("a�b").ids
    )


def test_rejects_unsupported_tokenizer_option(tmp_path):
    spec = json.loads(
        Path(corpus.resolve_vocabulary_path(TOKENIZER_FILES[1])).read_text()
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(str(tmp_path / "random.json"))


def test_token_digests(spark, sample_dir, sample_docs, library_tokenizer):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    digests_df = queries.token_digests(spark, sample_dir)
    assert "Exchange" not in physical_plan(digests_df)
    assert sort_by_id(digests_df.collect()) == sort_by_id(
        build_expected_row(doc_id, row["text"]) for doc_id, row in sample_docs.items()
    )
