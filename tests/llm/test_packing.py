import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import packing, queries
from tests.llm.texts import documents, make_edge_case_rows, generate_prose


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*packing.first_fit(lengths, 20))) == expected


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.first_fit([21], 20)


def test_places_longest_pieces_first_and_breaks_ties_by_id(spark):
    pieces = [(1, 0, 3), (2, 0, 7), (3, 0, 3), (4, 0, 6), (5, 0, 1)]
    packed_df = packing.place(
        spark.createDataFrame(pieces, "doc_id long, start long, length long"),
        1,
        capacity=10,
    )
    assert sorted(
        (row.doc_id, row.sequence_id, row.offset) for row in packed_df.collect()
    ) == [
        (1, 0, 7),
        (2, 0, 0),
        (3, 1, 6),
        (4, 1, 0),
        (5, 1, 9),
    ]


def test_edge_case_documents_round_trip_through_padded_sequences(
    spark, tokenizer, library_tokenizer
):
    packed_df = packing.pack(
        documents(spark, make_edge_case_rows()), tokenizer, end_id=1, capacity=100
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(
            packed_df, pad_id=70_000, capacity=100
        ).collect()
    }
    ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    for sequence_id, row in sequences.items():
        assert len(ids[sequence_id]) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        )
        assert ids[sequence_id][row.n_tokens :] == [70_000] * row.padding

    actual = [
        (p.doc_id, p.start, ids[p.sequence_id][p.offset : p.offset + p.length])
        for p in packed_df.collect()
    ]
    encoded_docs = [
        (doc_id, library_tokenizer.encode(text or "").ids + [1])
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, i, tokens[i : i + 100])
        for doc_id, tokens in encoded_docs
        for i in range(0, len(tokens), 100)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert packing.pack(documents(spark, []), tokenizer, 1).collect() == []


def test_does_not_pad_sequence_with_power_of_two_length(spark, tokenizer):
    sequence = packing.build_sequences(
        packing.pack(documents(spark, [(1, "a b c")]), tokenizer, 1)
    ).first()
    assert (sequence.n_tokens, sequence.padding, len(sequence.ids)) == (4, 0, 16)


def test_packing_is_per_group_and_independent_of_partitioning(spark, tokenizer):
    pieces_df = packing.cut(
        documents(spark, [(n, generate_prose(n, 5 + n)) for n in range(60)]),
        tokenizer,
        1,
        256,
    ).cache()
    placements = sorted(packing.place(pieces_df.drop("ids"), 4, 256).collect())
    assert {row.sequence_id >> 32 for row in placements} == {0, 1, 2, 3}
    assert (
        sorted(packing.place(pieces_df.drop("ids").repartition(3), 4, 256).collect())
        == placements
    )


def test_packed_pieces(spark, sample_dir, sample_docs, library_tokenizer):
    ids = {
        doc_id: library_tokenizer.encode(row["text"]).ids + [1]
        for doc_id, row in sample_docs.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(ids[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)


def test_skewed_document_lengths_produce_balanced_groups(spark, tokenizer):
    docs_df = documents(spark, [(1, "word " * 40_000), (2, "word " * 100), (3, None)])
    num_groups = packing.estimate_group_count(docs_df, group_bytes=25_000)
    placements = packing.place(
        packing.cut(docs_df, tokenizer, 1, capacity=64), num_groups, capacity=64
    ).collect()
    group_sizes = np.bincount(
        [row.sequence_id >> 32 for row in placements],
        [row.length for row in placements],
    )
    assert (
        len(group_sizes) == num_groups == 9
        and group_sizes.sum() == 40_103
        and group_sizes.max() < 1.5 * group_sizes.mean()
    )
    assert len({(row.sequence_id, row.offset) for row in placements}) == len(placements)
