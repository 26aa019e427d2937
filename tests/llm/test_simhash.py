import random

import numpy as np
import pytest
import xxhash

from meterflow.llm import queries, simhash
from meterflow.llm.components import EDGE_SCHEMA, components
from tests.helpers import make_df
from tests.llm.texts import (
    ascii_lower,
    sort_by_id,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [] if root in component_ids else [root]
        while stack:
            current = fingerprints[stack.pop()]
            neighbours = [
                n
                for n, other in fingerprints.items()
                if n not in component_ids and (current ^ other).bit_count() <= radius
            ]
            component_ids.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return component_ids


def assert_links_are_exact(spark, radius: int, bucket_variants: int) -> None:
    """Assert that component IDs match a brute-force comparison of all pairs.

    The input contains random walks with step sizes near the Hamming radius, a dense cluster,
    and exact duplicates that make up a third of the rows.
    """
    rng = random.Random(radius)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(150)] + [
        12345
    ] * 180
    for _ in range(35):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(
                flip_bits(values[-1], rng.choice([radius, radius, radius + 1]))
            )
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(fp)) for n, fp in fingerprints.items()],
    )
    actual = simhash.assign_component_ids(
        df.coalesce(2), radius, bucket_variants
    ).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == find_connected_components(fingerprints, radius)


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_components_match_brute_force(spark, radius):
    assert_links_are_exact(spark, radius, simhash.BUCKET_VARIANTS)


def test_splitting_skewed_buckets_preserves_components(spark, cluster_like):
    assert_links_are_exact(spark, 4, bucket_variants=70_000)


def test_finds_components_of_chain_and_star_graphs_across_tasks(
    spark, cluster_like, many_tasks
):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((100, n) for n in range(101, 200)),
        *((400, n) for n in range(300, 400)),
    ]
    actual = components(
        make_df(
            spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges]
        ).coalesce(2)
    ).collect()
    groups = (range(24), range(100, 200), range(300, 401))
    assert sorted(actual) == [
        (node, group[0]) for group in groups for node in group[1:]
    ]


def test_handles_edge_case_rows(spark):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in make_edge_case_rows()}
    component_ids = find_connected_components(
        {n: fp for n, fp in fingerprints.items() if n is not None}, 4
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_ids.get(doc_id))
        for doc_id, _ in make_edge_case_rows()
    ]
    assert sort_by_id(
        simhash.find_near_duplicates(documents(spark, make_edge_case_rows())).collect()
    ) == sort_by_id(expected)
    assert component_ids[2] == 0 and fingerprints[2] == 0
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_deduplicate_keeps_one_document_per_component(spark, either_plan):
    text = generate_prose(3, 5000)
    rows = [
        (1, f"{text} and more"),
        (2, text),
        (3, text.upper()),
        (4, generate_prose(4, 5000)),
    ]
    deduplicated = simhash.deduplicate(documents(spark, rows)).collect()
    assert sorted(deduplicated) == documents(spark, [rows[0], rows[3]]).collect()


def test_near_duplicate_groups(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: fingerprint(row["text"]) for doc_id, row in sample_docs.items()
    }
    component_ids = find_connected_components(fingerprints, 4)
    expected = [
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    ]
    assert sort_by_id(
        queries.near_duplicate_groups(spark, sample_dir).collect()
    ) == sort_by_id(expected)
