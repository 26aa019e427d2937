import random

import pytest

from meterflow.operators.chains import resolve_chains
from tests.helpers import make_df, collect_rows


def _follow_links_naively(parents: dict) -> list[tuple]:
    chain_by_node = {}
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        chain_by_node[node] = chain
    expected = []
    for node, chain in sorted(chain_by_node.items()):
        subtree_nodes = [other for other in parents if node in chain_by_node[other]]
        root_and_depth = (
            (None, None)
            if parents[chain[-1]] in parents
            else (chain[-1], len(chain) - 1)
        )
        expected.append((node, *root_and_depth, len(subtree_nodes), sum(subtree_nodes)))
    return expected


def _follow_links_with_spark(spark, parents: dict) -> list[tuple]:
    edges = [(node, parent, float(node)) for node, parent in parents.items()]
    return collect_rows(
        resolve_chains(make_df(spark, "node long, parent long, weight double", edges))
    )


def _make_mixed_graph() -> dict:
    rng = random.Random(4)
    long_chain = {node: node - 1 for node in range(70)}
    star = dict.fromkeys(range(100, 160), 35)
    cycle_with_tail = {node: node + 1 for node in range(200, 250)} | {250: 228}
    isolated_cycles = {300: 301, 301: 302, 302: 303, 303: 300, 310: 310}
    random_graph = {
        node: rng.choice([None, *range(400, 470)]) for node in range(400, 460)
    }
    return long_chain | star | cycle_with_tail | isolated_cycles | random_graph


@pytest.mark.parametrize(
    "parents",
    [
        _make_mixed_graph(),
        {node: (node + 1) % 37 for node in range(37)},
        {1: None, 2: 1, 3: 2},
        {},
    ],
    ids=["tangle", "one loop", "no loop", "empty"],
)
def test_pointer_doubling_matches_naive_traversal(spark, parents):
    assert _follow_links_with_spark(spark, parents) == _follow_links_naively(parents)


def test_resolves_chains_with_skewed_parent(spark, cluster_like):
    parents = {0: 1, 1: 0} | dict.fromkeys(range(2, 150), 0)
    assert _follow_links_with_spark(spark, parents) == _follow_links_naively(parents)
