"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import salted_join
from meterflow.session import materialize, staged

EDGE_SCHEMA = "node long, smaller long"
# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 50


def components(links: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its component as `component`, omitting the minimum nodes themselves.

    Each edge in `links` connects a `node` to a `smaller` one. The iteration count is logarithmic in component size.
    Each iteration is staged in the shared directory and deleted once the next has been written.
    """
    with ExitStack() as stack:
        links = stack.enter_context(staged(_contract_edges(links), "links"))
        steps = cycle((_large_star, _small_star))
        while not _is_star_forest(links):
            with stack.pop_all():
                links = stack.enter_context(staged(next(steps)(links), "links"))
        return materialize(
            links.withColumnRenamed("smaller", "component"), "components"
        )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Replace a task's edges with one edge from each non-root node to the minimum node of its local component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "smaller": nodes[root[is_non_root]]})


def _contract_edges(links: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
            edges = pa.Table.from_batches(chunk)
            yield from build_star_edges(
                edges["node"].to_numpy(), edges["smaller"].to_numpy()
            ).to_batches()

    return links.distinct().mapInArrow(contract_partition, EDGE_SCHEMA)


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("smaller").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        links,
        _get_min_neighbours(links).withColumnRenamed("node", "smaller"),
        ["smaller"],
    )
    return joined.select(
        "node", F.coalesce("least", "smaller").alias("smaller")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("smaller") == F.col("least"), F.col("node")).otherwise(
        F.col("smaller")
    )
    joined = salted_join(links, _get_min_neighbours(links), ["node"], "inner")
    return _contract_edges(
        joined.select(source_node.alias("node"), F.col("least").alias("smaller"))
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("smaller", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("has_smaller"), F.count("*").alias("degree")
    )
    return (
        degrees.filter((F.col("has_smaller") == 1) & (F.col("degree") > 1)).count() == 0
    )
