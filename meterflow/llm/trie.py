"""Vectorized multi-pattern matching: find every occurrence of many short sequences in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from meterflow.llm.batches import offsets_to_parent_indices


class Trie:
    """Prefix tree of distinct sequences of symbols below `alphabet_size`, such as word-piece bytes or phrase words."""

    def __init__(self, entries: Sequence[Sequence[int]], alphabet_size: int):
        arcs, entry_by_node = {}, {}
        for entry_idx, entry in enumerate(entries):
            node = 0
            for symbol in entry:
                node = arcs.setdefault(node * alphabet_size + symbol, len(arcs) + 1)
            entry_by_node[node] = entry_idx
        self._alphabet = alphabet_size
        self._arcs = pd.Index(list(arcs), dtype=np.int64)
        self._entry_at = np.array(
            [-1, *(entry_by_node.get(node, -1) for node in arcs.values())]
        )

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's next node (0 if none) and the entry ending there (-1 if none). The root is node 0."""
        nodes = self._arcs.get_indexer(nodes * self._alphabet + symbols) + 1
        return nodes, self._entry_at[nodes]

    def find(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (4, n) array of each match's text index, start, end and entry. Negative symbols never match."""
        start = np.flatnonzero(symbols >= 0)
        text_idx = offsets_to_parent_indices(offsets)[start]
        end = start
        node = np.zeros_like(start)
        matches = [np.empty((4, 0), np.int64)]
        while len(start):
            node, entry_idx = self.step(node, symbols[end])
            end = end + 1
            complete = np.flatnonzero(entry_idx >= 0)
            matches.append(
                np.stack(
                    [
                        text_idx[complete],
                        start[complete],
                        end[complete],
                        entry_idx[complete],
                    ]
                )
            )
            active = np.flatnonzero((node > 0) & (end < offsets[text_idx + 1]))
            text_idx = text_idx[active]
            start = start[active]
            end = end[active]
            node = node[active]
        return np.concatenate(matches, axis=1)
