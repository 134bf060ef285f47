"""Suffix tree construction for a group of suffixes that fits in memory.

The tree is built top-down, as in Giegerich, Kurtz and Stoye, "Efficient Implementation of Lazy
Suffix Trees" (2003), but vectorised over all open edges at each depth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie with one leaf per suffix. Internal node 0 is the root.

    ``parents`` and ``depths`` describe the internal nodes, with depth measured in symbols from the
    root. ``leaf_parents`` holds the parent node of each suffix's leaf.
    """

    parents: np.ndarray
    depths: np.ndarray
    leaf_parents: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return the length of each suffix's longest common prefix with any other suffix."""
        return self.depths[self.leaf_parents]


def build_suffix_tree(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> SuffixTree:
    """Build the tree of the suffixes ``symbols[start:end]``. Symbols must be non-negative."""
    parents = [np.array([-1])]
    depths = [np.array([0])]
    leaf_parents = np.zeros(len(starts), np.int64)
    num_nodes, depth = 1, 0

    # Suffixes that still share an edge are contiguous in ``active``; ``is_first`` marks the first.
    active = np.flatnonzero(ends > starts)
    is_first = np.arange(len(active)) == 0
    while len(active) > 1:
        pos = starts[active] + depth
        # Give each suffix a unique terminator.
        next_symbols = np.where(
            pos < ends[active], symbols.take(pos, mode="clip"), -1 - active
        )
        splits = np.flatnonzero((next_symbols[1:] != next_symbols[:-1]) & ~is_first[1:])
        if len(splits):
            edges = np.cumsum(is_first) - 1
            is_branching = np.zeros(edges[-1] + 1, bool)
            is_branching[edges[splits]] = True
            idx = np.flatnonzero(is_branching[edges])
            if depth:
                parents.append(leaf_parents[active[is_first][is_branching]])
                depths.append(np.full(len(parents[-1]), depth))
                leaf_parents[active[idx]] = (
                    num_nodes + np.cumsum(is_branching)[edges[idx]] - 1
                )
                num_nodes += len(parents[-1])
            order = idx[np.lexsort((next_symbols[idx], edges[idx]))]
            active[idx], next_symbols[idx] = active[order], next_symbols[order]
            is_first[1:] |= next_symbols[1:] != next_symbols[:-1]
            shares_edge = ~(is_first & np.append(is_first[1:], True))
            active = active[shares_edge]
            is_first = is_first[shares_edge]
        depth += 1
    return SuffixTree(np.concatenate(parents), np.concatenate(depths), leaf_parents)
