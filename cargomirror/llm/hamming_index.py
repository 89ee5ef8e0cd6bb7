"""A Gray-order hierarchical index for Hamming-distance joins.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce".
Neighbours in Gray order share many bits. Each internal node stores the bits common to all fingerprints below it,
so the distance between two nodes is a lower bound for every descendant pair and can prune them all at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cargomirror.llm.arrays import (
    sizes_to_group_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
)

_FANOUT = 3
_PAIRS_PER_STEP = 1 << 14


class _TreeLevel(NamedTuple):
    """One tree level. Node ``i`` has common bits ``pattern[i]`` under ``mask[i]`` and first child ``children[i]``."""

    pattern: np.ndarray
    mask: np.ndarray
    children: np.ndarray | None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


def find_near_pairs(
    fingerprints: np.ndarray, tree_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs with the same tree id and a Hamming distance of at most ``max_distance``."""
    order = np.lexsort((gray_rank(fingerprints), tree_ids))
    levels = _build_levels(fingerprints[order], tree_ids[order])
    roots = np.arange(len(levels[-1].mask))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        height, left, right = stack.pop()
        if len(left) > _PAIRS_PER_STEP:
            stack.append((height, left[_PAIRS_PER_STEP:], right[_PAIRS_PER_STEP:]))
            left = left[:_PAIRS_PER_STEP]
            right = right[:_PAIRS_PER_STEP]
        if height == 0:
            yield order[left[left < right]], order[right[left < right]]
            continue
        left, right = _expand_children(levels[height], left, right)
        right, left = _expand_children(levels[height], right, left)
        pattern, mask, _ = levels[height - 1]
        lower_bounds = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        )
        is_candidate = (lower_bounds <= max_distance) & (left <= right)
        stack.append((height - 1, left[is_candidate], right[is_candidate]))


def find_component_roots(
    fingerprints: np.ndarray, tree_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, using ``find_near_pairs`` as edges."""
    root = np.arange(len(fingerprints))
    for left, right in find_near_pairs(fingerprints, tree_ids, max_distance):
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    return root


def _build_levels(fingerprints: np.ndarray, tree_ids: np.ndarray) -> list[_TreeLevel]:
    """Build the levels bottom-up, from the sorted fingerprints to one root per tree."""
    levels = [_TreeLevel(fingerprints, np.full_like(fingerprints, 2**64 - 1), None)]
    while not (is_tree_start := run_start_mask(tree_ids)).all():
        pattern, mask, _ = levels[-1]
        children = run_offsets(
            concat_ranges(0, np.diff(run_offsets(is_tree_start))) % _FANOUT == 0
        )
        starts = children[:-1]
        differing_bits = np.bitwise_or.reduceat(
            pattern, starts
        ) ^ np.bitwise_and.reduceat(pattern, starts)
        levels.append(
            _TreeLevel(
                pattern[starts],
                np.bitwise_and.reduceat(mask, starts) & ~differing_bits,
                children,
            )
        )
        tree_ids = tree_ids[starts]
    return levels


def _expand_children(
    level: _TreeLevel, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    child_counts = level.children[nodes + 1] - level.children[nodes]
    return (
        concat_ranges(level.children[nodes], child_counts),
        paired_nodes[sizes_to_group_ids(child_counts)],
    )
