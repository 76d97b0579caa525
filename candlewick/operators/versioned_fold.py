"""Compute point-in-time folds of a sequence after each update."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fold_versions(
    slots: np.ndarray,
    values: np.ndarray,
    combine: CombineFn,
    sequence_ids: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, as of each update, the fold of the slots before its own and the fold of all slots.

    Update ``i`` overwrites slot ``slots[i]`` with ``values[i]``. ``combine`` merges two arrays of
    values row by row. It must be associative, with the all-zero value as its identity. To fold
    several sequences at once, pass the integer ID of each update's sequence in ``sequence_ids``.

    This builds a segment tree over the slots, level by level, for all versions at once. Each update
    is combined only with the latest prior update to its sibling node, so ``n`` updates take
    ``n log n`` combine operations, no matter how far back in the sequence they apply.
    """
    nodes = np.unique(slots, return_inverse=True)[1]
    levels = int(nodes.max(initial=0)).bit_length()
    nodes += sequence_ids << levels
    prefixes = np.zeros_like(values)
    totals = values.copy()
    for _ in range(levels):
        updates, sibling_updates = _find_latest_sibling_changes(nodes)
        is_right_child = nodes[updates] % 2 == 1
        right_updates = updates[is_right_child]
        prefixes[right_updates] = combine(
            totals[sibling_updates[is_right_child]], prefixes[right_updates]
        )
        left, right = np.where(
            is_right_child, [sibling_updates, updates], [updates, sibling_updates]
        )
        totals[updates] = combine(totals[left], totals[right])
        nodes //= 2
    return prefixes, totals


def _find_latest_sibling_changes(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of updates with a prior sibling-node update, and of the latest one for each."""
    parent_order = np.argsort(nodes // 2, kind="stable")
    sorted_nodes = nodes[parent_order]
    is_run_start = np.diff(sorted_nodes, prepend=-1) != 0
    prev_run_end = np.maximum.accumulate(np.arange(len(nodes)) * is_run_start) - 1
    has_sibling_update = (prev_run_end >= 0) & (
        sorted_nodes[prev_run_end] == sorted_nodes ^ 1
    )
    return (
        parent_order[has_sibling_update],
        parent_order[prev_run_end[has_sibling_update]],
    )
