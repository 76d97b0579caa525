"""Best-fit-decreasing bin packing (Johnson, 1973) over a histogram of item sizes.

The best-fit bin for an item remains the best fit for the next item of that size until it runs out
of space. Equal-sized items are therefore assigned in bulk, with the same result as assigning them
one by one. Runtime scales with the number of distinct sizes and bins, not the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# Relative tolerance of the search for the minimum capacity.
CAPACITY_TOLERANCE = 1e-4


class BinAssignment(NamedTuple):
    """Assignment to ``bin`` of the items of one size with indices in ``[first, end)``."""

    size: int
    first: int
    end: int
    bin: int


class _Node(NamedTuple):
    """A node in an AVL tree of open bins, keyed by remaining capacity and bin id."""

    key: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[BinAssignment]:
    """Assign ``(size, count)`` items, largest first, to the fullest bin that can hold each one.

    Ties go to the bin opened first. An item larger than the capacity gets its own bin.
    """
    assignments, open_bins, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        assigned = 0
        while assigned < count:
            best_fit, open_bins = _pop_best_fit(open_bins, size)
            free_space, bin_id = best_fit or (max(capacity, size), num_bins)
            num_bins += best_fit is None
            num_items = min(count - assigned, free_space // size)
            assignments.append(
                BinAssignment(size, assigned, assigned + num_items, bin_id)
            )
            assigned = assigned + num_items
            free_space = free_space - num_items * size
            if free_space:
                open_bins = _insert(open_bins, (free_space, bin_id))
    return assignments


def pack_into_bins(
    histogram: Sequence[tuple[int, int]], max_bins: int
) -> list[BinAssignment]:
    """Balance items across at most ``max_bins`` bins, using the smallest capacity found to fit."""
    total_size = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in sorted(histogram, reverse=True):
        if size * shared_bins <= total_size or count >= shared_bins:
            break
        total_size = total_size - size * count
        shared_bins = shared_bins - count

    def try_pack(capacity: int) -> list[BinAssignment] | None:
        assignments = best_fit_decreasing(histogram, capacity)
        return (
            assignments
            if all(assignment.bin < max_bins for assignment in assignments)
            else None
        )

    lower_bound = max(-(-total_size // shared_bins), 1) - 1
    step = tolerance = max(int(lower_bound * CAPACITY_TOLERANCE), 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (assignments := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = assignments
    return best


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(key, None, None)
    if key < tree.key:
        return _rebalance(tree.key, _insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Return the smallest key with capacity for ``size``, if any, and the tree without that key."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        best_fit, right = _pop_best_fit(tree.right, size)
        return best_fit, _rebalance(tree.key, tree.left, right)
    best_fit, left = _pop_best_fit(tree.left, size)
    if best_fit:
        return best_fit, _rebalance(tree.key, left, tree.right)
    successor, right = _pop_best_fit(tree.right, size)
    return tree.key, _rebalance(successor, left, right) if successor else left


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if they are unbalanced."""
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            inner = left.right
            left = _make_node(
                inner.key, _make_node(left.key, left.left, inner.left), inner.right
            )
        return _make_node(left.key, left.left, _make_node(key, left.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            inner = right.left
            right = _make_node(
                inner.key, inner.left, _make_node(right.key, inner.right, right.right)
            )
        return _make_node(right.key, _make_node(key, left, right.left), right.right)
    return _make_node(key, left, right)


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, max(_height(left), _height(right)) + 1)


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
