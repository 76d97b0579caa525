"""Sequences folded in the same batch do not affect each other's results."""

from __future__ import annotations

import numpy as np

from candlewick.operators.versioned_fold import fold_versions


def test_batched_fold_matches_individual_folds_without_extra_combine_calls():
    rng, combine_calls = np.random.default_rng(0), []
    sequence_ids = np.sort(rng.integers(40, size=2000))
    slots = rng.integers(1 + sequence_ids % 16)
    values = rng.integers(1, 100, size=2000)

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combine_calls.append(len(left))
        return left + right

    batched = np.array(fold_versions(slots, values, combine, sequence_ids))
    assert len(combine_calls) == 2 * 4
    for mask in (sequence_ids == sequence_id for sequence_id in range(40)):
        expected = fold_versions(slots[mask], values[mask], np.add)
        np.testing.assert_array_equal(batched[:, mask], expected)
