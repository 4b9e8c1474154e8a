"""Exact Shapley values (path-dependent TreeSHAP) for a batch of rows, computed from tree leaves.

A feature outside the coalition follows both branches of its splits, weighted by each branch's training row count
(cover), as in Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# A leaf's lookup table doubles with each feature on its path. Tables beyond this total budget are computed per batch.
MAX_TABLE_BYTES = 128 * 2**20
_REMEMBERED_TESTS = 2_048
# Limits on the splits in a table shared by adjacent leaves. The first limit whose tables fit the budget is used.
_SHARED_SPLITS = (10, 7)

# A feature index followed by the ``above``, ``at_most`` and ``excluded`` fields of a condition on that feature.
Test = tuple[int, float, float, tuple[int, ...]]


@dataclass(frozen=True)
class Condition:
    """The combined constraints on one feature along a leaf's path, and their cover fraction (``share``)."""

    above: float = -np.inf
    at_most: float = np.inf
    excluded: tuple[int, ...] = ()
    share: float = 1.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``values`` that satisfy the condition."""
        in_range = (values > self.above) & (values <= self.at_most)
        return in_range & ~np.isin(values, self.excluded) if self.excluded else in_range


@dataclass(frozen=True)
class Leaf:
    """A leaf's contribution to the prediction and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]


def build_shapley_tables(leaves: Sequence[Leaf]) -> list[tuple]:
    """Build lookup tables as plain tuples to broadcast: tests, their features, and contributions for every outcome.

    Adjacent leaves depend on the same few splits, so their contributions are pre-aggregated into a single lookup.
    """
    for max_splits in _SHARED_SPLITS:
        groups = _group_leaves(leaves, max_splits)
        if (
            sum(
                8 * len({test[0] for test in splits}) << len(splits)
                for _, splits in groups
            )
            <= MAX_TABLE_BYTES
        ):
            return [
                _build_group_table(group, sorted(splits)) for group, splits in groups
            ]
    shapley_tables = []
    remaining_bytes = MAX_TABLE_BYTES
    for leaf in leaves:
        tests = [
            (position, c.above, c.at_most, c.excluded)
            for position, c in leaf.conditions.items()
        ]
        cover_fractions = _get_cover_fractions(leaf)
        table = None
        if (table_bytes := cover_fractions.nbytes << len(tests)) <= remaining_bytes:
            table = _build_leaf_table(leaf)
            remaining_bytes = remaining_bytes - table_bytes
        shapley_tables.append(
            (tests, list(leaf.conditions), table, leaf.value, cover_fractions)
        )
    return shapley_tables


def compute_contributions(
    shapley_tables: Sequence[tuple], features: np.ndarray
) -> np.ndarray:
    """Compute each feature's contribution to each row's prediction. Both arrays have shape (n_features, n_rows).

    Test results are cached because adjacent leaves share most of their tests and trees share many thresholds.
    """

    @lru_cache(_REMEMBERED_TESTS)
    def evaluate_test(position: int, *condition_args) -> np.ndarray:
        return Condition(*condition_args).holds(features[position]).astype(np.uint16)

    contributions = np.zeros(features.shape)
    for tests, positions, table, leaf_value, cover_fractions in shapley_tables:
        bitmasks = np.zeros(
            features.shape[1], np.uint16 if len(tests) <= 16 else np.uint32
        )
        for test in reversed(tests):
            bitmasks += bitmasks
            bitmasks += evaluate_test(*test)
        outcomes = bitmasks.astype(np.intp)
        if table is None:
            patterns = np.flatnonzero(np.bincount(outcomes))
            table = np.zeros((len(tests), patterns.max(initial=0) + 1))
            table[:, patterns] = (
                leaf_value * _compute_path_shapley_values(patterns, cover_fractions).T
            )
        for position, shapley_values in zip(positions, table, strict=True):
            contributions[position] += shapley_values.take(outcomes)
    return contributions


def _condition_to_splits(
    position: int, condition: Condition
) -> list[tuple[Test, bool]]:
    """Decompose a condition into individual splits, each paired with its required outcome."""
    bounds = [(condition.above, True), (condition.at_most, False)]
    threshold_splits = [
        ((position, bound, np.inf, ()), expected)
        for bound, expected in bounds
        if abs(bound) < np.inf
    ]
    return threshold_splits + [
        ((position, -np.inf, np.inf, (value,)), True) for value in condition.excluded
    ]


def _group_leaves(
    leaves: Sequence[Leaf], max_splits: int
) -> list[tuple[list[Leaf], set[Test]]]:
    """Group consecutive leaves together with their splits. Only a single-leaf group may exceed ``max_splits``."""
    groups = []
    for leaf in leaves:
        splits = {
            test
            for item in leaf.conditions.items()
            for test, _ in _condition_to_splits(*item)
        }
        if not groups or len(groups[-1][1] | splits) > max_splits:
            groups.append(([], set()))
        groups[-1][0].append(leaf)
        groups[-1][1].update(splits)
    return groups


def _build_group_table(leaves: Sequence[Leaf], tests: list[Test]) -> tuple:
    positions = sorted({test[0] for test in tests})
    outcomes = np.arange(2 ** len(tests))
    test_results = {test: (outcomes >> bit) & 1 for bit, test in enumerate(tests)}
    table = np.zeros((len(positions), len(outcomes)))
    for leaf in leaves:
        patterns = np.zeros_like(outcomes)
        for bit, item in enumerate(leaf.conditions.items()):
            patterns += (
                np.all(
                    [
                        test_results[test] == expected
                        for test, expected in _condition_to_splits(*item)
                    ],
                    axis=0,
                )
                * 2**bit
            )
        table[list(map(positions.index, leaf.conditions))] += _build_leaf_table(leaf)[
            :, patterns
        ]
    return tests, positions, table, None, None


def _build_leaf_table(leaf: Leaf) -> np.ndarray:
    return (
        leaf.value
        * _compute_path_shapley_values(
            np.arange(2 ** len(leaf.conditions)), _get_cover_fractions(leaf)
        ).T.copy()
    )


def _get_cover_fractions(leaf: Leaf) -> np.ndarray:
    return np.array([condition.share for condition in leaf.conditions.values()])


def _compute_path_shapley_values(
    patterns: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of reaching a leaf for each bit pattern of satisfied conditions.

    The sum over all coalitions equals the integral of a polynomial from 0 to 1, for which Gauss-Legendre
    quadrature is exact.
    """
    satisfied = (patterns[:, None] >> np.arange(len(cover_fractions))) & 1
    factors = cover_fractions + _NODES[:, None, None] * (satisfied - cover_fractions)
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return (satisfied - cover_fractions) * (
        _WEIGHTS[:, None, None] * leave_one_out_products
    ).sum(axis=0)


# Twelve quadrature nodes give exact results for paths with up to 24 distinct features.
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(12)
_NODES, _WEIGHTS = (_NODES + 1) / 2, _WEIGHTS / 2
