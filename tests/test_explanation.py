"""Tests for Shapley contributions against a brute-force reference implementation."""

import math
from itertools import combinations, product

import numpy as np
import pytest

from filmloom.features.splits import TrainingSet
from filmloom.models import shapley
from filmloom.models.explanation import EXPLAINED_FEATURES, explain
from filmloom.models.settings import ForestSettings
from filmloom.models.shapley import (
    Condition,
    Leaf,
    compute_contributions,
    build_shapley_tables,
)
from filmloom.models.training import DesignMatrix
from tests import made_up

EFFECT_COLUMNS = [f"{name}_effect" for name in EXPLAINED_FEATURES]


def brute_force_shapley_values(leaves: list[Leaf], row: np.ndarray) -> list[float]:
    """Return each feature's weighted average marginal contribution over all coalitions of the other features."""

    def coalition_value(coalition):
        return sum(
            leaf.value
            * math.prod(
                c.holds(row[f]) if f in coalition else c.share
                for f, c in leaf.conditions.items()
            )
            for leaf in leaves
        )

    feature_indices = range(len(row))
    return [
        sum(
            (coalition_value({*coalition, feature}) - coalition_value(coalition))
            / (len(row) * math.comb(len(row) - 1, size))
            for size in feature_indices
            for coalition in combinations(set(feature_indices) - {feature}, size)
        )
        for feature in feature_indices
    ]


@pytest.mark.parametrize("table_bytes", [100, 2**20])
def test_contributions_match_brute_force_shapley_values(monkeypatch, table_bytes):
    monkeypatch.setattr(shapley, "MAX_TABLE_BYTES", table_bytes)
    rng = np.random.default_rng(0)

    def make_random_condition():
        above, at_most, excluded = rng.integers([-1, 3, 0], [2, 6, 9])
        return Condition(above, at_most, (excluded,), share=rng.uniform(0.01, 0.99))

    paths = [rng.permutation(6)[:depth] for depth in (0, 1, 2, 3, 5, 6, 6)]
    leaves = [
        Leaf(rng.normal(), {feature: make_random_condition() for feature in path})
        for path in paths
    ]
    features = rng.integers(0, 6, (6, 8)).astype(float)
    expected = np.array(
        [brute_force_shapley_values(leaves, row) for row in features.T]
    ).T
    assert compute_contributions(
        build_shapley_tables(leaves), features
    ) == pytest.approx(expected, abs=1e-12)


def test_leaves_in_same_subtree_share_one_lookup_table():
    conditions = [Condition(at_most=0.5, share=0.3), Condition(above=0.5, share=0.7)]
    leaves = [
        Leaf(value**2, dict(enumerate(path)))
        for value, path in enumerate(product(conditions, repeat=3))
    ]
    rows = np.array(list(product([0.5, 1.0], repeat=3)))
    [table] = build_shapley_tables(leaves)
    assert compute_contributions([table], rows.T).T == pytest.approx(
        np.array([brute_force_shapley_values(leaves, row) for row in rows])
    )


def test_genre_only_signal_is_fully_attributed_to_genre(spark, tmp_path):
    rows = [
        made_up.make_raw_film(key, genre=f"G{key % 3}", rating=str(3 + key % 3 * 3))
        for key in range(60)
    ]
    training_set = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", rows)
    )
    model = (
        DesignMatrix.of(training_set.train)
        .fit(ForestSettings(trees=4, depth=3))
        .save(tmp_path)
    )
    explanations = explain(
        training_set.films.replace("G1", "never seen", "genre"), model, key="row_id"
    ).toPandas()
    assert list(explanations.base_value + explanations.genre_effect) == pytest.approx(
        list(explanations.prediction)
    )
    assert not explanations[EFFECT_COLUMNS].drop(columns="genre_effect").any(axis=None)
