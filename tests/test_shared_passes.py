"""Test that models fitted in shared passes over the training data match models fitted individually."""

import pytest

from filmloom.features.splits import TrainingSet
from filmloom.models import ensembles, search
from filmloom.models.registry import TrainingConfig
from filmloom.models.settings import BoostingSettings, ForestSettings
from filmloom.models.training import prefit_candidates
from filmloom.models.validation import fold_designs, fold_error
from tests import made_up
from tests.test_ensembles import counted_jobs
from tests.test_tree_sum import generate_raw_films

CANDIDATES = [
    BoostingSettings(rounds=3, depth=3, feature_share=0.9),
    BoostingSettings(rounds=6, depth=1, learning_rate=0.3, row_share=0.7),
    BoostingSettings(rounds=2, depth=4, min_leaf=1_000),
    BoostingSettings(rounds=2, depth=0),
]


@pytest.fixture(scope="module")
def folds(spark):
    films_df = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", generate_raw_films())
    ).films
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("filmloom.models.training.partitions_for", lambda *_: 5)
        return list(fold_designs(TrainingSet.divide(films_df, folds=2)).values())


def fit_candidate_trees(folds) -> list:
    return [
        [tree.tolist() for tree in fold.fit(settings).tree_sum.trees]
        for fold in folds
        for settings in CANDIDATES
    ]


@pytest.fixture(scope="module")
def one_by_one(folds):
    return fit_candidate_trees(folds)


def test_batched_fits_use_same_pass_count_as_longest_fit(spark, folds, one_by_one):
    with counted_jobs(spark) as jobs:
        prefit_candidates(folds, CANDIDATES)
        assert fit_candidate_trees(folds) == one_by_one
    assert len(jobs) == 9 and not any(fold.grown for fold in folds)


def test_shuffle_fallback_above_collect_limit_builds_same_trees(
    folds, one_by_one, monkeypatch
):
    monkeypatch.setattr(ensembles, "_MAX_COLLECTED_CELLS", 6 * folds[0].binned.stride)
    monkeypatch.setattr(ensembles, "_NODES_PER_REFRESH", 8)
    monkeypatch.setattr(ensembles, "_REFRESHES_PER_CHECKPOINT", 2)
    prefit_candidates(folds, CANDIDATES)
    assert fit_candidate_trees(folds) == one_by_one


def test_batched_trials_produce_same_fold_errors_in_fewer_jobs(spark, folds):
    with counted_jobs(spark) as batched_jobs:
        actual = search._compute_fold_errors(CANDIDATES[:1], folds)
    with counted_jobs(spark) as sequential_jobs:
        expected = [fold_error(fold, CANDIDATES[0]) for fold in folds]
    assert actual == {CANDIDATES[0]: pytest.approx(expected, rel=1e-12)}
    assert len(sequential_jobs) - len(batched_jobs) == 9
