"""Tests for model training, tuning and evaluation, using holdout accuracy and recomputed metrics."""

import logging
import math
import random
import threading
from collections import Counter

import numpy as np
import pytest

from filmloom.errors import NoTrainingFilmsError
from filmloom.features.splits import TrainingSet
from filmloom.models import registry, search
from filmloom.models.evaluation import compare_models
from filmloom.models.rating_model import RatingModel, predict
from filmloom.models.registry import describe_models
from filmloom.models.settings import BoostingSettings, ForestSettings
from filmloom.models.training import DesignMatrix, partitions_for
from filmloom.models.validation import fold_designs
from filmloom.plans.scoring_sql import REQUEST_STATUSES
from filmloom.sources.versions import VersionedFolder
from tests import made_up
from tests.support import SMALL_TRAINING_CONFIG, index_by_key, records

KNOWN_RATINGS_SQL = f"""
SELECT request_id, last(rating ORDER BY reported_at, report_id) AS rating
FROM rating_reports JOIN ({REQUEST_STATUSES}) USING (request_id)
WHERE isfinite(rating) AND status = 'ok' GROUP BY request_id
"""


def split_by_subset(predictions):
    return (
        predictions[predictions.subset == "train"],
        predictions[predictions.subset == "test"],
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def make_raw_films(count: int = 60) -> list[dict]:
    return [
        made_up.make_raw_film(
            key,
            rating=str(4 + key % 6),
            meta_score=str(key % 6 * 10 + key % 7),
            genre=f"G{key % 4}",
        )
        for key in range(count)
    ]


def test_full_search_respects_bounds_and_prunes_weak_trials(spark, monkeypatch):
    """Stub model fitting with a formula so that all ninety trials can be sampled."""
    fold = DesignMatrix(spark.range(1), spark.range(1), None, 2025)
    monkeypatch.setattr(
        search, "fold_designs", lambda *_: dict.fromkeys(range(5), fold)
    )
    monkeypatch.setattr(
        search, "fold_error", lambda _, settings: abs(settings.learning_rate - 0.05)
    )
    trials = search.search(None)
    broad_settings = [trial.settings for trial in trials[:80]]
    best = search.get_best_trial(trials, 1).settings
    assert Counter(trial.phase for trial in trials) == {1: 80, 2: 10}
    assert best == min(
        broad_settings, key=lambda settings: abs(settings.learning_rate - 0.05)
    )
    assert sum(trial.cv_rmse is None for trial in trials) > 30
    assert {s.depth for s in broad_settings} == set(range(3, 11)) and {
        s.min_leaf for s in broad_settings
    } == set(range(1, 11))
    assert all(
        800 <= s.rounds <= 2000
        and 0.01 <= s.learning_rate <= 0.15
        and 0.6 <= s.row_share <= 1
        for s in broad_settings
    )
    for narrow_settings in (trial.settings for trial in trials[80:]):
        assert (
            abs(narrow_settings.rounds - best.rounds) <= 200
            and abs(narrow_settings.min_leaf - best.min_leaf) <= 2
        )
        assert (
            abs(narrow_settings.feature_share - best.feature_share) <= 0.1
            and narrow_settings.feature_share <= 1
        )


def test_trial_can_be_pruned_after_any_fold(spark, monkeypatch):
    """Broad trials after the first batch are stubbed to score well on two folds and poorly on the third."""
    folds = {
        fold_id: DesignMatrix(spark.range(1), spark.range(1), None, fold_id)
        for fold_id in range(1, 6)
    }
    evaluated_settings = []

    def fake_fold_error(fold, settings):
        evaluated_settings.append(settings)
        is_later_broad_trial = (
            1 <= list(dict.fromkeys(evaluated_settings)).index(settings) < 4
        )
        return 9 if is_later_broad_trial and fold is folds[3] else 1

    monkeypatch.setattr(search, "fold_designs", lambda *_: folds)
    monkeypatch.setattr(search, "fold_error", fake_fold_error)
    search.search(None, search.SearchSettings(broad_trials=4, narrow_trials=1, wave=1))
    assert list(Counter(evaluated_settings).values()) == [5, 3, 3, 3, 5]


def test_partition_count_increases_with_design_matrix_size():
    counts = [partitions_for(10**power) for power in range(5, 15)]
    assert counts == sorted(set(counts)) and counts[0] == 1 and counts[4] > 50


def test_default_parallelism_is_divided_across_folds(spark, monkeypatch):
    monkeypatch.setattr("filmloom.models.training._TASK_START_CELLS", 1e-6)
    films_df = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", make_raw_films())
    ).films
    design_matrices = fold_designs(TrainingSet.divide(films_df, folds=2)).values()
    cores_per_fold = math.ceil(spark.sparkContext.defaultParallelism / 2)
    assert [matrix.binned.blocks.getNumPartitions() for matrix in design_matrices] == [
        cores_per_fold,
        cores_per_fold,
    ]


def test_other_models_train_concurrently_and_are_not_saved_if_search_fails(
    spark, monkeypatch, tmp_path
):
    fit_completed = threading.Event()

    def failing_search(*_):
        assert fit_completed.wait(120)
        raise NoTrainingFilmsError("stopped by the test")

    monkeypatch.setattr(registry, "search", failing_search)
    monkeypatch.setattr(
        registry, "with_holdout_figures", lambda model, _: fit_completed.set() or model
    )
    training_set = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", make_raw_films())
    )
    with pytest.raises(NoTrainingFilmsError, match="stopped by the test"):
        registry.train_models(
            training_set,
            {name: tmp_path / name for name in ("forest", "tuned")},
            SMALL_TRAINING_CONFIG,
        )
    assert not VersionedFolder(spark, tmp_path / "forest").exists()


def test_model_is_independent_of_test_set_and_row_order(spark):
    def fit_and_dump_trees(rows, num_partitions):
        training_set = TrainingSet.from_raw(
            made_up.make_dataframe(spark, "raw_films", rows).repartition(num_partitions)
        )
        design_matrix = DesignMatrix.of(training_set.train)
        model_settings = ForestSettings(trees=3, depth=3), BoostingSettings(
            rounds=2, depth=3, row_share=0.7
        )
        return training_set, [
            design_matrix.fit(settings).ensemble.toDebugString.split("\n", 1)[1]
            for settings in model_settings
        ]

    rows = make_raw_films()
    training_set, expected_trees = fit_and_dump_trees(rows, 1)
    test_ids = set(index_by_key(training_set.test, "row_id"))
    overrides = {"rating": "1", "genre": "A", "meta_score": "9"}
    modified_rows = [
        row | overrides if row["row_id"] in test_ids else row for row in rows
    ]
    assert (
        fit_and_dump_trees(
            random.Random(1).sample(modified_rows, len(modified_rows)), 5
        )[1]
        == expected_trees
    )


def test_each_boosting_round_adds_mean_residual_scaled_by_learning_rate(spark):
    design_matrix = DesignMatrix.of(
        TrainingSet.from_raw(
            made_up.make_dataframe(spark, "raw_films", make_raw_films())
        ).train
    )

    def fit_and_predict(rounds, learning_rate):
        settings = BoostingSettings(rounds, learning_rate, depth=1, row_share=1.0)
        return (
            design_matrix.fit(settings)
            .ensemble.transform(design_matrix.rows)
            .select("rating", "prediction")
            .toPandas()
        )

    staged_predictions = [fit_and_predict(rounds, 0.3) for rounds in range(3)]
    assert list(staged_predictions[0].prediction.unique()) == pytest.approx(
        [staged_predictions[0].rating.mean()]
    )
    for previous, current in zip(staged_predictions, staged_predictions[1:]):
        deltas = (current.prediction - previous.prediction).round(9)
        residuals = previous.rating - previous.prediction
        assert list(deltas) == pytest.approx(
            list(0.3 * residuals.groupby(deltas).transform("mean"))
        )
        assert deltas.abs().min() > 0


def test_saved_versions_keep_their_own_statistics(spark, tmp_path):
    varied_set = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", make_raw_films())
    )
    unparseable_fields = dict.fromkeys(
        ("released_year", "runtime", "meta_score", "no_of_votes", "gross"), "?"
    )
    constant_rows = [
        made_up.make_raw_film(key, **unparseable_fields) for key in range(9)
    ]
    constant_set = TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", constant_rows)
    )
    fitted_model = DesignMatrix.of(varied_set.train, as_of_year=2030).fit(
        BoostingSettings(rounds=2, depth=2)
    )
    model_v1 = fitted_model.save(tmp_path / "model")
    DesignMatrix.of(constant_set.train).fit(ForestSettings(trees=2)).save(
        tmp_path / "model"
    )
    model_v2 = RatingModel.load(spark, tmp_path / "model")
    assert (
        RatingModel.load_version(spark, model_v1.path).card
        == fitted_model.card
        != model_v2.card
    )
    for row in records(
        predict(
            varied_set.films,
            {"fitted": fitted_model, "first": model_v1, "second": model_v2},
            ["row_id"],
        )
    ):
        assert row["fitted"] == row["first"] and row["second"] == 7
    [metrics] = records(compare_models(constant_set.test, {"second": model_v2}))
    assert (metrics["rmse"], metrics["r2"], metrics["top_importances"]) == (
        0,
        None,
        [0] * 5,
    )
    assert metrics["top_features"] == [
        "decade",
        "director_freq",
        "genre_Drama",
        "gross",
        "has_gross",
    ]
    [model_info] = records(
        describe_models(
            spark, {"here": tmp_path / "model", "absent": tmp_path / "other"}
        )
    )
    assert (
        model_info["model_name"],
        model_info["version"],
        model_info["train_films"],
    ) == ("here", 2, 7)


def test_fits_on_single_training_row(spark):
    design_matrix = DesignMatrix.of(
        TrainingSet.from_raw(
            made_up.make_dataframe(spark, "raw_films", make_raw_films(2))
        ).train
    )
    for settings in (
        ForestSettings(trees=20),
        BoostingSettings(rounds=3, row_share=0.01),
    ):
        [film] = (
            design_matrix.fit(settings).ensemble.transform(design_matrix.rows).collect()
        )
        assert film.prediction == pytest.approx(film.rating)
