"""Test scoring, saving and loading of array-backed tree ensembles against Spark ML."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from filmloom.features.engineering import build_feature_vectors
from filmloom.features.splits import TrainingSet
from filmloom.models.rating_model import ENSEMBLE_FOLDER, predict
from filmloom.models.registry import TrainingConfig, train_models
from filmloom.models.settings import MODEL_NAMES, BoostingSettings, ForestSettings
from filmloom.models.training import DesignMatrix, training_predictions
from filmloom.models.tree_sum import TreeEnsemble
from filmloom.models.validation import error_curve, fold_design, fold_error
from filmloom.plans.inputs import read_training_set
from tests import made_up

NUM_FILMS = 200
FOREST_SETTINGS = ForestSettings(trees=4, depth=6)
BOOSTING_SETTINGS = BoostingSettings(rounds=4, depth=3)


def generate_raw_films() -> list[dict]:
    """Generate synthetic films whose rating depends on genre and meta_score."""
    rng, rows = random.Random(0), []
    for row_id in range(NUM_FILMS):
        genre = rng.randrange(6)
        score = rng.randrange(100)
        rating = 2 + genre * 3 % 5 + score / 40 + rng.random()
        rows.append(
            made_up.make_raw_film(
                row_id, genre=f"G{genre}", meta_score=str(score), rating=f"{rating:.2f}"
            )
        )
    return rows


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.from_raw(
        made_up.make_dataframe(spark, "raw_films", generate_raw_films())
    )


@pytest.fixture(scope="module")
def forest(training, tmp_path_factory):
    return (
        DesignMatrix.of(training.train)
        .fit(FOREST_SETTINGS)
        .save(tmp_path_factory.mktemp("forest"))
    )


@pytest.fixture(scope="module")
def vectors(training, forest):
    return build_feature_vectors(
        training.films.replace("G1", "never seen", "genre"),
        forest.statistics,
        ["rating"],
    )


@pytest.fixture(scope="module")
def fold(training):
    return fold_design(training, 1)


@pytest.fixture(scope="module")
def spark_ml_curves(fold):
    ensemble = fold.fit(BOOSTING_SETTINGS).ensemble
    split_dfs = [
        df.withColumnRenamed("rating", "label") for df in (fold.rows, fold.held_out)
    ]
    return np.sqrt([ensemble.evaluateEachIteration(df, "squared") for df in split_dfs])


@pytest.fixture
def without_node_objects(monkeypatch):
    monkeypatch.setattr(
        GBTRegressionModel,
        "read",
        lambda: pytest.fail("an object was built for every tree node"),
    )


def assert_same_model(actual: TreeEnsemble, expected: GBTRegressionModel, features_df):
    scored = (
        expected.transform(features_df)
        .select("prediction", actual.prediction().alias("found"))
        .toPandas()
    )
    assert len(scored) == NUM_FILMS and list(scored.found) == pytest.approx(
        list(scored.prediction), abs=1e-12
    )
    importances = expected.featureImportances
    assert actual.gain_shares() == pytest.approx(
        dict(zip(importances.indices.tolist(), importances.values)), abs=1e-12
    )
    assert actual.features == expected.numFeatures


def test_saved_ensemble_loads_in_spark_ml_with_same_predictions(forest, vectors):
    assert_same_model(
        forest.tree_sum,
        GBTRegressionModel.load(f"{forest.path}/{ENSEMBLE_FOLDER}"),
        vectors,
    )


def test_loads_ensemble_saved_by_spark_ml(spark, vectors, tmp_path):
    expected = GBTRegressor(labelCol="rating", maxIter=2, maxDepth=4).fit(vectors)
    expected.save(str(tmp_path / "model"))
    assert_same_model(
        TreeEnsemble.load(spark, str(tmp_path / "model")), expected, vectors
    )


def test_forest_fits_saves_and_predicts_without_loading_spark_ml_model(
    training, tmp_path, without_node_objects
):
    model = train_models(
        training, {"forest": tmp_path}, TrainingConfig(forest=FOREST_SETTINGS)
    )["forest"]
    scored = training_predictions(training, model).toPandas()
    assert (
        len(scored) == NUM_FILMS
        and np.corrcoef(scored.rating, scored.prediction)[0, 1] > 0.9
    )


def test_model_scores_only_rows_matching_its_condition(training, forest):
    is_even = F.when(F.col("row_id") > 0, F.col("row_id") % 2 == 0)
    models = dict.fromkeys(["everywhere", "even", "nowhere"], forest)
    rows = predict(
        training.films, models, ["row_id"], {"even": is_even, "nowhere": F.lit(False)}
    ).collect()
    assert len(rows) == NUM_FILMS and all(
        row.everywhere and row.nowhere is None for row in rows
    )
    assert all(
        row.even == (row.everywhere if row.row_id in range(2, NUM_FILMS, 2) else None)
        for row in rows
    )


def test_fold_is_evaluated_without_saving_model(
    fold, spark_ml_curves, without_node_objects
):
    assert fold_error(fold, BOOSTING_SETTINGS) == pytest.approx(
        spark_ml_curves[1, -1], rel=1e-12
    )


def test_error_curve_matches_spark_ml(training, spark_ml_curves, without_node_objects):
    curve = error_curve(training, BOOSTING_SETTINGS).toPandas().sort_values("round_no")
    assert curve[["fit_rmse", "valid_rmse"]].to_numpy().T == pytest.approx(
        spark_ml_curves, rel=1e-12
    )


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("served"))
    train_models(
        read_training_set(spark, odd_dir),
        {"forest": model_dir},
        TrainingConfig(forest=FOREST_SETTINGS),
    )
    return dict.fromkeys(MODEL_NAMES, model_dir)
