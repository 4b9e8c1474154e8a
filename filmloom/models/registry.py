"""Model registry: train the serving models, save each to its folder, and describe saved models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmloom.concurrency import run_concurrently, running
from filmloom.errors import FilmloomError, ModelNotFoundError
from filmloom.features.engineering import AS_OF_YEAR
from filmloom.features.splits import TrainingSet
from filmloom.models.card import ModelCard
from filmloom.models.evaluation import with_holdout_figures
from filmloom.models.rating_model import RatingModel, get_serving_version
from filmloom.models.search import SearchSettings, get_best_trial, search
from filmloom.models.settings import (
    BOOSTED,
    FOREST,
    MODEL_NAMES,
    TUNED,
    BoostingSettings,
    ForestSettings,
)
from filmloom.models.training import DesignMatrix
from filmloom.sources.tables import literal_table
from filmloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_DESCRIPTION_SCHEMA = (
    "model_name string, train_films bigint, test_films bigint, rmse double, mae double, r2 double, "
    "top_features array<string>, top_importances array<double>, version int, as_of_year int, settings string"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training configuration for the forest, boosted and tuned models."""

    forest: ForestSettings = ForestSettings()
    boosted: BoostingSettings = BoostingSettings()
    search: SearchSettings = SearchSettings()
    as_of_year: int = AS_OF_YEAR


def train_models(
    training: TrainingSet,
    folders: Mapping[str, str],
    recipe: TrainingConfig = TrainingConfig(),
) -> dict[str, RatingModel]:
    """Fit the named models on the train split, save each with its holdout metrics, and return the reloaded models."""
    spark = training.films.sparkSession
    paths = write_models(training, folders, recipe)
    models = run_concurrently(
        spark,
        [partial(RatingModel.load_version, spark, path) for path in paths.values()],
    )
    return dict(zip(paths, models, strict=True))


def write_models(
    training: TrainingSet,
    folders: Mapping[str, str],
    recipe: TrainingConfig = TrainingConfig(),
) -> dict[str, str]:
    """Like :func:`train_models`, but return the new version paths for callers that load the models themselves."""
    unknown_names = sorted(set(folders) - set(MODEL_NAMES))
    if unknown_names:
        raise FilmloomError(
            f"Unknown models {unknown_names}; expected some of {list(MODEL_NAMES)}."
        )
    spark = training.films.sparkSession
    fixed_settings = {FOREST: recipe.forest, BOOSTED: recipe.boosted}

    def fit_model(name: str) -> RatingModel:
        if name == TUNED:
            best_trial = get_best_trial(
                search(training, recipe.search, recipe.as_of_year), phase=2
            )
            return with_holdout_figures(
                design_future.result().fit(best_trial.settings, best_trial.cv_rmse),
                training,
            )
        return with_holdout_figures(
            design_future.result().fit(fixed_settings[name]), training
        )

    def save_model(name: str, model: RatingModel) -> str:
        path = model.write(folders[name])
        log.info(
            "Saved %s, fitted on %d films, in %s", name, model.card.fit_films, path
        )
        return path

    # The search builds its own design matrices, so it runs independently of this one and of the other fits.
    # Nothing is saved if any fit fails.
    with running(
        spark, partial(DesignMatrix.of, training.train, recipe.as_of_year)
    ) as design_future:
        _, *models = run_concurrently(
            spark,
            [design_future.result, *[partial(fit_model, name) for name in folders]],
        )
    paths = run_concurrently(
        spark,
        [partial(save_model, *pair) for pair in zip(folders, models, strict=True)],
    )
    return dict(zip(folders, paths, strict=True))


def describe_models(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return the holdout metrics, top features and settings of each serving model, reading only its model card.

    Folders without a saved model are skipped.
    """
    rows = []
    for name, folder in folders.items():
        if VersionedFolder(spark, folder).exists():
            version = get_serving_version(spark, folder)
            card = ModelCard.read(spark, version.path)
            metrics = astuple(card.holdout) if card.holdout else [None] * 6
            rows.append(
                (
                    name,
                    card.fit_films,
                    *metrics,
                    version.number,
                    card.as_of_year,
                    str(card.settings),
                )
            )
    if not rows:
        raise ModelNotFoundError(
            f"No saved model in {', '.join(map(str, folders.values()))}; train one first."
        )
    return literal_table(spark, rows, _DESCRIPTION_SCHEMA)
