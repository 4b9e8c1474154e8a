"""External validation and retraining using ground-truth ratings reported after films are scored."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.concurrency import run_concurrently
from filmloom.features.engineering import AS_OF_YEAR, SCALAR_FEATURES
from filmloom.features.splits import TrainingSet
from filmloom.functions.numbers import finite_or_null
from filmloom.models.evaluation import (
    compare_models,
    holdout_metrics,
    predictions_by_model,
    get_verified_holdout,
    with_holdout_figures,
)
from filmloom.models.rating_model import RatingModel
from filmloom.models.settings import Settings
from filmloom.models.training import DesignMatrix
from filmloom.operators.ranking import top_k
from filmloom.schema import CATEGORY_FIELDS, MODEL_FIELDS, UNKNOWN
from filmloom.sources.workspace import stage

log = logging.getLogger(__name__)


def get_labelled_films(requests_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Inner-join parsed, deduplicated requests to their latest finite reported rating, as ``true_rating``."""
    latest_rating = F.max_by("rating", F.struct("reported_at", "report_id")).alias(
        "true_rating"
    )
    ratings_df = (
        reports_df.filter(finite_or_null("rating").isNotNull())
        .groupBy("request_id")
        .agg(latest_rating)
    )
    return requests_df.select("request_id", *MODEL_FIELDS).join(
        ratings_df, "request_id"
    )


def run_experiment(
    training: TrainingSet,
    labelled_df: DataFrame,
    candidates: Mapping[str, Settings],
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Fit the ``candidates`` on a shared split, log holdout metrics, and return their errors on ``labelled_df``."""
    design_matrix = DesignMatrix.of(training.train, as_of_year)
    fitted = run_concurrently(
        labelled_df.sparkSession,
        [partial(design_matrix.fit, settings) for settings in candidates.values()],
    )
    models = dict(zip(candidates, fitted, strict=True))
    num_features = len(SCALAR_FEATURES) + design_matrix.statistics.genre_slots
    log.info(
        "%d films, %d features", training.train_size + training.test_size, num_features
    )
    for row in compare_models(training.test, models).collect():
        log.info(
            "%s on the hold-out: RMSE %s, MAE %s, R2 %s",
            row.model_name,
            row.rmse,
            row.mae,
            row.r2,
        )
        log.info(
            "%s relies most on %s",
            row.model_name,
            dict(zip(row.top_features, row.top_importances, strict=True)),
        )
    abs_error = F.abs(F.col("prediction") - F.col("true_rating")).alias("abs_error")
    scored_df = predictions_by_model(labelled_df, models, ["request_id", "true_rating"])
    return scored_df.select(
        "request_id", "model_name", "true_rating", "prediction", abs_error
    )


def refit(
    training: TrainingSet,
    labelled_df: DataFrame,
    settings: Settings,
    as_of_year: int = AS_OF_YEAR,
) -> RatingModel:
    """Fit feature statistics and trees on the train split plus ``labelled_df``, including rows with missing values."""
    train_df = training.train.select(
        F.lit(False).alias("reported"), "row_id", "rating", *MODEL_FIELDS
    )
    reported_df = labelled_df.select(
        F.lit(True), "request_id", "true_rating", *MODEL_FIELDS
    ).toDF(*train_df.columns)
    combined_df = train_df.unionByName(
        stage(reported_df.fillna(UNKNOWN, list(CATEGORY_FIELDS)))
    )
    return with_holdout_figures(
        DesignMatrix.of(combined_df, as_of_year, key=("reported", "row_id")).fit(
            settings
        ),
        training,
    )


def retrain(
    training: TrainingSet,
    labelled_df: DataFrame,
    model_dir: str,
    refitted: RatingModel | None = None,
) -> DataFrame:
    """Refit the model served from ``model_dir``, save the result there as a candidate, and compare the two.

    ``refitted`` is an optional :func:`refit` result for the same data. It is reused only if its settings and
    as-of year match the served model's.
    """
    current = RatingModel.load(labelled_df.sparkSession, model_dir)
    test_df = get_verified_holdout(training, [current])
    fit_params = (current.card.settings, current.card.as_of_year)
    if (
        refitted is None
        or (refitted.card.settings, refitted.card.as_of_year) != fit_params
    ):
        refitted = refit(training, labelled_df, *fit_params)
    retrained = refitted.save(model_dir, serve=False)
    log.info(
        "Saved the retrained model in %s; %s is served until it is promoted",
        retrained.path,
        current.path,
    )
    return compare_versions(test_df, current, retrained)


def compare_versions(
    test_df: DataFrame, current: RatingModel, retrained: RatingModel
) -> DataFrame:
    """Return both versions' holdout metrics. The retrained model ``is_better`` only if its RMSE is strictly lower."""
    metrics_df = holdout_metrics(test_df, {"current": current, "retrained": retrained})
    is_current = F.col("model_name") == "current"
    train_size = F.when(is_current, current.card.fit_films).otherwise(
        retrained.card.fit_films
    )
    return top_k(metrics_df, 2, ["rmse", is_current.desc()]).select(
        F.col("model_name").alias("model_version"),
        train_size.cast("long").alias("fit_films"),
        "test_films",
        "rmse",
        "mae",
        "r2",
        (F.col("place") == 1).alias("is_better"),
    )
