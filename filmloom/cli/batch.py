"""Batch CLI commands."""

from __future__ import annotations

import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis.report import write_report
from filmloom.catalogue.cleaning import deduplicate_films
from filmloom.catalogue.loading import load_csv_folder, read_raw_films
from filmloom.catalogue.store import Catalogue, read_catalogue
from filmloom.errors import FilmloomError
from filmloom.features.engineering import AS_OF_YEAR, feature_table
from filmloom.features.splits import TrainingSet
from filmloom.models import evaluation, explanation, feedback, validation
from filmloom.models.rating_model import RatingModel, load_models, promote_candidate
from filmloom.models.registry import TrainingConfig, describe_models, train_models
from filmloom.models.search import SearchSettings, search, build_trial_log
from filmloom.models.settings import BOOSTED, FOREST, BoostingSettings, ForestSettings
from filmloom.plans.index import find_plan
from filmloom.scoring import answers
from filmloom.scoring.requests import requested_films
from filmloom.sources.tables import open_validated_table
from filmloom.sources.versions import VersionedTable

KeyValuePairs = Sequence[tuple[str, str]]


def load(
    spark: SparkSession, csv: str, output: str, rename: KeyValuePairs = ()
) -> DataFrame:
    """Load CSV files into OUTPUT/movies, overwriting it, and write malformed records to OUTPUT/quarantine."""
    return load_csv_folder(spark, csv, output, dict(rename)).selectExpr(
        "count(*) AS films"
    )


def adopt(spark: SparkSession, movies: str, catalogue: str) -> None:
    """Copy a Parquet table of typed films into a catalogue that supports appends and upserts."""
    Catalogue(spark, catalogue).replace(read_catalogue(spark, movies))


def append(
    spark: SparkSession,
    raw: str,
    catalogue: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
) -> None:
    """Append films that are not already in the catalogue."""
    films_df = deduplicate_films(read_raw_films(spark, raw, raw_format, dict(rename)))
    Catalogue(spark, catalogue).append_new(films_df, order=["row_id"])


def upsert(spark: SparkSession, updates: str, catalogue: str) -> None:
    """Upsert film updates into the catalogue."""
    Catalogue(spark, catalogue).apply_updates(
        open_validated_table(spark, updates, "film_updates")
    )


def compact(spark: SparkSession, catalogue: str) -> None:
    """Compact the catalogue into a single snapshot and list the superseded folders."""
    store = Catalogue(spark, catalogue)
    store.compact()
    print(*store.table.superseded(), sep="\n")


def report(
    spark: SparkSession, catalogue: str, output: str, stop_words: str | None = None
) -> DataFrame:
    """Write the sixteen tables of the exploratory analysis report."""
    return write_report(spark, catalogue, output, stop_words)


def features(
    spark: SparkSession,
    raw: str,
    output: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
    as_of_year: int = AS_OF_YEAR,
) -> None:
    """Write the feature table to OUTPUT/features and its fitted statistics to OUTPUT/statistics."""
    features_df, statistics = feature_table(
        read_raw_films(spark, raw, raw_format, dict(rename)), as_of_year
    )
    VersionedTable(spark, f"{output}/features").replace(features_df)
    VersionedTable(spark, f"{output}/statistics").replace(statistics.table)


def train(
    spark: SparkSession,
    raw: str,
    models: KeyValuePairs,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
    as_of_year: int = AS_OF_YEAR,
    trees: int = ForestSettings.trees,
    depth: int = ForestSettings.depth,
    rounds: int = BoostingSettings.rounds,
    broad_trials: int = SearchSettings.broad_trials,
    narrow_trials: int = SearchSettings.narrow_trials,
    rounds_scale: float = SearchSettings.rounds_scale,
) -> DataFrame:
    """Train the named models on a shared train/test split and save each as a new version in its folder."""
    search_settings = SearchSettings(broad_trials, narrow_trials, rounds_scale)
    config = TrainingConfig(
        ForestSettings(trees, depth),
        BoostingSettings(rounds),
        search_settings,
        as_of_year,
    )
    train_models(
        _load_training_set(spark, raw, raw_format, rename), dict(models), config
    )
    return describe_models(spark, dict(models))


def tune(
    spark: SparkSession,
    raw: str,
    output: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
    broad_trials: int = SearchSettings.broad_trials,
    narrow_trials: int = SearchSettings.narrow_trials,
    rounds_scale: float = SearchSettings.rounds_scale,
) -> DataFrame:
    """Run a two-phase search over boosting hyperparameters and write the trial log, without saving a model."""
    search_settings = SearchSettings(broad_trials, narrow_trials, rounds_scale)
    trials = search(_load_training_set(spark, raw, raw_format, rename), search_settings)
    return VersionedTable(spark, output).replace(build_trial_log(spark, trials))


def cross_validate(
    spark: SparkSession,
    raw: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
    rounds: int = BoostingSettings.rounds,
) -> DataFrame:
    """Estimate the boosted model's error with five-fold cross-validation on the training split."""
    return validation.cross_validate(
        _load_training_set(spark, raw, raw_format, rename), BoostingSettings(rounds)
    )


def evaluate(
    spark: SparkSession,
    raw: str,
    models: KeyValuePairs,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
) -> DataFrame:
    """Compare saved models by holdout metrics and top features, using the raw records they were trained from."""
    loaded_models = load_models(spark, dict(models))
    holdout_df = evaluation.get_verified_holdout(
        _load_training_set(spark, raw, raw_format, rename), loaded_models.values()
    )
    return evaluation.compare_models(holdout_df, loaded_models)


def describe(spark: SparkSession, models: KeyValuePairs) -> DataFrame:
    """Show the available models with their stored holdout metrics, top features and hyperparameters."""
    return describe_models(spark, dict(models))


def experiment(
    spark: SparkSession,
    raw: str,
    requests: str,
    reports: str,
    output: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
    trees: int = ForestSettings.trees,
    rounds: int = BoostingSettings.rounds,
) -> DataFrame:
    """Fit forest and boosted models without saving them, and write error metrics for films with reported ratings."""
    model_settings = {FOREST: ForestSettings(trees), BOOSTED: BoostingSettings(rounds)}
    training_set = _load_training_set(spark, raw, raw_format, rename)
    metrics_df = feedback.run_experiment(
        training_set, _load_known_films(spark, requests, reports), model_settings
    )
    return VersionedTable(spark, output).replace(metrics_df)


def retrain(
    spark: SparkSession,
    raw: str,
    requests: str,
    reports: str,
    model: str,
    raw_format: str = "parquet",
    rename: KeyValuePairs = (),
) -> DataFrame:
    """Retrain a model with reported ratings added, save it as a candidate in its folder, and compare both versions."""
    training_set = _load_training_set(spark, raw, raw_format, rename)
    labelled_df = _load_known_films(spark, requests, reports)
    return feedback.retrain(training_set, labelled_df, model)


def promote(spark: SparkSession, model: str) -> None:
    """Promote a model's latest retrained candidate to the serving version."""
    print(promote_candidate(spark, model).path)


def predict(spark: SparkSession, model: str, film: str) -> None:
    """Print the predicted rating and verdict for one film, or fail with the reason it could not be scored."""
    response = answers.score_film(RatingModel.load(spark, model), film)
    if response.prediction is None:
        raise FilmloomError(response.message)
    print(json.dumps(response.asDict()))


def score_requests(
    spark: SparkSession, requests: str, models: KeyValuePairs, output: str
) -> DataFrame:
    """Write a scoring response for every JSON request, and count the responses by status."""
    requests_df = open_validated_table(spark, requests, "score_requests")
    loaded_models = load_models(spark, dict(models))
    return (
        VersionedTable(spark, output)
        .replace(answers.answer_requests(requests_df, loaded_models))
        .groupBy("status")
        .count()
    )


def score_forms(
    spark: SparkSession, entries: str, models: KeyValuePairs, output: str
) -> DataFrame:
    """Write a scoring response for every form entry, and count the responses by status."""
    entries_df = open_validated_table(spark, entries, "form_entries")
    loaded_models = load_models(spark, dict(models))
    return (
        VersionedTable(spark, output)
        .replace(answers.answer_form_entries(entries_df, loaded_models))
        .groupBy("status")
        .count()
    )


def score_catalogue(
    spark: SparkSession, catalogue: str, models: KeyValuePairs, output: str
) -> None:
    """Write every model's prediction for every catalogue film."""
    predictions_df = answers.catalogue_predictions(
        read_catalogue(spark, catalogue), load_models(spark, dict(models))
    )
    VersionedTable(spark, output).replace(predictions_df)


def explain(spark: SparkSession, catalogue: str, model: str, output: str) -> None:
    """Write the effect of each feature on each catalogue film's prediction."""
    effects_df = explanation.explain(
        read_catalogue(spark, catalogue), RatingModel.load(spark, model)
    )
    VersionedTable(spark, output).replace(effects_df)


def run(
    spark: SparkSession,
    plan: str,
    data: str,
    output: str | None = None,
    trees: int = ForestSettings.trees,
    rounds: int = BoostingSettings.rounds,
    broad_trials: int = SearchSettings.broad_trials,
    narrow_trials: int = SearchSettings.narrow_trials,
    rounds_scale: float = SearchSettings.rounds_scale,
) -> DataFrame:
    """Run a predefined plan on a data folder, and write its result if OUTPUT is given."""
    plan_fn = find_plan(plan)
    search_settings = SearchSettings(broad_trials, narrow_trials, rounds_scale)
    plan_kwargs = {
        "recipe": TrainingConfig(
            ForestSettings(trees), BoostingSettings(rounds), search_settings
        )
    }
    result_df = plan_fn(
        spark,
        data,
        **(plan_kwargs if "recipe" in inspect.signature(plan_fn).parameters else {}),
    )
    return VersionedTable(spark, output).replace(result_df) if output else result_df


def _load_training_set(
    spark: SparkSession, raw: str, raw_format: str, rename: KeyValuePairs
) -> TrainingSet:
    return TrainingSet.from_raw(read_raw_films(spark, raw, raw_format, dict(rename)))


def _load_known_films(spark: SparkSession, requests: str, reports: str) -> DataFrame:
    films_df = requested_films(open_validated_table(spark, requests, "score_requests"))
    return feedback.get_labelled_films(
        films_df, open_validated_table(spark, reports, "rating_reports")
    )


COMMANDS = (
    load,
    adopt,
    append,
    upsert,
    compact,
    report,
    features,
    train,
    tune,
    cross_validate,
    evaluate,
    describe,
    experiment,
    retrain,
    promote,
    predict,
    score_requests,
    score_forms,
    score_catalogue,
    explain,
    run,
)
