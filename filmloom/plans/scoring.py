"""Request parsing, validation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.models.rating_model import load_models
from filmloom.models.registry import TrainingConfig
from filmloom.plans.inputs import train_missing_models
from filmloom.scoring import answers, failures, forms, requests
from filmloom.sources.tables import read_table
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import new_folder


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct request into typed, cleaned film fields, with an error status if parsing fails."""
    raw_requests = read_table(spark, data_dir, "score_requests", spread=True)
    return requests.parse_requests(raw_requests.select("request_id", "payload"))


def request_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure reason, JSON error offset and error message for each request that cannot be scored."""
    return failures.failure_reasons(
        read_table(spark, data_dir, "score_requests", spread=True)
    )


def validate_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each distinct form entry."""
    return forms.violations(read_table(spark, data_dir, "form_entries"))


def score_json_requests(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Write a prediction and verdict, or an error status, for every JSON request and return the stored table."""
    raw_requests = read_table(spark, data_dir, "score_requests", spread=True)
    models = load_models(spark, train_missing_models(spark, data_dir, recipe))
    return _write_and_reload(answers.answer_requests(raw_requests, models))


def score_form_entries(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Write a prediction and verdict, or an error status, for every form entry and return the stored table."""
    entries = read_table(spark, data_dir, "form_entries", spread=True)
    models = load_models(spark, train_missing_models(spark, data_dir, recipe))
    return _write_and_reload(answers.answer_form_entries(entries, models))


def score_catalogue(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Write all three models' predictions for every catalogue film and return the stored table."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    models = load_models(spark, train_missing_models(spark, data_dir, recipe))
    return _write_and_reload(answers.catalogue_predictions(movies, models))


def _write_and_reload(results: DataFrame) -> DataFrame:
    spark = results.sparkSession
    return VersionedTable(spark, new_folder(spark, "scores")).replace(results)
