"""Plans that run each streaming job as a backfill over the stored feeds and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.catalogue.loading import MOVIES_TABLE
from filmloom.catalogue.store import read_catalogue
from filmloom.models.rating_model import load_models
from filmloom.models.registry import TrainingConfig
from filmloom.plans.inputs import copy_catalogue, read_stop_words, train_missing_models
from filmloom.sources.tables import open_table, read_table
from filmloom.streaming import catalogue, feedback, revenue, serving
from filmloom.streaming.replay import Replay


def stream_load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest film files as they arrive and return the resulting catalogue."""
    replay = Replay.of(spark, data_dir, "film_files")
    catalogue.start_catalogue_load(
        *replay.feeds, replay.output, replay.options
    ).awaitTermination()
    return read_catalogue(spark, f"{replay.output}/{MOVIES_TABLE}")


def stream_upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of film updates into a copy of the catalogue."""
    replay = Replay.of(spark, data_dir, "film_updates")
    target = copy_catalogue(spark, data_dir)
    catalogue.start_catalogue_upsert(
        *replay.feeds, target.table.path, replay.options
    ).awaitTermination()
    return target.read().drop("changed_at")


def stream_gross_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue per decade from the film updates, using each film's latest version."""
    replay = Replay.of(spark, data_dir, "film_updates")
    movies = read_table(spark, data_dir, "movies")
    revenue.start_revenue_tracking(
        *replay.feeds, movies, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, f"{replay.output}/{revenue.SUMMARY_TABLE}")


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain occurrence and film counts per keyword and main genre as films are added."""
    replay = Replay.of(spark, data_dir, "movies")
    stop_words = read_stop_words(spark, data_dir)
    catalogue.start_keyword_counting(
        *replay.feeds, stop_words, replay.output, replay.options
    ).awaitTermination()
    return catalogue.keyword_totals(spark, replay.output).read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score requests as they arrive, producing one response per request."""
    replay = Replay.of(spark, data_dir, "score_requests")
    models = load_models(spark, train_missing_models(spark, data_dir, recipe))
    serving.start_scoring(
        *replay.feeds, models, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, replay.output)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and unparseable payloads per hour and model."""
    replay = Replay.of(spark, data_dir, "score_requests")
    serving.start_request_counting(
        *replay.feeds, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, replay.output)


def stream_form_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count form entries, rejections and violations per day and validation rule."""
    replay = Replay.of(spark, data_dir, "form_entries")
    serving.start_form_validation(
        *replay.feeds, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, f"{replay.output}/{serving.VIOLATIONS_TABLE}")


def stream_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the ratings reported for it within a week."""
    replay = Replay.of(spark, data_dir, "score_requests", "rating_reports")
    feedback.start_labelling(
        *replay.feeds, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, replay.output)


def stream_model_errors(
    spark: SparkSession, data_dir: str, recipe: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute prediction errors per model and request date against ratings reported within a week."""
    replay = Replay.of(spark, data_dir, "score_requests", "rating_reports")
    models = load_models(spark, train_missing_models(spark, data_dir, recipe))
    feedback.start_error_tracking(
        *replay.feeds, models, replay.output, replay.options
    ).awaitTermination()
    return open_table(spark, f"{replay.output}/{feedback.ERRORS_TABLE}")
