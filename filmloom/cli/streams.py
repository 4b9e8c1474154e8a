"""Streaming CLI commands. Each resumes from the checkpoint in its output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis.stop_words import StopWords
from filmloom.catalogue.store import read_catalogue
from filmloom.cli.batch import KeyValuePairs
from filmloom.models.rating_model import load_models
from filmloom.streaming.catalogue import (
    start_keyword_counting,
    start_catalogue_load,
    start_catalogue_upsert,
)
from filmloom.streaming.feedback import start_error_tracking, start_labelling
from filmloom.streaming.revenue import start_revenue_tracking
from filmloom.streaming.runner import StreamOptions, read_csv_feed, read_feed
from filmloom.streaming.serving import (
    start_form_validation,
    start_request_counting,
    start_scoring,
)

FILES_PER_BATCH = 1000


def stream_load(
    spark: SparkSession,
    csv: str,
    output: str,
    rename: KeyValuePairs = (),
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append new films from incoming CSV files to OUTPUT/movies."""
    files, large_files = read_csv_feed(spark, csv, files_per_batch)
    start_catalogue_load(
        files, output, StreamOptions(interval), "file", dict(rename), large_files
    ).awaitTermination()


def stream_upsert(
    spark: SparkSession,
    updates: str,
    catalogue: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert incoming film updates into the catalogue."""
    updates_df = read_feed(spark, updates, "film_updates", files_per_batch)
    start_catalogue_upsert(
        updates_df, catalogue, StreamOptions(interval)
    ).awaitTermination()


def stream_revenue(
    spark: SparkSession,
    updates: str,
    catalogue: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update revenue by decade in OUTPUT/summary."""
    updates_df = read_feed(spark, updates, "film_updates", files_per_batch)
    start_revenue_tracking(
        updates_df, read_catalogue(spark, catalogue), output, StreamOptions(interval)
    ).awaitTermination()


def stream_keywords(
    spark: SparkSession,
    movies: str,
    output: str,
    stop_words: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Count keywords per main genre in incoming films."""
    movies_df = read_feed(spark, movies, "movies", files_per_batch)
    start_keyword_counting(
        movies_df, StopWords.load(spark, stop_words), output, StreamOptions(interval)
    ).awaitTermination()


def stream_scores(
    spark: SparkSession,
    requests: str,
    models: KeyValuePairs,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Score incoming JSON requests."""
    requests_df = read_feed(spark, requests, "score_requests", files_per_batch)
    start_scoring(
        requests_df, load_models(spark, dict(models)), output, StreamOptions(interval)
    ).awaitTermination()


def stream_traffic(
    spark: SparkSession,
    requests: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Count incoming requests and invalid payloads per hour and model."""
    requests_df = read_feed(spark, requests, "score_requests", files_per_batch)
    start_request_counting(
        requests_df, output, StreamOptions(interval)
    ).awaitTermination()


def stream_forms(
    spark: SparkSession,
    entries: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Split incoming form entries into valid and rejected records, and count violations per day."""
    entries_df = read_feed(spark, entries, "form_entries", files_per_batch)
    start_form_validation(
        entries_df, output, StreamOptions(interval)
    ).awaitTermination()


def stream_labels(
    spark: SparkSession,
    requests: str,
    reports: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Join incoming rating reports to their scoring requests."""
    streams = _read_requests_and_reports(spark, requests, reports, files_per_batch)
    start_labelling(*streams, output, StreamOptions(interval)).awaitTermination()


def stream_errors(
    spark: SparkSession,
    requests: str,
    reports: str,
    models: KeyValuePairs,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Track each model's daily error metrics against reported ratings in OUTPUT/errors."""
    streams = _read_requests_and_reports(spark, requests, reports, files_per_batch)
    loaded_models = load_models(spark, dict(models))
    start_error_tracking(
        *streams, loaded_models, output, StreamOptions(interval)
    ).awaitTermination()


def _read_requests_and_reports(
    spark: SparkSession, requests: str, reports: str, max_files: int
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, requests, "score_requests", max_files), read_feed(
        spark, reports, "rating_reports", max_files
    )


COMMANDS = (
    stream_load,
    stream_upsert,
    stream_revenue,
    stream_keywords,
    stream_scores,
    stream_traffic,
    stream_forms,
    stream_labels,
    stream_errors,
)
