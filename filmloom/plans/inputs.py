"""Shared helpers for loading plan inputs from a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis.overviews import filter_films_with_overview
from filmloom.analysis.stop_words import StopWords
from filmloom.catalogue.store import Catalogue
from filmloom.features.splits import TrainingSet
from filmloom.models.registry import TrainingConfig, write_models
from filmloom.models.settings import MODEL_NAMES
from filmloom.scoring.requests import requested_films
from filmloom.sources.files import Location
from filmloom.sources.tables import read_table, table_path
from filmloom.sources.versions import VersionedFolder
from filmloom.sources.workspace import get_application_folder, new_folder


def copy_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Write and return a copy of the catalogue that jobs can modify."""
    catalogue = Catalogue(spark, new_folder(spark, "catalogue"))
    catalogue.replace(read_table(spark, data_dir, "movies", spread=True))
    return catalogue


def read_films_with_overview(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Read the catalogue films that have a usable overview."""
    return filter_films_with_overview(read_table(spark, data_dir, "movies", spread))


def read_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Read the stop words."""
    return StopWords(read_table(spark, data_dir, "stop_words"))


def read_raw_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw film records."""
    return read_table(spark, data_dir, "raw_films", spread=True)


def read_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Read the selected films, split into a test set and cross-validation folds."""
    return TrainingSet.from_raw(read_raw_films(spark, data_dir))


def read_requested_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the films from scoring requests with a parseable payload."""
    return requested_films(read_table(spark, data_dir, "score_requests", spread=True))


def train_missing_models(
    spark: SparkSession,
    data_dir: str,
    training_config: TrainingConfig,
    model_names: Sequence[str] = MODEL_NAMES,
    training_set: TrainingSet | None = None,
) -> dict[str, str]:
    """Train any models this application has not saved for the current raw data, and return each model's folder.

    Pass ``training_set`` if it has already been read from ``data_dir`` to avoid reading it again.
    """
    folders = model_folders(spark, data_dir, model_names)
    missing = {
        name: folder
        for name, folder in folders.items()
        if not VersionedFolder(spark, folder).exists()
    }
    if missing:
        write_models(
            training_set or read_training_set(spark, data_dir), missing, training_config
        )
    return folders


def model_folders(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> dict[str, str]:
    """Return each model's folder. Paths include a fingerprint that changes when the raw data is rewritten."""
    path = table_path(data_dir, "raw_films")
    raw_location = Location(spark, path)
    fingerprint = hashlib.sha256(
        repr((path, raw_location.size(), raw_location.modified())).encode()
    ).hexdigest()
    return {
        name: f"{get_application_folder(spark)}/models-{fingerprint}/{name}"
        for name in model_names
    }
