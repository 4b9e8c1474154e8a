"""Jobs that read, clean, load and update the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.catalogue import cleaning, loading, quality
from filmloom.catalogue.store import MOVIE_COLUMNS, get_max_movie_id
from filmloom.plans.inputs import copy_catalogue, read_raw_films
from filmloom.sources import film_files
from filmloom.sources.tables import read_table
from filmloom.sources.workspace import new_folder


def read_film_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record in the source CSV files as fifteen string fields, flagging malformed records."""
    return film_files.select_raw_fields(_read_parsed_files(spark, data_dir))


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's missing and extra columns, and its total and malformed record counts."""
    return film_files.audit_headers(
        read_table(spark, data_dir, "film_files", spread=True)
    )


def malformed_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that a load would quarantine, with their file, position and error reason."""
    return film_files.malformed_records(_read_parsed_files(spark, data_dir))


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a typed, deduplicated catalogue with assigned ids, and read it back."""
    return loading.load_records(
        _read_parsed_files(spark, data_dir), new_folder(spark, "load")
    )


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw records to typed films, deduplicating them and counting the copies of each."""
    return cleaning.deduplicate_films(read_raw_films(spark, data_dir))


def raw_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, unparseable and valid raw values per field."""
    return quality.profile_field_quality(read_raw_films(spark, data_dir))


def conflicting_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that appear in the catalogue more than once with conflicting metrics."""
    return quality.find_conflicting_versions(read_table(spark, data_dir, "movies"))


def append_new_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the catalogue with new films from the raw records appended and flagged ``is_new``."""
    catalogue = copy_catalogue(spark, data_dir)
    previous_max_id = get_max_movie_id(catalogue.read())
    catalogue.append_new(clean_films(spark, data_dir), order=["row_id"])
    return catalogue.read().select(
        *MOVIE_COLUMNS, (F.col("movie_id") > previous_max_id).alias("is_new")
    )


def upsert_film_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each film's latest update into a copy of the catalogue and return the result."""
    catalogue = copy_catalogue(spark, data_dir)
    catalogue.apply_updates(read_table(spark, data_dir, "film_updates"))
    return catalogue.read().drop("changed_at")


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_files.parse_files(
        read_table(spark, data_dir, "film_files", spread=True)
    )
