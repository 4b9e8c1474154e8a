"""Load job that ingests source CSV files into the typed catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import clean_parsed_records
from filmloom.catalogue.store import MOVIE_COLUMNS, Catalogue
from filmloom.concurrency import run_concurrently
from filmloom.functions.text import fingerprint
from filmloom.operators.ranking import add_row_numbers
from filmloom.operators.reshape import add_pushdown_barrier
from filmloom.schema import FILM_FIELDS
from filmloom.sources.film_files import malformed_records, read_csv_folder
from filmloom.sources.tables import open_validated_table
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import scratch_tables

# Tables written to the load job's output folder.
MOVIES_TABLE = "movies"
QUARANTINE_TABLE = "quarantine"


def load_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    output_path: str,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the CSV files in ``csv_folder`` into ``output_path``; see :func:`load_records`."""
    return load_records(read_csv_folder(spark, csv_folder, renames), output_path)


def load_records(parsed_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path``/movies with the cleaned, deduplicated films and return the stored table.

    IDs start at 1. Malformed records are written to ``output_path``/quarantine with their source file.
    The input is read and parsed once for both tables.
    """
    spark = parsed_df.sparkSession
    catalogue = Catalogue(spark, f"{output_path}/{MOVIES_TABLE}")
    with scratch_tables(spark) as stage:
        staged_df = stage(
            parsed_df.withColumn(
                "record", F.when(F.col("problem").isNotNull(), F.col("record"))
            )
        )
        films_df = (
            clean_parsed_records(staged_df.filter("problem IS NULL"))
            .select(*FILM_FIELDS)
            .distinct()
        )
        run_concurrently(
            spark,
            [
                lambda: catalogue.replace(add_row_numbers(films_df, "movie_id")),
                lambda: VersionedTable(
                    spark, f"{output_path}/{QUARANTINE_TABLE}"
                ).replace(malformed_records(staged_df)),
            ],
        )
    return catalogue.read().select(*MOVIE_COLUMNS)


def read_raw_films(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read raw records (``row_id`` and the fifteen fields as strings) from a Parquet table or CSV files.

    Well-formed CSV records are deduplicated and numbered in content hash order, so their IDs, and therefore
    the holdout split, do not depend on file boundaries or duplicate records.
    """
    if file_format == "parquet":
        return open_validated_table(spark, path, "raw_films")
    if file_format != "csv":
        raise ValueError(
            f"Unknown format {file_format!r}; expected 'parquet' or 'csv'."
        )
    records_df = (
        _filter_well_formed(read_csv_folder(spark, path, renames))
        .select(*FILM_FIELDS)
        .distinct()
    )
    with scratch_tables(spark) as stage:
        hashed_df = stage(records_df.withColumn("_digest", fingerprint(*FILM_FIELDS)))
        return add_row_numbers(hashed_df, "row_id", order=["_digest"]).drop("_digest")


def _filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return add_pushdown_barrier(
        parsed_df.select("problem", "has_certificate", *FILM_FIELDS)
    ).filter(F.col("problem").isNull())
