"""Cleaning rules that convert raw strings to typed film fields, shared by all ingestion jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.numbers import first_integer, to_double, to_long, remove_commas
from filmloom.functions.text import trimmed
from filmloom.schema import CREDIT_FIELDS, FILM_FIELDS, UNKNOWN

_CLEANERS: dict[str, Callable[[Column], Column]] = {
    "series_title": trimmed,
    "released_year": lambda text: to_long(text).try_cast("int"),
    "certificate": lambda text: F.coalesce(trimmed(text), F.lit(UNKNOWN)),
    "runtime": first_integer,
    "genre": lambda text: F.replace(text, F.lit(", "), F.lit(",")),
    "rating": to_double,
    "overview": lambda text: trimmed(F.replace(text, F.lit("\n"), F.lit(" "))),
    "meta_score": to_double,
    **dict.fromkeys(CREDIT_FIELDS, trimmed),
    "no_of_votes": lambda text: to_long(remove_commas(text)),
    "gross": lambda text: to_double(remove_commas(text)),
}


@cache
def cleaned(field: str) -> Column:
    """Return the expression that cleans and casts the raw string column ``field``."""
    return _CLEANERS[field](F.col(field))


def clean_fields(df: DataFrame, fields: Iterable[str] = FILM_FIELDS) -> DataFrame:
    """Replace the given string columns with cleaned values. Unparseable numbers become null; no rows are dropped."""
    return df.withColumns({name: cleaned(name) for name in fields})


def deduplicate_films(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate films, keeping each group's smallest ``row_id`` and its row count as ``copies``."""
    deduplicated_df = (
        clean_fields(raw_df)
        .groupBy(*FILM_FIELDS)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    )
    return deduplicated_df.select("row_id", *FILM_FIELDS, "copies")


def clean_parsed_records(parsed_df: DataFrame) -> DataFrame:
    """Clean parsed CSV records, leaving ``certificate`` null if the source file has no such column."""
    return clean_fields(parsed_df).withColumn(
        "certificate", F.when(F.col("has_certificate"), F.col("certificate"))
    )
