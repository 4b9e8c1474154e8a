"""Data quality checks for values lost in cleaning and conflicts left after exact deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import cleaned
from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import is_blank
from filmloom.operators.reshape import melt
from filmloom.schema import FILM_FIELDS, NUMERIC_FIELDS

FILM_NATURAL_KEY = ("series_title", "released_year", "director")


def profile_field_quality(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, unparseable numeric and usable raw values in each film field."""

    def build_field_counts(name: str) -> Column:
        raw_col = F.col(name)
        non_blank = F.count_if(~is_blank(raw_col))
        usable = F.count(cleaned(name)) if name in NUMERIC_FIELDS else non_blank
        return F.struct(
            F.count(raw_col).alias("given"),
            non_blank.alias("written"),
            usable.alias("usable"),
        ).alias(name)

    counts_df = raw_df.agg(
        F.count("*").alias("records"), *map(build_field_counts, FILM_FIELDS)
    )
    non_null = F.col("tally.given")
    non_blank = F.col("tally.written")
    usable = F.col("tally.usable")
    return melt(counts_df, FILM_FIELDS, "field_name", "tally", keep=["records"]).select(
        "field_name",
        (F.col("records") - non_null).alias("null_values"),
        (non_null - non_blank).alias("blank_values"),
        (non_blank - usable).alias("unreadable_values"),
        usable.alias("usable_values"),
    )


def find_conflicting_versions(movies_df: DataFrame) -> DataFrame:
    """Return films whose rows share a natural key (title, year, director) but have conflicting metrics."""
    metric_cols = [
        finite_or_null(name).alias(name) for name in ("rating", "meta_score", "gross")
    ]
    versions_df = (
        movies_df.dropna(subset=list(FILM_NATURAL_KEY))
        .groupBy(*FILM_NATURAL_KEY, *metric_cols, "no_of_votes")
        .agg(F.count("*").alias("stored_rows"), F.min("movie_id").alias("movie_id"))
    )
    summary_df = versions_df.groupBy(*FILM_NATURAL_KEY).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.count("*").alias("versions"),
        F.min("movie_id").alias("first_movie_id"),
        F.min("no_of_votes").alias("min_votes"),
        F.max("no_of_votes").alias("max_votes"),
    )
    return summary_df.filter(F.col("versions") >= 2)
