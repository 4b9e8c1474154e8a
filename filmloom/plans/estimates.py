"""Sketch-based estimates over the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis import estimates, overviews, revenue
from filmloom.plans.inputs import read_films_with_overview, read_stop_words
from filmloom.sources.tables import read_table


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 70th and 75th percentiles of each numeric column."""
    return estimates.estimate_percentiles(
        read_table(spark, data_dir, "movies", spread=True)
    )


def approx_popular_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select popular films using an approximate vote threshold."""
    return estimates.popular(read_table(spark, data_dir, "movies"))


def approx_gross_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quartiles per main genre and decade."""
    return estimates.estimate_gross_quartiles(
        revenue.filter_films_with_gross(read_table(spark, data_dir, "movies"))
    )


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the twenty most frequent keywords without shuffling the vocabulary."""
    keywords_df = overviews.explode_keywords(
        read_films_with_overview(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return estimates.estimate_top_keywords(keywords_df)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the genre and name columns, for sizing the encodings."""
    return estimates.estimate_distinct_counts(read_table(spark, data_dir, "movies"))


def approx_prolific_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directors and stars who account for roughly 0.1% or more of their column's values."""
    return estimates.estimate_frequent_people(read_table(spark, data_dir, "movies"))
