"""Length and keyword analysis of the catalogue's plot summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis import overviews, phrases
from filmloom.plans.inputs import read_films_with_overview, read_stop_words


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and length statistics of usable overviews."""
    return overviews.length_statistics(read_films_with_overview(spark, data_dir))


def overview_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of overview lengths with 50 equal-width bins."""
    return overviews.length_histogram(
        read_films_with_overview(spark, data_dir, spread=False)
    )


def overview_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's keywords, overview length and word count."""
    return overviews.extract_film_keywords(
        read_films_with_overview(spark, data_dir), read_stop_words(spark, data_dir)
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords."""
    counts = overviews.count_word_occurrences(
        read_films_with_overview(spark, data_dir),
        read_stop_words(spark, data_dir),
        by=(),
    )
    return overviews.frequent_keywords(counts)


def genre_overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five main genres by overview count, with their mean overview length."""
    return overviews.get_top_genres(
        read_films_with_overview(spark, data_dir, spread=False)
    )


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords for each of the top five main genres."""
    counts = overviews.count_word_occurrences(
        _read_top_genre_films(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return overviews.frequent_keywords_per_genre(counts)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud terms and relative weights for each of the top five main genres."""
    counts = overviews.count_word_occurrences(
        _read_top_genre_films(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return overviews.cloud_weights(counts)


def word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word clouds for the top five main genres, normalising plurals and keeping collocations as phrases."""
    return phrases.compute_word_cloud_terms(
        _read_top_genre_films(spark, data_dir), read_stop_words(spark, data_dir)
    )


def keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and rating by keyword, for keywords that appear in at least five films."""
    return overviews.compute_keyword_performance(
        read_films_with_overview(spark, data_dir), read_stop_words(spark, data_dir)
    )


def _read_top_genre_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return overviews.filter_by_genres(
        read_films_with_overview(spark, data_dir), genre_overview_stats(spark, data_dir)
    )
