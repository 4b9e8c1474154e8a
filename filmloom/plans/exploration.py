"""Correlation, recommendation and revenue analyses of the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis import numeric, recommendations, report, revenue
from filmloom.sources.tables import read_table, table_path
from filmloom.sources.workspace import new_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sixteen tables of the exploration report and list them with their sizes."""
    movies_path = table_path(data_dir, "movies")
    stop_words_path = table_path(data_dir, "stop_words")
    return report.write_report(
        spark, movies_path, new_folder(spark, "report"), stop_words_path
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all six numeric columns, using pairwise complete observations."""
    return numeric.as_matrix(
        numeric.compute_pairwise_correlations(_read_movies(spark, data_dir))
    )


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly correlated pairs of numeric columns."""
    return numeric.strongest_pairs(
        numeric.compute_pairwise_correlations(_read_movies(spark, data_dir))
    )


def correlations_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric columns per release decade."""
    return numeric.compute_correlations_by_decade(_read_movies(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quantiles for each numeric column."""
    return numeric.summarise_columns(_read_movies(spark, data_dir))


def popular_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among films rated 8 or higher, return those at or above the 70th percentile of vote count."""
    return recommendations.popular(_read_movies(spark, data_dir))


def popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent genre combinations among popular films."""
    return recommendations.frequent_genres(popular_films(spark, data_dir))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten popular films, ranked by rating and then by vote count."""
    return recommendations.best_films(popular_films(spark, data_dir))


def recommendations_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten recommendations per main genre, using a per-genre vote threshold."""
    return recommendations.get_top_films_per_genre(_read_movies(spark, data_dir))


def rating_votes_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of films by rating and vote count."""
    return recommendations.build_rating_votes_grid(_read_movies(spark, data_dir))


def person_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film counts, mean rating, total gross and active years for each director and star."""
    return recommendations.compute_career_statistics(_read_movies(spark, data_dir))


def revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each film that has revenue data with its revenue band, rating band, main genre and decade."""
    return _read_films_with_revenue(spark, data_dir).select(
        "movie_id", "gross", "gross_band", "rating_band", "main_genre", "decade"
    )


def gross_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their absolute correlation with revenue."""
    return numeric.correlations_with(_read_films_with_revenue(spark, data_dir), "gross")


def gross_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and standard deviation of revenue per rating band."""
    return revenue.by_rating_band(_read_films_with_revenue(spark, data_dir))


def gross_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for revenue per rating band."""
    return revenue.box_summary(_read_films_with_revenue(spark, data_dir))


def gross_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose revenue is an outlier within their rating band, by the 1.5 * IQR rule."""
    return revenue.outliers(_read_films_with_revenue(spark, data_dir))


def gross_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the top ten main genres by mean revenue, then keep those with at least five films."""
    return revenue.richest_genres(_read_films_with_revenue(spark, data_dir))


def gross_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and median of revenue per release decade."""
    return revenue.by_decade(_read_films_with_revenue(spark, data_dir))


def gross_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of films with low, medium and high revenue in each rating band."""
    return revenue.compute_band_distribution(_read_films_with_revenue(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over main genre, decade and rating band, including all subtotals."""
    return revenue.build_gross_cube(_read_films_with_revenue(spark, data_dir))


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _read_films_with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.filter_films_with_gross(_read_movies(spark, data_dir))
