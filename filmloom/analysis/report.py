"""Build the exploratory report's tables for the correlation, recommendation, revenue and overview pages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmloom.analysis import numeric, overviews, recommendations, revenue
from filmloom.analysis.stop_words import StopWords
from filmloom.catalogue.store import read_catalogue
from filmloom.concurrency import run_concurrently
from filmloom.sources.tables import literal_table, open_table
from filmloom.sources.versions import VersionedFolder
from filmloom.sources.workspace import pin

log = logging.getLogger(__name__)

TableBuilders = dict[str, Callable[[], DataFrame]]


def write_report(
    spark: SparkSession,
    catalogue_path: str,
    output_path: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Write all sixteen tables as a new report version under ``output_path`` and return a manifest.

    The manifest lists each table's section, the section's input film count, and the table's row count.
    The previous version remains current until every table has been written.
    """
    movies = read_catalogue(spark, catalogue_path)
    stop_word_filter = StopWords.load(spark, stop_words)
    sections = {
        "correlations": (movies, _get_correlation_builders),
        "recommendations": (movies, _get_recommendation_builders),
        "revenue": (revenue.filter_films_with_gross(movies), _get_revenue_builders),
        "overviews": (
            overviews.filter_films_with_overview(movies),
            partial(_get_overview_builders, stop_words=stop_word_filter),
        ),
    }
    with VersionedFolder(spark, output_path).new_version() as version:
        jobs = [
            partial(_write_section, name, *section, version.path)
            for name, section in sections.items()
        ]
        manifest_rows = [
            row
            for section_rows in run_concurrently(spark, jobs)
            for row in section_rows
        ]
    return literal_table(
        spark,
        manifest_rows,
        "table_name string, section string, films bigint, table_rows bigint",
    )


def read_report_table(
    spark: SparkSession, report_path: str, table_name: str
) -> DataFrame:
    """Read a table from the latest report version."""
    return open_table(
        spark, f"{VersionedFolder(spark, report_path).latest().path}/{table_name}"
    )


def _write_section(
    section: str,
    films: DataFrame,
    tables: Callable[[DataFrame], TableBuilders],
    folder: str,
) -> list[tuple]:
    spark = films.sparkSession
    film_count = films.count()
    if film_count == 0:
        log.warning(
            "Section %r has no usable films; its tables hold no results.", section
        )

    def write_table(name: str, builder: Callable[[], DataFrame]) -> tuple:
        df, path = builder(), f"{folder}/{name}"
        df.write.parquet(path)
        return (
            name,
            section,
            film_count,
            spark.read.schema(df.schema).parquet(path).count(),
        )

    return run_concurrently(
        spark,
        [
            partial(write_table, name, builder)
            for name, builder in tables(films).items()
        ],
    )


def _get_correlation_builders(movies: DataFrame) -> TableBuilders:
    correlations_df = pin(numeric.compute_pairwise_correlations(movies))
    return {
        "correlation_matrix": partial(numeric.as_matrix, correlations_df),
        "strongest_correlations": partial(numeric.strongest_pairs, correlations_df),
    }


def _get_recommendation_builders(movies: DataFrame) -> TableBuilders:
    popular_df = pin(recommendations.popular(movies))
    return {
        "popular_films": lambda: popular_df,
        "popular_genres": partial(recommendations.frequent_genres, popular_df),
        "top_recommendations": partial(recommendations.best_films, popular_df),
    }


def _get_revenue_builders(films: DataFrame) -> TableBuilders:
    return {
        "gross_correlations": partial(numeric.correlations_with, films, "gross"),
        "gross_by_rating_band": partial(revenue.by_rating_band, films),
        "gross_box_summary": partial(revenue.box_summary, films),
        "gross_by_genre": partial(revenue.richest_genres, films),
        "gross_by_decade": partial(revenue.by_decade, films),
    }


def _get_overview_builders(films: DataFrame, stop_words: StopWords) -> TableBuilders:
    shared_dfs = [
        overviews.get_top_genres(films),
        overviews.count_word_occurrences(films, stop_words),
    ]
    top_genres_df, word_counts_df = run_concurrently(
        films.sparkSession, [partial(pin, df) for df in shared_dfs]
    )
    genre_word_counts_df = overviews.filter_by_genres(word_counts_df, top_genres_df)
    return {
        "overview_stats": partial(overviews.length_statistics, films),
        "overview_length_histogram": partial(overviews.length_histogram, films),
        "top_keywords": partial(overviews.frequent_keywords, word_counts_df),
        "genre_keywords": partial(
            overviews.frequent_keywords_per_genre, genre_word_counts_df
        ),
        "genre_overview_stats": lambda: top_genres_df,
        "word_cloud_weights": partial(overviews.cloud_weights, genre_word_counts_df),
    }
