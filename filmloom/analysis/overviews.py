"""Length statistics and word frequencies for film overviews (plot summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmloom.analysis.revenue import compute_gross_statistics
from filmloom.analysis.stop_words import StopWords
from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import main_genre, word_count, words
from filmloom.operators.counting import integer_histogram
from filmloom.operators.ranking import top_k, top_k_per_group
from filmloom.sources.workspace import pin

# Overviews of up to this many code points are placeholders rather than summaries.
MAX_PLACEHOLDER_LENGTH = 10
MIN_KEYWORD_LENGTH = 3
MAX_CLOUD_TERMS = 75


def filter_films_with_overview(movies: DataFrame) -> DataFrame:
    """Keep films with a usable overview and add ``main_genre``. The result is this module's ``films`` input."""
    return movies.filter(F.length("overview") > MAX_PLACEHOLDER_LENGTH).withColumn(
        "main_genre", main_genre()
    )


def length_statistics(films: DataFrame) -> DataFrame:
    """Compute the overview count, mean word count, and mean, min and max length."""
    length = F.length("overview")
    return films.agg(
        F.count("*").alias("films"),
        F.avg(length).alias("mean_length"),
        F.avg(word_count("overview")).alias("mean_words"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def length_histogram(films: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram of overview lengths."""
    return integer_histogram(films, F.length("overview"), bins, "films")


def get_top_genres(films: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` main genres by overview count, with their mean overview length."""
    genre_stats_df = (
        films.filter(F.col("main_genre").isNotNull())
        .groupBy("main_genre")
        .agg(
            F.count("*").alias("films"),
            F.avg(F.length("overview")).alias("mean_length"),
        )
    )
    return top_k(genre_stats_df, k, [F.desc("films"), "main_genre"]).select(
        "main_genre", "place", "films", "mean_length"
    )


def filter_by_genres(df: DataFrame, genres_df: DataFrame) -> DataFrame:
    """Keep rows whose main genre is in ``genres_df``, the small table returned by :func:`get_top_genres`."""
    return df.join(
        F.broadcast(genres_df.select("main_genre")), "main_genre", "left_semi"
    )


def extract_film_keywords(films: DataFrame, stop_words: StopWords) -> DataFrame:
    """Extract each film's keywords in text order, with the overview's length and word count."""
    tokenized_df = films.select(
        "movie_id",
        F.length("overview").alias("overview_length"),
        word_count("overview").alias("overview_words"),
        words("overview", MIN_KEYWORD_LENGTH).alias("keywords"),
    )
    return stop_words.drop_from_lists(tokenized_df, "keywords", "movie_id")


def explode_keywords(films: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row per ``keyword`` occurrence."""
    keywords_df = films.select(
        F.explode(words("overview", MIN_KEYWORD_LENGTH)).alias("keyword")
    )
    return stop_words.drop_rows(keywords_df, "keyword")


def count_word_occurrences(
    films: DataFrame, stop_words: StopWords, by: tuple[str, ...] = ("main_genre",)
) -> DataFrame:
    """Count ``occurrences`` of each ``word`` per group, including short words but excluding stop words.

    The three ranking functions below share this result, so a report tokenizes the overviews only once.
    """
    words_df = films.select(*by, F.explode(words("overview")).alias("word"))
    return (
        stop_words.drop_rows(words_df, "word")
        .groupBy(*by, "word")
        .agg(F.count("*").alias("occurrences"))
    )


def frequent_keywords(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent keywords overall."""
    totals_df = (
        _filter_keywords(counts)
        .groupBy("keyword")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return top_k(totals_df, k, [F.desc("occurrences"), "keyword"]).select(
        "place", "keyword", "occurrences"
    )


def frequent_keywords_per_genre(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent keywords per main genre."""
    ranked_df = top_k_per_group(
        _filter_keywords(counts), ["main_genre"], k, [F.desc("occurrences"), "keyword"]
    )
    return ranked_df.select("main_genre", "place", "keyword", "occurrences")


def cloud_weights(
    counts: DataFrame, k: int = MAX_CLOUD_TERMS, term: str = "word"
) -> DataFrame:
    """Return the ``k`` most frequent terms per main genre, with weights normalised by the genre's highest count."""
    ranked_df = top_k_per_group(
        counts, ["main_genre"], k, [F.desc("occurrences"), term]
    ).drop("place")
    max_occurrences = F.max("occurrences").over(Window.partitionBy("main_genre"))
    return ranked_df.withColumn("weight", F.col("occurrences") / max_occurrences)


def count_keyword_usage(films: DataFrame, stop_words: StopWords) -> DataFrame:
    """Compute term frequency (``occurrences``) and document frequency (``films``) per main genre and keyword.

    Sorting each film's keywords makes duplicates adjacent, so films can be counted without a distinct aggregate.
    """
    keywords_df = (
        films.filter(F.col("main_genre").isNotNull())
        .select(
            "main_genre",
            F.sort_array(words("overview", MIN_KEYWORD_LENGTH)).alias("keywords"),
        )
        .select(
            "main_genre",
            "keywords",
            F.posexplode_outer("keywords").alias("position", "keyword"),
        )
        .filter(F.col("keyword").isNotNull())
        .withColumn(
            "is_repeat",
            F.col("keyword").eqNullSafe(F.get("keywords", F.col("position") - 1)),
        )
        .drop("keywords", "position")
    )
    return (
        stop_words.drop_rows(keywords_df, "keyword")
        .groupBy("main_genre", "keyword")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(~F.col("is_repeat")).alias("films"),
        )
    )


def compute_keyword_performance(
    films: DataFrame, stop_words: StopWords, min_films: int = 5
) -> DataFrame:
    """Compute mean gross, exact median gross and mean rating per keyword, over films with a finite gross."""
    keywords = F.array_distinct(words("overview", MIN_KEYWORD_LENGTH)).alias("keywords")
    tokenized_df = pin(
        films.filter(finite_or_null("gross").isNotNull()).select(
            "gross", finite_or_null("rating").alias("rating"), keywords
        )
    )
    exploded_df = stop_words.drop_rows(
        tokenized_df.select("gross", "rating", F.explode("keywords").alias("keyword")),
        "keyword",
    )
    rating_sums = {
        "total_rating": F.col("rating"),
        "rated": F.col("rating").isNotNull().cast("long"),
    }
    return compute_gross_statistics(
        exploded_df, ["keyword"], rating_sums, min_films
    ).select(
        "keyword",
        "films",
        "mean_gross",
        "median_gross",
        F.try_divide("total_rating", "rated").alias("mean_rating"),
    )


def _filter_keywords(counts: DataFrame) -> DataFrame:
    return counts.filter(F.length("word") >= MIN_KEYWORD_LENGTH).withColumnRenamed(
        "word", "keyword"
    )
