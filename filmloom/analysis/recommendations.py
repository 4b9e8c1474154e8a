"""Film recommendations: filter by minimum rating, then by a vote-count quantile of the remaining films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import main_genre
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.quantiles import column_quantiles, exact_quantiles
from filmloom.operators.ranking import top_k, top_k_per_group
from filmloom.schema import CREDIT_FIELDS, STAR_FIELDS

MIN_RATING = 8.0
VOTE_QUANTILE = 0.7


def filter_highly_rated(movies: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """Keep films with a non-null vote count and a finite rating of at least ``min_rating``."""
    is_highly_rated = (F.col("rating") >= min_rating) & finite_or_null(
        "rating"
    ).isNotNull()
    return movies.filter(is_highly_rated & F.col("no_of_votes").isNotNull())


def vote_threshold(
    movies: DataFrame, min_rating: float = MIN_RATING, quantile: float = VOTE_QUANTILE
) -> float | None:
    """Compute the popularity threshold as the exact ``quantile`` of vote counts among highly rated films."""
    return column_quantiles(
        filter_highly_rated(movies, min_rating), {"no_of_votes": quantile}
    )["no_of_votes"]


def filter_by_vote_threshold(films: DataFrame, threshold: float | None) -> DataFrame:
    """Keep films with at least ``threshold`` votes and add that value as ``vote_threshold``."""
    return films.filter(_meets_vote_threshold(threshold)).withColumn(
        "vote_threshold", F.lit(threshold).cast("double")
    )


def popular(
    movies: DataFrame, min_rating: float = MIN_RATING, quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Return highly rated films at or above the given ``quantile`` of their vote counts."""
    films = filter_highly_rated(movies, min_rating).select(
        "movie_id", "series_title", "released_year", "genre", "rating", "no_of_votes"
    )
    return filter_by_vote_threshold(films, vote_threshold(movies, min_rating, quantile))


def frequent_genres(films: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent ``genre`` values, without splitting multi-genre strings."""
    counts_df = (
        films.filter(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count("*").alias("films"))
    )
    return top_k(counts_df, k, [F.desc("films"), "genre"]).select(
        "place", "genre", "films"
    )


def best_films(films: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` films by rating, then vote count."""
    columns = [
        "place",
        "movie_id",
        "series_title",
        "rating",
        "no_of_votes",
        "genre",
        "released_year",
    ]
    return top_k(films, k, _order_by_rating_and_votes()).select(*columns)


def get_top_films_per_genre(
    movies: DataFrame,
    k: int = 10,
    min_rating: float = MIN_RATING,
    quantile: float = VOTE_QUANTILE,
) -> DataFrame:
    """Return the ``k`` top-rated popular films per main genre, using a per-genre vote threshold."""
    films = (
        filter_highly_rated(movies, min_rating)
        .filter(F.col("genre").isNotNull())
        .select(
            main_genre().alias("main_genre"),
            "movie_id",
            "series_title",
            "rating",
            "no_of_votes",
        )
    )
    thresholds_df = exact_quantiles(
        films, "no_of_votes", {"vote_threshold": quantile}, ["main_genre"]
    ).drop("count")
    joined_df = join_lookup(films, Lookup.of(thresholds_df), ["main_genre"], "inner")
    candidates_df = joined_df.filter(F.col("no_of_votes") >= F.col("vote_threshold"))
    ranked_df = top_k_per_group(
        candidates_df, ["main_genre"], k, _order_by_rating_and_votes()
    )
    return ranked_df.select(
        "main_genre",
        "place",
        "movie_id",
        "series_title",
        "rating",
        "no_of_votes",
        "vote_threshold",
    )


def build_rating_votes_grid(
    movies: DataFrame, min_rating: float = MIN_RATING, quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Count total and popular films per half-point rating bin and power-of-two vote bin.

    This 2D histogram replaces a scatter plot, which would not scale to a large catalogue.
    """
    rating = F.col("rating")
    votes = F.col("no_of_votes")
    is_popular = (rating >= min_rating) & _meets_vote_threshold(
        vote_threshold(movies, min_rating, quantile)
    )
    # Doubles of magnitude 2**52 or more are already integers, and ``floor`` could overflow.
    rating_bin = F.when(F.abs(rating) < 2**52, F.floor(rating * 2) / 2).otherwise(
        rating
    )
    votes_bin = F.expr("shiftleft(1L, length(bin(no_of_votes)) - 1)")
    return (
        movies.filter(finite_or_null(rating).isNotNull() & (votes >= 1))
        .groupBy(rating_bin.alias("rating_from"), votes_bin.alias("votes_from"))
        .agg(F.count("*").alias("films"), F.count_if(is_popular).alias("popular"))
    )


def compute_career_statistics(movies: DataFrame) -> DataFrame:
    """Aggregate film counts, ratings, revenue and active years per person, counting each film once per person."""
    credits_df = movies.withColumn(
        "person", F.explode(F.array_except(F.array(*CREDIT_FIELDS), F.lit(["", None])))
    )
    person = F.col("person")
    return credits_df.groupBy("person").agg(
        F.count("*").alias("films"),
        F.count_if(person == F.col("director")).alias("directed"),
        F.count_if(person.isin(*map(F.col, STAR_FIELDS))).alias("starred"),
        F.avg(finite_or_null("rating")).alias("mean_rating"),
        F.sum(finite_or_null("gross")).alias("total_gross"),
        F.min("released_year").alias("first_year"),
        F.max("released_year").alias("last_year"),
    )


def _meets_vote_threshold(threshold: float | None) -> Column:
    """Compare votes to the threshold as integers to enable Parquet predicate pushdown."""
    return F.col("no_of_votes") >= F.ceil(F.lit(threshold).cast("double"))


def _order_by_rating_and_votes() -> list[Column]:
    return [F.desc("rating"), F.desc("no_of_votes"), F.asc("movie_id")]
