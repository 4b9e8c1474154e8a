"""Gross revenue statistics by rating, genre and decade. All medians and quartiles are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions.bands import GROSS_BANDS, RATING_BANDS, Bands, decade
from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import main_genre
from filmloom.operators.counting import cross_count
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.quantiles import exact_quantiles
from filmloom.operators.ranking import top_k

# The outlier bounds (Tukey's fences) lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def filter_films_with_gross(
    movies: DataFrame,
    rating_bands: Bands = RATING_BANDS,
    gross_bands: Bands = GROSS_BANDS,
) -> DataFrame:
    """Keep films with a finite gross and add their gross band, rating band, main genre and decade.

    The result is the ``films`` input for the other functions in this module.
    """
    return movies.filter(
        F.col("gross").isNotNull() & finite_or_null("gross").isNotNull()
    ).withColumns(
        {
            "gross_band": gross_bands.label("gross"),
            "rating_band": rating_bands.label("rating"),
            "main_genre": main_genre(),
            "decade": decade(F.col("released_year")),
        }
    )


def compute_gross_statistics(
    films: DataFrame,
    by: Sequence[str],
    sum_cols: Mapping[str, Column] | None = None,
    min_films: int = 1,
) -> DataFrame:
    """Compute count, total, mean and median gross per group, plus totals of ``sum_cols``. Null keys are excluded."""
    sum_cols = {"total_gross": F.col("gross"), **(sum_cols or {})}
    stats_df = exact_quantiles(
        films.dropna(subset=list(by)),
        "gross",
        {"median_gross": 0.5},
        by,
        sum_cols,
        min_films,
    )
    mean = F.col("total_gross") / F.col("count")
    return stats_df.select(
        *by,
        F.col("count").alias("films"),
        *sum_cols,
        mean.alias("mean_gross"),
        "median_gross",
    )


def by_rating_band(films: DataFrame) -> DataFrame:
    """Compute the count, mean, median and sample standard deviation of gross per rating band."""
    stddev_df = films.groupBy("rating_band").agg(
        F.stddev_samp("gross").alias("std_gross")
    )
    return (
        compute_gross_statistics(films, ["rating_band"])
        .drop("total_gross")
        .join(stddev_df, "rating_band")
    )


def by_decade(films: DataFrame) -> DataFrame:
    """Compute the count, mean and median of gross per release decade."""
    return compute_gross_statistics(films, ["decade"]).drop("total_gross")


def richest_genres(films: DataFrame, k: int = 10, min_films: int = 5) -> DataFrame:
    """Take the top ``k`` main genres by mean gross, then drop those below ``min_films``; fewer than ``k`` may remain."""
    ranked_df = top_k(
        compute_gross_statistics(films, ["main_genre"]),
        k,
        [F.desc("mean_gross"), "main_genre"],
    )
    filtered_df = ranked_df.filter(F.col("films") >= min_films)
    return filtered_df.select(
        "main_genre", "place", "films", "mean_gross", "median_gross"
    )


def build_gross_cube(films: DataFrame) -> DataFrame:
    """Build a cube of gross statistics over main genre, decade and rating band; null means 'all'.

    A film with a null dimension counts only in the subtotals over that dimension. Medians cannot be rolled
    up, so each film is exploded into one row per grouping set and aggregated map-side before the shuffle.
    """
    placeholders = {"main_genre": "", "decade": 0, "rating_band": ""}
    in_grouping_set = {
        name: F.getbit("grouping", F.lit(bit)) == 1
        for bit, name in enumerate(placeholders)
    }
    group_keys = {
        name: F.when(in_grouping_set[name], F.col(name)).otherwise(placeholder)
        for name, placeholder in placeholders.items()
    }
    exploded_df = (
        films.select("gross", *placeholders)
        .withColumn("grouping", F.explode(F.lit(list(range(2 ** len(placeholders))))))
        .withColumns(group_keys)
    )
    stats_df = compute_gross_statistics(exploded_df, ["grouping", *placeholders])
    return stats_df.withColumns(
        {
            name: F.when(is_grouped, F.col(name))
            for name, is_grouped in in_grouping_set.items()
        }
    ).drop("grouping")


def compute_band_distribution(
    films: DataFrame,
    rating_bands: Bands = RATING_BANDS,
    gross_bands: Bands = GROSS_BANDS,
) -> DataFrame:
    """Compute the count and share of films per gross band within each rating band."""
    counts_df = cross_count(
        films,
        {"rating_band": rating_bands.labels, "gross_band": gross_bands.labels},
        "films",
    )
    return counts_df.withColumn(
        "share",
        F.try_divide("films", F.sum("films").over(Window.partitionBy("rating_band"))),
    )


def box_summary(films: DataFrame) -> DataFrame:
    """Compute box plot statistics of gross per rating band: quartiles, whiskers and outlier count."""
    gross = F.col("gross")
    is_within_bounds = gross.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        _with_outlier_bounds(films.select("rating_band", "gross"))
        .groupBy("rating_band", "films", "q1", "median_gross", "q3")
        .agg(
            F.min(F.when(is_within_bounds, gross)).alias("lower_whisker"),
            F.max(F.when(is_within_bounds, gross)).alias("upper_whisker"),
            F.count_if(~is_within_bounds).alias("outliers"),
        )
    )


def outliers(films: DataFrame) -> DataFrame:
    """Return films whose gross falls outside the IQR outlier bounds for their rating band."""
    columns = ["movie_id", "series_title", "rating_band", "gross"]
    is_high_outlier = F.col("gross") > F.col("upper_fence")
    return (
        _with_outlier_bounds(films.select(*columns))
        .filter(is_high_outlier | (F.col("gross") < F.col("lower_fence")))
        .select(
            *columns,
            F.when(is_high_outlier, "above").otherwise("below").alias("side"),
            F.when(is_high_outlier, F.col("upper_fence"))
            .otherwise(F.col("lower_fence"))
            .alias("fence"),
        )
    )


def _with_outlier_bounds(films: DataFrame) -> DataFrame:
    banded_df = films.filter(F.col("rating_band").isNotNull())
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    bounds_df = (
        exact_quantiles(
            banded_df,
            "gross",
            {"q1": 0.25, "median_gross": 0.5, "q3": 0.75},
            ["rating_band"],
        )
        .withColumnRenamed("count", "films")
        .withColumns(
            {
                "lower_fence": F.col("q1") - iqr_margin,
                "upper_fence": F.col("q3") + iqr_margin,
            }
        )
    )
    return join_lookup(banded_df, Lookup.of(bounds_df), ["rating_band"], "inner")
