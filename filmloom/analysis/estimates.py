"""Single-pass approximations using mergeable sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.analysis.numeric import unpivot_numeric_columns
from filmloom.analysis.recommendations import (
    MIN_RATING,
    VOTE_QUANTILE,
    filter_highly_rated,
    filter_by_vote_threshold,
)
from filmloom.operators import sketches
from filmloom.operators.ranking import top_k
from filmloom.operators.reshape import melt
from filmloom.schema import CATEGORY_FIELDS, CREDIT_FIELDS, NUMERIC_FIELDS
from filmloom.sources.tables import literal_table
from filmloom.sources.workspace import pin

log = logging.getLogger(__name__)

# This size gives a rank error below 0.04% with 99% confidence. The sketch's sampling is non-deterministic.
QUANTILE_SKETCH_SIZE = 8_192
# 2**14 registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Sized for a frequent-items table of 2**15 slots, with a count error of at most 3.5 / 2**15 = 0.011% of the rows.
TRACKED_ITEMS = 24_000
# Spark's upper limit on tracked items.
MAX_TRACKED_ITEMS = 1_000_000


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FIELDS,
    percentiles: Sequence[int] = (25, 50, 70, 75),
) -> DataFrame:
    """Return an ``estimate`` for each column and percentile, with the exact non-null count as ``present``."""
    estimates = sketches.quantiles(
        "value", [pct / 100 for pct in percentiles], QUANTILE_SKETCH_SIZE
    )
    aggregations = {"present": sketches.count("value"), "estimates": estimates}
    estimates_df = sketches.aggregate_sketches(
        unpivot_numeric_columns(df, columns), aggregations, ["column_name"]
    )
    grid_rows = [
        (name, pct, index) for name in columns for index, pct in enumerate(percentiles)
    ]
    grid_df = literal_table(
        df.sparkSession, grid_rows, "column_name string, pct int, index int"
    )
    return grid_df.join(estimates_df, "column_name", "left").select(
        "column_name",
        "pct",
        F.zeroifnull("present").alias("present"),
        F.get("estimates", "index").alias("estimate"),
    )


def popular(
    movies: DataFrame, min_rating: float = MIN_RATING, quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Return highly rated films that meet an approximate vote threshold."""
    films = filter_highly_rated(movies, min_rating).select(
        "movie_id", "series_title", "rating", "no_of_votes"
    )
    [vote_quantiles] = sketches.aggregate_sketches(
        films,
        {"votes": sketches.quantiles("no_of_votes", [quantile], QUANTILE_SKETCH_SIZE)},
    ).first()
    return filter_by_vote_threshold(
        films, vote_quantiles[0] if vote_quantiles else None
    )


def estimate_gross_quartiles(
    films: DataFrame, by: Sequence[str] = ("main_genre", "decade")
) -> DataFrame:
    """Estimate gross quartiles per group from :func:`filmloom.analysis.revenue.filter_films_with_gross` output."""
    aggregations = {
        "films": sketches.count(),
        "quartiles": sketches.quantiles(
            "gross", [0.25, 0.5, 0.75], QUANTILE_SKETCH_SIZE
        ),
    }
    quartile_cols = [
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("q1", "median_gross", "q3"))
    ]
    return sketches.aggregate_sketches(
        films.dropna(subset=list(by)), aggregations, by
    ).select(*by, "films", *quartile_cols)


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Return an ``estimate`` of the number of distinct non-null values in each string column."""
    count_aggs = {f"{name}_present": sketches.count(name) for name in columns}
    distinct_aggs = {
        name: sketches.distinct_count(name, DISTINCT_PRECISION) for name in columns
    }
    struct_exprs = [
        f"struct({name}_present AS present, {name} AS estimate) AS {name}"
        for name in columns
    ]
    counts_df = sketches.aggregate_sketches(df, count_aggs | distinct_aggs).selectExpr(
        *struct_exprs
    )
    return melt(counts_df, columns, "field_name", "tally").select(
        "field_name", "tally.*"
    )


def estimate_top_keywords(keywords_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the approximate top ``k`` values of ``keyword`` with estimated counts.

    The sketch evicts infrequent words. If this leaves fewer than ``k``, fall back to exact counts.
    """
    counts_df = pin(_find_heavy_hitters(keywords_df, "keyword", k))
    num_keywords, covered_count, total_count = counts_df.agg(
        F.count("keyword"), F.sum("estimate"), F.max("present")
    ).first()
    if num_keywords < k and (covered_count or 0) < total_count:
        log.warning(
            "Only %d of %d keywords stand out in the sketch; counting the whole vocabulary exactly",
            num_keywords,
            k,
        )
        counts_df = keywords_df.groupBy("keyword").agg(F.count("*").alias("estimate"))
    ranked_df = top_k(
        counts_df.filter(F.col("keyword").isNotNull()),
        k,
        [F.desc("estimate"), "keyword"],
    )
    return ranked_df.select("keyword", "place", "estimate")


def estimate_frequent_people(movies: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all names with at least ``min_share`` of a credit column, with possible false positives just below it.

    The cutoff is 25% below ``min_share``, and the sketch is sized to keep its error within that margin.
    """
    cutoff = 0.75 * min_share
    tracked_items = max(TRACKED_ITEMS, math.ceil(3.5 / (0.25 * min_share)))
    if tracked_items > MAX_TRACKED_ITEMS:
        raise ValueError(
            f"A share of {min_share} is too small for a sketch; count the names exactly instead."
        )
    credits_df = melt(movies, CREDIT_FIELDS, "field_name", "person").filter(
        F.col("person").isNotNull()
    )
    candidates_df = _find_heavy_hitters(
        credits_df, "person", math.ceil(2 / cutoff), ["field_name"], tracked_items
    )
    frequent_df = candidates_df.filter(F.col("estimate") >= cutoff * F.col("present"))
    return frequent_df.select("field_name", "person", "present", "estimate")


def _find_heavy_hitters(
    df: DataFrame,
    column: str,
    k: int,
    by: Sequence[str] = (),
    tracked_items: int = TRACKED_ITEMS,
) -> DataFrame:
    """Return up to ``k`` frequent values per group, with their count ``estimate`` and the group size as ``present``."""
    aggregations = {
        "present": sketches.count(),
        "items": sketches.frequent_items(column, k, tracked_items),
    }
    aggregated_df = sketches.aggregate_sketches(df, aggregations, by)
    return aggregated_df.select(
        *by, "present", F.inline_outer("items").alias(column, "estimate")
    )
