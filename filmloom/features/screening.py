"""Univariate feature screening by correlation with the rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.features.engineering import SCALAR_FEATURES, get_genre_feature_names
from filmloom.features.statistics import FeatureStatistics
from filmloom.functions.aggregates import pearson, is_non_constant
from filmloom.operators.reshape import melt
from filmloom.sources.workspace import stage


def compute_rating_correlations(
    features_df: DataFrame, statistics: FeatureStatistics
) -> DataFrame:
    """Compute each feature's mean and Pearson correlation ``r`` with ``rating``, including genre indicators."""
    features_df = stage(features_df)
    scalar_cols = {name: F.col(name).cast("double") for name in SCALAR_FEATURES}
    scalar_corr_df = (
        melt(features_df, scalar_cols, "feature_name", "value", keep=["rating"])
        .groupBy("feature_name")
        .agg(
            F.avg("value").alias("mean_value"),
            pearson(F.col("value"), F.col("rating")).alias("r"),
        )
    )
    genre_corr_df = _compute_indicator_correlations(features_df).join(
        get_genre_feature_names(statistics), "genre_slot"
    )
    return scalar_corr_df.unionByName(genre_corr_df.drop("genre_slot"))


def _compute_indicator_correlations(features_df: DataFrame) -> DataFrame:
    """Compute point-biserial correlations from each genre's proportion and mean rating, without indicator columns."""
    rating = F.col("rating")
    stddev_expr = F.when(is_non_constant(rating), F.stddev_pop(rating))
    total_count, mean, stddev = features_df.agg(
        F.count("*"), F.avg(rating), stddev_expr
    ).first()
    genre_count = F.count("*")
    odds = F.try_divide(genre_count, total_count - genre_count)
    r = F.try_divide(F.avg(rating - F.lit(mean)), F.lit(stddev)) * F.sqrt(odds)
    return features_df.groupBy("genre_slot").agg(
        F.try_divide(genre_count, F.lit(total_count)).alias("mean_value"), r.alias("r")
    )
