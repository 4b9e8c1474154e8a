"""Build model features. A film's features depend only on its own fields and the stored statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.features.selection import select_films_for_fitting, rated
from filmloom.features.statistics import (
    ENCODED_COLUMN_NAMES,
    IMPUTED_FIELDS,
    FeatureStatistics,
)
from filmloom.functions.bands import decade
from filmloom.functions.numbers import finite_or_null
from filmloom.operators.counting import encode
from filmloom.schema import CATEGORY_FIELDS, CREDIT_FIELDS, UNKNOWN

# Compute ages from a fixed reference year so that features do not depend on the run date.
AS_OF_YEAR = 2025
# Thresholds for the age flags (years) and runtime flags (minutes).
RECENT_AGE = 5
CLASSIC_AGE = 30
LONG_RUNTIME = 120
SHORT_RUNTIME = 90

FEATURE_TYPES = {
    "released_year": "double",
    "runtime": "double",
    "meta_score": "double",
    "no_of_votes": "bigint",
    "gross": "double",
    "movie_age": "double",
    "is_recent": "int",
    "is_classic": "int",
    "log_votes": "double",
    "high_votes": "int",
    "log_gross": "double",
    "has_gross": "int",
    "has_meta_score": "int",
    "runtime_filled": "double",
    "is_long_movie": "int",
    "is_short_movie": "int",
    "genre_slot": "int",
    **{ENCODED_COLUMN_NAMES[name]: "bigint" for name in CREDIT_FIELDS},
    "decade": "int",
}

# The feature vector contains these scalars, followed by the one-hot encoded genre.
SCALAR_FEATURES = tuple(name for name in FEATURE_TYPES if name != "genre_slot")
GENRE_PREFIX = "genre_"


def build_film_features(
    films_df: DataFrame,
    statistics: FeatureStatistics,
    keep_cols: Sequence[str],
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return one row per cleaned film with ``keep_cols`` and the feature columns.

    An out-of-vocabulary genre has a null ``genre_slot``. All other missing features default to 0.
    """
    numeric_cols = [
        finite_or_null(name).alias(name) for name in ("runtime", "meta_score", "gross")
    ]
    input_df = films_df.select(
        *keep_cols, "released_year", "no_of_votes", *numeric_cols, *CATEGORY_FIELDS
    )
    encoded_df = encode(
        input_df.fillna(UNKNOWN, list(CATEGORY_FIELDS)),
        statistics.codes,
        ENCODED_COLUMN_NAMES,
    )
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in FEATURE_TYPES.items()
    ]
    derived_df = encoded_df.withColumns(_build_derived_features(statistics, as_of_year))
    return derived_df.selectExpr(*keep_cols, *cast_exprs).fillna(
        0, list(SCALAR_FEATURES)
    )


def feature_table(
    raw_df: DataFrame, as_of_year: int = AS_OF_YEAR
) -> tuple[DataFrame, FeatureStatistics]:
    """Return ``row_id``, ``rating`` and features for all usable raw records, along with the fitted statistics."""
    films_df = select_films_for_fitting(raw_df)
    statistics = FeatureStatistics.fit(films_df)
    return (
        build_film_features(
            rated(films_df), statistics, ["row_id", "rating"], as_of_year
        ),
        statistics,
    )


def build_feature_vectors(
    films_df: DataFrame,
    statistics: FeatureStatistics,
    keep_cols: Sequence[str],
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Run :func:`build_film_features` and add the sparse ``features`` vector. Unseen genres encode as all zeros."""
    return with_feature_vector(
        build_film_features(films_df, statistics, keep_cols, as_of_year), statistics
    )


def with_feature_vector(
    features_df: DataFrame, statistics: FeatureStatistics
) -> DataFrame:
    """Add the sparse ``features`` vector to the output of :func:`build_film_features`."""
    unseen_index = statistics.genre_slots
    # Declaring the category count saves the encoder a pass over the data. It drops the last (unseen) category.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": unseen_index + 1}}
    genre_index = (
        F.coalesce("genre_slot", F.lit(unseen_index))
        .cast("double")
        .alias("genre_level", metadata=metadata)
    )
    indexed_df = features_df.select("*", genre_index)
    encoded_df = (
        OneHotEncoder(inputCol="genre_level", outputCol="genre_vector")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    assembler = VectorAssembler(
        inputCols=[*SCALAR_FEATURES, "genre_vector"], outputCol="features"
    )
    return assembler.transform(encoded_df).drop("genre_level", "genre_vector")


def get_genre_feature_names(statistics: FeatureStatistics) -> DataFrame:
    """Return the one-hot ``feature_name`` for each ``genre_slot``."""
    return statistics.table.filter(F.col("statistic") == "genre_slot").select(
        F.col("figure").cast("int").alias("genre_slot"),
        F.concat(F.lit(GENRE_PREFIX), "subject").alias("feature_name"),
    )


def _build_derived_features(
    statistics: FeatureStatistics, as_of_year: int
) -> dict[str, Column]:
    quantiles = {
        name: F.lit(value).cast("double")
        for name, value in statistics.quantiles.items()
    }
    imputed_cols = {name: F.coalesce(name, quantiles[name]) for name in IMPUTED_FIELDS}
    year = imputed_cols["released_year"]
    runtime = imputed_cols["runtime"]
    age = as_of_year - year
    return {
        **imputed_cols,
        "movie_age": age,
        "is_recent": age <= RECENT_AGE,
        "is_classic": age >= CLASSIC_AGE,
        "log_votes": F.log1p("no_of_votes"),
        "high_votes": F.col("no_of_votes") > quantiles["no_of_votes"],
        "log_gross": F.log1p("gross"),
        "has_gross": F.isnotnull("gross"),
        "has_meta_score": F.isnotnull("meta_score"),
        "runtime_filled": runtime,
        "is_long_movie": runtime > LONG_RUNTIME,
        "is_short_movie": runtime < SHORT_RUNTIME,
        "decade": decade(year),
    }
