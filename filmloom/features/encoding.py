"""Imputation and encodings of the stored catalogue, fitted on the catalogue itself, for use in other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.features.engineering import GENRE_PREFIX
from filmloom.features.statistics import (
    ENCODED_COLUMN_NAMES,
    IMPUTED_FIELDS,
    build_genre_vocabulary,
)
from filmloom.functions.numbers import finite_or_null
from filmloom.functions.text import main_genre
from filmloom.operators.counting import encode, value_counts
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.quantiles import column_quantiles
from filmloom.schema import (
    CATEGORY_FIELDS,
    CREDIT_FIELDS,
    FILM_FIELDS,
    NUMERIC_FIELDS,
    UNKNOWN,
)


def impute(movies_df: DataFrame) -> DataFrame:
    """Impute missing values with the column median, 0 or 'Unknown', listing imputed columns in ``filled_fields``."""
    medians = column_quantiles(movies_df, dict.fromkeys(IMPUTED_FIELDS, 0.5))
    fill_values = {
        **{name: median or 0.0 for name, median in medians.items()},
        **dict.fromkeys(("no_of_votes", "gross"), 0),
        **dict.fromkeys(("certificate", *CATEGORY_FIELDS), UNKNOWN),
    }
    input_cols = {
        name: finite_or_null(name) if name in NUMERIC_FIELDS else F.col(name)
        for name in FILM_FIELDS
        if name in fill_values
    }
    missing_fields = F.array_compact(
        F.array(
            *[F.when(input_cols[name].isNull(), name) for name in sorted(fill_values)]
        )
    )
    imputed_cols = [
        F.coalesce(column, F.lit(fill_values[name])).alias(name)
        for name, column in input_cols.items()
    ]
    return movies_df.select(
        "movie_id", *imputed_cols, missing_fields.alias("filled_fields")
    )


def compute_credit_frequencies(movies_df: DataFrame) -> DataFrame:
    """Frequency-encode each credit column as the number of films with the same name in that column."""
    credits_df = movies_df.select("movie_id", *CREDIT_FIELDS).fillna(UNKNOWN)
    # Most names occur once. Exclude them to keep the lookup small and default unmatched names to 1.
    frequency_lookup = Lookup.of(
        value_counts(credits_df, CREDIT_FIELDS).filter(F.col("figure") > 1)
    )
    output_cols = {name: ENCODED_COLUMN_NAMES[name] for name in CREDIT_FIELDS}
    return encode(credits_df, frequency_lookup, output_cols).fillna(
        1, list(output_cols.values())
    )


def one_hot_encode_genres(movies_df: DataFrame) -> DataFrame:
    """Return each film's one-hot genre vector in sparse form, with index ``genre_slot`` and size ``slots``."""
    genres_df = movies_df.select("movie_id", "genre").fillna(UNKNOWN)
    vocabulary = Lookup.of_stored(build_genre_vocabulary(genres_df))
    return join_lookup(genres_df, vocabulary, ["genre"], "inner").select(
        "movie_id",
        main_genre().alias("main_genre"),
        F.concat(F.lit(GENRE_PREFIX), "genre").alias("feature_name"),
        F.col("genre_slot").cast("int"),
        F.lit(vocabulary.rows.count()).cast("int").alias("slots"),
    )
