"""Select the raw records that are eligible for model training.

Every field except the title is required. Records that differ only in title or formatting are deduplicated
to prevent leakage between the train and test sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import clean_fields
from filmloom.functions.text import fingerprint
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.schema import FILM_FIELDS, MODEL_FIELDS
from filmloom.sources.workspace import pin, stage

DEDUP_FIELDS = [name for name in FILM_FIELDS if name != "series_title"]


def select_films_for_fitting(raw_df: DataFrame) -> DataFrame:
    """Clean, deduplicate and stage complete films, returning ``row_id``, the model fields and a nullable rating."""
    films = clean_fields(raw_df.dropna(subset=DEDUP_FIELDS), DEDUP_FIELDS)
    grouped = films.groupBy(
        "rating", *MODEL_FIELDS, fingerprint("certificate", "overview")
    )
    return stage(
        grouped.agg(F.min("row_id").alias("row_id")).select(
            "row_id", "rating", *MODEL_FIELDS
        )
    )


def rated(films: DataFrame) -> DataFrame:
    """Return the films with a non-null ``rating`` label."""
    return films.filter(F.col("rating").isNotNull())


def label_selection_outcomes(raw_df: DataFrame) -> DataFrame:
    """Label each record's ``outcome``: 'incomplete', 'duplicate' (of row ``duplicate_of``), 'unrated' or 'kept'."""
    is_complete = F.size(F.array_compact(F.array(*DEDUP_FIELDS))) == len(DEDUP_FIELDS)
    records = pin(
        clean_fields(
            raw_df.withColumn("is_complete", is_complete), DEDUP_FIELDS
        ).select(
            "row_id",
            "rating",
            F.when(F.col("is_complete"), fingerprint(*DEDUP_FIELDS)).alias("digest"),
        )
    )
    duplicate_groups = (
        records.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_duplicate = F.col("first_id") < F.col("row_id")
    outcome = (
        F.when(F.col("digest").isNull(), "incomplete")
        .when(is_duplicate, "duplicate")
        .when(F.col("rating").isNull(), "unrated")
        .otherwise("kept")
    )
    return join_lookup(records, Lookup.of(duplicate_groups), ["digest"]).select(
        "row_id",
        outcome.alias("outcome"),
        F.when(is_duplicate, F.col("first_id")).alias("duplicate_of"),
    )
