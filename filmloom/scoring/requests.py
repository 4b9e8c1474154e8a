"""Parsing of JSON scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import clean_fields
from filmloom.operators.repeats import deduplicate_by_key
from filmloom.schema import MODEL_FIELDS, REQUEST_FIELDS
from filmloom.sources.json_objects import OK, read_json_objects

UNKNOWN_MODEL = "unknown_model"

# Maps each film field to its key in the JSON payload.
PAYLOAD_KEYS = {
    "series_title": "Series_Title",
    "released_year": "Released_Year",
    "certificate": "Certificate",
    "runtime": "Runtime",
    "genre": "Genre",
    "overview": "Overview",
    "meta_score": "Meta_score",
    "director": "Director",
    "star1": "Star1",
    "star2": "Star2",
    "star3": "Star3",
    "star4": "Star4",
    "no_of_votes": "No_of_Votes",
    "gross": "Gross",
}


def parse_requests(
    requests: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Return one row per ``request_id``, replacing ``payload`` with its ``status`` and the cleaned film ``fields``.

    Supports batch and streaming DataFrames. Requests are deduplicated after parsing, when rows are narrow.
    """
    parsed = clean_fields(
        read_json_objects(
            requests, "payload", {name: PAYLOAD_KEYS[name] for name in fields}
        ),
        fields,
    )
    if "certificate" in fields:
        parsed = parsed.withColumn(
            "certificate", F.when(F.col("status") == OK, F.col("certificate"))
        )
    return deduplicate_by_key(parsed, "request_id")


def requested_films(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that parse successfully, with their model input fields."""
    return (
        parse_requests(requests, MODEL_FIELDS)
        .filter(F.col("status") == OK)
        .drop("status")
    )
