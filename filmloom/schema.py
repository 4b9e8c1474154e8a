"""Film field definitions and schemas for the tables and feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()

FILM_TYPES: dict[str, DataType] = {
    "series_title": STRING,
    "released_year": INT,
    "certificate": STRING,
    "runtime": DOUBLE,
    "genre": STRING,
    "rating": DOUBLE,
    "overview": STRING,
    "meta_score": DOUBLE,
    "director": STRING,
    "star1": STRING,
    "star2": STRING,
    "star3": STRING,
    "star4": STRING,
    "no_of_votes": LONG,
    "gross": DOUBLE,
}

FILM_FIELDS = tuple(FILM_TYPES)
NUMERIC_FIELDS = tuple(
    name for name, data_type in FILM_TYPES.items() if data_type != STRING
)
REQUEST_FIELDS = tuple(name for name in FILM_FIELDS if name != "rating")
STAR_FIELDS = ("star1", "star2", "star3", "star4")
CREDIT_FIELDS = ("director", *STAR_FIELDS)
CATEGORY_FIELDS = ("genre", *CREDIT_FIELDS)
MEASURE_FIELDS = tuple(name for name in NUMERIC_FIELDS if name != "rating")
# All input fields that a prediction depends on.
MODEL_FIELDS = (*MEASURE_FIELDS, *CATEGORY_FIELDS)

# Placeholder for a missing certificate, genre or name.
UNKNOWN = "Unknown"


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Return a schema of nullable fields with the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_RAW_FILM_TYPES = dict.fromkeys(FILM_FIELDS, STRING)
_FORM_TYPES = {name: FILM_TYPES[name] for name in REQUEST_FIELDS} | {
    "runtime": INT,
    "gross": STRING,
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "movies": build_schema({"movie_id": LONG, **FILM_TYPES}),
    "raw_films": build_schema({"row_id": LONG, **_RAW_FILM_TYPES}),
    "film_files": build_schema(
        {"file_id": LONG, "exported_at": TIMESTAMP_NTZ, "content": STRING}
    ),
    "film_updates": build_schema(
        {
            "update_id": LONG,
            "movie_id": LONG,
            "changed_at": TIMESTAMP_NTZ,
            **_RAW_FILM_TYPES,
        }
    ),
    "score_requests": build_schema(
        {
            "request_id": LONG,
            "sent_at": TIMESTAMP_NTZ,
            "model_name": STRING,
            "payload": STRING,
        }
    ),
    "form_entries": build_schema(
        {
            "entry_id": LONG,
            "submitted_at": TIMESTAMP_NTZ,
            "model_name": STRING,
            **_FORM_TYPES,
        }
    ),
    "rating_reports": build_schema(
        {
            "report_id": LONG,
            "request_id": LONG,
            "reported_at": TIMESTAMP_NTZ,
            "rating": DOUBLE,
        }
    ),
    "stop_words": build_schema({"word": STRING}),
}
