"""DuckDB reference queries for :mod:`filmloom.plans.catalogue`."""

from __future__ import annotations

from collections.abc import Iterable

from filmloom.schema import DOUBLE, FILM_FIELDS, FILM_TYPES

WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"
FIELDS_SQL = ", ".join(FILM_FIELDS)


def finite(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is finite, and to null otherwise."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _extract_number_sql(expr: str) -> str:
    return rf"regexp_extract({trim_sql(expr)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"


def _parse_double_sql(expr: str) -> str:
    return finite(f"(try_cast({_extract_number_sql(expr)} AS DOUBLE) + 0)")


def _parse_integer_sql(expr: str, dtype: str) -> str:
    decimal_expr = f"try_cast({_extract_number_sql(expr)} AS DECIMAL(38, 18))"
    return f"(CASE WHEN {decimal_expr} = floor({decimal_expr}) THEN try_cast({decimal_expr} AS {dtype}) END)"


_CLEANING_EXPRS = {
    "released_year": _parse_integer_sql("released_year", "INTEGER"),
    "certificate": f"coalesce({trim_sql('certificate')}, 'Unknown')",
    "runtime": finite("try_cast(regexp_extract(runtime, '[0-9]+') AS DOUBLE)"),
    "genre": "replace(genre, ', ', ',')",
    "rating": _parse_double_sql("rating"),
    "overview": trim_sql("replace(overview, chr(10), ' ')"),
    "meta_score": _parse_double_sql("meta_score"),
    "no_of_votes": _parse_integer_sql("replace(no_of_votes, ',', '')", "BIGINT"),
    "gross": _parse_double_sql("replace(gross, ',', '')"),
}


def clean_field_sql(field: str) -> str:
    """Return SQL that converts the raw column ``field`` to its cleaned, typed value."""
    return _CLEANING_EXPRS.get(field, trim_sql(field))


def clean_columns_sql(fields: Iterable[str] = FILM_FIELDS) -> str:
    """Return a select list of cleaned fields, aliased to their original names."""
    return ", ".join(f"{clean_field_sql(field)} AS {field}" for field in fields)


CLEAN_FILMS = f"""
SELECT min(row_id) AS row_id, {FIELDS_SQL}, count(*) AS copies
FROM (SELECT row_id, {clean_columns_sql()} FROM raw_films)
GROUP BY {FIELDS_SQL}
"""

RAW_FIELD_QUALITY = "UNION ALL".join(f"""
    SELECT '{field}' AS field_name,
           count(*) FILTER (text IS NULL) AS null_values,
           count(*) FILTER (text = '') AS blank_values,
           count(*) FILTER (text <> '' AND typed IS NULL) AS unreadable_values,
           count(*) FILTER (text <> '' AND typed IS NOT NULL) AS usable_values
    FROM (SELECT {trim_sql(field)} AS text, {clean_field_sql(field)} AS typed FROM raw_films)
    """ for field in FILM_FIELDS)

CONFLICTING_FILMS = f"""
SELECT series_title, released_year, director, count(*) AS stored_rows,
       count(DISTINCT ({finite("rating")}, {finite("meta_score")}, no_of_votes, {finite("gross")})) AS versions,
       min(movie_id) AS first_movie_id, min(no_of_votes) AS min_votes, max(no_of_votes) AS max_votes
FROM movies
WHERE series_title IS NOT NULL AND released_year IS NOT NULL AND director IS NOT NULL
GROUP BY series_title, released_year, director
HAVING versions >= 2
"""

_FILM_MATCH_CONDITION = " AND ".join(
    f"film.{name} IS NOT DISTINCT FROM "
    + (f"nullif(movies.{name}, 'NaN')" if dtype == DOUBLE else f"movies.{name}")
    for name, dtype in FILM_TYPES.items()
)

APPEND_NEW_FILMS = f"""
SELECT movie_id, {FIELDS_SQL}, false AS is_new FROM movies
UNION ALL
SELECT (SELECT coalesce(max(movie_id), 0) FROM movies) + row_number() OVER (ORDER BY row_id), {FIELDS_SQL}, true
FROM ({CLEAN_FILMS}) AS film ANTI JOIN movies ON {_FILM_MATCH_CONDITION}
"""

UPSERT_FILM_UPDATES = f"""
SELECT movie_id, {FIELDS_SQL}, NULL::BIGINT AS last_update_id FROM movies ANTI JOIN film_updates USING (movie_id)
UNION ALL
SELECT movie_id, {clean_columns_sql()}, update_id FROM film_updates
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
"""
