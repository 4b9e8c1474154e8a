"""DuckDB SQL equivalents of the plans in :mod:`filmloom.plans.features`."""

from __future__ import annotations

from filmloom.features.selection import DEDUP_FIELDS
from filmloom.plans.catalogue_sql import clean_columns_sql, finite
from filmloom.plans.exploration_sql import MAIN_GENRE, pearson_sql
from filmloom.plans.scoring_sql import PARSE_SCORE_REQUESTS
from filmloom.schema import CATEGORY_FIELDS, CREDIT_FIELDS, MEASURE_FIELDS

_SELECTION_CTE = f"""
WITH records AS (
    SELECT row_id, {" AND ".join(f"{name} IS NOT NULL" for name in DEDUP_FIELDS)} AS complete,
           {clean_columns_sql(DEDUP_FIELDS)}
    FROM raw_films
),
judged AS (
    SELECT *, min(row_id) OVER (PARTITION BY complete, {", ".join(DEDUP_FIELDS)}) AS first_id,
           CASE WHEN NOT complete THEN 'incomplete' WHEN first_id < row_id THEN 'duplicate'
                WHEN rating IS NULL THEN 'unrated' ELSE 'kept' END AS outcome
    FROM records
),
fitted AS (FROM judged WHERE outcome IN ('kept', 'unrated')),
kept AS (FROM judged WHERE outcome = 'kept'),
requested AS (FROM ({PARSE_SCORE_REQUESTS}) WHERE status = 'ok'),
slots AS (SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS slot FROM fitted GROUP BY genre)
"""

SELECT_TRAINING_FILMS = f"""{_SELECTION_CTE}
SELECT row_id, outcome, CASE WHEN outcome = 'duplicate' THEN first_id END AS duplicate_of FROM judged
"""

_NAME_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}_freq', {name}, count(*) FROM fitted GROUP BY {name}"
    for name in CREDIT_FIELDS
)

FEATURE_STATISTICS = f"""{_SELECTION_CTE}
SELECT 'median' AS statistic, 'released_year' AS subject, median(released_year::DOUBLE) AS figure FROM fitted
UNION ALL SELECT 'median', 'runtime', median(runtime) FROM fitted
UNION ALL SELECT 'median', 'meta_score', median(meta_score) FROM fitted
UNION ALL SELECT 'q75', 'no_of_votes', quantile_cont(no_of_votes::DOUBLE, 0.75) FROM fitted
UNION ALL SELECT 'genre_slot', genre, slot FROM slots
UNION ALL {_NAME_COUNTS_SQL}
"""


def _features_sql(passthrough_columns: str, source_table: str) -> str:
    frequencies = ", ".join(
        f"(SELECT count(*) FROM fitted WHERE fitted.{name} = coalesce(film.{name}, 'Unknown')) AS {name}_freq"
        for name in CREDIT_FIELDS
    )
    return f"""
    SELECT {passthrough_columns}, coalesce(year, 0) AS released_year, coalesce(minutes, 0) AS runtime,
           coalesce(film.meta_score, (SELECT median(meta_score) FROM fitted), 0) AS meta_score,
           coalesce(votes, 0) AS no_of_votes, coalesce(film.gross, 0) AS gross,
           coalesce(2025 - year, 0) AS movie_age, if(2025 - year <= 5, 1, 0) AS is_recent,
           if(2025 - year >= 30, 1, 0) AS is_classic, if(votes > -1, ln(1 + votes::DOUBLE), 0) AS log_votes,
           if(votes > (SELECT quantile_cont(no_of_votes::DOUBLE, 0.75) FROM fitted), 1, 0) AS high_votes,
           if(film.gross > -1, ln(1 + film.gross), 0) AS log_gross, if(film.gross IS NULL, 0, 1) AS has_gross,
           if(film.meta_score IS NULL, 0, 1) AS has_meta_score, coalesce(minutes, 0) AS runtime_filled,
           if(minutes > 120, 1, 0) AS is_long_movie, if(minutes < 90, 1, 0) AS is_short_movie,
           (SELECT slot FROM slots WHERE slots.genre = coalesce(film.genre, 'Unknown')) AS genre_slot,
           {frequencies}, coalesce(floor(year / 10) * 10, 0)::INTEGER AS decade
    FROM (
        SELECT *, no_of_votes AS votes,
               coalesce(released_year, (SELECT median(released_year::DOUBLE) FROM fitted)) AS year,
               coalesce(runtime, (SELECT median(runtime) FROM fitted)) AS minutes
        FROM {source_table}
    ) AS film
    """


BUILD_FEATURE_TABLE = _SELECTION_CTE + _features_sql("row_id, rating", "kept")

REQUEST_FEATURES = _SELECTION_CTE + _features_sql("request_id", "requested")

FEATURE_RATING_CORRELATIONS = f"""{_SELECTION_CTE},
features AS (SELECT COLUMNS(* EXCLUDE genre_slot)::DOUBLE FROM ({_features_sql("rating", "kept")})),
cells AS (
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE rating) INTO NAME feature_name VALUE value)
    UNION ALL
    SELECT rating, 'genre_' || level, if(genre = level, 1, 0) FROM kept, (SELECT DISTINCT genre AS level FROM kept)
)
SELECT feature_name, avg(value) AS mean_value, {pearson_sql("value", "rating")} AS r FROM cells GROUP BY feature_name
"""


def _drift_sql(field: str) -> str:
    return f"""
    FROM (
        WITH sorted AS (SELECT list({field} ORDER BY {field}) AS known FROM kept WHERE {field} IS NOT NULL),
        edges AS (SELECT known[ceil(k * len(known) / 10)::BIGINT] AS edge FROM sorted, range(1, 10) AS deciles(k)),
        binned AS (
            SELECT learned, if(value IS NULL, 10, (SELECT count(*) FROM edges WHERE edge < value)) AS bin
            FROM (SELECT true AS learned, {field} AS value FROM kept UNION ALL SELECT false, {field} FROM requested)
        ),
        shares AS (
            SELECT (count(*) FILTER (learned) + 0.5) / (SELECT count(*) + 5.5 FROM kept) AS p,
                   (count(*) FILTER (NOT learned) + 0.5) / (SELECT count(*) + 5.5 FROM requested) AS q
            FROM range(11) AS bins(bin) LEFT JOIN binned USING (bin) GROUP BY bin
        )
        SELECT '{field}' AS field_name, (SELECT count(*) FROM kept) AS training_films,
               (SELECT count(*) FROM requested) AS requests, sum((q - p) * ln(q / p)) AS psi
        FROM shares
    )
    """


FEATURE_DRIFT = _SELECTION_CTE + "UNION ALL".join(map(_drift_sql, MEASURE_FIELDS))

UNSEEN_VALUE_RATES = _SELECTION_CTE + "UNION ALL".join(f"""
    SELECT '{name}' AS field_name, count({name}) AS given_values, count({name}) FILTER (seen IS NULL) AS unseen_values,
           count(DISTINCT {name}) FILTER (seen IS NULL) AS distinct_unseen,
           unseen_values / nullif(given_values, 0) AS unseen_share
    FROM requested LEFT JOIN (SELECT DISTINCT {name} AS seen FROM fitted) ON seen = {name}
    """ for name in CATEGORY_FIELDS)

_IMPUTED_FIELDS = sorted(("certificate", *MEASURE_FIELDS, *CATEGORY_FIELDS))
_MISSING_FIELDS_SQL = ", ".join(
    f"CASE WHEN film.{name} IS NULL THEN '{name}' END" for name in _IMPUTED_FIELDS
)
_IMPUTED_CREDITS_SQL = ", ".join(
    f"coalesce({name}, 'Unknown') AS {name}" for name in CREDIT_FIELDS
)

IMPUTE_CATALOGUE = f"""
SELECT movie_id, coalesce(released_year, median(released_year::DOUBLE) OVER (), 0) AS released_year,
       coalesce(certificate, 'Unknown') AS certificate, coalesce(runtime, median(runtime) OVER (), 0) AS runtime,
       coalesce(genre, 'Unknown') AS genre, coalesce(meta_score, median(meta_score) OVER (), 0) AS meta_score,
       {_IMPUTED_CREDITS_SQL}, coalesce(no_of_votes, 0) AS no_of_votes, coalesce(gross, 0) AS gross,
       [gap FOR gap IN [{_MISSING_FIELDS_SQL}] IF gap IS NOT NULL] AS filled_fields
FROM (
    SELECT * REPLACE ({finite("runtime")} AS runtime, {finite("meta_score")} AS meta_score, {finite("gross")} AS gross)
    FROM movies
) AS film
"""

PERSON_FREQUENCIES = f"""
SELECT movie_id, {", ".join(f"count(*) OVER (PARTITION BY {name}) AS {name}_freq" for name in CREDIT_FIELDS)}
FROM (SELECT movie_id, {_IMPUTED_CREDITS_SQL} FROM movies)
"""

GENRE_ONE_HOT = f"""
SELECT movie_id, {MAIN_GENRE} AS main_genre, 'genre_' || genre AS feature_name,
       (dense_rank() OVER (ORDER BY genre) - 1)::INTEGER AS genre_slot,
       (count(DISTINCT genre) OVER ())::INTEGER AS slots
FROM (SELECT movie_id, coalesce(genre, 'Unknown') AS genre FROM movies)
"""
