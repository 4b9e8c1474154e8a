"""DuckDB reference queries for :mod:`filmloom.plans.exploration`."""

from __future__ import annotations

from filmloom.plans.catalogue_sql import finite
from filmloom.schema import NUMERIC_FIELDS

MAIN_GENRE = "string_split(genre, ',')[1]"
DECADE = "(floor(released_year / 10) * 10)::INTEGER"


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over pairwise complete rows; null if either value is constant in them."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {pair_filter} > 1 AND count(DISTINCT {y}) {pair_filter} > 1 THEN corr({x}, {y}) END"


_COLUMNS = "VALUES " + ", ".join(
    f"({position}, '{name}')" for position, name in enumerate(NUMERIC_FIELDS)
)

_CELLS = " UNION ALL ".join(
    f"SELECT movie_id, {DECADE} AS decade, {position} AS position, {finite(f'{name}::DOUBLE')} AS value FROM movies"
    for position, name in enumerate(NUMERIC_FIELDS)
)

_NUMBERS = f"""
WITH named(position, name) AS ({_COLUMNS}),
cells AS ({_CELLS}),
paired AS (
    SELECT a.position AS a, b.position AS b, a.name AS column_a, b.name AS column_b, x.decade,
           x.value AS x, y.value AS y
    FROM named a JOIN named b ON true
    LEFT JOIN cells x ON x.position = a.position
    LEFT JOIN cells y ON y.position = b.position AND y.movie_id = x.movie_id
),
matrix AS (
    SELECT a, b, column_a, column_b, count(x + y) AS pairs, {pearson_sql("x", "y")} AS r
    FROM paired GROUP BY a, b, column_a, column_b
)
"""

_STRONGEST_FIRST = (
    "(row_number() OVER (ORDER BY round(abs(r), 12) DESC, a, b))::INTEGER"
)

CORRELATION_MATRIX = f"{_NUMBERS} SELECT column_a, column_b, pairs, r FROM matrix"

STRONGEST_CORRELATIONS = f"""{_NUMBERS}
SELECT {_STRONGEST_FIRST} AS place, column_a, column_b, abs(r) AS strength
FROM matrix WHERE a < b AND r IS NOT NULL QUALIFY place <= 10
"""

GROSS_CORRELATIONS = f"""{_NUMBERS}
SELECT column_a AS column_name, {_STRONGEST_FIRST} AS place, pairs, r
FROM matrix WHERE column_b = 'gross' AND a <> b AND r IS NOT NULL
"""

CORRELATIONS_BY_DECADE = f"""{_NUMBERS}
SELECT decade, column_a, column_b, count(x + y) AS pairs, {pearson_sql("x", "y")} AS r
FROM paired WHERE decade IS NOT NULL AND column_a <> 'released_year' AND a < b GROUP BY decade, column_a, column_b
"""

NUMERIC_SUMMARY = f"""{_NUMBERS}
SELECT name AS column_name, count(value) AS present, count(movie_id) - count(value) AS missing,
       avg(value) AS mean, stddev_samp(value) AS sample_std, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.7) AS q70, quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM named LEFT JOIN cells USING (position) GROUP BY name
"""

_HIGHLY_RATED = "isfinite(rating) AND rating >= 8 AND no_of_votes IS NOT NULL"
_BEST_FIRST = "ORDER BY rating DESC, no_of_votes DESC, movie_id"

POPULAR_FILMS = f"""
SELECT movie_id, series_title, released_year, genre, rating, no_of_votes,
       quantile_cont(no_of_votes::DOUBLE, 0.7) OVER () AS vote_threshold
FROM movies WHERE {_HIGHLY_RATED} QUALIFY no_of_votes >= vote_threshold
"""

POPULAR_GENRES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, genre))::INTEGER AS place, genre, count(*) AS films
FROM ({POPULAR_FILMS}) WHERE genre IS NOT NULL GROUP BY genre QUALIFY place <= 10
"""

TOP_RECOMMENDATIONS = f"""
SELECT (row_number() OVER ({_BEST_FIRST}))::INTEGER AS place,
       movie_id, series_title, rating, no_of_votes, genre, released_year
FROM ({POPULAR_FILMS}) QUALIFY place <= 10
"""

RECOMMENDATIONS_BY_GENRE = f"""
SELECT main_genre, (row_number() OVER (PARTITION BY main_genre {_BEST_FIRST}))::INTEGER AS place,
       movie_id, series_title, rating, no_of_votes, vote_threshold
FROM (
    SELECT *, {MAIN_GENRE} AS main_genre,
           quantile_cont(no_of_votes::DOUBLE, 0.7) OVER (PARTITION BY {MAIN_GENRE}) AS vote_threshold
    FROM movies WHERE {_HIGHLY_RATED} AND genre IS NOT NULL
)
WHERE no_of_votes >= vote_threshold QUALIFY place <= 10
"""

RATING_VOTES_DENSITY = f"""
SELECT floor(rating * 2) / 2 AS rating_from,
       list_max([1::BIGINT << bit FOR bit IN range(63) IF no_of_votes >> bit > 0]) AS votes_from,
       count(*) AS films, count(popular_id) AS popular
FROM movies LEFT JOIN (SELECT movie_id AS popular_id FROM ({POPULAR_FILMS})) ON popular_id = movie_id
WHERE isfinite(rating) AND no_of_votes >= 1 GROUP BY rating_from, votes_from
"""

PERSON_TRACK_RECORD = f"""
SELECT person, count(*) AS films, count(*) FILTER (person = director) AS directed,
       count(*) FILTER (person IN (star1, star2, star3, star4)) AS starred,
       avg({finite("rating")}) AS mean_rating, sum({finite("gross")}) AS total_gross,
       min(released_year) AS first_year, max(released_year) AS last_year
FROM (SELECT *, unnest(list_distinct([director, star1, star2, star3, star4])) AS person FROM movies)
WHERE person <> '' GROUP BY person
"""

REVENUE_BANDS = f"""
SELECT movie_id, gross,
       CASE WHEN gross > 200e6 THEN 'high' WHEN gross > 50e6 THEN 'medium' WHEN gross > 0 THEN 'low' END AS gross_band,
       CASE WHEN isnan(rating) OR rating > 10 THEN NULL WHEN rating > 8.5 THEN 'excellent' WHEN rating > 7.5 THEN 'high'
            WHEN rating > 6.5 THEN 'medium' WHEN rating > 0 THEN 'low' END AS rating_band,
       {MAIN_GENRE} AS main_genre, {DECADE} AS decade
FROM movies WHERE isfinite(gross)
"""

_GROSS_FIGURES = (
    "count(*) AS films, avg(gross) AS mean_gross, median(gross) AS median_gross"
)

GROSS_BY_RATING_BAND = f"""
SELECT rating_band, {_GROSS_FIGURES}, stddev_samp(gross) AS std_gross
FROM ({REVENUE_BANDS}) WHERE rating_band IS NOT NULL GROUP BY rating_band
"""

GROSS_BY_DECADE = f"SELECT decade, {_GROSS_FIGURES} FROM ({REVENUE_BANDS}) WHERE decade IS NOT NULL GROUP BY decade"

GROSS_BY_GENRE = f"""
SELECT main_genre, (row_number() OVER (ORDER BY avg(gross) DESC, main_genre))::INTEGER AS place, {_GROSS_FIGURES}
FROM ({REVENUE_BANDS}) WHERE main_genre IS NOT NULL GROUP BY main_genre QUALIFY place <= 10 AND films >= 5
"""

_FENCED = f"""
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(gross, 0.25) OVER band AS q1, quantile_cont(gross, 0.75) OVER band AS q3
    FROM ({REVENUE_BANDS}) WHERE rating_band IS NOT NULL WINDOW band AS (PARTITION BY rating_band)
)
"""

GROSS_BOX_SUMMARY = f"""
SELECT rating_band, count(*) AS films, q1, median(gross) AS median_gross, q3,
       min(gross) FILTER (gross >= lower_fence) AS lower_whisker,
       max(gross) FILTER (gross <= upper_fence) AS upper_whisker,
       count(*) FILTER (gross NOT BETWEEN lower_fence AND upper_fence) AS outliers
FROM ({_FENCED}) GROUP BY rating_band, q1, q3
"""

GROSS_OUTLIERS = f"""
SELECT movie_id, series_title, rating_band, gross, if(gross > upper_fence, 'above', 'below') AS side,
       if(gross > upper_fence, upper_fence, lower_fence) AS fence
FROM ({_FENCED}) JOIN (SELECT movie_id, series_title FROM movies) USING (movie_id)
WHERE gross NOT BETWEEN lower_fence AND upper_fence
"""

GROSS_BAND_MIX = f"""
SELECT rating_band, gross_band, count(movie_id) AS films,
       count(movie_id) / nullif(sum(count(movie_id)) OVER (PARTITION BY rating_band), 0) AS share
FROM (VALUES ('low'), ('medium'), ('high'), ('excellent')) ratings(rating_band)
JOIN (VALUES ('low'), ('medium'), ('high')) revenues(gross_band) ON true
LEFT JOIN ({REVENUE_BANDS}) USING (rating_band, gross_band)
GROUP BY rating_band, gross_band
"""

REVENUE_BREAKDOWN = f"""
SELECT main_genre, decade, rating_band, count(*) AS films, sum(gross) AS total_gross,
       avg(gross) AS mean_gross, median(gross) AS median_gross
FROM ({REVENUE_BANDS}) GROUP BY CUBE (main_genre, decade, rating_band)
HAVING films > 0
   AND (main_genre IS NULL) = (grouping(main_genre) = 1)
   AND (decade IS NULL) = (grouping(decade) = 1)
   AND (rating_band IS NULL) = (grouping(rating_band) = 1)
"""
