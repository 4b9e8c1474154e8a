"""DuckDB SQL equivalents of the plans in :mod:`filmloom.plans.overviews`."""

from __future__ import annotations

from filmloom.plans.catalogue_sql import finite
from filmloom.plans.exploration_sql import MAIN_GENRE

_TEXTS = rf"""
WITH described AS (
    SELECT *, {MAIN_GENRE} AS main_genre, length(overview)::INTEGER AS overview_length,
           len(regexp_extract_all(overview, '[^\s\v\x{{85}}\p{{Z}}]+'))::INTEGER AS overview_words,
           regexp_extract_all(lower(overview), '[\p{{L}}\p{{N}}_]+') AS words
    FROM movies WHERE length(overview) > 10
),
used AS (
    FROM (SELECT movie_id, main_genre, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM described)
    ANTI JOIN stop_words USING (word)
),
keywords AS (SELECT movie_id, main_genre, word AS keyword, position FROM used WHERE length(word) > 2),
largest AS (
    SELECT main_genre, (row_number() OVER (ORDER BY count(*) DESC, main_genre))::INTEGER AS place,
           count(*) AS films, avg(overview_length) AS mean_length
    FROM described WHERE main_genre IS NOT NULL GROUP BY main_genre QUALIFY place <= 5
)
"""

OVERVIEW_STATS = f"""{_TEXTS}
SELECT count(*) AS films, avg(overview_length) AS mean_length, avg(overview_words) AS mean_words,
       min(overview_length) AS min_length, max(overview_length) AS max_length
FROM described
"""

OVERVIEW_LENGTH_HISTOGRAM = f"""{_TEXTS},
extent AS (SELECT min(overview_length) AS low, max(overview_length) - low AS span FROM described HAVING count(*) > 0),
bins AS (SELECT low, span, unnest(range(50))::INTEGER AS bin_no FROM extent)
SELECT bin_no, low + bin_no * span / 50 AS bin_from, low + (bin_no + 1) * span / 50 AS bin_to, count(movie_id) AS films
FROM bins LEFT JOIN described ON bin_no = least(49, 50 * (overview_length - low) // greatest(span, 1))
GROUP BY bin_no, low, span
"""

OVERVIEW_KEYWORDS = f"""{_TEXTS}
SELECT movie_id, overview_length, overview_words,
       coalesce(list(keyword ORDER BY position) FILTER (keyword IS NOT NULL), []) AS keywords
FROM described LEFT JOIN keywords USING (movie_id) GROUP BY movie_id, overview_length, overview_words
"""

TOP_KEYWORDS = f"""{_TEXTS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, keyword))::INTEGER AS place, keyword, count(*) AS occurrences
FROM keywords GROUP BY keyword QUALIFY place <= 20
"""

GENRE_OVERVIEW_STATS = f"{_TEXTS} SELECT * FROM largest"

GENRE_KEYWORDS = f"""{_TEXTS}
SELECT main_genre, (row_number() OVER (PARTITION BY main_genre ORDER BY count(*) DESC, keyword))::INTEGER AS place,
       keyword, count(*) AS occurrences
FROM keywords SEMI JOIN largest USING (main_genre) GROUP BY main_genre, keyword QUALIFY place <= 10
"""

WORD_CLOUD_WEIGHTS = f"""{_TEXTS}
SELECT main_genre, word, count(*) AS occurrences, count(*) / max(count(*)) OVER (PARTITION BY main_genre) AS weight
FROM used SEMI JOIN largest USING (main_genre) GROUP BY main_genre, word
QUALIFY row_number() OVER (PARTITION BY main_genre ORDER BY count(*) DESC, word) <= 75
"""

KEYWORD_REVENUE = f"""{_TEXTS}
SELECT keyword, count(*) AS films, avg(gross) AS mean_gross, median(gross) AS median_gross,
       avg({finite("rating")}) AS mean_rating
FROM (SELECT DISTINCT movie_id, keyword FROM keywords) JOIN movies USING (movie_id)
WHERE isfinite(gross) GROUP BY keyword HAVING films >= 5
"""

KEYWORD_USAGE = f"""{_TEXTS}
SELECT main_genre, keyword, count(*) AS occurrences, count(DISTINCT movie_id) AS films
FROM keywords WHERE main_genre IS NOT NULL GROUP BY main_genre, keyword
"""
