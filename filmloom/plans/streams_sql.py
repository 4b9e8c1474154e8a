"""DuckDB SQL equivalents of the final outputs of :mod:`filmloom.plans.streams`, where expressible in SQL."""

from __future__ import annotations

from filmloom.plans.catalogue_sql import UPSERT_FILM_UPDATES
from filmloom.plans.exploration_sql import DECADE
from filmloom.plans.overviews_sql import KEYWORD_USAGE
from filmloom.plans.scoring_sql import REQUEST_STATUSES, VALIDATE_FORM_ENTRIES

STREAM_UPSERT_FILMS = UPSERT_FILM_UPDATES

STREAM_KEYWORD_COUNTS = KEYWORD_USAGE

STREAM_GROSS_BY_DECADE = f"""
SELECT {DECADE} AS decade, count(*) AS films, sum(gross) AS total_gross, avg(gross) AS mean_gross
FROM ({UPSERT_FILM_UPDATES}) WHERE isfinite(gross) AND released_year IS NOT NULL GROUP BY decade
"""

STREAM_REQUEST_COUNTS = f"""
SELECT date_trunc('hour', sent_at) AS hour_start,
       if(model_name IN ('forest', 'boosted', 'tuned'), model_name, 'unknown') AS model_name, count(*) AS requests,
       count(*) FILTER (status = 'empty') AS empty_payloads,
       count(*) FILTER (status = 'invalid_json') AS invalid_payloads
FROM ({REQUEST_STATUSES}) GROUP BY 1, 2
"""

STREAM_FORM_VIOLATIONS = f"""
WITH broken AS ({VALIDATE_FORM_ENTRIES}),
checks AS (
    SELECT DISTINCT entry_id, submitted_at::DATE AS entry_day, entry_id IN (SELECT entry_id FROM broken) AS rejected,
           unnest(['released_year', 'runtime', 'meta_score', 'no_of_votes', 'certificate']) AS field_name
    FROM form_entries
)
SELECT entry_day, field_name, count(*) AS entries, count(*) FILTER (rejected) AS rejected_entries,
       count(problem) AS violations
FROM checks LEFT JOIN broken USING (entry_id, field_name) GROUP BY entry_day, field_name
"""

STREAM_LABEL_REQUESTS = """
SELECT DISTINCT report_id, request_id, model_name, rating,
       (epoch_us(reported_at) - epoch_us(sent_at)) // 1000000 AS delay_seconds
FROM rating_reports JOIN score_requests USING (request_id)
WHERE isfinite(rating) AND reported_at BETWEEN sent_at AND sent_at + INTERVAL 168 HOUR
"""
