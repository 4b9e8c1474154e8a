"""DuckDB SQL equivalents of the plans in :mod:`filmloom.plans.scoring` that do not require a model."""

from __future__ import annotations

from filmloom.plans.catalogue_sql import clean_columns_sql, trim_sql
from filmloom.schema import REQUEST_FIELDS
from filmloom.scoring.requests import PAYLOAD_KEYS

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
REQUEST_STATUSES = rf"""
SELECT DISTINCT *, CASE
    WHEN coalesce({trim_sql("payload")}, '') = '' THEN 'empty'
    WHEN NOT json_valid(payload) THEN 'invalid_json'
    WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN 'invalid_json'
    WHEN json_type(payload) = 'OBJECT' THEN 'ok'
    ELSE 'invalid_json' END AS status
FROM score_requests
"""

_LAST_VALUES = ", ".join(
    f"last(text ORDER BY id) FILTER (name = '{key}') AS {field}"
    for field, key in PAYLOAD_KEYS.items()
)

PARSE_SCORE_REQUESTS = f"""
WITH requests AS ({REQUEST_STATUSES}),
members AS (
    SELECT request_id, member.id, {trim_sql("member.key")} AS name,
           CASE WHEN member.type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN member.value ->> '$' END AS text
    FROM requests, json_each(if(status = 'ok', payload, '{{}}')) AS member
),
written AS (
    SELECT request_id, {_LAST_VALUES}
    FROM requests LEFT JOIN members USING (request_id) WHERE status = 'ok' GROUP BY request_id
)
SELECT request_id, status, {", ".join(REQUEST_FIELDS)}
FROM requests LEFT JOIN (SELECT request_id, {clean_columns_sql(REQUEST_FIELDS)} FROM written) USING (request_id)
"""

VALIDATE_FORM_ENTRIES = """
UNPIVOT (
    SELECT DISTINCT entry_id,
        CASE WHEN released_year IS NULL THEN 'missing' WHEN released_year < 1900 THEN 'too_low'
             WHEN released_year > 2025 THEN 'too_high' END AS released_year,
        CASE WHEN runtime IS NULL THEN 'missing' WHEN runtime < 1 THEN 'too_low'
             WHEN runtime > 500 THEN 'too_high' END AS runtime,
        CASE WHEN meta_score IS NULL OR isnan(meta_score) THEN 'missing' WHEN meta_score < 0 THEN 'too_low'
             WHEN meta_score > 100 THEN 'too_high' END AS meta_score,
        CASE WHEN no_of_votes IS NULL THEN 'missing' WHEN no_of_votes < 1 THEN 'too_low' END AS no_of_votes,
        CASE WHEN certificate IS NULL THEN 'missing'
             WHEN certificate NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'A', 'U', 'UA', 'Unknown')
             THEN 'not_listed' END AS certificate
    FROM form_entries
) ON COLUMNS(* EXCLUDE entry_id) INTO NAME field_name VALUE problem
"""
