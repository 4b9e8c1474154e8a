"""DuckDB SQL equivalent of the only plan in :mod:`filmloom.plans.models` that does not require a model."""

BASELINE_METRICS = """
WITH rated AS (FROM movies WHERE isfinite(rating)),
guesses AS (
    SELECT rating,
           avg(rating) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS overall,
           (SELECT avg(rating) FROM rated WHERE genre = film.genre AND movie_id <> film.movie_id) AS by_genre,
           (SELECT avg(rating) FROM rated WHERE director = film.director AND movie_id <> film.movie_id) AS by_director,
           CASE WHEN isfinite(meta_score) THEN meta_score / 10 END AS by_critics
    FROM rated AS film
),
errors AS (
    SELECT predictor, rating,
           coalesce(CASE predictor WHEN 'genre' THEN by_genre WHEN 'director' THEN by_director
                                   WHEN 'critics' THEN by_critics END, overall) - rating AS error
    FROM (VALUES ('overall'), ('genre'), ('director'), ('critics')) AS predictors(predictor)
    LEFT JOIN guesses ON overall IS NOT NULL
)
SELECT predictor, (SELECT count(*) FROM rated) AS films, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(rating) < max(rating) THEN 1 - avg(error * error) / var_pop(rating) END AS r2
FROM errors GROUP BY predictor
"""
