"""Predicted ratings and verdicts. Requests that cannot be scored get an error status instead of raising."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import clean_fields
from filmloom.functions.bands import verdict
from filmloom.functions.numbers import finite_or_null
from filmloom.models.rating_model import RatingModel, predict
from filmloom.schema import CATEGORY_FIELDS, MODEL_FIELDS
from filmloom.scoring.failures import failure_reasons
from filmloom.scoring.forms import form_validation_errors
from filmloom.scoring.requests import UNKNOWN_MODEL, parse_requests
from filmloom.sources.json_objects import OK
from filmloom.sources.tables import literal_table

INVALID = "invalid"
# Each prediction's delta is reported relative to this baseline rating.
NEUTRAL_RATING = 5.0


def answer_requests(
    requests: DataFrame, models: Mapping[str, RatingModel]
) -> DataFrame:
    """Return one response per JSON request, scored with the requested model."""
    return answer(parse_requests(requests, MODEL_FIELDS), "request_id", models)


def answer_form_entries(
    entries: DataFrame, models: Mapping[str, RatingModel]
) -> DataFrame:
    """Return one response per form entry; entries that fail validation get the status 'invalid'."""
    status = F.when(
        F.coalesce(*form_validation_errors().values()).isNull(), OK
    ).otherwise(INVALID)
    validated = entries.select(
        "entry_id", "model_name", status.alias("status"), *MODEL_FIELDS
    ).distinct()
    return answer(
        clean_fields(validated, [*CATEGORY_FIELDS, "gross"]), "entry_id", models
    )


def score_film(model: RatingModel, film: str | Mapping[str, object]) -> Row:
    """Return the ``status``, ``prediction``, ``delta`` and ``verdict`` for one film, given as a JSON string or dict.

    If the film cannot be scored, the result also includes an error ``message``.
    """
    payload = film if isinstance(film, str) else json.dumps(dict(film))
    request = literal_table(
        model.spark,
        [(1, "model", payload)],
        "request_id int, model_name string, payload string",
    )
    result = (
        answer_requests(request, {"model": model})
        .drop("request_id", "model_name")
        .first()
    )
    if result.status == OK:
        return result
    return Row(
        **result.asDict(), message=failure_reasons(request, ["model"]).first().message
    )


def answer(
    films: DataFrame, key_column: str, models: Mapping[str, RatingModel]
) -> DataFrame:
    """Build scoring responses for cleaned ``films``, which must have ``model_name`` and ``status`` columns."""
    scored = predict_with_requested_model(
        films, models, keep=[key_column, "status"], only=F.col("status") == OK
    )
    prediction = F.col("prediction")
    return scored.select(
        key_column,
        "model_name",
        F.when(F.col("model_name").isin(*models), F.col("status"))
        .otherwise(UNKNOWN_MODEL)
        .alias("status"),
        prediction,
    ).withColumns(
        {"delta": prediction - NEUTRAL_RATING, "verdict": verdict(prediction)}
    )


def predict_with_requested_model(
    films: DataFrame,
    models: Mapping[str, RatingModel],
    keep: Sequence[str],
    only: Column | bool = True,
) -> DataFrame:
    """Return the ``keep`` columns, ``model_name`` and that model's ``prediction`` (null for an unknown model).

    Only the requested model is evaluated for each row. Rows that do not match the ``only`` predicate are not scored.
    """
    columns = {name: f"_model{index}" for index, name in enumerate(models)}
    conditions = {
        column: (F.col("model_name") == name) & only for name, column in columns.items()
    }
    scored = predict(
        films,
        {columns[name]: model for name, model in models.items()},
        [*keep, "model_name"],
        conditions,
    )
    return scored.select(
        *keep, "model_name", F.coalesce(*conditions).alias("prediction")
    )


def catalogue_predictions(
    movies: DataFrame, models: Mapping[str, RatingModel]
) -> DataFrame:
    """Return each catalogue film's stored rating and one ``<name>_prediction`` column per model."""
    models_by_column = {f"{name}_prediction": model for name, model in models.items()}
    return predict(
        movies.withColumn("rating", finite_or_null("rating")),
        models_by_column,
        keep=["movie_id", "rating"],
    )
