"""Test batch and streaming scoring of requests and form entries, including synthetic edge cases."""

import json
import math
from collections import defaultdict

import pytest

from filmloom.models.rating_model import load_models
from filmloom.models.settings import MODEL_NAMES
from filmloom.plans import scoring, streams
from filmloom.plans.inputs import train_missing_models
from filmloom.plans.scoring_sql import REQUEST_STATUSES, VALIDATE_FORM_ENTRIES
from filmloom.plans.streams_sql import STREAM_LABEL_REQUESTS
from filmloom.scoring.answers import (
    answer_form_entries,
    score_film,
    answer_requests,
    catalogue_predictions,
)
from filmloom.scoring.requests import PAYLOAD_KEYS
from filmloom.sources.tables import open_table, read_table
from filmloom.streaming import feedback, serving
from filmloom.streaming.replay import Replay
from tests import made_up
from tests.support import (
    SMALL_TRAINING_CONFIG,
    assert_same_rows,
    index_by_key,
    pearson_correlation,
    compute_error_metrics,
    expected_verdict,
    records,
    run_sql,
)


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return load_models(
        spark, train_missing_models(spark, data_dir, SMALL_TRAINING_CONFIG)
    )


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return index_by_key(
        scoring.score_json_requests(spark, data_dir, SMALL_TRAINING_CONFIG),
        "request_id",
    )


def build_payload(entry: dict) -> dict:
    return {key: entry[column] for column, key in PAYLOAD_KEYS.items()}


def assert_scoring_response(
    response: dict, model_name: str | None, expected_status: str
):
    assert response["model_name"] == model_name
    assert response["status"] == (
        expected_status if model_name in MODEL_NAMES else "unknown_model"
    )
    if response["status"] == "ok":
        assert math.isfinite(response["prediction"])
        assert (response["delta"], response["verdict"]) == (
            response["prediction"] - 5,
            expected_verdict(response["prediction"]),
        )
    else:
        assert (
            response["prediction"] is response["delta"] is response["verdict"] is None
        )


def test_each_edge_case_request_gets_one_independent_response(spark, odd_dir, models):
    requests = index_by_key(run_sql(odd_dir, REQUEST_STATUSES), "request_id")
    responses = index_by_key(
        answer_requests(read_table(spark, odd_dir, "score_requests"), models),
        "request_id",
    )
    assert set(responses) == set(requests)
    for request_id, request in requests.items():
        assert_scoring_response(
            responses[request_id], request["model_name"], request["status"]
        )
    ok_by_model = {
        response["model_name"]: response
        for response in responses.values()
        if response["status"] == "ok"
    }
    for name, model in models.items():
        payload = requests[ok_by_model[name]["request_id"]]["payload"]
        assert score_film(model, payload).prediction == ok_by_model[name]["prediction"]


def test_form_entry_prediction_matches_equivalent_json_request(spark, odd_dir, models):
    entries = index_by_key(
        run_sql(odd_dir, "SELECT DISTINCT * FROM form_entries"), "entry_id"
    )
    invalid_ids = set(run_sql(odd_dir, VALIDATE_FORM_ENTRIES)["entry_id"].to_pylist())
    responses = index_by_key(
        answer_form_entries(read_table(spark, odd_dir, "form_entries"), models),
        "entry_id",
    )
    ignored_fields = {
        "Series_Title": "Other",
        "Certificate": "X",
        "Overview": "None of these matters.",
    }
    requests = [
        entry
        | {
            "request_id": entry_id,
            "payload": json.dumps(build_payload(entry) | ignored_fields),
        }
        for entry_id, entry in entries.items()
        if responses[entry_id]["status"] == "ok"
    ]
    assert requests and set(responses) == set(entries)
    for entry_id, entry in entries.items():
        assert_scoring_response(
            responses[entry_id],
            entry["model_name"],
            "invalid" if entry_id in invalid_ids else "ok",
        )
    for json_response in records(
        answer_requests(
            made_up.make_dataframe(spark, "score_requests", requests), models
        )
    ):
        assert (
            json_response["prediction"]
            == responses[json_response["request_id"]]["prediction"]
        )


def test_catalogue_films_with_missing_values_are_scored(spark, odd_dir, models):
    predictions = index_by_key(
        catalogue_predictions(read_table(spark, odd_dir, "movies"), models), "movie_id"
    )
    assert len(predictions) == run_sql(odd_dir, "FROM movies").num_rows
    assert all(
        math.isfinite(row[f"{name}_prediction"])
        for row in predictions.values()
        for name in MODEL_NAMES
    )


def test_predictions_correlate_with_reported_ratings_and_meta_scores(
    spark, data_dir, answers
):
    reports = records(
        run_sql(
            data_dir, "FROM rating_reports SEMI JOIN score_requests USING (request_id)"
        )
    )
    assert (
        pearson_correlation(
            (row["rating"], answers[row["request_id"]]["prediction"]) for row in reports
        )
        >= 0.5
    )
    responses = index_by_key(
        scoring.score_form_entries(spark, data_dir, SMALL_TRAINING_CONFIG), "entry_id"
    )
    entries = records(run_sql(data_dir, "FROM form_entries"))
    assert (
        pearson_correlation(
            (row["meta_score"], responses[row["entry_id"]]["prediction"])
            for row in entries
        )
        >= 0.5
    )


def test_every_failed_request_has_failure_reason(spark, data_dir, answers):
    failures = index_by_key(
        scoring.request_failure_reasons(spark, data_dir), "request_id"
    )
    assert set(failures) == {
        request_id
        for request_id, response in answers.items()
        if response["status"] != "ok"
    }
    for request_id, failure in failures.items():
        has_offset = failure["reason"] in ("cut_off", "trailing_text", "bad_syntax")
        is_invalid_json = has_offset or failure["reason"] == "not_an_object"
        assert answers[request_id]["status"] == (
            "invalid_json" if is_invalid_json else failure["reason"]
        )
        assert (
            f"offset {failure['error_offset']}." in failure["message"]
        ) == has_offset
        assert all(name in failure["message"] for name in MODEL_NAMES) == (
            failure["reason"] == "unknown_model"
        )


def test_streaming_scoring_matches_batch_across_restarts(
    spark, data_dir, models, answers, with_stops
):
    assert_same_rows(
        streams.stream_score_requests(spark, data_dir, SMALL_TRAINING_CONFIG),
        answers.values(),
    )
    replay = Replay.of(spark, data_dir, "score_requests")
    with_stops(
        lambda: serving.start_scoring(
            *replay.feeds, models, replay.output, replay.options
        )
    )
    assert_same_rows(open_table(spark, replay.output), answers.values())


def test_streaming_error_metrics_match_reference_across_restarts(
    spark, data_dir, models, answers, with_stops
):
    requests = index_by_key(run_sql(data_dir, REQUEST_STATUSES), "request_id")
    groups = defaultdict(list)
    for match in records(run_sql(data_dir, STREAM_LABEL_REQUESTS)):
        request_id = match["request_id"]
        if answers[request_id]["status"] == "ok":
            day = requests[request_id]["sent_at"].date()
            groups[day, match["model_name"]].append(
                (match["rating"], answers[request_id]["prediction"])
            )
    expected = [
        {
            "request_day": day,
            "model_name": name,
            "reports": len(pairs),
            **compute_error_metrics(pairs),
        }
        for (day, name), pairs in groups.items()
    ]
    assert_same_rows(
        streams.stream_model_errors(spark, data_dir, SMALL_TRAINING_CONFIG), expected
    )
    replay = Replay.of(spark, data_dir, "score_requests", "rating_reports")
    with_stops(
        lambda: feedback.start_error_tracking(
            *replay.feeds, models, replay.output, replay.options
        )
    )
    assert_same_rows(open_table(spark, f"{replay.output}/errors"), expected)
