"""Error reporting for requests that cannot be scored."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.models.settings import MODEL_NAMES
from filmloom.scoring.requests import UNKNOWN_MODEL
from filmloom.sources import json_faults
from filmloom.sources.json_faults import (
    BAD_SYNTAX,
    CUT_OFF,
    NOT_AN_OBJECT,
    TRAILING_TEXT,
    find_json_error,
)
from filmloom.sources.json_objects import EMPTY, INVALID_JSON, OK, read_json_objects

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(json_faults)

_PAYLOAD_MESSAGES = {
    EMPTY: "The payload is empty",
    NOT_AN_OBJECT: "The payload is JSON, but not an object",
    CUT_OFF: "The payload ends before its JSON is complete",
    TRAILING_TEXT: "Other text follows the JSON object",
    BAD_SYNTAX: "The payload is not strict JSON",
}


def failure_reasons(
    requests: DataFrame, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Return the ``reason``, ``error_offset`` and ``message`` for each distinct request that cannot be scored.

    The offset is the zero-based code point position of the JSON syntax error, if any. Requests are validated with the
    same parser used for scoring, and only rejected payloads are passed to the Python UDF to locate the error.
    """
    raw_requests = requests.selectExpr(
        "request_id", "model_name", "payload", "payload AS text"
    )
    parsed = read_json_objects(raw_requests, "payload", {})
    status = F.when(F.col("model_name").isin(*model_names), F.col("status")).otherwise(
        UNKNOWN_MODEL
    )
    failed = parsed.withColumn("status", status).filter(F.col("status") != OK)
    json_error = F.arrow_udf(_find_json_errors, "reason string, offset int")(
        F.when(F.col("status") == INVALID_JSON, F.col("text"))
    )
    reasons = failed.withColumn("fault", json_error).selectExpr(
        "request_id",
        "coalesce(fault.reason, status) AS reason",
        "fault.offset AS error_offset",
    )
    messages = {
        **_PAYLOAD_MESSAGES,
        UNKNOWN_MODEL: f"The model name must be one of {', '.join(model_names)}",
    }
    base_message = F.coalesce(
        *[
            F.when(F.col("reason") == reason, message)
            for reason, message in messages.items()
        ]
    )
    offset_suffix = F.concat(
        F.lit(", at offset "), F.col("error_offset").cast("string")
    )
    return reasons.distinct().withColumn(
        "message", F.concat_ws("", base_message, offset_suffix, F.lit("."))
    )


def _find_json_errors(payloads: pa.Array) -> pa.Array:
    errors = [
        (None, None) if payload is None else find_json_error(payload)
        for payload in payloads.to_pylist()
    ]
    return pa.array(errors, pa.struct({"reason": pa.string(), "offset": pa.int32()}))
