"""Streaming jobs for request scoring, traffic monitoring and form validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmloom.concurrency import run_concurrently
from filmloom.models.rating_model import RatingModel
from filmloom.models.settings import MODEL_NAMES
from filmloom.operators.repeats import deduplicate_by_key
from filmloom.operators.reshape import melt
from filmloom.schema import MODEL_FIELDS
from filmloom.scoring.answers import answer
from filmloom.scoring.forms import broken_rules, form_validation_errors
from filmloom.scoring.requests import parse_requests
from filmloom.sources.json_objects import EMPTY, INVALID_JSON
from filmloom.sources.versions import VersionedTable
from filmloom.streaming.runner import StreamOptions, start_stream
from filmloom.streaming.totals import RunningTotals

# Tables that form validation writes to its output directory.
VALID_TABLE = "valid"
REJECTED_TABLE = "rejected"
VIOLATIONS_TABLE = "violations"


def start_scoring(
    requests: DataFrame,
    models: Mapping[str, RatingModel],
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append one scoring response per request to the ``output`` table."""
    responses = VersionedTable(requests.sparkSession, output)

    def score_batch(batch: DataFrame, tag: str) -> None:
        responses.append_batch(answer(batch, "request_id", models), tag)

    return start_stream(
        parse_requests(requests.drop("sent_at"), MODEL_FIELDS),
        "scoring",
        output,
        score_batch,
        options,
    )


def start_request_counting(
    requests: DataFrame, output: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain counts of requests, empty payloads and invalid payloads per hour and model in the ``output`` table."""
    totals = RunningTotals(requests.sparkSession, output, ["hour_start", "model_name"])
    # Avoid ``date_trunc``: it converts through the session time zone, where DST transitions skip some hours.
    hour_start = F.to_date("sent_at").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("sent_at")
    )
    model_name = F.when(
        F.col("model_name").isin(*MODEL_NAMES), F.col("model_name")
    ).otherwise("unknown")
    counts = parse_requests(requests, fields=()).select(
        hour_start.alias("hour_start"),
        model_name.alias("model_name"),
        F.lit(1).alias("requests"),
        (F.col("status") == EMPTY).cast("int").alias("empty_payloads"),
        (F.col("status") == INVALID_JSON).cast("int").alias("invalid_payloads"),
    )
    return start_stream(counts, "traffic", output, totals.add, options)


def start_form_validation(
    entries: DataFrame, output: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Route entries to ``output``/valid or ``output``/rejected, with daily counts per rule in ``output``/violations."""
    spark = entries.sparkSession
    valid, rejected = (
        VersionedTable(spark, f"{output}/{name}")
        for name in (VALID_TABLE, REJECTED_TABLE)
    )
    totals = RunningTotals(
        spark, f"{output}/{VIOLATIONS_TABLE}", ["entry_day", "field_name"]
    )
    is_rejected = F.size("broken_rules") > 0
    entry_columns = {
        "entry_day": F.to_date("submitted_at"),
        "entries": F.lit(1),
        "rejected_entries": is_rejected.cast("int"),
    }
    violation_flags = {
        name: error.isNotNull().cast("int")
        for name, error in form_validation_errors().items()
    }

    def process_batch(batch: DataFrame, tag: str) -> None:
        counts = melt(
            batch.withColumns(entry_columns),
            violation_flags,
            "field_name",
            "violations",
            keep=entry_columns,
        )
        run_concurrently(
            spark,
            [
                lambda: valid.append_batch(
                    batch.filter(~is_rejected).drop("broken_rules"), tag
                ),
                lambda: rejected.append_batch(batch.filter(is_rejected), tag),
                lambda: totals.add(counts, tag),
            ],
        )

    validated_entries = deduplicate_by_key(entries, "entry_id").withColumn(
        "broken_rules", broken_rules()
    )
    return start_stream(validated_entries, "forms", output, process_batch, options)
