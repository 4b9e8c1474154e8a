"""Join scoring requests to their rating reports and track model error metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmloom.functions.numbers import finite_or_null
from filmloom.models.rating_model import RatingModel
from filmloom.operators.lookup import Lookup, join_lookup, filter_by_ids
from filmloom.operators.repeats import deduplicate_by_key
from filmloom.scoring.answers import predict_with_requested_model
from filmloom.scoring.requests import requested_films
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import pin
from filmloom.streaming.runner import StreamOptions, start_stream
from filmloom.streaming.totals import RunningTotals

ERRORS_TABLE = "errors"
REPORT_WINDOW_HOURS = 168
_REPORT_FIELDS = ("report_id", "reported_at", "rating")


class ReportMatcher:
    """Joins each finite rating to its request if it was reported within a week, regardless of arrival order.

    Each request is stored once, sorted by ID, and only reports whose request has not arrived are buffered in
    ``pending``. A batch looks up only its own IDs in the two tables, and skewed request IDs are distributed in
    proportion to their report counts. Matches are never dropped because of late-arriving data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.requests = VersionedTable(spark, f"{output}/_matching/requests")
        self.pending = VersionedTable(spark, f"{output}/_matching/pending")

    @staticmethod
    def arrivals(requests: DataFrame, reports: DataFrame) -> DataFrame:
        """Deduplicate reports with a finite rating and union them with the already deduplicated ``requests``."""
        ratings = deduplicate_by_key(
            reports.filter(finite_or_null("rating").isNotNull()), "report_id"
        )
        return requests.unionByName(ratings, allowMissingColumns=True)

    def match(
        self,
        batch: DataFrame,
        tag: str,
        write_matches: Callable[[DataFrame, str], None],
    ) -> None:
        """Call ``write_matches`` with the matches completed by this batch. A retry produces the same matches."""
        new_requests = batch.filter("report_id IS NULL").drop(*_REPORT_FIELDS)
        new_requests = self.requests.append(
            new_requests.sortWithinPartitions("request_id"), tag
        )
        reports = batch.filter("report_id IS NOT NULL").select(
            "request_id", *_REPORT_FIELDS
        )
        candidates = reports
        if self.pending.exists():
            matched_pending = filter_by_ids(
                self.pending.read(), Lookup.of_stored(new_requests.select("request_id"))
            )
            candidates = pin(reports.unionByName(matched_pending))
        ids = Lookup.of_stored(candidates.select("request_id"))
        # Duplicate IDs are harmless in a broadcast join. Only a shuffle would send them all to one task, causing skew.
        lookup = Lookup.of(
            filter_by_ids(
                self.requests.read(),
                ids if ids.is_small else Lookup.of(ids.rows.distinct()),
            )
        )

        delay = F.col("reported_at") - F.col("sent_at")
        within_window = delay.between(
            F.make_dt_interval(), F.make_dt_interval(hours=F.lit(REPORT_WINDOW_HOURS))
        )
        matches = join_lookup(candidates, lookup, ["request_id"], "inner").filter(
            within_window
        )
        write_matches(matches.withColumn("delay_seconds", delay.cast("long")), tag)
        self.pending.append(
            join_lookup(reports, lookup, ["request_id"], "left_anti"), tag
        )
        self._compact()

    def _compact(self) -> None:
        """Compact when fragmented. Requests arrive only once, so matched reports can safely stay pending until then."""
        if self.requests.is_fragmented():
            ids = self.requests.replace(
                self.requests.read().orderBy("request_id")
            ).select("request_id")
            unmatched_reports = join_lookup(
                self.pending.read(), Lookup.of_stored(ids), ["request_id"], "left_anti"
            )
            self.pending.replace(unmatched_reports.orderBy("request_id", "report_id"))


def start_labelling(
    requests: DataFrame,
    reports: DataFrame,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append each report that matches a request to the ``output`` table exactly once."""
    labels = VersionedTable(requests.sparkSession, output)
    matcher = ReportMatcher(requests.sparkSession, output)

    def write_labels(matches: DataFrame, tag: str) -> None:
        labels.append_batch(
            matches.select(
                "report_id", "request_id", "model_name", "rating", "delay_seconds"
            ),
            tag,
        )

    events = matcher.arrivals(
        deduplicate_by_key(requests.drop("payload"), "request_id"), reports
    )
    return start_stream(
        events,
        "labels",
        output,
        lambda batch, tag: matcher.match(batch, tag, write_labels),
        options,
    )


def start_error_tracking(
    requests: DataFrame,
    reports: DataFrame,
    models: Mapping[str, RatingModel],
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain bias, MAE and RMSE per model and request day in ``output``/errors.

    The models are fixed while the stream runs, so scoring is deferred until a request has a matching report.
    """
    spark = requests.sparkSession
    totals = RunningTotals(spark, f"{output}/totals", ["request_day", "model_name"])
    errors = VersionedTable(spark, f"{output}/{ERRORS_TABLE}")
    matcher = ReportMatcher(spark, output)

    def update_metrics(matches: DataFrame, tag: str) -> None:
        totals.add(
            _compute_error_terms(
                predict_with_requested_model(
                    matches, models, keep=["sent_at", "rating"]
                )
            ),
            tag,
        )
        errors.replace(_compute_error_metrics(totals.read()), tag)

    events = matcher.arrivals(
        requested_films(requests.filter(F.col("model_name").isin(*models))), reports
    )
    return start_stream(
        events,
        "errors",
        output,
        lambda batch, tag: matcher.match(batch, tag, update_metrics),
        options,
    )


def _compute_error_terms(predictions: DataFrame) -> DataFrame:
    error = F.col("prediction") - F.col("rating")
    return predictions.select(
        F.to_date("sent_at").alias("request_day"),
        "model_name",
        F.lit(1).alias("reports"),
        "rating",
        error.alias("error"),
        F.abs(error).alias("absolute_error"),
        (error * error).alias("squared_error"),
    )


def _compute_error_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "request_day",
        "model_name",
        "reports",
        "rating / reports AS mean_rating",
        "error / reports AS bias",
        "absolute_error / reports AS mae",
        "sqrt(squared_error / reports) AS rmse",
    )
