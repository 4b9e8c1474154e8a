"""Test which intermediate results are checkpointed when matching a batch of reports."""

from filmloom.operators import lookup
from filmloom.streaming.feedback import ReportMatcher


def test_small_batch_ids_are_not_checkpointed(spark, tmp_path, monkeypatch):
    original_pin = lookup.pin
    checkpointed_columns = []
    matched_ids = []
    monkeypatch.setattr(
        lookup,
        "pin",
        lambda df: checkpointed_columns.append(df.columns) or original_pin(df),
    )
    time_exprs = [
        f"timestamp_ntz'2024-01-01 00:00:00' AS {name}"
        for name in ("sent_at", "reported_at")
    ]
    df = spark.range(4).selectExpr(
        "id div 3 AS request_id",
        "nullif(id, 0) AS report_id",
        "7D AS rating",
        *time_exprs,
    )
    matcher = ReportMatcher(spark, str(tmp_path))
    matcher.match(
        df,
        "test-0",
        lambda matches_df, _: matched_ids.extend(
            row.report_id for row in matches_df.collect()
        ),
    )
    assert sorted(matched_ids) == [1, 2] and [
        row.report_id for row in matcher.pending.read().collect()
    ] == [3]
    assert ["request_id"] not in checkpointed_columns
