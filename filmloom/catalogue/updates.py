"""Resolve each film's latest version by ``changed_at``, breaking ties by the highest update ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.lookup import Lookup, filter_by_ids
from filmloom.schema import LONG, TIMESTAMP_NTZ
from filmloom.sources.workspace import pin

# Both columns are null for a film that was never updated, so it sorts before any update.
REVISION_TYPES = {"changed_at": TIMESTAMP_NTZ, "last_update_id": LONG}


def revision_key(prefix: str = "") -> Column:
    """Return the sort key that orders a film's versions."""
    return F.struct(*[F.col(prefix + name).alias(name) for name in REVISION_TYPES])


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest row for each ``movie_id``.

    Partial aggregation keeps one row per film in each task before the shuffle.
    """
    latest_row = F.max_by(F.struct(*versions_df.columns), revision_key())
    return versions_df.groupBy("movie_id").agg(latest_row.alias("row")).select("row.*")


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of ``incoming_df`` (one per film) that are newer than all existing versions of their film.

    The ``replaced`` struct holds the superseded row, or null for a new film. The scan of ``existing_df`` skips
    data that cannot contain the incoming IDs.
    """
    incoming_df = pin(incoming_df)
    current_df = get_latest_versions(
        filter_by_ids(existing_df, Lookup.of_stored(incoming_df.select("movie_id")))
    )
    replaced_df = current_df.select(
        "movie_id", F.struct(*existing_df.columns).alias("replaced")
    )
    return incoming_df.join(replaced_df, "movie_id", "left").filter(
        revision_key() > revision_key("replaced.")
    )
