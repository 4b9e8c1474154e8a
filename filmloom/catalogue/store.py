"""Storage layer for the film catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.catalogue.cleaning import clean_fields
from filmloom.catalogue.updates import (
    REVISION_TYPES,
    get_latest_versions,
    filter_newer_versions,
)
from filmloom.functions.text import fingerprint
from filmloom.operators.lookup import Lookup
from filmloom.operators.ranking import add_row_numbers
from filmloom.schema import DOUBLE, FILM_TYPES, LONG, TABLE_SCHEMAS, build_schema
from filmloom.sources.tables import conform_to_schema, open_validated_table
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import pin

MOVIE_COLUMNS = TABLE_SCHEMAS["movies"].names
_CATALOGUE_SCHEMA = build_schema({"movie_id": LONG, **FILM_TYPES, **REVISION_TYPES})


class Catalogue:
    """A merge-on-read film table.

    Inserts and updates are appended as small deltas, and reads resolve the latest version of each film.
    :meth:`compact` merges the deltas into a single snapshot. Every row is stored with a digest of its fields,
    so detecting new films scans that column instead of the whole catalogue.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Return one row per ``movie_id``, with the timestamp and ID of its latest update, if any."""
        return self._in_force().drop("digest")

    def lacking(self, films_df: DataFrame) -> DataFrame:
        """Return the films with no exact match in the catalogue. ``films_df`` must be cleaned and deduplicated.

        Only the catalogue's digests are shuffled, and for a small batch only those that occur in it.
        """
        batch_df = pin(films_df.withColumn("digest", film_fingerprint()))
        batch_digests = Lookup.of_stored(batch_df.select("digest"))
        existing_df = self._in_force().select("digest")
        if batch_digests.is_small:
            existing_df = F.broadcast(
                existing_df.join(
                    batch_digests.hinted(), "digest", "left_semi"
                ).distinct()
            )
        else:
            existing_df = existing_df.distinct()
        return batch_df.join(existing_df, "digest", "left_anti").drop("digest")

    def replace(self, movies_df: DataFrame) -> None:
        """Overwrite the catalogue with ``movies_df``, which must already have IDs."""
        self.table.replace(_to_storage_schema(movies_df))

    def append(
        self,
        films_df: DataFrame,
        last_id: int,
        order: Sequence[str] = (),
        tag: str | None = None,
    ) -> None:
        """Append cleaned films, assigning consecutive IDs after ``last_id``."""
        self.table.append(
            _to_storage_schema(
                add_row_numbers(films_df, "movie_id", last_id + 1, order)
            ),
            tag,
        )

    def append_new(self, films_df: DataFrame, order: Sequence[str] = ()) -> None:
        """Idempotently append films not yet in the catalogue. ``films_df`` must be cleaned and deduplicated."""
        self.append(self.lacking(films_df), get_max_movie_id(self.table.read()), order)

    def apply_updates(self, updates_df: DataFrame, tag: str | None = None) -> None:
        """Upsert raw film updates. Stale and duplicate updates are ignored, so arrival order does not matter."""
        latest_df = clean_fields(
            get_latest_versions(
                updates_df.withColumnRenamed("update_id", "last_update_id")
            )
        )
        applied_df = (
            self.table.read()
            .filter(F.col("last_update_id").isNotNull())
            .select("movie_id", *REVISION_TYPES)
        )
        self.table.append(
            _to_storage_schema(filter_newer_versions(latest_df, applied_df)), tag
        )

    def compact(self, tag: str | None = None) -> None:
        """Rewrite the catalogue as a single snapshot with the same content."""
        self.table.replace(self._in_force(), tag)

    def _in_force(self) -> DataFrame:
        versions = self.table.current()
        delta_versions = [version for version in versions if not version.full]
        if not delta_versions:
            return self.table.read(versions)
        delta_df = self.table.read(delta_versions)
        is_update = F.col("last_update_id").isNotNull()
        updated_ids = Lookup.of_stored(delta_df.filter(is_update).select("movie_id"))
        if not updated_ids.size:
            return self.table.read(versions)
        base_df = delta_df.filter(~is_update)
        if versions[0].full:
            base_df = self.table.read(versions[:1]).unionByName(base_df)
        unchanged_df = base_df.join(updated_ids.hinted(), "movie_id", "left_anti")
        return unchanged_df.unionByName(get_latest_versions(delta_df.filter(is_update)))


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read films from a stored catalogue or any Parquet table with the same columns."""
    catalogue = Catalogue(spark, path)
    if catalogue.table.exists():
        return catalogue.read().select(*MOVIE_COLUMNS)
    return open_validated_table(spark, path, "movies")


def get_max_movie_id(movies_df: DataFrame) -> int:
    """Return the maximum ``movie_id``, or 0 if there is none."""
    return movies_df.agg(F.max("movie_id")).first()[0] or 0


def film_fingerprint() -> Column:
    """Return a digest of all fifteen film fields for detecting exact duplicates, treating NaN as null."""
    return fingerprint(
        *[
            (
                F.expr(f"nanvl({name}, NULL) + 0 AS {name}")
                if data_type == DOUBLE
                else name
            )
            for name, data_type in FILM_TYPES.items()
        ]
    )


def _to_storage_schema(movies_df: DataFrame) -> DataFrame:
    return conform_to_schema(movies_df, _CATALOGUE_SCHEMA).withColumn(
        "digest", film_fingerprint()
    )
