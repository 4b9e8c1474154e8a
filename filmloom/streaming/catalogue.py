"""Streaming jobs that incrementally update the catalogue and its keyword counts."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmloom.analysis.overviews import filter_films_with_overview, count_keyword_usage
from filmloom.analysis.stop_words import StopWords
from filmloom.catalogue.cleaning import clean_parsed_records
from filmloom.catalogue.loading import MOVIES_TABLE, QUARANTINE_TABLE
from filmloom.catalogue.store import Catalogue, film_fingerprint, get_max_movie_id
from filmloom.concurrency import run_concurrently
from filmloom.functions.text import fingerprint
from filmloom.operators.repeats import deduplicate_by_key
from filmloom.schema import FILM_FIELDS
from filmloom.sources.film_files import malformed_records, parse_files, read_csv_folder
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import pin
from filmloom.streaming.runner import StreamOptions, is_same_stream, start_stream
from filmloom.streaming.totals import RunningTotals


def start_catalogue_load(
    files: DataFrame,
    output_path: str,
    options: StreamOptions = StreamOptions(),
    key_col: str = "file_id",
    renames: Mapping[str, str] | None = None,
    large_files: DataFrame | None = None,
) -> StreamingQuery:
    """Append distinct films from the incoming CSV ``files`` to ``output_path``/movies and quarantine malformed records.

    The stream deduplicates on film digests held in its state. A batch is checked against the stored digests only if
    other jobs have also written to the catalogue. ``large_files`` provides the ``path`` of each file to be read in
    blocks instead; writes from those files are treated as coming from another job.
    """
    spark = files.sparkSession
    catalogue = Catalogue(spark, f"{output_path}/{MOVIES_TABLE}")
    quarantine = VersionedTable(spark, f"{output_path}/{QUARANTINE_TABLE}")
    is_valid = F.col("problem").isNull()
    records = clean_parsed_records(parse_files(files, key_col, renames)).withColumns(
        {
            "digest": F.when(is_valid, film_fingerprint()).otherwise(
                fingerprint(key_col, "record_no")
            ),
            "record": F.when(~is_valid, F.col("record")),
        }
    )

    stream_df = deduplicate_by_key(records, "digest")
    if large_files is not None:
        stream_df = stream_df.unionByName(large_files, allowMissingColumns=True)

    def write_outputs(cleaned: DataFrame, films: DataFrame, tag: str) -> None:
        malformed = malformed_records(cleaned)
        run_concurrently(
            spark,
            [
                lambda: quarantine.append_batch(malformed, tag),
                lambda: _add_films(catalogue, films, tag),
            ],
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        write_outputs(
            batch_df,
            batch_df.filter(is_valid & F.col("record_no").isNotNull()).select(
                *FILM_FIELDS
            ),
            tag,
        )
        # Collect at most one path per file in the batch, and escape glob characters so the reader treats them literally.
        path_rows = (
            [] if large_files is None else batch_df.select("path").dropna().collect()
        )
        if paths := [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in path_rows]:
            cleaned = pin(clean_parsed_records(read_csv_folder(spark, paths, renames)))
            write_outputs(
                cleaned,
                cleaned.filter(is_valid).select(*FILM_FIELDS).distinct(),
                f"blocks{tag}",
            )

    return start_stream(stream_df, "loading", output_path, process_batch, options)


def _add_films(catalogue: Catalogue, films: DataFrame, tag: str) -> None:
    """Append new films, skipping empty batches so the stream's latest version always holds its highest assigned ID."""
    versions = catalogue.table.current()
    if catalogue.table.tagged(tag) or (versions and films.isEmpty()):
        return
    stream_versions = [
        version for version in versions if is_same_stream(version.tag, tag)
    ]
    external_versions = [
        version for version in versions if not is_same_stream(version.tag, tag)
    ]
    if external_versions:
        films = catalogue.lacking(films)
        if films.isEmpty():
            return
    max_id = (
        get_max_movie_id(catalogue.table.read(external_versions + stream_versions[-1:]))
        if versions
        else 0
    )
    catalogue.append(films, max_id, tag=tag)
    if catalogue.table.is_fragmented():
        catalogue.compact(None if external_versions else f"{tag}-compacted")


def start_catalogue_upsert(
    updates: DataFrame, catalogue_path: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert a stream of film ``updates`` into a stored catalogue. The catalogue itself is the only state."""
    catalogue = Catalogue(updates.sparkSession, catalogue_path)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        catalogue.apply_updates(batch_df, tag)
        if catalogue.table.is_fragmented():
            catalogue.compact()

    return start_stream(updates, "updating", catalogue_path, process_batch, options)


def keyword_totals(spark: SparkSession, output_path: str) -> RunningTotals:
    """Return the running totals that :func:`start_keyword_counting` maintains at ``output_path``."""
    return RunningTotals(spark, output_path, ["main_genre", "keyword"])


def start_keyword_counting(
    movies: DataFrame,
    stop_words: StopWords,
    output_path: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain occurrence and film counts per main genre and keyword from a stream of ``movies``."""
    totals = keyword_totals(movies.sparkSession, output_path)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        totals.add(count_keyword_usage(batch_df, stop_words), tag)

    return start_stream(
        filter_films_with_overview(movies).select("main_genre", "overview"),
        "keywords",
        output_path,
        process_batch,
        options,
    )
