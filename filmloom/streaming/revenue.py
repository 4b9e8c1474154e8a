"""Incrementally maintain revenue by decade as updates change a film's gross or release year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmloom.catalogue.cleaning import clean_fields
from filmloom.catalogue.updates import (
    REVISION_TYPES,
    get_latest_versions,
    filter_newer_versions,
)
from filmloom.functions.bands import decade
from filmloom.functions.numbers import finite_or_null
from filmloom.schema import DOUBLE, INT, LONG, build_schema
from filmloom.sources.tables import conform_to_schema
from filmloom.sources.versions import VersionedTable
from filmloom.streaming.runner import StreamOptions, start_stream
from filmloom.streaming.totals import RunningTotals

SUMMARY_TABLE = "summary"

_ENTRY_TYPES = {
    "movie_id": LONG,
    "released_year": INT,
    "gross": DOUBLE,
    **REVISION_TYPES,
}
_LEDGER_SCHEMA = build_schema({**_ENTRY_TYPES, "replaced": build_schema(_ENTRY_TYPES)})
_INITIAL_TAG = "opening"
# A double has 53 significant bits, and its smallest positive value is 2**-1074.
_SIGNIFICANT_BITS = 53
_SMALLEST_EXPONENT = -1074


def start_revenue_tracking(
    updates: DataFrame,
    movies: DataFrame,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain film count, total gross and mean gross per decade in ``output``/summary, seeded from ``movies``.

    A narrow ledger table stores each film's year and gross, sorted by ID so that a batch can skip data for
    unrelated films. Each batch adds its new versions to the totals and retracts the versions they supersede.
    """
    ledger, totals = open_ledger(movies, output)
    summary = VersionedTable(updates.sparkSession, f"{output}/{SUMMARY_TABLE}")
    if not summary.exists():
        summary.replace(_summarise(totals.read()))

    def process_batch(batch: DataFrame, tag: str) -> None:
        entries = filter_newer_versions(
            get_latest_versions(batch), ledger.read().drop("replaced")
        )
        totals.add(
            _compute_deltas(
                ledger.append(entries.sortWithinPartitions("movie_id"), tag)
            ),
            tag,
        )
        summary.replace(_summarise(totals.read()), tag)
        if ledger.is_fragmented():
            ledger.replace(get_latest_versions(ledger.read()).orderBy("movie_id"))

    versions = clean_fields(
        updates.withColumnRenamed("update_id", "last_update_id"),
        ["released_year", "gross"],
    )
    return start_stream(
        versions.select(*_ENTRY_TYPES), "revenue", output, process_batch, options
    )


def open_ledger(movies: DataFrame, output: str) -> tuple[VersionedTable, RunningTotals]:
    """Return the ledger and totals stored in ``output``, initialising them from ``movies`` on first use."""
    ledger = VersionedTable(movies.sparkSession, f"{output}/ledger")
    totals = RunningTotals(
        movies.sparkSession, f"{output}/totals", ["decade", "exponent"]
    )
    if not totals.table.exists():
        entries = ledger.replace(
            conform_to_schema(movies, _LEDGER_SCHEMA).orderBy("movie_id"), _INITIAL_TAG
        )
        totals.add(_compute_deltas(entries), _INITIAL_TAG)
    return ledger, totals


def _compute_deltas(entries: DataFrame) -> DataFrame:
    """Convert ledger entries to signed deltas for the running totals.

    Retracting superseded versions from a floating-point sum would accumulate rounding error. Each gross is
    therefore encoded exactly as an integer number of ``units`` of 2**``exponent``, and the integers are summed.
    """
    gross = F.col("gross")
    changes = entries.selectExpr(
        "stack(2, 1L, released_year, gross, -1L, replaced.released_year, replaced.gross) AS (films, year, gross)"
    )
    exponent = F.greatest(
        F.floor((F.log2(F.abs(gross)) - _SIGNIFICANT_BITS) / 8) * 8,
        F.lit(_SMALLEST_EXPONENT),
    )
    units = (F.col("films") * (gross / F.pow(2, exponent)).cast("long")).cast(
        "decimal(38,0)"
    )
    return changes.filter(
        finite_or_null(gross).isNotNull() & F.col("year").isNotNull()
    ).select(
        decade(F.col("year")).alias("decade"),
        exponent.alias("exponent"),
        "films",
        units.alias("units"),
    )


def _summarise(totals: DataFrame) -> DataFrame:
    total_gross = F.sum(F.col("units").cast("double") * F.pow(2, "exponent"))
    by_decade = totals.groupBy("decade").agg(
        F.sum("films").alias("films"), total_gross.alias("total_gross")
    )
    return by_decade.filter(F.col("films") > 0).withColumn(
        "mean_gross", F.col("total_gross") / F.col("films")
    )
