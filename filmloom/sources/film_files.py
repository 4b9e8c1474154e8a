"""Parse CSV files of film records, where each file has its own header.

Both readers return *parsed records*: the file key, ``record_no``, the raw ``record``, its
``problem`` (null, 'too_many_fields' or 'unclosed_quote'), ``has_certificate`` (whether the file has that
column) and the fifteen film fields as strings, which are null for a malformed record. ``piece`` is 0, except
in the continuation chunks of a very long record with an unclosed quote in a file that was read in blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.errors import TableError
from filmloom.functions.text import trimmed
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.reshape import add_pushdown_barrier
from filmloom.schema import FILM_FIELDS
from filmloom.sources.csv_records import (
    ends_inside_quotes,
    split_into_chunks,
    records_from_lines,
    split_fields,
    split_records,
    unquoted,
)

# Strings that spreadsheet and DataFrame exports use to represent null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Header names that exports use for the leading row index column.
INDEX_COLUMNS = ("", "id", "unnamed: 0")

WHOLE_FILE_BYTES = 32 * 2**20


def parse_files(
    files: DataFrame, key_col: str = "file_id", renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse a table or stream with one whole file per row in ``content``, in one scan and without a shuffle.

    ``renames`` maps alternative header names to film fields.
    """
    data_records = F.slice("records", 2, F.size("records"))
    records = (
        _split_files(files, key_col, renames)
        .select(key_col, *_header_layout(F.col("header")), "records")
        .select(
            key_col,
            "width",
            "positions",
            F.posexplode(data_records).alias("record_no", "record"),
        )
        .withColumns(
            {
                "record_no": F.col("record_no").cast("long") + 1,
                "piece": F.lit(None).cast("int"),
            }
        )
    )
    return _parse_records(records, key_col)


def read_csv_folder(
    spark: SparkSession,
    path: str | Sequence[str],
    renames: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse the UTF-8 CSV files at one or more paths, keyed by ``file``.

    Files larger than ``whole_file_bytes`` are read in parallel blocks, which produces the same result.
    """
    paths = list(map(str, path)) if isinstance(path, (list, tuple)) else str(path)
    try:
        raw_files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        raw_lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        raise TableError(f"Cannot read CSV files at {path}: {error}") from error
    file_path = F.col("_metadata.file_path").alias("file")
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files = raw_files.filter(~is_large).select(
        file_path, F.col("value").alias("content")
    )
    parsed = parse_files(small_files, "file", renames)
    if raw_lines.filter(is_large).isEmpty():
        return parsed
    lines = raw_lines.filter(is_large).select(
        file_path,
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    return parsed.unionByName(_parse_large_files(records_from_lines(lines), renames))


def select_raw_fields(parsed: DataFrame) -> DataFrame:
    """Select each record's file key, a ``malformed`` flag and the fifteen film fields as strings."""
    records = parsed.filter("piece = 0")
    return records.select(
        parsed.columns[0], F.col("problem").isNotNull().alias("malformed"), *FILM_FIELDS
    )


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the raw text of each malformed record with its file key, record number and parse error.

    Records longer than about a million characters are split across rows, indexed by a zero-based ``piece``.
    """
    metadata_cols = [parsed.columns[0], "record_no", "problem"]
    records = add_pushdown_barrier(
        parsed.select(*metadata_cols, F.col("piece").alias("first_piece"), "record")
    )
    chunks = records.filter(F.col("problem").isNotNull()).select(
        "*", split_into_chunks(F.col("record"), F.lit(0))
    )
    return chunks.selectExpr(
        *metadata_cols, "first_piece + piece AS piece", "text AS record"
    )


def audit_headers(
    files: DataFrame, key_col: str = "file_id", renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Report each file's missing and extra columns, along with its total and malformed record counts."""
    header = F.col("header")
    records = F.col("records")
    expected = F.lit(list(FILM_FIELDS))
    data_records = F.slice(records, 2, F.size(records))
    malformed = F.filter(
        F.transform(data_records, split_fields),
        lambda fields: _record_error(fields, F.size(header)).isNotNull(),
    )
    return _split_files(files, key_col, renames).select(
        key_col,
        F.sort_array(F.array_except(expected, header)).alias("missing_columns"),
        F.sort_array(
            F.array_except(header, F.lit([*FILM_FIELDS, *INDEX_COLUMNS]))
        ).alias("extra_columns"),
        F.size(data_records).cast("long").alias("records"),
        F.size(malformed).cast("long").alias("malformed_records"),
    )


def _split_files(
    files: DataFrame, key_col: str, renames: Mapping[str, str] | None
) -> DataFrame:
    file_records = files.select(
        key_col, split_records(F.coalesce("content", F.lit(""))).alias("records")
    )
    return file_records.withColumn(
        "header", _parse_header(F.coalesce(F.get("records", 0), F.lit("")), renames)
    )


def _parse_large_files(
    records: DataFrame, renames: Mapping[str, str] | None
) -> DataFrame:
    headers = records.filter("record_no = 0 AND piece IS NULL")
    layouts = Lookup.of(
        headers.select("file", *_header_layout(_parse_header(F.col("record"), renames)))
    )
    return _parse_records(
        join_lookup(records.filter("record_no > 0"), layouts, ["file"], "inner"), "file"
    )


def _parse_header(record: Column, renames: Mapping[str, str] | None) -> Column:
    names = F.transform(
        split_fields(record), lambda field: F.lower(trimmed(unquoted(field)))
    )
    if not renames:
        return names
    rename_map = F.create_map(
        *[F.lit(name.strip().lower()) for pair in renames.items() for name in pair]
    )
    return F.transform(
        names, lambda name: F.coalesce(F.try_element_at(rename_map, name), name)
    )


def _header_layout(header: Column) -> list[Column]:
    """Return the header's column count and the index of each film field (-1 if missing)."""
    positions = F.transform(
        F.lit(list(FILM_FIELDS)),
        lambda name: F.array_position(header, name).cast("int") - 1,
    )
    return [F.size(header).alias("width"), positions.alias("positions")]


def _record_error(fields: Column, num_columns: Column) -> Column:
    has_unclosed_quote = ends_inside_quotes(F.element_at(fields, -1))
    return F.when(has_unclosed_quote, "unclosed_quote").when(
        F.size(fields) > num_columns, "too_many_fields"
    )


def _parse_records(records: DataFrame, key_col: str) -> DataFrame:
    film_fields = F.transform(
        F.transform("positions", lambda position: F.get("fields", position)), unquoted
    )
    values = F.transform(
        film_fields, lambda text: F.when(~text.isin(*MISSING_MARKERS), text)
    )
    parse_error = _record_error(F.col("fields"), F.col("width"))
    return (
        records.withColumn("fields", split_fields(F.col("record")))
        .withColumn(
            "problem",
            F.when(F.col("piece").isNull(), parse_error).otherwise("unclosed_quote"),
        )
        .withColumn("values", F.when(F.col("problem").isNull(), values))
        .select(
            key_col,
            "record_no",
            F.zeroifnull("piece").alias("piece"),
            "record",
            "problem",
            (F.get("positions", FILM_FIELDS.index("certificate")) >= 0).alias(
                "has_certificate"
            ),
            *[
                F.get("values", index).alias(name)
                for index, name in enumerate(FILM_FIELDS)
            ],
        )
    )
