"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
BYTES_PER_CHARACTER = 4


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def hash_pair(*values: Column | str) -> list[Column]:
    """Compute two independent 64-bit hashes."""
    return [F.xxhash64(F.lit(seed), *values) for seed in range(2)]


def longs_to_binary(*values: Column | str) -> Column:
    """Pack 64-bit integers into a single binary value."""
    return F.unhex(F.concat(*[F.lpad(F.hex(value), 16, "0") for value in values]))


def fingerprint(*values: Column | str) -> Column:
    """Compute a non-null 128-bit hash for use as a join or grouping key."""
    return longs_to_binary(*hash_pair(*values))


def document_key() -> Column:
    """Compute a hash key that identifies a document by ``doc_id`` and ``text``."""
    return fingerprint("doc_id", "text")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimiser from inlining them into later filters and projections."""
    computed_df = df.withColumns(columns)
    return computed_df.select(*df.columns, F.inline(F.array(F.struct(*columns))))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running aggregate with a Hillis-Steele scan: O(n log n), versus O(n^2) for appending."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan_array)


def to_fixed_width(text: Column | str) -> Column:
    """Encode text as UTF-32 for constant-time indexing; slicing a string requires a scan from its start."""
    return F.encode(text, "UTF-32")


def cut(encoded_text: Column, start: Column, end: Column) -> Column:
    """Extract the zero-based code-point range [``start``, ``end``) from text encoded by :func:`to_fixed_width`."""
    start = F.greatest(start, F.lit(0))
    byte_slice = F.substring(
        encoded_text,
        start * BYTES_PER_CHARACTER + 1,
        (end - start) * BYTES_PER_CHARACTER,
    )
    # The decoder strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")
