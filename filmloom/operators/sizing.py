"""Size measurements and bounds, for planning decisions that cannot rely on estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

MAX_PARTIAL_SKETCHES = 2_000
_FIELD_BYTES = 16


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression for an upper bound on the in-memory size of a row of ``df``, in bytes."""
    size_exprs = [f"{_FIELD_BYTES * len(df.schema)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(
                f"coalesce({_FIELD_BYTES}L * array_size(`{field.name}`), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce({_FIELD_BYTES}L * octet_length(to_json(`{field.name}`)), 0)"
            )
    return " + ".join(size_exprs)


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. The scan stops as soon as the limit is exceeded."""
    return not df.select().offset(max_rows).take(1)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, allowing at least one partition per core.

    Each partition yields a partial sketch and one task merges them, so their number must not grow with the data.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, MAX_PARTIAL_SKETCHES)
    )
