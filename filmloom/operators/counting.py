"""Counts over fixed label grids and histogram bins, and frequency encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.operators.lookup import Lookup, find_hot_keys, join_lookup
from filmloom.operators.reshape import melt
from filmloom.operators.sizing import row_size_expr
from filmloom.sources.tables import literal_table
from filmloom.sources.workspace import pin


def cross_count(
    df: DataFrame, labels: Mapping[str, Sequence[str]], count_col: str
) -> DataFrame:
    """Count the rows for every combination of the given labels, filling missing combinations with zero."""
    schema = ", ".join(f"{column} string" for column in labels)
    grid_df = literal_table(df.sparkSession, product(*labels.values()), schema)
    counts_df = df.groupBy(*labels).agg(F.count("*").alias(count_col))
    return grid_df.join(counts_df, list(labels), "left").fillna(0, [count_col])


def integer_histogram(
    df: DataFrame, value: Column, num_bins: int, count_col: str
) -> DataFrame:
    """Count integers in ``num_bins`` equal-width bins from min to max; empty if there are no non-null values.

    The input is scanned once to count each distinct value, and bins are assigned using integer arithmetic.
    """
    counts_df = pin(
        df.filter(value.isNotNull()).groupBy(value.cast("long").alias("value")).count()
    )
    min_value, max_value = counts_df.agg(F.min("value"), F.max("value")).first()
    bins_df = df.sparkSession.range(
        0, 0 if min_value is None else num_bins, numPartitions=1
    ).toDF("bin_no")
    min_value, value_range = (
        (0, 0) if min_value is None else (min_value, max_value - min_value)
    )
    bin_expr = F.expr(
        f"least({num_bins} * (value - {min_value}) div {value_range or 1}, {num_bins - 1})"
    )
    bin_counts_df = counts_df.groupBy(bin_expr.alias("bin_no")).agg(
        F.sum("count").alias(count_col)
    )
    bin_no = F.col("bin_no")
    return bins_df.join(bin_counts_df, "bin_no", "left").select(
        bin_no.cast("int"),
        (min_value + bin_no * value_range / num_bins).alias("bin_from"),
        (min_value + (bin_no + 1) * value_range / num_bins).alias("bin_to"),
        F.zeroifnull(count_col).alias(count_col),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column, returning (``field_name``, ``subject``, ``figure``) rows."""
    values_df = melt(df, columns, "field_name", "subject").filter(
        F.col("subject").isNotNull()
    )
    return values_df.groupBy("field_name", "subject").agg(F.count("*").alias("figure"))


def encode(
    df: DataFrame, encodings: Lookup, output_cols: Mapping[str, str]
) -> DataFrame:
    """Replace each input column in ``output_cols`` with its encoded output column; unmatched values become null.

    ``encodings`` has the same columns as the result of :func:`value_counts`. The joins shuffle only if both sides
    are large. Each string column is dropped after its lookup, so rows get narrower with every join.
    """
    if not encodings.is_small:
        df = pin(df)
        used_keys = Lookup.of_stored(
            melt(df, list(output_cols), "field_name", "subject")
        )
        if used_keys.is_small:
            encodings = Lookup.of(
                encodings.rows.join(
                    used_keys.hinted(), ["field_name", "subject"], "left_semi"
                )
            )
    if encodings.is_small:
        return _encode_by_broadcast(df, encodings, output_cols)
    lookups = _split_lookup_by_field(encodings, output_cols)
    large_cols = [column for column, lookup in lookups.items() if not lookup.is_small]
    hot_keys = (
        dict(
            zip(
                large_cols,
                find_hot_keys(df, *[[column] for column in large_cols]),
                strict=True,
            )
        )
        if large_cols
        else {}
    )
    for column, lookup in lookups.items():
        df = join_lookup(df, lookup, [column], "left", hot_keys.get(column)).drop(
            column
        )
    return df


def _encode_by_broadcast(
    df: DataFrame, encodings: Lookup, output_cols: Mapping[str, str]
) -> DataFrame:
    """Join every column to one lookup keyed by field and value, so Spark reads and broadcasts it only once."""
    lookup_df = encodings.rows.selectExpr("concat(field_name, ':', subject)", "figure")
    for column, output_col in output_cols.items():
        keyed_df = df.withColumn("_code", F.expr(f"concat('{column}:', {column})"))
        df = join_lookup(
            keyed_df,
            Lookup(lookup_df.toDF("_code", output_col), encodings.size),
            ["_code"],
        ).drop("_code", column)
    return df


def _split_lookup_by_field(
    encodings: Lookup, output_cols: Mapping[str, str]
) -> dict[str, Lookup]:
    """Split a large lookup into one per column and measure each, since some may be small enough to broadcast.

    Broadcast lookups are all in memory at once, so each reported size includes the sizes of the smaller ones.
    """
    field_sizes = dict(
        encodings.rows.groupBy("field_name")
        .agg(F.expr(f"sum({row_size_expr(encodings.rows)})"))
        .collect()
    )
    cols_by_size = sorted(
        (column for column in output_cols if column in field_sizes), key=field_sizes.get
    )
    cumulative_sizes = dict(
        zip(cols_by_size, accumulate(map(field_sizes.get, cols_by_size)), strict=True)
    )
    return {
        column: Lookup(
            encodings.rows.filter(F.col("field_name") == column)
            .select("subject", "figure")
            .toDF(column, output_col),
            cumulative_sizes.get(column, 0),
        )
        for column, output_col in output_cols.items()
    }
