"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Here the values are first counted
in narrow log-scale histogram buckets (cells), which reduces the data before the shuffle. Cumulative counts
identify the cells that contain the target ranks. Those cells are split while they are oversized, and only the
values in the final, small cells are sorted. Most inputs take two scans; each further scan narrows a cell 4096-fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.functions.numbers import finite_or_null
from filmloom.operators.lookup import Lookup, join_lookup
from filmloom.operators.reshape import melt
from filmloom.operators.sizing import has_at_most_rows, row_size_expr
from filmloom.sources.workspace import pin

# A cell with more values than this is split again instead of sorted.
MAX_CELL_ROWS = 100_000
# Bucketing would barely reduce an input this small, so each distinct value gets its own cell from the start.
SMALL_INPUT_ROWS = 10_000

# Monotonically non-decreasing in the value. Maps all doubles to fewer than 100,000 cells, since the logarithm
# of the smallest positive double is about -745.
_LOG_CELL_EXPR = (
    "coalesce(floor(32 * signum(_value) * (ln(abs(double(_value))) + 746)), 0)"
)
_SUBCELL_EXPR = "floor(4096 * try_divide(_value - _low, _high - _low))"
_CELL_AGGREGATES = ("count(*) AS _rows", "min(_value) AS _low", "max(_value) AS _high")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    min_count: int = 1,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Compute quantiles of the finite values in ``value_col``, interpolated linearly at position p * (n - 1).

    Returns one row per group with at least ``min_count`` values: the ``by`` columns, ``count``, one column
    per name in ``probabilities``, and the totals of ``sums``, which are aggregated in the first scan. Group
    keys must not be null. ``df`` is scanned several times, so materialise it first if it is expensive to compute.
    """
    ranks, quantile_exprs = {}, []
    for name, p in probabilities.items():
        # Use decimal arithmetic so that integer positions are not affected by floating-point error.
        position = f"((count - 1) * {p}BD)"
        ranks |= {
            f"_below_{name}": f"floor{position}",
            f"_above_{name}": f"ceil{position}",
        }
        lower = f"double(_below_{name})"
        upper = f"double(_above_{name})"
        quantile_exprs.append(
            f"{lower} + double({position} % 1) * ({upper} - {lower}) AS {name}"
        )
    bounds_df = values_at_ranks(
        df, value_col, ranks, by, sums, min_count, max_cell_rows
    )
    return bounds_df.selectExpr(*by, "count", *quantile_exprs, *(sums or {}))


def column_quantiles(
    df: DataFrame, probabilities: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute one exact quantile per named column using shared scans; None for a column with no finite values."""
    values_df = melt(
        df,
        {name: F.col(name).cast("double") for name in probabilities},
        "column_name",
        "value",
    )
    aliases = {
        p: f"q{index}" for index, p in enumerate(sorted(set(probabilities.values())))
    }
    rows = exact_quantiles(
        values_df, "value", {alias: p for p, alias in aliases.items()}, ["column_name"]
    ).collect()
    quantiles = {
        row.column_name: row[aliases[probabilities[row.column_name]]] for row in rows
    }
    return {name: quantiles.get(name) for name in probabilities}


def values_at_ranks(
    df: DataFrame,
    value_col: str,
    ranks: Mapping[str, str],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    min_count: int = 1,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return the values at zero-based ``ranks`` among each group's sorted finite values; null if out of range.

    Each rank is a SQL expression over ``count``, the number of values in the group. See :func:`exact_quantiles`.
    """
    sum_cols = [column.alias(name) for name, column in (sums or {}).items()]
    total_cols = ["count", *(sums or {})]
    values_df = df.select(
        *by, finite_or_null(value_col).alias("_value"), *sum_cols
    ).filter("_value IS NOT NULL")
    rank_predicates = {
        name: f"({rank}) BETWEEN _before AND _before + _rows - 1"
        for name, rank in ranks.items()
    }

    is_resolved = has_at_most_rows(values_df, min(SMALL_INPUT_ROWS, max_cell_rows))
    values_df = values_df.withColumn(
        "_cell", F.expr("_value" if is_resolved else _LOG_CELL_EXPR)
    )
    cells_df = _build_initial_cells(values_df, by, total_cols[1:]).filter(
        f"count >= {min_count}"
    )
    while not is_resolved:
        targets_df = pin(cells_df.filter(" OR ".join(rank_predicates.values())))
        needs_split_expr = f"bool_or(_rows > {max_cell_rows} AND _low < _high)"
        size, needs_split = targets_df.selectExpr(
            f"sum({row_size_expr(targets_df)})", needs_split_expr
        ).first()
        matched_df = join_lookup(
            values_df.select(*by, "_cell", "_value"),
            Lookup(targets_df, size or 0),
            [*by, "_cell"],
            "inner",
        )
        in_range_df = matched_df.filter("_value BETWEEN _low AND _high")
        cells_df = _split_cells(
            in_range_df, by, total_cols, _SUBCELL_EXPR if needs_split else "_value"
        )
        is_resolved = not needs_split
    rank_aggs = [
        F.expr(f"max(_low) FILTER (WHERE {predicate}) AS {name}")
        for name, predicate in rank_predicates.items()
    ]
    return cells_df.groupBy(*by, *total_cols).agg(*rank_aggs)


def _build_initial_cells(
    df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each non-empty cell with its bounds, the count of preceding values, and its group's totals."""
    running_window = Window.partitionBy(*by).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells_df = df.groupBy(*by, "_cell").agg(
        *map(F.expr, _CELL_AGGREGATES), *[F.sum(name).alias(name) for name in sum_cols]
    )
    return cells_df.withColumns(
        {
            "_before": F.sum("_rows").over(running_window) - F.col("_rows"),
            "count": F.sum("_rows").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sum_cols},
        }
    )


def _split_cells(
    df: DataFrame, by: Sequence[str], total_cols: Sequence[str], subcell_expr: str
) -> DataFrame:
    """Aggregate each cell's values into subcells. ``subcell_expr`` must be non-decreasing in the value."""
    subcells_df = df.groupBy(
        *by, "_cell", "_before", *total_cols, F.expr(f"{subcell_expr} AS _part")
    ).agg(*map(F.expr, _CELL_AGGREGATES))
    if by:
        # Only a few target cells remain per group, and all downstream steps can reuse this partitioning.
        subcells_df = subcells_df.repartition(*by)
    running_count = F.sum("_rows").over(
        Window.partitionBy(*by, "_before").orderBy("_part")
    )
    return subcells_df.withColumn(
        "_before", running_count + F.expr("_before - _rows")
    ).drop("_part")
