"""DataFrame reshaping operations that require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    values: Mapping[str, Column] | Iterable[str],
    var_name: str,
    value_name: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unpivot columns into (``var_name``, ``value_name``) rows, so that one aggregation can cover all of them."""
    columns = (
        values
        if isinstance(values, Mapping)
        else {column: F.col(column) for column in values}
    )
    stack_args = [
        arg for label, column in columns.items() for arg in (F.lit(label), column)
    ]
    return df.select(
        *keep, F.stack(F.lit(len(columns)), *stack_args).alias(var_name, value_name)
    )


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed down into the expressions of ``df``.

    Catalyst inlines an expression into every filter that references it. Passing the row through a generator
    prevents this, so expensive parsing runs once per row regardless of how many predicates follow.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
