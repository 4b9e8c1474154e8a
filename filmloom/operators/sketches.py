"""Mergeable sketches with two-level aggregation.

Every partition yields a partial sketch. For a large table, a single merge task would have to fetch and combine a
million of them. Instead, the first level merges each range of consecutive partitions and the second merges the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITIONS_PER_RUN = 1_000


@dataclass(frozen=True)
class Sketch:
    """Two SQL aggregates: ``build`` creates partial sketches, and ``answer`` merges them (``{0}``) into the result."""

    build: str
    answer: str


def aggregate_sketches(
    df: DataFrame, sketches: Mapping[str, Sketch], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the result of each named sketch per group, in one pass at the full parallelism of ``df``."""
    build_exprs = [
        F.expr(sketch.build).alias(name) for name, sketch in sketches.items()
    ]
    tagged_df = df.withColumn(
        "_run", F.expr(f"spark_partition_id() div {PARTITIONS_PER_RUN}")
    )
    partials_df = tagged_df.groupBy(*by, "_run").agg(*build_exprs).drop("_run")
    if not by:
        # Spark's merge fails in a task with no input sketches, so use one task and always include an empty sketch.
        partials_df = partials_df.union(df.limit(0).agg(*build_exprs)).repartition(1)
    return partials_df.groupBy(*by).agg(
        *[
            F.expr(s.answer.format(f"`{name}`")).alias(name)
            for name, s in sketches.items()
        ]
    )


def count(value: str = "*") -> Sketch:
    """Return a sketch for the exact count of all rows, or of rows where the expression ``value`` is not null."""
    return Sketch(f"count({value})", "coalesce(sum({0}), 0)")


def quantiles(value: str, probabilities: Sequence[float], size: int) -> Sketch:
    """Return a KLL sketch for an array of approximate quantiles, null if empty. Exact for up to ``size`` values."""
    merge_expr = f"kll_merge_agg_double({{0}}, {size})"
    ranks = f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})"
    result_expr = f"if(kll_sketch_get_n_double({merge_expr}) > 0, kll_sketch_get_quantile_double({merge_expr}, {ranks}), NULL)"
    return Sketch(f"kll_sketch_agg_double(double({value}), {size})", result_expr)


def distinct_count(value: str, precision: int) -> Sketch:
    """Return a HyperLogLog sketch that estimates the distinct non-null count using 2 ** ``precision`` registers."""
    # The sketch ignores empty strings, so hash the values first to have them counted.
    build_expr = (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {precision})"
    )
    # Union the sketch with itself so that the estimate depends only on the registers, not on input order.
    return Sketch(
        build_expr,
        "hll_sketch_estimate(hll_union(hll_union_agg({0}), hll_union_agg({0})))",
    )


def frequent_items(value: str, k: int, max_tracked: int) -> Sketch:
    """Return a sketch for an array of up to ``k`` frequent (item, count) pairs, tracking ``max_tracked`` items."""
    result_expr = (
        f"approx_top_k_estimate(approx_top_k_combine({{0}}, {max_tracked}), {k})"
    )
    return Sketch(f"approx_top_k_accumulate({value}, {max_tracked})", result_expr)
