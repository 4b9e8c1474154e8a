"""Summary statistics and correlations for the numeric film columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.aggregates import pearson
from filmloom.functions.bands import decade
from filmloom.functions.numbers import finite_or_null
from filmloom.operators.quantiles import exact_quantiles
from filmloom.operators.ranking import top_k
from filmloom.operators.reshape import melt
from filmloom.schema import NUMERIC_FIELDS
from filmloom.sources.tables import literal_table

SUMMARY_QUANTILES = {"q25": 0.25, "q50": 0.5, "q70": 0.7, "q75": 0.75}


def unpivot_numeric_columns(
    frame: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows, replacing non-finite values with null."""
    return melt(
        frame,
        {name: finite_or_null(F.col(name).cast("double")) for name in columns},
        "column_name",
        "value",
    )


def summarise_columns(
    frame: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quantiles for each column."""
    unpivoted_df = unpivot_numeric_columns(frame, columns)
    stats_df = unpivoted_df.groupBy("column_name").agg(
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sample_std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    return (
        literal_table(frame.sparkSession, zip(columns), "column_name string")
        .join(stats_df, "column_name", "left")
        .join(
            exact_quantiles(unpivoted_df, "value", SUMMARY_QUANTILES, ["column_name"]),
            "column_name",
            "left",
        )
        .fillna(0, ["present", "missing"])
        .select(
            "column_name",
            "present",
            "missing",
            "mean",
            "sample_std",
            "minimum",
            *SUMMARY_QUANTILES,
            "maximum",
        )
    )


def correlate(
    frame: DataFrame, pairs: Iterable[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair in a single scan, using rows where both values are non-null.

    In the output, ``pairs`` is the number of rows used and ``pair_no`` is the pair's index in the input.
    """
    pairs = list(pairs)
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    numeric_df = frame.select(
        *by,
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns],
    )
    stack_args = ", ".join(
        f"{index}, `{first}`, `{second}`" for index, (first, second) in enumerate(pairs)
    )
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    column_a, column_b = (F.get(F.lit(list(names)), "pair_no") for names in zip(*pairs))
    return (
        numeric_df.selectExpr(
            *by, f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)"
        )
        .groupBy(*by, "pair_no")
        .agg(F.count(x).alias("pairs"), pearson(x, y).alias("r"))
        .select(
            *by,
            "pair_no",
            column_a.alias("column_a"),
            column_b.alias("column_b"),
            "pairs",
            "r",
        )
    )


def compute_pairwise_correlations(
    frame: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Correlate each column with itself and every later column, for :func:`as_matrix` and :func:`strongest_pairs`."""
    return correlate(frame, combinations_with_replacement(columns, 2))


def as_matrix(pairs: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Return the full correlation matrix as one row per ordered column pair, including pairs with no data."""
    grid_rows = [
        (a, b, *sorted((a, b), key=columns.index))
        for a, b in product(columns, repeat=2)
    ]
    grid_df = literal_table(
        pairs.sparkSession,
        grid_rows,
        "down string, across string, column_a string, column_b string",
    )
    return grid_df.join(pairs, ["column_a", "column_b"], "left").select(
        F.col("down").alias("column_a"),
        F.col("across").alias("column_b"),
        F.zeroifnull("pairs").alias("pairs"),
        "r",
    )


def strongest_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` column pairs by absolute correlation, excluding self-correlations."""
    valid_df = pairs.filter(
        (F.col("column_a") != F.col("column_b")) & F.col("r").isNotNull()
    )
    return top_k(valid_df, k, _order_by_strength()).select(
        "place", "column_a", "column_b", F.abs("r").alias("strength")
    )


def correlations_with(
    frame: DataFrame, target: str, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Rank the other columns by absolute correlation with ``target``."""
    pairs = correlate(frame, [(name, target) for name in columns if name != target])
    ranked_df = top_k(
        pairs.filter(F.col("r").isNotNull()), len(columns), _order_by_strength()
    )
    return ranked_df.select(
        F.col("column_a").alias("column_name"), "place", "pairs", "r"
    )


def compute_correlations_by_decade(movies: DataFrame) -> DataFrame:
    """Compute correlations between numeric columns per release decade, excluding the release year."""
    year = F.col("released_year")
    with_decade_df = movies.filter(year.isNotNull()).withColumn("decade", decade(year))
    columns = [name for name in NUMERIC_FIELDS if name != "released_year"]
    return correlate(with_decade_df, combinations(columns, 2), ["decade"]).drop(
        "pair_no"
    )


def _order_by_strength() -> list[Column]:
    """Order by descending absolute correlation, rounded to ignore floating-point noise. Ties keep input order."""
    return [F.round(F.abs("r"), 12).desc(), F.col("pair_no")]
