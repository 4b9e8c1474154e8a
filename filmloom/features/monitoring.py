"""Measure data drift between training data and scoring requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.operators.counting import value_counts
from filmloom.operators.quantiles import values_at_ranks
from filmloom.operators.reshape import melt
from filmloom.schema import CATEGORY_FIELDS, MEASURE_FIELDS
from filmloom.sources.tables import literal_table

# Added to every bin count so that an empty bin does not make the PSI infinite.
_SMOOTHING = 0.5


def compute_population_stability(
    training_df: DataFrame, requests_df: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) for each numeric field.

    Values are assigned to ``num_bins`` quantile bins fitted on the training data, with an extra bin for nulls.
    """
    edges = _compute_bin_edges(training_df, num_bins)
    bin_cols = {
        name: _bin_index(F.col(name), edges.get(name, []), num_bins)
        for name in MEASURE_FIELDS
    }
    combined_df = training_df.select(
        *MEASURE_FIELDS, F.lit(True).alias("learned")
    ).unionByName(requests_df.select(*MEASURE_FIELDS, F.lit(False).alias("learned")))
    counts_df = (
        melt(combined_df, bin_cols, "field_name", "bin", keep=["learned"])
        .groupBy("field_name", "bin")
        .agg(
            F.count_if("learned").alias("training_films"),
            F.count_if(~F.col("learned")).alias("requests"),
        )
    )
    bin_keys = [
        (name, index) for name in MEASURE_FIELDS for index in range(num_bins + 1)
    ]
    all_bins_df = literal_table(
        training_df.sparkSession, bin_keys, "field_name string, bin int"
    )

    def smoothed_proportion(count_col: str) -> Column:
        smoothed_count = F.col(count_col) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("field_name")
        )

    p = smoothed_proportion("training_films")
    q = smoothed_proportion("requests")
    return (
        all_bins_df.join(counts_df, ["field_name", "bin"], "left")
        .fillna(0)
        .withColumn("psi", (q - p) * F.log(q / p))
        .groupBy("field_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("training_films", "requests", "psi")]
        )
    )


def unseen_values(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """For genre and each credit column, count requests whose value is absent from that column in ``training_df``."""
    training_counts_df = value_counts(training_df, CATEGORY_FIELDS).withColumnRenamed(
        "figure", "seen"
    )
    is_unseen = F.col("seen").isNull()
    counts_df = (
        value_counts(requests_df, CATEGORY_FIELDS)
        .join(training_counts_df, ["field_name", "subject"], "left")
        .groupBy("field_name")
        .agg(
            F.sum("figure").alias("given_values"),
            F.sum(F.when(is_unseen, F.col("figure"))).alias("unseen_values"),
            F.count_if(is_unseen).alias("distinct_unseen"),
        )
    )
    fields_df = literal_table(
        training_df.sparkSession, zip(CATEGORY_FIELDS), "field_name string"
    )
    unseen_share = F.try_divide("unseen_values", "given_values")
    return (
        fields_df.join(counts_df, "field_name", "left")
        .fillna(0)
        .withColumn("unseen_share", unseen_share)
    )


def _compute_bin_edges(training_df: DataFrame, num_bins: int) -> dict[str, list[float]]:
    """Return each field's quantile bin edges, taken at the one-based ranks ceil(k * n / num_bins)."""
    values_df = melt(
        training_df,
        {name: F.col(name).cast("double") for name in MEASURE_FIELDS},
        "field_name",
        "value",
    )
    ranks = {
        f"edge{k}": f"({k} * count - 1) div {num_bins}" for k in range(1, num_bins)
    }
    return dict(
        values_at_ranks(values_df, "value", ranks, ["field_name"])
        .select("field_name", F.array(*ranks))
        .collect()
    )


def _bin_index(value: Column, edges: list[float], null_bin: int) -> Column:
    bin_expr = F.when(value.isNull(), null_bin)
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(value <= edge, index)
    return bin_expr.otherwise(len(edges))
