"""Top-k selection and row numbering, without shuffling a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmloom.sources.tables import literal_table
from filmloom.sources.workspace import pin

# ``monotonically_increasing_id`` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task keeps k rows; only the final k are ranked."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def add_row_numbers(
    df: DataFrame, output_col: str, start: int = 1, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, sorted by ``order`` if given.

    Rows are numbered within their partitions and materialised, so executor loss cannot change the numbering.
    Only one count per partition is collected, to compute each partition's starting offset.
    """
    ordered_df = df.orderBy(*order) if order else df
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = pin(
        ordered_df.withColumns({"_part": F.spark_partition_id(), "_position": position})
    )
    partition_counts = dict(sorted(indexed_df.groupBy("_part").count().collect()))
    offsets = zip(
        partition_counts, accumulate(partition_counts.values(), initial=start)
    )
    offsets_df = literal_table(df.sparkSession, offsets, "_part int, _first bigint")
    row_number = F.col("_first") + F.col("_position")
    return indexed_df.join(F.broadcast(offsets_df), "_part").select(
        row_number.alias(output_col), *df.columns
    )
