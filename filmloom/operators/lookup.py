"""Joins against lookup tables of unknown size, on potentially skewed join keys."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.operators.sizing import coalesce_for_sketching, row_size_expr
from filmloom.sources.workspace import pin

BROADCAST_SETTING = "spark.filmloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

MAX_HOT_KEYS = 2_000
# Hot keys are salted into buckets of at most this fraction of a partition, to keep partitions balanced.
_SLICE_OF_PARTITION = 1 / 128
_MIN_SLICE_ROWS = 10
_PUSHED_RANGES = 32


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table and an upper bound on its size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialise ``df`` and measure its size."""
        return cls.of_stored(pin(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> Lookup:
        """Measure a table that is cheap to rescan, without materialising it."""
        return cls(df, df.selectExpr(f"sum({row_size_expr(df)})").first()[0] or 0)

    @classmethod
    def large(cls, df: DataFrame) -> Lookup:
        """Wrap a stored table that grows with the data and is therefore never measured or broadcast."""
        return cls(df, sys.maxsize)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if small. Sufficient for join keys without skew, such as ids."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_hot_keys(df: DataFrame, *join_keys: Sequence[str]) -> list[dict[int, int]]:
    """For each join key, map the hashes of its most frequent values to their salt bucket counts.

    All keys are sketched in one pass with bounded memory.
    """
    sketch_exprs = [
        f"approx_top_k(xxhash64({', '.join(key_cols)}), {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS}) AS key{index}"
        for index, key_cols in enumerate(join_keys)
    ]
    row_count, *top_items = (
        coalesce_for_sketching(df).selectExpr("count(*)", *sketch_exprs).first()
    )
    bucket_rows = max(
        _MIN_SLICE_ROWS,
        row_count / _get_shuffle_partitions(df.sparkSession) * _SLICE_OF_PARTITION,
    )
    return [
        {
            item: math.ceil(count / bucket_rows)
            for item, count in items
            if count > bucket_rows
        }
        for items in top_items
    ]


def join_lookup(
    df: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup`` (inner, left, left_semi or left_anti). Join key types must match.

    A small lookup is broadcast. A large one uses a shuffle join in which each hot key is salted in proportion
    to its row count, and only those keys' lookup rows are replicated. Detecting hot keys takes an extra pass
    over ``df``, unless ``hot`` supplies them in the format used by :func:`find_hot_keys`.
    """
    if lookup.is_small:
        return df.join(F.broadcast(lookup.rows), list(on), how)
    num_buckets = _salt_bucket_count(
        on, find_hot_keys(df, on)[0] if hot is None else hot
    )
    # Salt on row content and partition id: unlike a random salt, both are stable across task retries.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_buckets)
    )
    replicated_df = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def filter_by_ids(df: DataFrame, ids: Lookup) -> DataFrame:
    """Filter a stored table to the rows whose integer id is in ``ids``, a single-column lookup.

    The ids are pushed down to the scan as a few range predicates. If the table's files are sorted by id, this
    enables data skipping, so a small batch reads only a small part of a large table.
    """
    [key] = ids.rows.columns
    min_id, max_id = ids.rows.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return df.limit(0)
    range_bucket = F.shiftright(key, ((max_id - min_id) // _PUSHED_RANGES).bit_length())
    id_ranges = ids.rows.groupBy(range_bucket).agg(F.min(key), F.max(key)).collect()
    pruned_df = df.filter(
        " OR ".join(
            f"{key} >= {lower} AND {key} <= {upper}"
            for _, lower, upper in sorted(id_ranges)
        )
    )
    return pruned_df.join(ids.hinted(), key, "left_semi")


def _salt_bucket_count(key: Sequence[str], hot: Mapping[int, int]) -> Column:
    """Return the salt bucket count for a row's key. The ``IN`` check skips the map lookup for non-hot keys."""
    if not hot:
        return F.lit(1)
    hash_expr = f"xxhash64({', '.join(key)})"
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    map_entries = ", ".join(
        f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in hot.items()
    )
    return F.expr(
        f"CASE WHEN {hash_expr} IN ({hot_hashes}) THEN map({map_entries})[{hash_expr}] ELSE 1 END"
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
