"""Persisted running totals, updated incrementally by each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.sources.versions import VersionedTable

MAX_REWRITE_BYTES = 16 * 2**20


class RunningTotals:
    """A table of sums per key; every column other than the ``keys`` is summed.

    While the table is small, each batch rewrites it. Once it is large, partial sums are appended and compacted
    periodically, so the cost of a batch scales with the batch size rather than the table size.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = VersionedTable(spark, path)
        self.keys = list(keys)

    def add(self, deltas: DataFrame, tag: str) -> None:
        """Add ``deltas`` to the totals, unless the batch with this tag has already been committed."""
        versions = self.table.current()
        if not versions:
            self.table.replace(self._summed(deltas), tag)
        elif (
            self.table.size(versions[0]) <= MAX_REWRITE_BYTES
            or self.table.is_fragmented()
        ):
            self.table.replace(
                self._summed(self.table.read(versions).unionByName(deltas)), tag
            )
        else:
            self.table.append(self._summed(deltas), tag)

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        versions = self.table.current()
        df = self.table.read(versions)
        return df if len(versions) == 1 else self._summed(df)

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)
