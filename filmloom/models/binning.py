"""Compact binned training data for tree models: one byte per numeric feature, plus the genre slot, for each film."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from filmloom.features.engineering import SCALAR_FEATURES
from filmloom.models import histograms
from filmloom.models.histograms import BINS, Block
from filmloom.sources.workspace import shared_folder

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

# Monotonically non-decreasing log-scale binning that separates any two values differing by one part in 4,000.
_FINE_BIN_SQL = "coalesce(floor(4096 * signum(value) * (ln(abs(value)) + 746)), 0)"
# Doubles sum integers exactly up to 53 bits; two bits are reserved for films sampled more than once.
_SUM_BITS = 51


@dataclass(frozen=True)
class BinnedFilms:
    """Binned training data with one block per partition. Residuals are ``(rating - mean) / unit``."""

    blocks: RDD[Block]
    thresholds: list[list[float]]
    genre_slots: int
    films: int
    mean: float
    unit: float

    @classmethod
    def of(cls, df: DataFrame, genre_slots: int, num_partitions: int) -> BinnedFilms:
        """Bin ``df``, which must contain ``rating``, the feature columns and ``draw`` (the hash of the row key)."""
        num_films, min_rating, max_rating = df.agg(
            F.count("*"), F.min("rating"), F.max("rating")
        ).first()
        unit = math.ldexp(
            1, math.frexp(num_films * (max_rating - min_rating))[1] - _SUM_BITS
        )
        mean = (
            min_rating
            + df.agg(F.sum(F.floor((F.col("rating") - min_rating) / unit))).first()[0]
            / num_films
            * unit
        )
        thresholds = compute_split_thresholds(df)
        training_df = df.select(
            F.coalesce("genre_slot", F.lit(genre_slots)).alias("genre_slot"),
            "draw",
            ((F.col("rating") - mean) / unit).alias("residual"),
            *SCALAR_FEATURES,
        )
        shared_folder(df.sparkSession)
        blocks = _build_blocks(
            training_df.repartition(num_partitions, "draw"), thresholds
        ).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.checkpoint()
        blocks.count()
        return cls(blocks, thresholds, genre_slots, num_films, mean, unit)

    @cached_property
    def partitions(self) -> int:
        """The number of partitions in the block RDD."""
        return self.blocks.getNumPartitions()

    @property
    def features(self) -> int:
        """The length of a feature vector."""
        return len(self.thresholds) + self.genre_slots

    @property
    def stride(self) -> int:
        """The number of histogram cells per tree node."""
        return len(self.thresholds) * BINS + self.genre_slots + 1


def compute_split_thresholds(df: DataFrame) -> list[list[float]]:
    """Compute thresholds over all rows that split each numeric feature into at most ``BINS`` approximate quantile bins."""
    values = df.select(
        F.posexplode(F.array(*SCALAR_FEATURES).cast("array<double>")).alias(
            "feature", "value"
        )
    )
    fine_bins = values.groupBy("feature", F.expr(_FINE_BIN_SQL).alias("cell")).agg(
        F.count("*").alias("films"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    ordered_window = Window.partitionBy("feature").orderBy("cell")
    feature_window = Window.partitionBy("feature")
    mid_quantile = (F.sum("films").over(ordered_window) - F.col("films") / 2) / F.sum(
        "films"
    ).over(feature_window)
    bin_no = F.when(F.count("*").over(feature_window) <= BINS, F.col("cell")).otherwise(
        F.floor(BINS * mid_quantile)
    )
    candidate_splits = fine_bins.withColumn("bin_no", bin_no).select(
        "feature",
        (F.col("high") / 2 + F.lead("low").over(ordered_window) / 2).alias("threshold"),
        (F.lead("bin_no").over(ordered_window) > F.col("bin_no")).alias("ends_bin"),
    )
    splits = sorted(candidate_splits.filter("ends_bin").collect())
    return [
        [row.threshold for row in splits if row.feature == index]
        for index in range(len(SCALAR_FEATURES))
    ]


def _build_blocks(df: DataFrame, thresholds: list[list[float]]) -> RDD[Block]:
    dtypes = {"genres": np.int32, "hashes": np.uint64, "residuals": np.float64}
    names = [*dtypes, "bins"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [column.to_numpy() for column in batch.columns]
            bins = np.array(
                list(map(np.searchsorted, thresholds, arrays[len(dtypes) :])), np.uint8
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in (*arrays[: len(dtypes)], bins.T)], names
            )

    def concat_batches(batches: Iterable[Row]) -> Iterator[Block]:
        if buffers := dict(zip(names, map(b"".join, zip(*batches)))):
            bins = (
                np.frombuffer(buffers["bins"], np.uint8)
                .reshape(-1, len(thresholds))
                .T.copy()
            )
            yield {
                "bins": bins,
                **{
                    name: np.frombuffer(buffers[name], dtype)
                    for name, dtype in dtypes.items()
                },
            }

    return df.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in names)
    ).rdd.mapPartitions(concat_batches)
