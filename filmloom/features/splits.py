"""Deterministic hold-out split and cross-validation folds with exact sizes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.features.selection import select_films_for_fitting, rated
from filmloom.operators.quantiles import values_at_ranks

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5


@dataclass(frozen=True)
class TrainingSet:
    """Labelled films with a ``fold`` column that is 1-based for training rows and null for test rows."""

    films: DataFrame
    test_size: int
    fold_sizes: tuple[int, ...]

    @classmethod
    def from_raw(cls, raw_df: DataFrame) -> TrainingSet:
        """Select, clean and split raw records. Shared by all training and evaluation jobs."""
        return cls.divide(rated(select_films_for_fitting(raw_df)))

    @classmethod
    def divide(
        cls,
        films: DataFrame,
        test_fraction: float = TEST_FRACTION,
        folds: int = NUM_FOLDS,
        seed: int = SEED,
    ) -> TrainingSet:
        """Split ``films`` into a test set and folds by ranges of a seeded hash of the unique ``row_id``.

        The hash is one-to-one on 64-bit ids, so there are no ties. Only the boundary hashes are looked up,
        which avoids sorting or shuffling the films themselves.
        """
        row_hash = F.xxhash64(F.lit(seed), F.col("row_id").cast("long"))
        starts = _build_fold_start_exprs(test_fraction, folds)
        names = [f"cut{index}" for index in range(folds)]
        cutoffs_df = values_at_ranks(
            films.select(row_hash.alias("draw")),
            "draw",
            dict(zip(names, starts, strict=True)),
        )
        rows = cutoffs_df.select(
            F.array(*names), F.array(*map(F.expr, starts), "count")
        ).collect()
        cutoffs, offsets = rows[0] if rows else ([], [0] * (folds + 1))
        fold_number = sum(
            (
                (row_hash >= cutoff).cast("int")
                for cutoff in cutoffs
                if cutoff is not None
            ),
            F.lit(0),
        )
        sizes = tuple(end - start for start, end in pairwise(offsets))
        return cls(
            films.withColumn("fold", F.nullifzero(fold_number)), offsets[0], sizes
        )

    @property
    def train(self) -> DataFrame:
        """The films used for model training."""
        return self.films.filter(F.col("fold").isNotNull())

    @property
    def test(self) -> DataFrame:
        """The held-out films, used only for evaluation."""
        return self.films.filter(F.col("fold").isNull())

    @property
    def train_size(self) -> int:
        """The number of training films."""
        return sum(self.fold_sizes)

    @cached_property
    def digest(self) -> str:
        """An order-independent checksum of the films and their fold assignments."""
        hash_sum = F.sum(
            F.xxhash64(F.to_json(F.struct(*sorted(self.films.columns)))).cast(
                "decimal(38,0)"
            )
        )
        return f"{int(self.films.agg(hash_sum).first()[0] or 0) % 2**64:016x}"

    def holdout_table(self) -> DataFrame:
        """Return each film's train/test assignment, along with the sizes of both subsets."""
        sizes = {"train_films": self.train_size, "test_films": self.test_size}
        size_columns = [
            F.lit(size).cast("long").alias(name) for name, size in sizes.items()
        ]
        return self.films.select("row_id", subset(), *size_columns)

    def fold_table(self) -> DataFrame:
        """Return each film's fold assignment, along with the sizes of all folds."""
        sizes = F.lit(list(self.fold_sizes)).cast("array<bigint>")
        return self.films.select("row_id", "fold", sizes.alias("fold_sizes"))


def subset() -> Column:
    """Derive the ``subset`` column ('train' or 'test') from a training set's ``fold`` column."""
    return F.when(F.col("fold").isNull(), "test").otherwise("train").alias("subset")


def _build_fold_start_exprs(test_fraction: float, folds: int) -> list[str]:
    """Build a SQL expression for each fold's start rank. Remainder rows go to the first folds, one per fold."""
    n_test = f"bigint(ceil(count * {test_fraction}BD))"
    n_train = f"(count - {n_test})"
    return [
        f"{n_test} + {i} * ({n_train} div {folds}) + least({i}, {n_train} % {folds})"
        for i in range(folds)
    ]
