"""Model training on labelled films."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.errors import NoTrainingFilmsError
from filmloom.features.engineering import (
    AS_OF_YEAR,
    FEATURE_TYPES,
    build_film_features,
    with_feature_vector,
)
from filmloom.features.splits import TrainingSet, subset
from filmloom.features.statistics import FeatureStatistics
from filmloom.models.binning import BinnedFilms
from filmloom.models.card import ModelCard
from filmloom.models.ensembles import fit_ensembles_jointly, fit_ensemble
from filmloom.models.rating_model import RatingModel, predict
from filmloom.models.settings import BoostingSettings, Settings
from filmloom.models.tree_sum import TreeEnsemble
from filmloom.sources.workspace import stage

# Binned data uses under two bytes per cell (one feature of one row), so a partition takes at most 64 MB.
_MAX_PARTITION_CELLS = 32 * 2**20
# Task startup overhead, expressed as the approximate number of cells a task could process in that time.
_TASK_START_CELLS = 2**18


@dataclass(frozen=True)
class DesignMatrix:
    """Labelled feature columns and vectors with their feature statistics, reusable across fits.

    Models are fitted on ``binned``, the binned form of ``rows``. The ``held_out`` rows are used only for
    evaluation. ``grown`` caches the ensembles from :func:`prefit_candidates` until :meth:`fit` consumes them.
    """

    rows: DataFrame
    held_out: DataFrame
    statistics: FeatureStatistics
    as_of_year: int
    binned: BinnedFilms | None = None
    grown: dict[Settings, TreeEnsemble] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @classmethod
    def of(
        cls,
        films_df: DataFrame,
        as_of_year: int = AS_OF_YEAR,
        hold_out: Column | None = None,
        key: tuple[str, ...] = ("row_id",),
        side_by_side: int = 1,
    ) -> DesignMatrix:
        """Build a design matrix, excluding held-out rows from the feature statistics. ``key`` identifies a film.

        Rows are sampled by a hash of their key, which makes a fit independent of input order, file layout and
        cluster size. ``side_by_side`` is the number of design matrices that will share the cores during fitting.
        """
        flagged_df = films_df.withColumn(
            "held_out", F.lit(False) if hold_out is None else hold_out
        )
        statistics = FeatureStatistics.fit(flagged_df.filter("NOT held_out"))
        if statistics.films == 0:
            raise NoTrainingFilmsError(
                "No film is left to train on: at least two complete, rated records are needed."
            )
        hashed_df = flagged_df.withColumn("draw", F.xxhash64(*key))
        features_df = stage(
            build_film_features(
                hashed_df, statistics, [*key, "draw", "held_out", "rating"], as_of_year
            )
        )
        num_cores = math.ceil(
            films_df.sparkSession.sparkContext.defaultParallelism / side_by_side
        )
        num_partitions = partitions_for(
            statistics.films * len(FEATURE_TYPES), num_cores
        )
        binned = BinnedFilms.of(
            features_df.filter("NOT held_out"), statistics.genre_slots, num_partitions
        )
        vectors_df = with_feature_vector(features_df, statistics).select(
            *key, "held_out", "rating", *FEATURE_TYPES, "features"
        )
        return cls(
            vectors_df.filter("NOT held_out"),
            vectors_df.filter("held_out"),
            statistics,
            as_of_year,
            binned,
        )

    def fit(self, settings: Settings, cv_rmse: float | None = None) -> RatingModel:
        """Fit a model with ``settings``, using a prefitted ensemble if one is available."""
        card = ModelCard(settings, self.as_of_year, self.statistics.films, cv_rmse)
        ensemble = self.grown.pop(settings, None) or fit_ensemble(
            self.rows.sparkSession, self.binned, settings
        )
        return RatingModel(ensemble, self.statistics, card)


def prefit_candidates(
    designs: Sequence[DesignMatrix], candidates: Sequence[BoostingSettings]
) -> None:
    """Fit all candidates on all design matrices in shared passes over the data, caching each for its next ``fit``.

    Single-partition matrices are skipped because fitting them does not require a pass per tree level.
    """
    distributed_designs = [
        design for design in designs if design.binned and design.binned.partitions > 1
    ]
    if distributed_designs and candidates:
        results = fit_ensembles_jointly(
            distributed_designs[0].rows.sparkSession,
            [design.binned for design in distributed_designs],
            candidates,
        )
        for design, ensembles in zip(distributed_designs, results, strict=True):
            design.grown.update(ensembles)


def training_predictions(training: TrainingSet, model: RatingModel) -> DataFrame:
    """Return the subset, actual rating and predicted rating of every film in the training set."""
    return predict(
        training.films.select("*", subset()),
        {"prediction": model},
        keep=["row_id", "subset", "rating"],
    )


def partitions_for(num_cells: int, num_cores: float = math.inf) -> int:
    """Return a partition count that balances task startup overhead against work per task, within the memory limit.

    The count exceeds ``num_cores`` only when the memory limit requires it, since extra tasks queue on every pass.
    """
    return max(
        min(math.ceil(math.sqrt(num_cells / _TASK_START_CELLS)), num_cores),
        math.ceil(num_cells / _MAX_PARTITION_CELLS),
    )
