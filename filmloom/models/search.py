"""Coarse-to-fine hyperparameter search for gradient boosting."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession

from filmloom.concurrency import run_concurrently
from filmloom.errors import NoTrainingFilmsError
from filmloom.features.engineering import AS_OF_YEAR
from filmloom.features.splits import SEED, TrainingSet
from filmloom.models.settings import BoostingSettings
from filmloom.models.training import DesignMatrix, prefit_candidates
from filmloom.models.validation import fold_designs, fold_error
from filmloom.sources.tables import literal_table

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "phase int, trial int, rounds int, learning_rate double, depth int, min_leaf int, row_share double, "
    "feature_share double, l2 double, l1 double, cv_rmse double, is_best boolean"
)


@dataclass(frozen=True)
class SearchSettings:
    """The search budget. ``rounds_scale`` scales all tree counts; ``wave`` is the number of concurrent trials."""

    broad_trials: int = 80
    narrow_trials: int = 10
    rounds_scale: float = 1.0
    wave: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.broad_trials, self.narrow_trials, self.wave) < 1
            or self.rounds_scale <= 0
        ):
            raise ValueError(
                "A search needs at least one trial per phase and wave, and a positive scale."
            )


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter range: discrete if both bounds are integers, otherwise uniform or log-uniform."""

    low: float
    high: float
    logarithmic: bool = False

    def at(self, share: float) -> float:
        """Return the value at quantile ``share``, which must be in [0, 1)."""
        if isinstance(self.low, int) and isinstance(self.high, int):
            return self.low + int(share * (self.high - self.low + 1))
        if self.logarithmic:
            return self.low * (self.high / self.low) ** share
        return self.low + share * (self.high - self.low)


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its mean cross-validation RMSE, which is None if the trial was pruned."""

    phase: int
    number: int
    settings: BoostingSettings
    cv_rmse: float | None


def search(
    training: TrainingSet,
    budget: SearchSettings = SearchSettings(),
    as_of_year: int = AS_OF_YEAR,
) -> list[Trial]:
    """Run the coarse and fine phases on the same folds of the train split and return all trials."""
    folds = list(fold_designs(training, as_of_year).values())
    if not folds:
        raise NoTrainingFilmsError(
            "No film is left to train on: a search needs at least two train films."
        )
    rng = random.Random(budget.seed)
    coarse_trials = _run_phase(
        1,
        _sample_latin_hypercube(
            coarse_search_space(budget.rounds_scale), budget.broad_trials, rng
        ),
        folds,
        budget.wave,
    )
    fine_space = fine_search_space(
        get_best_trial(coarse_trials, 1).settings, budget.rounds_scale
    )
    return coarse_trials + _run_phase(
        2,
        _sample_latin_hypercube(fine_space, budget.narrow_trials, rng),
        folds,
        budget.wave,
    )


def get_best_trial(trials: Sequence[Trial], phase: int) -> Trial:
    """Return the completed trial with the lowest RMSE in ``phase``. Ties go to the earliest trial."""
    return min(
        (t for t in trials if t.phase == phase and t.cv_rmse is not None),
        key=lambda trial: trial.cv_rmse,
    )


def build_trial_log(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial. ``l2`` and ``l1`` are null because the learner has no leaf regularization."""
    rows = []
    for trial in trials:
        param_values = [getattr(trial.settings, name) for name in coarse_search_space()]
        is_best = trial is get_best_trial(trials, trial.phase)
        rows.append(
            (
                trial.phase,
                trial.number,
                *param_values,
                None,
                None,
                trial.cv_rmse,
                is_best,
            )
        )
    return literal_table(spark, rows, _LOG_SCHEMA)


def coarse_search_space(scale: float = 1.0) -> dict[str, ParamRange]:
    """Return the search space for the first phase."""
    return {
        "rounds": _integer_range(800 * scale, 2000 * scale),
        "learning_rate": ParamRange(0.01, 0.15, logarithmic=True),
        "depth": ParamRange(3, 10),
        "min_leaf": ParamRange(1, 10),
        "row_share": ParamRange(0.6, 1.0),
        "feature_share": ParamRange(0.6, 1.0),
    }


def fine_search_space(
    best: BoostingSettings, scale: float = 1.0
) -> dict[str, ParamRange]:
    """Return the search space for the second phase, narrowed around ``best``."""
    return {
        "rounds": _integer_range(
            max(500 * scale, best.rounds - 200 * scale), best.rounds + 200 * scale
        ),
        "learning_rate": ParamRange(
            0.7 * best.learning_rate, 1.3 * best.learning_rate, logarithmic=True
        ),
        "depth": ParamRange(max(2, best.depth - 2), min(12, best.depth + 2)),
        "min_leaf": ParamRange(max(1, best.min_leaf - 2), best.min_leaf + 2),
        "row_share": ParamRange(best.row_share - 0.1, min(1.0, best.row_share + 0.1)),
        "feature_share": ParamRange(
            best.feature_share - 0.1, min(1.0, best.feature_share + 0.1)
        ),
    }


def _integer_range(low: float, high: float) -> ParamRange:
    lower_bound = max(1, math.ceil(round(low, 6)))
    return ParamRange(lower_bound, max(lower_bound, math.floor(round(high, 6))))


def _sample_latin_hypercube(
    search_space: dict[str, ParamRange], num_trials: int, rng: random.Random
) -> list[BoostingSettings]:
    """Draw a Latin hypercube sample: divide each range into ``num_trials`` strata and sample each stratum once."""
    samples = [
        [
            param_range.at((stratum + rng.random()) / num_trials)
            for stratum in rng.sample(range(num_trials), num_trials)
        ]
        for param_range in search_space.values()
    ]
    return [
        BoostingSettings(**dict(zip(search_space, row, strict=True)))
        for row in zip(*samples, strict=True)
    ]


def _run_phase(
    phase: int,
    candidates: list[BoostingSettings],
    folds: list[DesignMatrix],
    batch_size: int,
) -> list[Trial]:
    """Evaluate candidates in batches with median pruning.

    Between folds, a candidate is pruned if its cumulative error exceeds the median of the completed trials
    over the same folds.
    """
    completed: dict[BoostingSettings, list[float]] = _compute_fold_errors(
        candidates[:batch_size], folds
    )
    for start in range(batch_size, len(candidates), batch_size):
        active = _compute_fold_errors(candidates[start : start + batch_size], folds[:1])
        for fold_index, fold in enumerate(folds[1:], 1):
            prune_threshold = median(
                sum(errors[:fold_index]) for errors in completed.values()
            )
            unpruned = [
                settings
                for settings, errors in active.items()
                if sum(errors) <= prune_threshold
            ]
            active = {
                settings: active[settings] + new_errors
                for settings, new_errors in _compute_fold_errors(
                    unpruned, [fold]
                ).items()
            }
        completed |= active
    trials = [
        Trial(
            phase,
            number,
            settings,
            fmean(completed[settings]) if settings in completed else None,
        )
        for number, settings in enumerate(candidates, 1)
    ]
    best_trial = get_best_trial(trials, phase)
    log.info(
        "Phase %d: best cross-validated RMSE %.4f with %s",
        phase,
        best_trial.cv_rmse,
        best_trial.settings,
    )
    return trials


def _compute_fold_errors(
    candidates: list[BoostingSettings], folds: list[DesignMatrix]
) -> dict[BoostingSettings, list[float]]:
    prefit_candidates(folds, candidates)
    jobs = [
        partial(fold_error, fold, settings)
        for settings, fold in product(candidates, folds)
    ]
    errors = iter(run_concurrently(folds[0].rows.sparkSession, jobs))
    return {settings: [next(errors) for _ in folds] for settings in candidates}
