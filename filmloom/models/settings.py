"""Hyperparameters for the random forest and gradient boosting learners."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from filmloom.features.splits import SEED

FOREST, BOOSTED, TUNED = MODEL_NAMES = ("forest", "boosted", "tuned")


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest with squared error loss.

    Each tree is fitted on a bootstrap sample, and all features are considered at each split.
    """

    trees: int = 300
    depth: int = 10
    min_leaf: int = 1
    seed: int = SEED

    learner: ClassVar[str] = "random_forest"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared error loss and the mean as the base prediction.

    ``row_share`` is the row subsampling rate per round. Spark's tree learner has no leaf regularization, and
    applies the ``feature_share`` subsampling rate per split rather than per tree.
    """

    rounds: int = 600
    learning_rate: float = 0.09
    depth: int = 6
    min_leaf: int = 1
    row_share: float = 0.94
    feature_share: float = 1.0
    seed: int = SEED

    learner: ClassVar[str] = "gradient_boosting"


Settings = ForestSettings | BoostingSettings
SETTINGS_BY_LEARNER = {
    settings_cls.learner: settings_cls
    for settings_cls in (ForestSettings, BoostingSettings)
}
