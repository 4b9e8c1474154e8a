"""Model card metadata, used to select and validate a model without its training data."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from filmloom.errors import ModelNotFoundError
from filmloom.models.settings import SETTINGS_BY_LEARNER, Settings
from filmloom.sources.files import Location

CARD_FILE = "card.json"


@dataclass(frozen=True)
class HoldoutFigures:
    """A model's test-set metrics and its top features in descending order of importance."""

    test_films: int
    rmse: float
    mae: float
    r2: float | None
    top_features: list[str]
    top_importances: list[float]


@dataclass(frozen=True)
class ModelCard:
    """Training metadata for a model. ``cv_rmse`` is set only for models tuned by hyperparameter search.

    ``input_digest`` identifies the training set whose test split was held out from this model.
    """

    settings: Settings
    as_of_year: int
    fit_films: int
    cv_rmse: float | None = None
    input_digest: str | None = None
    holdout: HoldoutFigures | None = None

    def write(self, spark: SparkSession, version_path: str) -> None:
        """Write the card as JSON to the model version's directory."""
        card_json = json.dumps(
            {"learner": self.settings.learner, **asdict(self)}, indent=2
        )
        Location(spark, f"{version_path}/{CARD_FILE}").create(card_json)

    @classmethod
    def read(cls, spark: SparkSession, version_path: str) -> ModelCard:
        """Load a card saved by :meth:`write`."""
        try:
            fields = json.loads(
                Location(spark, f"{version_path}/{CARD_FILE}").read_text()
            )
            settings = SETTINGS_BY_LEARNER[fields.pop("learner")](
                **fields.pop("settings")
            )
            holdout = fields.pop("holdout")
            return cls(
                settings, holdout=holdout and HoldoutFigures(**holdout), **fields
            )
        except (Py4JJavaError, KeyError, TypeError, ValueError) as error:
            raise ModelNotFoundError(
                f"The model saved in {version_path} cannot be read; train it again."
            ) from error
