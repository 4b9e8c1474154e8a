"""A fitted model bundled with the artifacts needed for scoring, so inference never reads the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.concurrency import run_concurrently
from filmloom.errors import ModelNotFoundError
from filmloom.features.engineering import (
    SCALAR_FEATURES,
    build_film_features,
    get_genre_feature_names,
)
from filmloom.features.statistics import STATISTICS_SCHEMA, FeatureStatistics
from filmloom.models.card import ModelCard
from filmloom.models.tree_sum import TreeEnsemble
from filmloom.sources.tables import literal_table
from filmloom.sources.versions import Version, VersionedFolder

# Subfolders of a saved model, stored alongside its model card.
STATISTICS_FOLDER = "statistics"
ENSEMBLE_FOLDER = "ensemble"


@dataclass(frozen=True)
class RatingModel:
    """A tree ensemble with its feature statistics and model card. ``path`` is set only on loaded models."""

    tree_sum: TreeEnsemble
    statistics: FeatureStatistics
    card: ModelCard
    path: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to fit or load the model."""
        return self.statistics.table.sparkSession

    @property
    def trees(self) -> int:
        """The number of fitted trees, excluding the single-leaf base tree that predicts the mean."""
        return len(self.tree_sum.trees) - 1

    @property
    def ensemble(self) -> GBTRegressionModel:
        """The equivalent Spark ML model over feature vectors, built lazily."""
        return self.tree_sum.spark_model

    def save(self, folder: str, serve: bool = True) -> RatingModel:
        """Save the model as a new version in ``folder``, keeping earlier versions, and return the reloaded model.

        If ``serve`` is false, save it as a candidate: :meth:`load` returns the current serving version until the
        candidate is promoted.
        """
        return self.load_version(self.spark, self.write(folder, serve))

    def write(self, folder: str, serve: bool = True) -> str:
        """Like :meth:`save`, but return only the path of the new version."""
        spark = self.spark
        with VersionedFolder(spark, folder).new_version(full=serve) as version:
            self.card.write(spark, version.path)
            run_concurrently(
                spark,
                [
                    lambda: self.statistics.table.write.parquet(
                        f"{version.path}/{STATISTICS_FOLDER}"
                    ),
                    lambda: self.tree_sum.save(f"{version.path}/{ENSEMBLE_FOLDER}"),
                ],
            )
        return version.path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingModel:
        """Load the current serving version from ``folder``."""
        return cls.load_version(spark, get_serving_version(spark, folder).path)

    @classmethod
    def load_version(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the model version stored at ``path``."""
        card = ModelCard.read(spark, path)
        statistics_df = spark.read.schema(STATISTICS_SCHEMA).parquet(
            f"{path}/{STATISTICS_FOLDER}"
        )
        ensemble, statistics = run_concurrently(
            spark,
            [
                lambda: TreeEnsemble.load(spark, f"{path}/{ENSEMBLE_FOLDER}"),
                lambda: FeatureStatistics.from_table(statistics_df),
            ],
        )
        return cls(ensemble, statistics, card, path)

    def importances(self) -> DataFrame:
        """Return each ``feature_name`` with its ``importance``, defined as its fraction of the total split gain."""
        spark = self.spark
        gains = self.tree_sum.gain_shares()
        genre_offset = len(SCALAR_FEATURES)
        scalar_rows = [
            (name, gains.get(index, 0.0)) for index, name in enumerate(SCALAR_FEATURES)
        ]
        genre_rows = [
            (index - genre_offset, gain)
            for index, gain in gains.items()
            if index >= genre_offset
        ]
        genre_df = get_genre_feature_names(self.statistics).join(
            literal_table(spark, genre_rows, "genre_slot int, importance double"),
            "genre_slot",
            "left",
        )
        scalar_df = literal_table(
            spark, scalar_rows, "feature_name string, importance double"
        )
        return scalar_df.unionByName(genre_df.drop("genre_slot").fillna(0.0))


def get_serving_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest version in ``folder`` that is marked for serving."""
    versions = VersionedFolder(spark, folder).current()
    if not versions:
        raise ModelNotFoundError(f"No saved model in {folder}; train one first.")
    return versions[0]


def promote_candidate(spark: SparkSession, folder: str) -> RatingModel:
    """Promote the latest candidate in ``folder`` by saving it as a new serving version."""
    candidates = VersionedFolder(spark, folder).current()[1:]
    if not candidates:
        raise ModelNotFoundError(
            f"No candidate is waiting in {folder}; retrain the model first."
        )
    return RatingModel.load_version(spark, candidates[-1].path).save(folder)


def load_models(
    spark: SparkSession, folders: Mapping[str, str]
) -> dict[str, RatingModel]:
    """Load each named model from its folder."""
    models = run_concurrently(
        spark, [partial(RatingModel.load, spark, folder) for folder in folders.values()]
    )
    return dict(zip(folders, models, strict=True))


def predict(
    films_df: DataFrame,
    models: Mapping[str, RatingModel],
    keep: Sequence[str],
    filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Score cleaned films and return the ``keep`` columns plus one prediction column per key in ``models``.

    Features are computed once for models fitted on the same data. A model with a predicate in ``filters``
    scores only the matching rows and returns null for the rest.
    """
    model_groups: dict[tuple[int, int], dict[str, RatingModel]] = {}
    for name, model in models.items():
        model_groups.setdefault((model.statistics.digest, model.card.as_of_year), {})[
            name
        ] = model
    predicates = {**dict.fromkeys(models, F.lit(True)), **(filters or {})}
    *leading_groups, last_group = model_groups.values()
    for group in leading_groups:
        films_df = _predict_with_models(films_df, group, films_df.columns, predicates)
    return _predict_with_models(
        films_df, last_group, [*keep, *chain(*leading_groups)], predicates
    ).select(*keep, *models)


def _predict_with_models(
    films_df: DataFrame,
    models: Mapping[str, RatingModel],
    keep: Sequence[str],
    predicates: Mapping[str, Column],
) -> DataFrame:
    """Score films with models that share the same features.

    The ``keep`` columns are packed into a struct because some features have the same name as their source column.
    """
    first_model = next(iter(models.values()))
    predicate_struct = F.struct(*[predicates[name].alias(name) for name in models])
    packed_df = films_df.withColumns(
        {"_kept": F.struct(*keep), "_wanted": predicate_struct}
    )
    features_df = build_film_features(
        packed_df,
        first_model.statistics,
        ["_kept", "_wanted"],
        first_model.card.as_of_year,
    )
    prediction_cols = [
        model.tree_sum.prediction(F.col("_wanted")[name]).alias(name)
        for name, model in models.items()
    ]
    return features_df.select("_kept.*", *prediction_cols)
