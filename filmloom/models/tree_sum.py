"""An array-backed tree ensemble that is broadcast once and scores rows in batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmloom.features.engineering import SCALAR_FEATURES
from filmloom.models import routes
from filmloom.models.binning import BinnedFilms
from filmloom.models.histograms import BINS, create_empty_leaves
from filmloom.models.routes import CompiledTree, compile_tree, predict_per_tree
from filmloom.models.spark_model import FITTED_NODE_DTYPE, read_trees, write_trees
from filmloom.schema import DOUBLE
from filmloom.sources.workspace import scratch_folder

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(routes)

# SQL expressions for the tree input columns. A genre without a slot maps to -1, which matches no slot.
TREE_INPUTS = (
    *(f"double({name}) AS {name}" for name in SCALAR_FEATURES),
    "double(nvl(genre_slot, -1)) AS genre_slot",
)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A weighted sum of ``trees`` over vectors of length ``features``: numeric features, then one-hot genres."""

    spark: SparkSession
    trees: list[np.ndarray]
    weights: list[float]
    features: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        binned: BinnedFilms,
        trees: Sequence[np.ndarray],
        weight: float,
    ) -> TreeEnsemble:
        """Build an ensemble that predicts the mean rating plus ``weight`` times each tree fitted on ``binned``."""
        base_tree = create_empty_leaves(1)
        base_tree["count"], base_tree["mean"] = binned.films, binned.mean / binned.unit
        thresholds = np.array(
            [
                [*values, *[0.0] * (BINS - len(values))]
                for values in (*binned.thresholds, [])
            ]
        )

        def to_fitted_nodes(tree: np.ndarray) -> np.ndarray:
            nodes = np.zeros(len(tree), FITTED_NODE_DTYPE)
            nodes["feature"], nodes["films"] = tree["feature"], tree["count"]
            nodes["left"], nodes["right"] = tree["left"], tree["left"] + (
                tree["left"] >= 0
            )
            nodes["bound"] = thresholds[
                np.minimum(tree["feature"], len(binned.thresholds)), tree["cut"]
            ]
            nodes["prediction"], nodes["gain"] = (
                tree["mean"] * binned.unit,
                tree["gain"] * binned.unit * binned.unit,
            )
            return nodes

        return cls(
            spark,
            list(map(to_fitted_nodes, [base_tree, *trees])),
            [1.0, *[float(weight)] * len(trees)],
            binned.features,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeEnsemble:
        """Load the ensemble saved in ``folder``."""
        return cls(spark, *read_trees(spark, folder))

    def save(self, folder: str) -> None:
        """Write the ensemble to a new folder in a format compatible with ``GBTRegressionModel.load``."""
        write_trees(self.spark, folder, self.trees, self.weights, self.features)

    @cached_property
    def spark_model(self) -> GBTRegressionModel:
        """The equivalent Spark ML model. Uses a temporary folder because Spark only bulk-loads trees from files."""
        with scratch_folder(self.spark) as folder:
            self.save(folder)
            return GBTRegressionModel.read().session(self.spark).load(folder)

    @cached_property
    def routes(self) -> Broadcast[list[CompiledTree]]:
        """The compiled trees, broadcast to executors for scoring."""
        weighted_trees = zip(self.trees, self.weights, strict=True)
        return self.spark.sparkContext.broadcast(
            [compile_tree(*pair, len(SCALAR_FEATURES)) for pair in weighted_trees]
        )

    def prediction(self, predicate: Column | None = None) -> Column:
        """Return a column that predicts the rating from the feature columns.

        Rows that do not match ``predicate`` are not scored and get null.
        """
        broadcast_trees = self.routes

        def predicted_rating(*columns):
            should_score = columns[0].fill_null(False).to_numpy(zero_copy_only=False)
            features = np.array(
                [column.to_numpy()[should_score] for column in columns[1:]]
            )
            ratings = np.zeros(len(should_score))
            ratings[should_score] = sum(
                predict_per_tree(broadcast_trees.value, features)
            )
            return pa.array(ratings, mask=~should_score)

        predict_udf = F.arrow_udf(predicted_rating, DOUBLE)
        return predict_udf(
            F.lit(True) if predicate is None else predicate, *map(F.expr, TREE_INPUTS)
        )

    def rmse_after_each_tree(self, labelled_df: DataFrame) -> list[float]:
        """Compute the staged RMSE after each tree in one pass. The input needs ``rating`` and the feature columns."""
        broadcast_trees = self.routes

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ratings, *features = (column.to_numpy() for column in batch.columns)
                staged_predictions = accumulate(
                    predict_per_tree(broadcast_trees.value, np.array(features))
                )
                sse = [
                    np.square(predicted - ratings).sum()
                    for predicted in staged_predictions
                ]
                row_counts = [len(ratings)] * len(sse)
                yield pa.record_batch(
                    {"tree": np.arange(len(sse)), "squares": sse, "films": row_counts}
                )

        sse_df = labelled_df.selectExpr("rating", *TREE_INPUTS).mapInArrow(
            sum_squared_errors, "tree long, squares double, films long"
        )
        rmse_df = sse_df.groupBy("tree").agg(F.sqrt(F.sum("squares") / F.sum("films")))
        return [error for _, error in sorted(rmse_df.collect())]

    def gain_shares(self) -> dict[int, float]:
        """Return the fraction of total split gain for each feature index used in a split."""
        splits = np.concatenate([tree[tree["left"] >= 0] for tree in self.trees])
        gains = np.bincount(splits["feature"], splits["gain"] * splits["films"])
        used_features = np.flatnonzero(gains)
        return dict(
            zip(
                used_features.tolist(),
                (gains[used_features] / gains.sum()).tolist(),
                strict=True,
            )
        )
