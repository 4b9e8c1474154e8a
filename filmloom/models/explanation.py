"""Shapley feature attributions for predicted ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmloom.features.engineering import SCALAR_FEATURES, build_film_features
from filmloom.models import shapley
from filmloom.models.rating_model import ENSEMBLE_FOLDER, RatingModel
from filmloom.models.routes import predict_per_tree
from filmloom.models.shapley import (
    Condition,
    Leaf,
    compute_contributions,
    build_shapley_tables,
)
from filmloom.models.tree_sum import TREE_INPUTS
from filmloom.schema import DOUBLE, build_schema

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(shapley)

# Treat the one-hot genre positions as a single feature, since they cannot vary independently.
EXPLAINED_FEATURES = (*SCALAR_FEATURES, "genre")
_GENRE_INDEX = len(SCALAR_FEATURES)


def explain(
    films_df: DataFrame, model: RatingModel, key: str = "movie_id"
) -> DataFrame:
    """Decompose a saved model's ``prediction`` for each film into Shapley contributions.

    ``base_value`` and the ``<feature>_effect`` columns sum to the prediction; ``main_feature`` names the
    feature with the largest absolute effect.
    """
    leaves = extract_leaves(model)
    shapley_tables = films_df.sparkSession.sparkContext.broadcast(
        build_shapley_tables(leaves)
    )
    routes = model.tree_sum.routes
    effect_cols = [f"{name}_effect" for name in EXPLAINED_FEATURES]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([column.to_numpy() for column in batch.columns[1:]])
            columns = [
                batch[0],
                sum(predict_per_tree(routes.value, features)),
                *compute_contributions(shapley_tables.value, features),
            ]
            yield pa.record_batch(columns, [key, "prediction", *effect_cols])

    features_df = build_film_features(
        films_df, model.statistics, [key], model.card.as_of_year
    ).selectExpr(key, *TREE_INPUTS)
    schema = build_schema(
        {
            key: films_df.schema[key].dataType,
            **dict.fromkeys(["prediction", *effect_cols], DOUBLE),
        }
    )
    base_value = math.fsum(
        leaf.value * math.prod(c.share for c in leaf.conditions.values())
        for leaf in leaves
    )
    abs_effects = F.array(*map(F.abs, effect_cols))
    main_feature = F.get(
        F.lit(list(EXPLAINED_FEATURES)),
        F.array_position(abs_effects, F.array_max(abs_effects)).cast("int") - 1,
    )
    return features_df.mapInArrow(explain_batches, schema).select(
        key,
        "prediction",
        F.lit(base_value).alias("base_value"),
        main_feature.alias("main_feature"),
        *effect_cols,
    )


def extract_leaves(model: RatingModel) -> list[Leaf]:
    """Collect a saved model's leaves. The result is bounded by tree count and depth, regardless of data size."""
    if model.path is None:
        raise ValueError("Only a saved model can be explained; save it first.")
    nodes_df = model.spark.read.parquet(f"{model.path}/{ENSEMBLE_FOLDER}/data")
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()}

    def iter_leaves(
        tree_id: int, weight: float, node: Row, conditions: dict[int, Condition]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(weight * node.prediction, conditions)
            return
        feature_idx = min(node.split.featureIndex, _GENRE_INDEX)
        for child, goes_left in (
            (nodes[tree_id, node.leftChild], True),
            (nodes[tree_id, node.rightChild], False),
        ):
            child_condition = _apply_split(
                conditions.get(feature_idx, Condition()), node.split, goes_left
            )
            cover_fraction = (
                child_condition.share * child.impurityStats[0] / node.impurityStats[0]
            )
            yield from iter_leaves(
                tree_id,
                weight,
                child,
                {
                    **conditions,
                    feature_idx: replace(child_condition, share=cover_fraction),
                },
            )

    weights = model.tree_sum.weights
    return [
        leaf
        for tree_id, weight in enumerate(weights)
        for leaf in iter_leaves(tree_id, weight, nodes[tree_id, 0], {})
    ]


def _apply_split(condition: Condition, split: Row, goes_left: bool) -> Condition:
    if split.featureIndex < _GENRE_INDEX:
        [threshold] = split.leftCategoriesOrThreshold
        lower_bound, upper_bound = (
            (-math.inf, threshold) if goes_left else (threshold, math.inf)
        )
    else:
        genre_slot = split.featureIndex - _GENRE_INDEX
        if (1.0 in split.leftCategoriesOrThreshold) != goes_left:
            return replace(condition, excluded=(*condition.excluded, genre_slot))
        lower_bound = genre_slot - 1
        upper_bound = genre_slot
    return replace(
        condition,
        above=max(condition.above, lower_bound),
        at_most=min(condition.at_most, upper_bound),
    )
