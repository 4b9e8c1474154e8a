"""Read and write trees in the Spark ML model format without creating an object per node."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filmloom.features.engineering import SCALAR_FEATURES
from filmloom.sources.files import Location
from filmloom.sources.tables import literal_table

# A tree is an array of these nodes, root first. Leaves use -1 for ``feature`` and both children. A row takes the
# right branch if its numeric feature exceeds ``bound`` or its one-hot genre feature is set.
FITTED_NODE_DTYPE = np.dtype(
    {
        "names": ["feature", "left", "right", "bound", "films", "prediction", "gain"],
        "formats": 3 * ["i4"] + 4 * ["f8"],
    }
)
_METADATA_FILE = "metadata/part-00000"


def write_trees(
    spark: SparkSession,
    folder: str,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    num_features: int,
) -> None:
    """Write the trees to a new folder as a ``GBTRegressionModel`` with ``num_features`` input features."""
    metadata = _metadata(
        spark, "GBTRegressionModel", numFeatures=num_features, numTrees=len(trees)
    )
    Location(spark, f"{folder}/{_METADATA_FILE}").create(metadata)
    tree_metadata = _metadata(spark, "DecisionTreeRegressionModel")
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    tree_metadata_df = literal_table(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet(f"{folder}/treesMetadata")
    _build_node_table(spark, trees).write.parquet(f"{folder}/data")


def read_trees(
    spark: SparkSession, folder: str
) -> tuple[list[np.ndarray], list[float], int]:
    """Read the trees, weights and feature count of a model saved by :func:`write_trees` or Spark ML.

    The number of nodes collected to the driver is bounded by the tree count and depth, not by the data size.
    """
    num_features = json.loads(spark.read.text(f"{folder}/metadata").first().value)[
        "numFeatures"
    ]
    weights = [
        weight
        for _, _, weight in sorted(
            spark.read.parquet(f"{folder}/treesMetadata").collect()
        )
    ]
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    arrow_table = nodes_df.selectExpr(
        "treeID",
        "id",
        "split.featureIndex AS feature",
        "leftChild AS left",
        "rightChild AS right",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS bound",
        "impurityStats[0] AS films",
        "prediction",
        "gain",
    ).toArrow()
    arrow_table = arrow_table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = np.zeros(len(arrow_table), FITTED_NODE_DTYPE)
    for name in FITTED_NODE_DTYPE.names:
        nodes[name] = arrow_table[name].to_numpy()
    swap_mask = (nodes["feature"] >= len(SCALAR_FEATURES)) & (nodes["bound"] == 1)
    nodes["left"][swap_mask], nodes["right"][swap_mask] = (
        nodes["right"][swap_mask],
        nodes["left"][swap_mask],
    )
    nodes["bound"][swap_mask] = 0
    return (
        np.split(nodes, np.flatnonzero(np.diff(arrow_table["treeID"].to_numpy())) + 1),
        weights,
        num_features,
    )


def _metadata(spark: SparkSession, class_name: str, **extra_fields: int) -> str:
    base_fields = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **base_fields,
            "uid": "rating",
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            **extra_fields,
        }
    )


def _build_node_table(spark: SparkSession, trees: Sequence[np.ndarray]) -> DataFrame:
    """Build a DataFrame with one row per node in the Spark ML schema.

    Genre splits send category 0 left. Variances are written as NaN because gains and predictions do not need them.
    """
    nodes = np.concatenate(trees)
    offsets = np.cumsum([0, *map(len, trees)], dtype=np.int32)
    columns = {
        name: pa.ListArray.from_arrays(offsets, np.ascontiguousarray(nodes[name]))
        for name in FITTED_NODE_DTYPE.names
    }
    trees_df = spark.createDataFrame(
        pa.table({"treeID": np.arange(len(trees), dtype=np.int32), **columns})
    )
    return trees_df.selectExpr(
        "treeID", f"posexplode(arrays_zip({', '.join(columns)})) AS (id, node)"
    ).selectExpr(
        "treeID",
        f"""struct(
            id, node.prediction, double('NaN') AS impurity,
            array(node.films, node.films * node.prediction, double('NaN')) AS impurityStats,
            bigint(node.films) AS rawCount, if(node.left < 0, -1, node.gain) AS gain,
            node.left AS leftChild, node.right AS rightChild,
            struct(
                node.feature AS featureIndex, array(node.bound) AS leftCategoriesOrThreshold,
                if(node.feature < {len(SCALAR_FEATURES)}, -1, 2) AS numCategories
            ) AS split
        ) AS nodeData""",
    )
