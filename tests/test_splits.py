"""Test the holdout split and cross-validation folds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.features.splits import TrainingSet
from filmloom.operators.quantiles import SMALL_INPUT_ROWS
from filmloom.plans import features, features_sql
from tests.support import index_by_key, run_sql


def expected_sizes(num_films: int) -> tuple[int, list[int]]:
    test_size = math.ceil(num_films / 5)
    return test_size, [
        len(fold) for fold in np.array_split(np.arange(num_films - test_size), 5)
    ]


@pytest.mark.parametrize("films", [0, 1, 3, 15, 104, 5 * SMALL_INPUT_ROWS + 7])
def test_split_sizes_are_exact(spark, films):
    training = TrainingSet.divide(
        spark.range(-5, films - 5, numPartitions=2).toDF("row_id")
    )
    test_size, fold_sizes = expected_sizes(films)
    assert (training.test_size, list(training.fold_sizes)) == (test_size, fold_sizes)
    rows_per_fold = Counter(training.films.toArrow()["fold"].to_pylist())
    assert rows_per_fold == Counter({None: test_size, **dict(enumerate(fold_sizes, 1))})


def test_split_is_independent_of_row_order_and_partitioning(spark):
    films_df = spark.range(500, numPartitions=1).toDF("row_id")
    shuffled_df = films_df.repartition(7).sortWithinPartitions(F.desc("row_id"))
    assert dict(TrainingSet.divide(films_df).films.collect()) == dict(
        TrainingSet.divide(shuffled_df).films.collect()
    )


def test_split_and_folds_cover_feature_table_evenly(spark, data_dir):
    films = index_by_key(run_sql(data_dir, features_sql.BUILD_FEATURE_TABLE), "row_id")
    split = index_by_key(features.holdout_split(spark, data_dir), "row_id")
    folds = index_by_key(features.cross_validation_folds(spark, data_dir), "row_id")
    test_size, fold_sizes = expected_sizes(len(films))
    assert set(split) == set(folds) == set(films)
    for row_id in films:
        assert (split[row_id]["subset"] == "test") == (folds[row_id]["fold"] is None)
        assert (split[row_id]["test_films"], split[row_id]["train_films"]) == (
            test_size,
            sum(fold_sizes),
        )
        assert folds[row_id]["fold_sizes"] == fold_sizes
    for sorted_ids in (
        sorted(films),
        sorted(films, key=lambda row_id: (films[row_id]["rating"], row_id)),
    ):
        for quartile_ids in np.array_split(sorted_ids, 4):
            assert (
                0.1
                < np.mean(
                    [split[row_id]["subset"] == "test" for row_id in quartile_ids]
                )
                < 0.3
            )
    train_ids = sorted(row_id for row_id in films if folds[row_id]["fold"])
    lower_half_counts = Counter(
        folds[row_id]["fold"] for row_id in train_ids[: len(train_ids) // 2]
    )
    assert all(
        0.35 < lower_half_counts[fold] / size < 0.65
        for fold, size in enumerate(fold_sizes, 1)
    )
