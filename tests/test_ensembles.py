"""Tests for tree ensembles: parity with Spark ML and the cost of training."""

import gc
import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from filmloom.features.engineering import SCALAR_FEATURES, with_feature_vector
from filmloom.features.statistics import FeatureStatistics
from filmloom.models import ensembles, histograms
from filmloom.models.binning import BinnedFilms, compute_split_thresholds
from filmloom.models.ensembles import fit_gbt_model
from filmloom.models.settings import BoostingSettings, ForestSettings

FILMS, GENRES = 1_500, 12


@pytest.fixture(scope="module")
def table(spark):
    """Return random synthetic features. One of the thirteen genres has no one-hot index."""
    rng = np.random.default_rng(0)
    films = pd.DataFrame(
        rng.integers(-5, 25, (FILMS, len(SCALAR_FEATURES))) * 1.0,
        columns=SCALAR_FEATURES,
    )
    genre_indices = rng.integers(0, GENRES + 1, FILMS)
    rating = (
        films.meta_score / 9
        + (films.runtime > 7)
        + 3 * (genre_indices == 4)
        + rng.normal(3, 0.3, FILMS)
    )
    df = spark.createDataFrame(
        films.assign(slot=genre_indices, rating=rating).reset_index()
    )
    return df.selectExpr(
        "*", f"int(nullif(slot, {GENRES})) AS genre_slot", "xxhash64(index) AS draw"
    ).coalesce(1)


@pytest.fixture(scope="module")
def vectors(table):
    return with_feature_vector(
        table, FeatureStatistics(None, {}, FILMS, GENRES, 0, 0)
    ).select("rating", "features")


@pytest.fixture(scope="module")
def binned(table):
    return {
        partitions: BinnedFilms.of(table, GENRES, partitions) for partitions in (1, 3)
    }


@contextmanager
def counted_jobs(spark):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def test_single_tree_matches_spark_decision_tree(spark, vectors, binned):
    expected = DecisionTreeRegressor(
        labelCol="rating", maxDepth=5, minInstancesPerNode=15, maxBins=64
    ).fit(vectors)
    actual = fit_gbt_model(
        spark,
        binned[3],
        BoostingSettings(rounds=1, learning_rate=1, depth=5, min_leaf=15, row_share=1),
    )
    predictions = [
        list(model.transform(vectors).toPandas().prediction)
        for model in (actual, expected)
    ]
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-9)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-9
    )
    assert actual.featureImportances[len(SCALAR_FEATURES) + 4] > 0.1


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(trees=3, depth=5),
        BoostingSettings(rounds=5, depth=3, feature_share=0.7),
    ],
)
def test_trees_are_independent_of_histogram_aggregation_strategy(
    spark, binned, monkeypatch, settings
):
    def fit_and_dump_trees(partitions):
        return fit_gbt_model(spark, binned[partitions], settings).toDebugString

    monkeypatch.setattr(ensembles, "_ROUNDS_PER_REFRESH", 2)
    monkeypatch.setattr(ensembles, "_REFRESHES_PER_CHECKPOINT", 2)
    single_partition_trees = fit_and_dump_trees(1)
    collected_trees = fit_and_dump_trees(3)
    monkeypatch.setattr(ensembles, "_MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(ensembles, "_NODES_PER_PASS", 32)
    monkeypatch.setattr(histograms, "_FEW_SPLITS", 1)
    assert single_partition_trees == collected_trees == fit_and_dump_trees(3)


@pytest.mark.parametrize(("partitions", "jobs_per_round"), [(1, 0), (3, 2)])
def test_boosting_round_runs_at_most_one_job_per_level(
    spark, binned, partitions, jobs_per_round
):
    with counted_jobs(spark) as one_round_jobs:
        fit_gbt_model(spark, binned[partitions], BoostingSettings(rounds=1, depth=2))
    with counted_jobs(spark) as eight_round_jobs:
        assert (
            fit_gbt_model(
                spark, binned[partitions], BoostingSettings(rounds=8, depth=2)
            ).getNumTrees
            == 9
        )
    assert len(eight_round_jobs) - len(one_round_jobs) == 7 * jobs_per_round


def test_histogram_size_is_independent_of_one_hot_width(binned):
    [block] = binned[1].blocks.collect()
    narrow_histogram, wide_histogram = (
        histograms.histogram(
            block,
            histograms.create_empty_leaves(1),
            1,
            ensembles._BOOTSTRAP_CHANCES,
            stride,
        )
        for stride in (binned[1].stride, 10**12)
    )
    assert all(map(np.array_equal, narrow_histogram, wide_histogram))
    assert narrow_histogram[1].sum() / (len(SCALAR_FEATURES) + 1) == pytest.approx(
        FILMS, rel=0.1
    )


@pytest.mark.parametrize(
    ("chances", "mean", "variance"),
    [(ensembles._BOOTSTRAP_CHANCES, 1, 1), ([0.3], 0.7, 0.21)],
)
def test_each_tree_samples_rows_independently(chances, mean, variance):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    first, second = (
        histograms._compute_sample_counts(hashes, seed, chances)
        for seed in ensembles._generate_seeds(42, 2)
    )
    assert [
        first.mean(),
        first.var(),
        np.corrcoef(first, second)[0, 1],
    ] == pytest.approx([mean, variance, 0], abs=0.02)


def test_high_cardinality_feature_gets_equal_frequency_bins(spark):
    columns = [
        f"pow(id, 3) - 5000 AS {name}" if name == "gross" else f"0 AS {name}"
        for name in SCALAR_FEATURES
    ]
    thresholds = dict(
        zip(
            SCALAR_FEATURES,
            compute_split_thresholds(spark.range(640).selectExpr(*columns)),
            strict=True,
        )
    )
    assert (
        list(
            np.bincount(
                np.searchsorted(thresholds.pop("gross"), np.arange(640) ** 3 - 5000)
            )
        )
        == [10] * 64
    )
    assert not any(thresholds.values())


def test_histogram_tasks_limit_gc_tracked_objects_on_workers(
    spark, binned, monkeypatch
):
    original_histogram = histograms.histogram
    max_tracked_objects = 25_000

    def histogram_with_gc_check(*args, **kwargs):
        if len(gc.get_objects()) > max_tracked_objects:
            raise RuntimeError(
                "The worker would go through its libraries after this task."
            )
        return original_histogram(*args, **kwargs)

    monkeypatch.setattr(ensembles, "histogram", histogram_with_gc_check)
    assert (
        fit_gbt_model(spark, binned[3], BoostingSettings(rounds=2, depth=2)).getNumTrees
        == 3
    )


@pytest.mark.parametrize(("partitions", "min_leaf"), [(1, 1), (3, 1), (3, 20)])
def test_branch_wise_growth_builds_same_forest_in_fewer_jobs(
    spark, binned, monkeypatch, partitions, min_leaf
):
    settings = ForestSettings(trees=4, min_leaf=min_leaf)
    with counted_jobs(spark) as branch_wise_jobs:
        branch_wise_trees = ensembles.fit_ensemble(
            spark, binned[partitions], settings
        ).trees
    monkeypatch.setattr(ensembles, "_CELLS_PER_FILM", np.inf)
    with counted_jobs(spark) as level_wise_jobs:
        level_wise_trees = ensembles.fit_ensemble(
            spark, binned[partitions], settings
        ).trees
    assert [tree.tolist() for tree in branch_wise_trees] == [
        tree.tolist() for tree in level_wise_trees
    ]
    assert len(branch_wise_jobs) < len(level_wise_jobs)


def test_shuffle_threshold_counts_only_transferred_sibling_histograms(
    spark, binned, monkeypatch
):
    monkeypatch.setattr(ensembles, "_MAX_COLLECTED_CELLS", 3 * 2 * binned[3].stride)
    monkeypatch.setattr(
        "pyspark.RDD.reduceByKey",
        lambda *_: pytest.fail("two nodes' sums were shuffled"),
    )
    [_, tree] = ensembles.fit_ensemble(
        spark, binned[3], BoostingSettings(rounds=1, depth=3)
    ).trees
    assert len(tree) == 15
