"""Level-wise training of tree ensembles from residual histograms aggregated across partitions.

Spark's built-in tree learner scans every one-hot position of every film and re-bins the data in each boosting
round. Here the data is binned once, and the cost per film is independent of the number of genres.

Every ensemble is a weighted sum whose first tree is a single leaf that predicts the mean rating. The other trees
are fitted to the residuals, so a tree whose random sample is empty contributes nothing.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, batched, chain

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from filmloom.concurrency import run_concurrently
from filmloom.models.binning import BinnedFilms
from filmloom.models.histograms import (
    Block,
    Histogram,
    partition_by_branch,
    complete_histogram,
    corrected,
    deepened,
    attach_branches,
    grown_branch,
    histogram,
    create_empty_leaves,
    merged,
    settle_worker,
)
from filmloom.models.settings import BoostingSettings, ForestSettings, Settings
from filmloom.models.tree_sum import TreeEnsemble

# Boosting rounds between refreshes of the residual cache; in between, pending trees are applied on the fly.
_ROUNDS_PER_REFRESH = 5
# Refresh early if the pending trees exceed this many nodes, since every pass serializes and traverses them.
_NODES_PER_REFRESH = 8_192
# Periodic checkpoints limit recomputation after an executor is lost.
_REFRESHES_PER_CHECKPOINT = 10
# Maximum nodes processed in one pass over the data, which bounds task memory and shuffle size.
_NODES_PER_PASS = 3_072
_CONCURRENT_PASSES = 2
# Histograms with at most this many cells across all partitions are merged on the driver, avoiding a shuffle.
_MAX_COLLECTED_CELLS = 2**21
# A pass shared by several fits collects at most this multiple of _MAX_COLLECTED_CELLS.
_COLLECTED_FITS = 5
# Approximate cost of shuffling one film, in histogram cells, given that only non-empty cells are sent.
_CELLS_PER_FILM = 8
# Limit on films per block times trees per repartitioning pass, which bounds a task's shuffle reads and writes.
_DEALT_FILMS_PER_TASK = 2**20
# Small blocks from several fits are coalesced into tasks of up to this many films, so they don't queue for cores.
_SHARED_FILMS_PER_TASK = 2**20
# CDF of Poisson(1), the distribution of how often a film appears in a bootstrap sample.
_BOOTSTRAP_CHANCES = tuple(
    accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
)

# Maps each tree's key to its training block. Blocks of the same films share all arrays except their residuals.
KeyedBlocks = dict[int, Block]


def fit_gbt_model(
    spark: SparkSession, films: BinnedFilms, settings: Settings
) -> GBTRegressionModel:
    """Run :func:`fit_ensemble` and return a model for use in a Spark ML pipeline."""
    return fit_ensemble(spark, films, settings).spark_model


def fit_ensemble(
    spark: SparkSession, films: BinnedFilms, settings: Settings
) -> TreeEnsemble:
    """Fit an ensemble to the ratings of ``films``."""
    learner = _TreeLearner.of(spark, films, settings)
    if isinstance(settings, ForestSettings):
        trees = learner.forest(_generate_seeds(settings.seed, settings.trees))
        return TreeEnsemble.of(spark, films, trees, 1 / settings.trees)
    if films.partitions > 1:
        return fit_ensembles_jointly(spark, [films], [settings])[0][settings]
    trees = learner.boost_lone_block(
        _generate_seeds(settings.seed, settings.rounds), settings.learning_rate
    )
    return TreeEnsemble.of(spark, films, trees, settings.learning_rate)


def fit_ensembles_jointly(
    spark: SparkSession,
    film_sets: Sequence[BinnedFilms],
    candidates: Sequence[BoostingSettings],
) -> list[dict[BoostingSettings, TreeEnsemble]]:
    """Fit all ``candidates`` on each dataset, with the same results as separate :func:`fit_ensemble` calls.

    Each pass over the data adds a level to the current tree of every fit, so together they need only as many
    passes as the longest fit.
    """
    fits: list[_BoostingState] = []
    keyed_rdds, fits_by_dataset = [], []
    for films in film_sets:
        dataset_fits = [
            _BoostingState(
                _TreeLearner.of(spark, films, cfg),
                cfg,
                _generate_seeds(cfg.seed, cfg.rounds),
            )
            for cfg in candidates
        ]
        keyed_rdds.append(
            _to_keyed_blocks(
                films.blocks, range(len(fits), len(fits) + len(dataset_fits))
            )
        )
        fits_by_dataset.append(dataset_fits)
        fits += dataset_fits
    sc = spark.sparkContext
    num_blocks = sum(films.partitions for films in film_sets)
    max_blocks_per_task = (
        _SHARED_FILMS_PER_TASK * num_blocks // sum(films.films for films in film_sets)
    )
    num_tasks = math.ceil(
        num_blocks
        / max(
            1, min(max_blocks_per_task, math.ceil(num_blocks / sc.defaultParallelism))
        )
    )
    _run_boosting(
        (
            keyed_rdds[0]
            if len(keyed_rdds) == 1
            else sc.union(keyed_rdds).coalesce(num_tasks)
        ),
        fits,
    )
    return [
        {fit.settings: fit.tree_sum() for fit in dataset_fits}
        for dataset_fits in fits_by_dataset
    ]


class _PickledOnce:
    """Wrapper that pickles a function once for reuse across thousands of jobs. Tasks receive it unwrapped."""

    def __init__(self, function: Callable):
        self.function = function
        self.pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self.function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


_corrected = _PickledOnce(corrected)
_settle_worker = _PickledOnce(settle_worker)


@dataclass(frozen=True)
class _TreeLearner:
    """Runs the Spark jobs for one fit. A tree's seed identifies it and determines its row and feature sampling."""

    spark: SparkSession
    films: BinnedFilms
    depth: int
    add_up: Callable[..., Histogram]
    deepen: Callable[..., np.ndarray]

    @classmethod
    def of(
        cls, spark: SparkSession, films: BinnedFilms, settings: Settings
    ) -> _TreeLearner:
        """Validate ``settings`` and create a learner."""
        is_forest = isinstance(settings, ForestSettings)
        row_share, feature_share = (
            (1, 1) if is_forest else (settings.row_share, settings.feature_share)
        )
        if not (
            0 <= settings.depth <= 30
            and settings.min_leaf >= 1
            and 0 < row_share <= 1
            and feature_share > 0
        ):
            raise ValueError(
                f"The depth, the least leaf size or a share is out of range in {settings}."
            )
        histogram_fn = partial(
            histogram,
            chances=_BOOTSTRAP_CHANCES if is_forest else [1 - row_share],
            stride=films.stride,
        )
        split_params = {"feature_share": feature_share, "min_leaf": settings.min_leaf}
        split_fn = partial(
            deepened, scalars=len(films.thresholds), stride=films.stride, **split_params
        )
        return cls(
            spark,
            films,
            settings.depth,
            _PickledOnce(histogram_fn),
            _PickledOnce(split_fn),
        )

    def forest(self, seeds: Sequence[int]) -> list[np.ndarray]:
        """Fit one tree per seed, each on a bootstrap sample.

        Histograms double in size with each level. If they would outgrow the data, they are used only until no node
        has more films than a block. The data is then shuffled once, and each branch is grown within a single task.
        """
        films = self.films
        num_partitions = self.films.partitions
        if (
            films.films * _CELLS_PER_FILM
            > num_partitions * films.stride * 2**self.depth
        ):
            return self.trees(films.blocks, seeds)
        branch_size = math.ceil(films.films / num_partitions)
        trees = dict(
            zip(seeds, self.trees(films.blocks, seeds, branch_size), strict=True)
        )
        unfinished = [
            item for item in trees.items() if 0 < item[1]["level"][-1] < self.depth
        ]
        batches = batched(unfinished, max(1, _DEALT_FILMS_PER_TASK // branch_size))
        passes = [
            partial(self._finish_by_branch, dict(batch), branch_size)
            for batch in batches
        ]
        trees.update(chain(*run_concurrently(self.spark, passes, _CONCURRENT_PASSES)))
        return list(trees.values())

    def trees(
        self, blocks: RDD[Block], seeds: Sequence[int], stop_size: int = 0
    ) -> list[np.ndarray]:
        """Fit one tree per seed to the same residuals, stopping once no node in a level exceeds ``stop_size``."""
        states = {
            seed: _TreeState(self, seed, create_empty_leaves(1)) for seed in seeds
        }

        def grow_level(batch: dict[int, _TreeState]) -> dict[int, _TreeState]:
            can_collect = (
                sum(state.cells for state in batch.values()) <= _MAX_COLLECTED_CELLS
            )
            return (
                _grow_level_with_collect if can_collect else _grow_level_with_shuffle
            )(_to_keyed_blocks(blocks, list(batch)), batch)

        for level in range(self.depth):
            growing = [
                item
                for item in states.items()
                if level == 0 or _max_node_count(item[1].tree, level) > stop_size
            ]
            passes = [
                partial(grow_level, dict(batch))
                for batch in batched(growing, max(1, _NODES_PER_PASS >> level))
            ]
            states |= _run_passes(self.spark, passes)
        return [state.tree for state in states.values()]

    def _finish_by_branch(
        self, trees: dict[int, np.ndarray], branch_size: int
    ) -> list[tuple[int, np.ndarray]]:
        """Grow each tree to full depth, shuffling the data once by branch."""
        remaining_levels = {
            seed: self.depth - int(tree["level"][-1]) for seed, tree in trees.items()
        }
        grow_branch = partial(
            grown_branch,
            add_up=self.add_up,
            deepen=self.deepen,
            stride=self.films.stride,
        )

        def key_by_branch(block: Block) -> Iterator[tuple[tuple[int, int, int], Block]]:
            for seed, tree in trees.items():
                for branch_key, sub_block in partition_by_branch(
                    block, tree, seed, _BOOTSTRAP_CHANCES, branch_size
                ):
                    yield (seed, *branch_key), sub_block

        def fit_branch(item: tuple) -> tuple[int, int, np.ndarray]:
            (seed, start, num_roots), sub_blocks = item
            return (
                seed,
                start,
                grow_branch(list(sub_blocks), num_roots, remaining_levels[seed], seed),
            )

        branches_rdd = (
            self.films.blocks.flatMap(key_by_branch)
            .groupByKey(self.films.partitions)
            .map(fit_branch)
        )
        try:
            branches = sorted(branches_rdd.collect())
        finally:
            branches_rdd.cleanShuffleDependencies()
        return [
            (
                seed,
                attach_branches(
                    tree, [branch for key, _, branch in branches if key == seed]
                ),
            )
            for seed, tree in trees.items()
        ]

    def boost_lone_block(
        self, seeds: Sequence[int], learning_rate: float
    ) -> list[np.ndarray]:
        """Boost a single-block dataset in one task, producing the same trees without a Spark job per level."""
        histogram_fn = self.add_up
        split_fn = self.deepen
        depth = self.depth

        def run_rounds(block: Block) -> Iterator[np.ndarray]:
            for seed in seeds:
                tree = create_empty_leaves(1)
                for level in range(depth):
                    if tree["level"][-1] == level:
                        tree = split_fn(
                            tree, merged(histogram_fn(block, tree, seed)), seed
                        )
                block = corrected(block, [tree], learning_rate)
                yield tree

        return self.films.blocks.flatMap(run_rounds).collect()


@dataclass(frozen=True)
class _TreeState:
    """A tree in training, with the histogram of its second-to-last level if that was small enough to collect."""

    learner: _TreeLearner
    seed: int
    tree: np.ndarray
    parents: Histogram | None = None

    @property
    def cells(self) -> int:
        """Maximum cells collected for the next level. With a parent histogram, only one sibling per pair is needed."""
        width = np.count_nonzero(self.tree["level"] == self.tree["level"][-1])
        films = self.learner.films
        return (
            films.partitions * int(width // 2 if self.parents else width) * films.stride
        )

    def deepened(self, block_histograms: Sequence[Histogram]) -> _TreeState:
        """Merge the per-block histograms and return a new state with the tree grown by one level."""
        level_hist = merged(*block_histograms)
        if self.parents:
            level_hist = complete_histogram(
                self.tree, level_hist, self.parents, self.learner.films.stride
            )
        return replace(
            self,
            tree=self.learner.deepen(self.tree, level_hist, self.seed),
            parents=level_hist,
        )


@dataclass(frozen=True)
class _BoostingState:
    """State of a boosting fit: one tree per seed, each fitted to the residuals of the previous trees."""

    learner: _TreeLearner
    settings: BoostingSettings
    seeds: Sequence[int]
    trees: list[np.ndarray] = field(default_factory=list)

    def next_root(self) -> _TreeState | None:
        """Return the initial state of the next tree, or None if the fit is complete."""
        if self.learner.depth == 0:
            self.trees[:] = [create_empty_leaves(1) for _ in self.seeds]
        if len(self.trees) == len(self.seeds):
            return None
        return _TreeState(
            self.learner, self.seeds[len(self.trees)], create_empty_leaves(1)
        )

    def tree_sum(self) -> TreeEnsemble:
        """Build the ensemble from the fitted trees."""
        return TreeEnsemble.of(
            self.learner.spark,
            self.learner.films,
            self.trees,
            self.settings.learning_rate,
        )


def _run_boosting(blocks: RDD[KeyedBlocks], fits: Sequence[_BoostingState]) -> None:
    """Train all ``fits`` in place. The keys in ``blocks`` are indices into ``fits``."""
    growing = {key: root for key, fit in enumerate(fits) if (root := fit.next_root())}
    num_applied, num_refreshes, cached_rdds = (
        dict.fromkeys(growing, 0),
        0,
        [blocks.persist(StorageLevel.MEMORY_AND_DISK)],
    )
    try:
        while growing:
            updates = {
                key: (
                    fits[key].trees[num_applied[key] :],
                    fits[key].settings.learning_rate,
                )
                for key in growing
            }
            pending = [trees for trees, _ in updates.values()]
            if (
                max(map(len, pending)) >= _ROUNDS_PER_REFRESH
                or sum(map(len, chain(*pending))) > _NODES_PER_REFRESH
            ):
                num_applied, num_refreshes = {
                    key: len(fits[key].trees) for key in growing
                }, num_refreshes + 1
                residuals = _update_and_cache_residuals(
                    cached_rdds[-1],
                    updates,
                    checkpoint=num_refreshes % _REFRESHES_PER_CHECKPOINT == 0,
                )
                cached_rdds.append(residuals)
            else:
                residuals = _update_residuals(cached_rdds[-1], updates.copy)
            for key, next_state in _grow_level_for_fits(residuals, growing).items():
                if (
                    len(next_state.tree) == len(growing[key].tree)
                    or next_state.tree["level"][-1] == next_state.learner.depth
                ):
                    fits[key].trees.append(next_state.tree)
                    next_state = fits[key].next_root()
                growing[key] = next_state
            growing = {key: state for key, state in growing.items() if state}
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for residuals in cached_rdds:
            residuals.unpersist()


def _to_keyed_blocks(blocks: RDD[Block], keys: Sequence[int]) -> RDD[KeyedBlocks]:
    return blocks.map(lambda block: dict.fromkeys(keys, block))


def _update_residuals(
    blocks: RDD[KeyedBlocks], get_updates: Callable[[], dict[int, tuple]]
) -> RDD[KeyedBlocks]:
    """Apply each fit's ``(trees, learning_rate)`` update to its residuals, dropping fits that have no entry."""
    return blocks.map(
        lambda keyed: {
            key: _corrected(keyed[key], *update)
            for key, update in get_updates().items()
            if key in keyed
        }
    )


def _update_and_cache_residuals(
    blocks: RDD[KeyedBlocks], updates: dict[int, tuple], checkpoint: bool
) -> RDD[KeyedBlocks]:
    """Cache the result of :func:`_update_residuals`. Broadcast the trees so the lineage won't ship them per task."""
    broadcast_updates = blocks.context.broadcast(updates)
    residuals = _update_residuals(blocks, lambda: broadcast_updates.value).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if checkpoint:
        residuals.checkpoint()
    return residuals


def _grow_level_for_fits(
    blocks: RDD[KeyedBlocks], growing: dict[int, _TreeState]
) -> dict[int, _TreeState]:
    """Add a level to each fit's tree. Collect small histograms within the cell budget and shuffle the rest."""
    by_strategy = {_grow_level_with_collect: {}, _grow_level_with_shuffle: {}}
    cell_budget = _COLLECTED_FITS * _MAX_COLLECTED_CELLS
    for key, state in growing.items():
        can_collect = (num_cells := state.cells) <= min(
            cell_budget, _MAX_COLLECTED_CELLS
        )
        by_strategy[
            _grow_level_with_collect if can_collect else _grow_level_with_shuffle
        ][key] = state
        cell_budget -= can_collect * num_cells
    passes = [
        partial(grow_level, blocks, batch)
        for grow_level, batch in by_strategy.items()
        if batch
    ]
    return _run_passes(next(iter(growing.values())).learner.spark, passes)


def _run_passes(
    spark: SparkSession, passes: Sequence[Callable[[], dict[int, _TreeState]]]
) -> dict[int, _TreeState]:
    results = (
        [passes[0]()]
        if len(passes) == 1
        else run_concurrently(spark, passes, _CONCURRENT_PASSES)
    )
    return {key: state for batch in results for key, state in batch.items()}


def _compute_block_histograms(
    blocks: RDD[KeyedBlocks], growing: dict[int, _TreeState], halve: bool
) -> RDD[tuple[int, Histogram]]:
    histogram_fns = {
        key: partial(
            state.learner.add_up,
            tree=state.tree,
            seed=state.seed,
            smaller_only=halve and bool(state.parents),
        )
        for key, state in growing.items()
    }

    def compute_histograms(keyed: KeyedBlocks) -> Iterator[tuple[int, Histogram]]:
        _settle_worker()
        for key in histogram_fns.keys() & keyed.keys():
            yield key, histogram_fns[key](keyed[key])

    return blocks.flatMap(compute_histograms)


def _grow_level_with_collect(
    blocks: RDD[KeyedBlocks], growing: dict[int, _TreeState]
) -> dict[int, _TreeState]:
    """Add a level to each tree in one pass, merging histograms on the driver to avoid a shuffle."""
    block_histograms: dict[int, list[Histogram]] = {key: [] for key in growing}
    for key, hist in _compute_block_histograms(blocks, growing, halve=True).collect():
        block_histograms[key].append(hist)
    return {
        key: state.deepened(block_histograms[key]) for key, state in growing.items()
    }


def _grow_level_with_shuffle(
    blocks: RDD[KeyedBlocks], growing: dict[int, _TreeState]
) -> dict[int, _TreeState]:
    """Add a level to each tree, merging large histograms and finding splits on the executors."""
    split_fns = {
        key: partial(state.learner.deepen, state.tree, seed=state.seed)
        for key, state in growing.items()
    }
    num_reducers = min(len(growing), blocks.getNumPartitions())
    histograms_rdd = _compute_block_histograms(
        blocks, growing, halve=False
    ).reduceByKey(merged, num_reducers, list(growing).index)
    trees_rdd = histograms_rdd.map(
        lambda item: (item[0], split_fns[item[0]](merged(item[1])))
    )
    try:
        return {
            key: replace(growing[key], tree=tree, parents=None)
            for key, tree in trees_rdd.collect()
        }
    finally:
        trees_rdd.cleanShuffleDependencies()


def _max_node_count(tree: np.ndarray, level: int) -> float:
    return tree["count"][tree["level"] == level].max(initial=0)


def _generate_seeds(seed: int, num_seeds: int) -> list[int]:
    return (
        np.random.SeedSequence(seed % 2**64)
        .generate_state(num_seeds, np.uint64)
        .tolist()
    )
