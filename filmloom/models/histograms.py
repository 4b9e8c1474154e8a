"""Per-node residual histograms and split finding for blocks of binned films.

A block holds ``bins`` (features by films), ``genres`` (slot indices), ``hashes`` and ``residuals``. Each film is
counted once per numeric feature and once for its genre, regardless of the number of one-hot positions. Residuals
are truncated to integers before summing, so results are independent of row order and partitioning.
This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

BINS = 64
# A tree is an array of nodes in level order. Leaves have ``feature`` -1; the right child is at index ``left + 1``.
NODE = np.dtype(
    {
        "names": ["level", "feature", "cut", "left", "count", "mean", "gain"],
        "formats": 4 * ["i4"] + 3 * ["f8"],
    }
)

Block = dict[str, np.ndarray]
# Sparse histogram: non-empty cell indices, sample counts and residual sums. Each node has ``stride`` cells:
# the bins of each numeric feature, followed by one cell per genre.
Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]

# Up to this many splits per level, comparing whole columns is faster than a per-row split lookup.
_FEW_SPLITS = 16
# A task alone stays below this object count, so exceeding it indicates newly imported libraries.
_MAX_TASK_OBJECTS = 20_000


def settle_worker() -> None:
    """Freeze a reused Python worker's imported objects so garbage collection skips them.

    Workers run garbage collection after every task, and scanning all pandas and Arrow objects takes several times
    as long as aggregating a block. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > _MAX_TASK_OBJECTS:
        gc.collect()
        gc.freeze()


def create_empty_leaves(num_leaves: int, level: int = 0) -> np.ndarray:
    """Create leaf nodes with no samples at the given level."""
    nodes = np.zeros(num_leaves, NODE)
    nodes["level"], nodes["feature"], nodes["left"] = level, -1, -1
    return nodes


def corrected(block: Block, trees: Sequence[np.ndarray], rate: float) -> Block:
    """Return the block with each tree's prediction, scaled by ``rate``, subtracted from its residuals."""
    residuals = block["residuals"]
    for tree in trees:
        residuals = residuals - (rate * tree["mean"]).take(_assign_nodes(block, tree))
    return {**block, "residuals": residuals}


def histogram(
    block: Block,
    tree: np.ndarray,
    seed: int,
    chances: Sequence[float],
    stride: int,
    smaller_only: bool = False,
) -> Histogram:
    """Compute the histogram of the tree's last level, optionally for only the smaller sibling of each pair.

    ``chances`` is the sampling CDF: ``chances[k]`` is the probability that a film is sampled at most k times.
    """
    level_start, width = _get_last_level_span(tree)
    nodes = _assign_nodes(block, tree)
    sample_counts = _compute_sample_counts(block["hashes"], seed, chances)
    node_mask = np.zeros(len(tree), bool)
    node_mask[
        level_start
        + (_get_smaller_siblings(tree) if smaller_only else np.arange(width))
    ] = True
    rows = np.flatnonzero((sample_counts > 0) & node_mask.take(nodes))
    nodes = nodes.take(rows).astype(np.intp) - level_start
    weights = sample_counts.take(rows)
    # Pack the count and residual into a complex number to accumulate both in one operation.
    packed_stats = weights.astype(complex)
    packed_stats.imag = np.trunc(block["residuals"].take(rows)) * weights
    sums = np.zeros((len(block["bins"]), width * BINS), complex)
    node_offsets = nodes * BINS
    for feature_sums, bins in zip(sums, block["bins"], strict=True):
        np.add.at(feature_sums, node_offsets + bins.take(rows), packed_stats)
    nonempty = np.flatnonzero(sums.real > 0)
    cell_offsets = np.add.outer(np.arange(len(sums)) * BINS, np.arange(width) * stride)
    bin_stats = sums.take(nonempty)
    numeric_hist = (
        cell_offsets.take(nonempty // BINS) + (nonempty & (BINS - 1)),
        bin_stats.real,
        bin_stats.imag,
    )
    genre_hist = _aggregate_histogram(
        nodes * stride + len(sums) * BINS + block["genres"].take(rows),
        weights,
        packed_stats.imag,
    )
    cells, counts, totals = map(
        np.concatenate, zip(numeric_hist, genre_hist, strict=True)
    )
    return _downcast_integers(cells), _downcast_integers(counts), totals


def merged(*histograms: Histogram) -> Histogram:
    """Merge histograms into one, sorted by cell index."""
    cells, counts, totals = map(np.concatenate, zip(*histograms, strict=True))
    return _aggregate_histogram(cells.astype(np.intp), counts, totals)


def complete_histogram(
    tree: np.ndarray, smaller: Histogram, parents: Histogram, stride: int
) -> Histogram:
    """Complete the last level by histogram subtraction: each larger sibling is its parent minus the smaller one."""
    larger_siblings = _get_smaller_siblings(tree) ^ 1
    was_split = tree["left"][tree["level"] == tree["level"][-1] - 1] >= 0
    parent = parents[0] // stride
    node = smaller[0] // stride
    offsets = (
        larger_siblings[was_split.cumsum() - 1] - np.arange(len(was_split))
    ) * stride
    reindexed_parents = parents[0] + offsets.take(parent), *(
        values * was_split.take(parent) for values in parents[1:]
    )
    return merged(
        smaller,
        reindexed_parents,
        (smaller[0] + ((node ^ 1) - node) * stride, -smaller[1], -smaller[2]),
    )


def deepened(
    tree: np.ndarray,
    sums: Histogram,
    seed: int,
    scalars: int,
    stride: int,
    feature_share: float,
    min_leaf: int,
) -> np.ndarray:
    """Grow the tree by one level, giving each last-level node the split that most reduces squared error, if any.

    ``sums`` is a merged histogram over ``scalars`` numeric features and the genres. The last genre is a placeholder
    for films without a slot and is never split on. Ties are broken by lowest feature index, then lowest threshold.
    """
    if not len(sums[0]):
        return tree
    level_start, width = _get_last_level_span(tree)
    num_features = stride - 1 - scalars * (BINS - 1)
    feature, node, column, left, node_stats = _get_split_candidates(
        sums, scalars, stride
    )
    is_valid = (np.minimum(left[0], node_stats[0].take(node) - left[0]) >= min_leaf) & (
        feature < num_features
    )
    if feature_share < 1:
        feature_mask = np.tile(
            np.arange(num_features) < math.ceil(feature_share * num_features),
            (width, 1),
        )
        feature_mask = np.random.default_rng([seed, level_start]).permuted(
            feature_mask, axis=1
        )
        is_valid &= feature_mask.take(node * num_features + feature, mode="clip")
    candidates = np.flatnonzero(is_valid)
    node = node.take(candidates)
    left = left.take(candidates, axis=1)
    right = node_stats.take(node, axis=1) - left
    gain = _gains(left, right)
    max_gain = np.zeros(width)
    np.maximum.at(max_gain, node, gain)
    max_gain_indices = np.flatnonzero((gain == max_gain.take(node)) & (gain > 0))
    best = max_gain_indices[np.unique(node[max_gain_indices], return_index=True)[1]]

    new_tree = np.concatenate(
        [tree, create_empty_leaves(2 * len(best), tree["level"][-1] + 1)]
    )
    counts, totals = np.hstack(
        [node_stats, np.stack([left[:, best], right[:, best]], axis=2).reshape(2, -1)]
    )
    new_tree["count"][level_start:], new_tree["mean"][level_start:] = (
        counts,
        totals / counts,
    )
    parents = level_start + node[best]
    feature = feature[candidates[best]]
    split_bin = column[candidates[best]] % BINS
    new_tree["feature"][parents], new_tree["cut"][parents] = feature, split_bin * (
        feature < scalars
    )
    new_tree["left"][parents] = np.arange(len(tree), len(new_tree), 2)
    new_tree["gain"][parents] = gain[best] / new_tree["count"][parents] ** 2
    return new_tree


def partition_by_branch(
    block: Block,
    tree: np.ndarray,
    seed: int,
    chances: Sequence[float],
    branch_size: float,
) -> Iterator[tuple[tuple[int, int], Block]]:
    """Partition sampled films by branch: consecutive last-level nodes totalling about ``branch_size`` films.

    Yields ``((first node, node count), sub_block)`` pairs. A sub-block's ``roots`` gives each film's node within
    the branch.
    """
    level_start, width = _get_last_level_span(tree)
    counts = tree["count"][level_start:]
    starts = np.flatnonzero(
        np.diff((counts.cumsum() - counts) // branch_size, prepend=-1)
    ).tolist()
    nodes = _assign_nodes(block, tree)
    is_sampled = _compute_sample_counts(block["hashes"], seed, chances) > 0
    for start, end in zip(starts, [*starts[1:], width], strict=True):
        rows = np.flatnonzero(
            is_sampled & (nodes >= level_start + start) & (nodes < level_start + end)
        )
        sub_block = {name: values.take(rows, axis=-1) for name, values in block.items()}
        yield (start, end - start), {
            **sub_block,
            "roots": nodes.take(rows) - (level_start + start),
        }


def grown_branch(
    pieces: Sequence[Block],
    roots: int,
    levels: int,
    seed: int,
    add_up: Callable,
    deepen: Callable,
    stride: int,
) -> np.ndarray:
    """Concatenate all of a branch's sub-blocks and grow up to ``levels`` levels below its root nodes."""
    block = {
        name: np.concatenate([sub_block[name] for sub_block in pieces], axis=-1)
        for name in pieces[0]
    }
    branch = create_empty_leaves(roots)
    level_hist = None
    for level in range(levels):
        if branch["level"][-1] == level:
            hist = merged(add_up(block, branch, seed, smaller_only=level > 0))
            level_hist = (
                complete_histogram(branch, hist, level_hist, stride) if level else hist
            )
            branch = deepen(branch, level_hist, seed)
    return branch


def attach_branches(tree: np.ndarray, branches: Sequence[np.ndarray]) -> np.ndarray:
    """Return the tree with its last level replaced by the ``branches`` grown from it, given in left-to-right order."""
    level_start, _ = _get_last_level_span(tree)
    sizes = list(map(len, branches))
    nodes = np.concatenate(branches)
    order = np.argsort(nodes["level"], kind="stable")
    children = nodes["left"] + np.repeat(np.cumsum(sizes) - sizes, sizes)
    nodes["left"] = np.where(
        nodes["left"] < 0, -1, level_start + np.argsort(order).take(children)
    )
    nodes["level"] += tree["level"][-1]
    return np.concatenate([tree[:level_start], nodes[order]])


def _get_split_candidates(
    sums: Histogram, scalars: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return each cell's feature, node, column and left-child statistics, plus the statistics of each node.

    Statistics are the sample count and residual sum. A film goes left if its bin is at most the split bin or,
    for a genre split, if it does not have that genre.
    """
    node = sums[0] // stride
    column = sums[0] - node * stride
    feature = np.maximum(column // BINS, column - scalars * (BINS - 1))
    genre_cells = np.flatnonzero(feature >= scalars)
    starts = np.flatnonzero(np.append(True, feature[1:] != feature[:-1]))
    left = np.array(sums[1:], float)
    genre_nodes = node.take(genre_cells)
    node_stats = np.array(
        [np.bincount(genre_nodes, values.take(genre_cells)) for values in left]
    )
    for values, node_totals in zip(left, node_stats, strict=True):
        # Subtract each feature's total from the next feature's first cell to reset the cumulative sum there.
        values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
        values.cumsum(out=values)
        values[genre_cells] = node_totals.take(genre_nodes) - values.take(genre_cells)
    return feature, node, column, left, node_stats


def _gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's squared-error reduction times its sample count, from each child's count and residual sum."""
    return left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2


def _get_last_level_span(tree: np.ndarray) -> tuple[int, int]:
    level_start = int(np.searchsorted(tree["level"], tree["level"][-1]))
    return level_start, len(tree) - level_start


def _get_smaller_siblings(tree: np.ndarray) -> np.ndarray:
    level_start, width = _get_last_level_span(tree)
    return np.arange(0, width, 2) + tree["count"][level_start:].reshape(-1, 2).argmin(
        axis=1
    )


def _assign_nodes(block: Block, tree: np.ndarray) -> np.ndarray:
    bins, genres = block["bins"], block["genres"]
    num_scalars, num_rows = bins.shape
    nodes = np.full(num_rows, block.get("roots", 0), np.min_scalar_type(len(tree)))
    for level in range(tree["level"][-1]):
        splits = np.flatnonzero((tree["level"] == level) & (tree["left"] >= 0))
        if len(splits) <= _FEW_SPLITS:
            for node, (_, feature, split_bin, left, *_) in zip(
                splits.tolist(), tree[splits].tolist(), strict=True
            ):
                goes_right = (
                    bins[feature] > split_bin
                    if feature < num_scalars
                    else genres == feature - num_scalars
                )
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right.view(np.uint8) + nodes.dtype.type(left - node)
                )
        else:
            is_numeric = (tree["feature"] >= 0) & (tree["feature"] < num_scalars)
            node_idx = nodes.astype(np.intp)
            row_bins = bins.take(
                (is_numeric * num_rows * tree["feature"]).take(node_idx)
                + np.arange(num_rows)
            )
            goes_right = row_bins > np.where(is_numeric, tree["cut"], BINS).astype(
                np.uint8
            ).take(node_idx)
            goes_right |= genres == (tree["feature"] - num_scalars).take(node_idx)
            nodes = (
                np.maximum(tree["left"], np.arange(len(tree)))
                .astype(nodes.dtype)
                .take(node_idx)
                + goes_right
            )
    return nodes


def _compute_sample_counts(
    hashes: np.ndarray, seed: int, chances: Sequence[float]
) -> np.ndarray:
    """Derive each film's sample count deterministically from its hash and the seed, using SplitMix64-style mixing."""
    mixed = (hashes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform_draws = (mixed >> np.uint64(33)).astype(np.uint32)
    sample_counts = np.zeros(len(hashes), np.uint8)
    for cumulative_prob in chances:
        sample_counts += uniform_draws >= np.uint32(cumulative_prob * 2**31)
    return sample_counts


def _aggregate_histogram(
    cells: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Histogram:
    """Sum counts and totals by cell. Sparse indices are compacted first so memory scales with the number of entries."""
    unique_cells = None
    if cells.max(initial=0) > 16 * len(cells):
        unique_cells, cells = np.unique(cells, return_inverse=True)
    counts = np.bincount(cells, counts)
    nonempty = np.flatnonzero(counts > 0)
    return (
        nonempty if unique_cells is None else unique_cells[nonempty],
        counts[nonempty],
        np.bincount(cells, totals)[nonempty],
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
