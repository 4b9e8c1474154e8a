"""Vectorized tree traversal for scoring a batch of rows, one tree and one level at a time.

This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Per level: whether it has a genre split. Per node: column index, right-branch bounds, children and weighted value.
CompiledTree = tuple[
    list[bool], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray
]


def compile_tree(tree: np.ndarray, weight: float, scalars: int) -> CompiledTree:
    """Compile a tree into lookup arrays over ``scalars`` numeric columns followed by the genre slot column.

    Each leaf points to itself as both children.
    """
    is_split = tree["left"] >= 0
    is_genre = tree["feature"] >= scalars
    genre_slot = tree["feature"] - scalars
    children = np.where(is_split, [tree["left"], tree["right"]], np.arange(len(tree))).T
    level_has_genre = []
    split_nodes = np.flatnonzero(is_split[:1])
    while len(split_nodes):
        level_has_genre.append(bool(is_genre[split_nodes].any()))
        split_nodes = children[split_nodes][is_split[children[split_nodes]]]
    column_indices = np.clip(tree["feature"], 0, scalars).astype(np.intp)
    lower_bounds = np.where(is_genre, genre_slot - 1, tree["bound"])
    upper_bounds = np.where(is_genre, genre_slot, np.inf)
    return (
        level_has_genre,
        column_indices,
        lower_bounds,
        upper_bounds,
        children.ravel(),
        weight * tree["prediction"],
    )


def predict_per_tree(
    compiled_trees: Sequence[CompiledTree], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's weighted predictions for ``features`` of shape (n_columns, n_rows)."""
    row_indices = np.arange(features.shape[1])
    for (
        level_has_genre,
        column_indices,
        lower_bounds,
        upper_bounds,
        children,
        node_values,
    ) in compiled_trees:
        node_ids = np.zeros_like(row_indices)
        column_offsets = column_indices * len(row_indices)
        for has_upper_bound in level_has_genre:
            feature_values = features.take(column_offsets.take(node_ids) + row_indices)
            goes_right = feature_values > lower_bounds.take(node_ids)
            if has_upper_bound:
                goes_right &= feature_values <= upper_bounds.take(node_ids)
            node_ids = children.take(node_ids + node_ids + goes_right)
        yield node_values.take(node_ids)
