"""Tests for histogram-based split finding."""

import numpy as np

from filmloom.models import histograms
from filmloom.models.histograms import (
    BINS,
    deepened,
    histogram,
    create_empty_leaves,
    merged,
)


def test_gain_is_computed_only_for_splits_satisfying_min_leaf(monkeypatch):
    original_gains = histograms._gains
    evaluated_left_counts = []
    stride = BINS + 1
    monkeypatch.setattr(
        histograms,
        "_gains",
        lambda left, right: evaluated_left_counts.extend(left[0])
        or original_gains(left, right),
    )
    block = {
        "bins": np.arange(BINS, dtype=np.uint8)[None],
        "genres": np.zeros(BINS, np.int32),
        "hashes": np.arange(BINS, dtype=np.uint64),
        "residuals": 900.0 * (np.arange(BINS) < 5),
    }
    merged_histogram = merged(histogram(block, create_empty_leaves(1), 1, [0], stride))
    tree = deepened(
        create_empty_leaves(1),
        merged_histogram,
        1,
        scalars=1,
        stride=stride,
        feature_share=1,
        min_leaf=30,
    )
    assert evaluated_left_counts == [30, 31, 32, 33, 34]
    assert (
        tree["cut"][0] == 29
        and tree["count"].tolist() == [64, 30, 34]
        and tree["mean"][1:].tolist() == [150, 0]
    )
