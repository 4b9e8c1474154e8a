"""Binning of ratings, revenue and years."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmloom.functions.numbers import finite_or_null


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled bins with exclusive lower bounds and inclusive upper bounds."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def label(self, column: Column | str) -> Column:
        """Return the bin label for each value of ``column``, or null if it is out of range."""
        value = finite_or_null(column)
        label_expr = F.when(value <= self.edges[0], None)
        for upper_bound, label in zip(self.edges[1:], self.labels, strict=True):
            label_expr = label_expr.when(value <= upper_bound, label)
        return label_expr


# Audience rating in points, and revenue in dollars.
RATING_BANDS = Bands((0, 6.5, 7.5, 8.5, 10), ("low", "medium", "high", "excellent"))
GROSS_BANDS = Bands((0, 50_000_000, 200_000_000, math.inf), ("low", "medium", "high"))

# Minimum rating for each verdict label shown with a prediction.
VERDICT_THRESHOLDS = {"excellent": 8.0, "very_good": 7.0, "good": 6.0, "low": -math.inf}


def verdict(rating: Column) -> Column:
    """Map an unrounded rating to its verdict label, preserving nulls."""
    return F.coalesce(
        *[
            F.when(rating >= threshold, name)
            for name, threshold in VERDICT_THRESHOLDS.items()
        ]
    )


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return (F.floor(year / 10) * 10).try_cast("int")
