"""Aggregate expressions that return null when undefined, instead of raising or returning floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column) -> Column:
    """Check for at least two distinct values in the group. Computed variance can be non-zero for a constant."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two columns that are null in the same rows; null if either is constant.

    Spark's ``corr`` raises on a constant column in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def bias(truth: Column, prediction: Column) -> Column:
    """Compute the mean signed error, which is positive when predictions are too high."""
    return F.avg(prediction - truth)


def mae(truth: Column, prediction: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(prediction - truth))


def mse(truth: Column, prediction: Column) -> Column:
    """Compute the mean squared error."""
    return F.avg(F.pow(prediction - truth, 2))


def rmse(truth: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(truth, prediction))


def r2(truth: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination (R-squared); null if ``truth`` is constant."""
    return F.when(
        is_non_constant(truth),
        1 - F.try_divide(mse(truth, prediction), F.var_pop(truth)),
    )


def regression_metrics(truth: Column, prediction: Column) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregate columns."""
    return [
        metric(truth, prediction).alias(metric.__name__) for metric in (rmse, mae, r2)
    ]
