"""Plan discovery and lookup by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from filmloom.errors import FilmloomError
from filmloom.plans import (
    catalogue,
    estimates,
    exploration,
    features,
    models,
    overviews,
    scoring,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            catalogue,
            exploration,
            overviews,
            estimates,
            features,
            models,
            scoring,
            streams,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_plan(name: str) -> Plan:
    """Return the plan called ``name``, or raise ``FilmloomError`` if it does not exist."""
    plans = all_plans()
    if name not in plans:
        raise FilmloomError(
            f"There is no plan {name!r}. The plans are: {', '.join(plans)}."
        )
    return plans[name]
