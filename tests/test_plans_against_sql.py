"""Test that every plan with a DuckDB reference query returns the same columns and rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from filmloom.plans.index import all_plans
from tests.support import assert_same_rows, run_sql

# Test case -> (session fixture name, data directory fixture name).
CASES = {
    "supplied": ("spark", "data_dir"),
    "odd": ("shuffling_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def statement(plan) -> str | None:
    """Return the plan's reference query from its sibling `_sql` module, or None if it has none."""
    module_name = f"{plan.__module__}_sql"
    return (
        getattr(import_module(module_name), plan.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


PLANS = {
    name: (plan, statement(plan))
    for name, plan in all_plans().items()
    if statement(plan)
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(request, name, case):
    session, input_dir = map(request.getfixturevalue, CASES[case])
    plan, sql = PLANS[name]
    actual = plan(session, input_dir).toArrow()
    expected = run_sql(input_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert case == "empty" or actual.num_rows > 0
