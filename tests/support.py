"""Helpers for comparing results."""

import math
import statistics
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filmloom.models.registry import TrainingConfig
from filmloom.models.search import SearchSettings
from filmloom.models.settings import BoostingSettings, ForestSettings

SMALL_TRAINING_CONFIG = TrainingConfig(
    forest=ForestSettings(trees=20, depth=7),
    boosted=BoostingSettings(rounds=30),
    search=SearchSettings(broad_trials=2, narrow_trials=2, rounds_scale=0.01),
)


def records(result) -> list[dict]:
    """Collect the rows of a DataFrame or Arrow table as dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(result, key: str) -> dict:
    """Index rows by a key column, asserting that its values are unique."""
    rows = records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables are equal as multisets of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(records(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            col: (actual_row[col], expected_row[col])
            for col in expected_row
            if not _close(actual_row[col], expected_row[col])
        }
        assert not differences, f"{differences} in {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def expected_verdict(rating: float) -> str:
    """Return the expected verdict label for a rating."""
    return ["low", "good", "very_good", "excellent"][
        sum(rating >= threshold for threshold in (6, 7, 8))
    ]


def compute_error_metrics(pairs: list[tuple[float, float]]) -> dict:
    """Compute the mean rating, bias, MAE and RMSE of (rating, prediction) pairs."""
    errors = [prediction - rating for rating, prediction in pairs]
    return {
        "mean_rating": statistics.fmean(rating for rating, _ in pairs),
        "bias": statistics.fmean(errors),
        "mae": statistics.fmean(map(abs, errors)),
        "rmse": math.sqrt(statistics.fmean(error**2 for error in errors)),
    }


def pearson_correlation(pairs: Iterable[tuple]) -> float:
    """Compute Pearson's r, ignoring pairs that contain a null."""
    return statistics.correlation(*zip(*(pair for pair in pairs if None not in pair)))


def _row_sort_key(row: dict) -> tuple:
    values = [row[col] for col in sorted(row)]
    exact_key = [
        "double" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
