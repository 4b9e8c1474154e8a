"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from filmloom.analysis.estimates import (
    TRACKED_ITEMS,
    estimate_distinct_counts,
    estimate_top_keywords,
    estimate_frequent_people,
)
from filmloom.plans import estimates, exploration_sql, overviews_sql
from filmloom.schema import CATEGORY_FIELDS, CREDIT_FIELDS
from tests.support import index_by_key, records, run_sql


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def movies(folder):
    return records(run_sql(folder, "FROM movies"))


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def assert_near_quantile(estimate, values, p):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= (p + 0.001) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (p - 0.001) * len(values) - 1


def assert_heavy_hitters(actual: list[dict], exact_counts: Counter):
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.001 * total} <= {
        row["person"] for row in actual
    }
    for row in actual:
        assert row["present"] == total and exact_counts[row["person"]] >= 0.0005 * total
        assert abs(row["estimate"] - exact_counts[row["person"]]) <= 0.00025 * total


def test_approx_quantiles(spark, folder, movies):
    rows = records(estimates.approx_quantiles(spark, folder))
    assert len({(row["column_name"], row["pct"]) for row in rows}) == len(rows) == 24
    for row in rows:
        values = list(filter(is_finite, (film[row["column_name"]] for film in movies)))
        assert row["present"] == len(values) and (row["estimate"] is None) == (
            not values
        )
        if values:
            assert_near_quantile(row["estimate"], values, row["pct"] / 100)


def test_approx_popular_films(spark, folder, movies):
    high_rated = [
        film for film in movies if is_finite(film["rating"]) and film["rating"] >= 8
    ]
    votes = {
        film["movie_id"]: film["no_of_votes"]
        for film in high_rated
        if film["no_of_votes"] is not None
    }
    actual = index_by_key(estimates.approx_popular_films(spark, folder), "movie_id")
    thresholds = {row["vote_threshold"] for row in actual.values()}
    assert len(thresholds) == bool(votes)
    for threshold in thresholds:
        assert_near_quantile(threshold, votes.values(), 0.7)
        assert set(actual) == {
            movie_id for movie_id, count in votes.items() if count >= threshold
        }


def test_approx_gross_quartiles(spark, folder):
    groups = defaultdict(list)
    for film in records(run_sql(folder, exploration_sql.REVENUE_BANDS)):
        groups[film["main_genre"], film["decade"]].append(film["gross"])
    rows = records(estimates.approx_gross_quartiles(spark, folder))
    actual = {(row["main_genre"], row["decade"]): row for row in rows}
    assert set(actual) == {key for key in groups if None not in key}
    for key, row in actual.items():
        assert (
            row["films"] == len(groups[key])
            and row["q1"] <= row["median_gross"] <= row["q3"]
        )
        for name, p in (("q1", 0.25), ("median_gross", 0.5), ("q3", 0.75)):
            assert_near_quantile(row[name], groups[key], p)


def test_approx_top_keywords(spark, folder):
    films = records(run_sql(folder, overviews_sql.OVERVIEW_KEYWORDS))
    exact_counts = Counter(word for film in films for word in film["keywords"])
    actual = index_by_key(estimates.approx_top_keywords(spark, folder), "keyword")
    ranking = sorted(actual, key=lambda word: (-actual[word]["estimate"], word))
    assert [actual[word]["place"] for word in ranking] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    max_omitted_count = max(
        (count for word, count in exact_counts.items() if word not in actual), default=0
    )
    for word, row in actual.items():
        assert (
            abs(row["estimate"] - exact_counts[word]) <= 0.0002 * exact_counts.total()
        )
        assert max_omitted_count - exact_counts[word] <= 0.0004 * exact_counts.total()


def test_approx_distinct_values(spark, folder, movies):
    actual = index_by_key(estimates.approx_distinct_values(spark, folder), "field_name")
    assert set(actual) == set(CATEGORY_FIELDS)
    for name, row in actual.items():
        values = [film[name] for film in movies if film[name] is not None]
        assert row["present"] == len(values)
        assert row["estimate"] == pytest.approx(len(set(values)), rel=0.05)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    def estimate_distinct(num_rows, num_partitions, value):
        names_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            f"string({value}) AS name"
        )
        return estimate_distinct_counts(names_df, ["name"]).first().estimate

    assert (
        estimate_distinct(50_000, 1, "id")
        == estimate_distinct(150_000, 4, "id * 7 % 50000")
        == pytest.approx(50_000, rel=0.03)
    )


def test_approx_prolific_people(spark, folder, movies):
    actual = records(estimates.approx_prolific_people(spark, folder))
    for name in CREDIT_FIELDS:
        exact_counts = Counter(film[name] for film in movies if film[name] is not None)
        assert_heavy_hitters(
            [row for row in actual if row["field_name"] == name], exact_counts
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    person_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN 'known' || int(sqrt(id) * 2) ELSE string(id) END"
    credit_exprs = [f"{person_expr} AS {name}" for name in CREDIT_FIELDS]
    movies_df = spark.range(8 * TRACKED_ITEMS, numPartitions=2).selectExpr(
        *credit_exprs
    )
    exact_counts = Counter(movies_df.select("director").toArrow()[0].to_pylist())
    assert_heavy_hitters(
        records(estimate_frequent_people(movies_df).filter("field_name = 'director'")),
        exact_counts,
    )


def test_top_keyword_counts_are_exact_without_heavy_hitters(spark):
    unique_keywords_df = spark.range(5 * TRACKED_ITEMS, numPartitions=2).selectExpr(
        "string(id) AS keyword"
    )
    assert [
        row["estimate"] for row in records(estimate_top_keywords(unique_keywords_df))
    ] == [1] * 20


def test_sketch_capacity_grows_for_smaller_min_share(spark):
    person_expr = "if(id % 100 = 0, concat('often', id div 100 % 250), string(id))"
    movies_df = spark.range(200_000).selectExpr(
        f"{person_expr} AS director",
        *[f"string(NULL) {name}" for name in CREDIT_FIELDS[1:]],
    )
    actual = {
        row.person
        for row in estimate_frequent_people(movies_df, min_share=8 / 200_000).collect()
    }
    assert actual == {f"often{i}" for i in range(250)}
    with pytest.raises(ValueError, match="too small"):
        estimate_frequent_people(movies_df, min_share=1e-6)
