"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from filmloom.operators.lookup import Lookup, filter_by_ids
from filmloom.plans.index import find_plan
from tests.support import get_physical_plan

# Plan name -> (maximum number of shuffles, expected scanned columns).
EXPECTED_PLAN_SHAPES = {
    "read_film_files": (0, "file_id content"),
    "file_header_audit": (0, "file_id content"),
    "revenue_bands": (0, "movie_id released_year genre rating gross"),
    "overview_keywords": (0, "movie_id overview"),
    "popular_films": (
        0,
        "movie_id series_title released_year genre rating no_of_votes",
    ),
    "top_recommendations": (
        0,
        "movie_id series_title released_year genre rating no_of_votes",
    ),
    "gross_outliers": (0, "movie_id series_title rating gross"),
    "person_frequencies": (0, "movie_id director star1 star2 star3 star4"),
    "holdout_split": (0, "row_id rating"),
    "strongest_correlations": (
        1,
        "released_year runtime rating meta_score no_of_votes gross",
    ),
    "top_keywords": (1, "overview"),
    "approx_distinct_values": (3, "genre director star1 star2 star3 star4"),
    "parse_score_requests": (1, "request_id payload"),
    "validate_form_entries": (
        1,
        "entry_id released_year certificate runtime meta_score no_of_votes",
    ),
}


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return lambda name: get_physical_plan(find_plan(name)(session, odd_dir))


@pytest.mark.parametrize("name", EXPECTED_PLAN_SHAPES)
def test_shuffle_count_and_column_pruning(plan_of, name):
    plan, (max_shuffles, columns) = plan_of(name), EXPECTED_PLAN_SHAPES[name]
    assert len(re.findall(r"\bExchange ", plan)) <= max_shuffles
    assert set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    ) == set(columns.split())
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", ["read_film_files", "malformed_film_records"])
def test_files_are_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_id_filter_is_pushed_down(spark, tmp_path):
    spark.range(-1000, 1000).write.parquet(str(tmp_path / "table"))
    ids = Lookup.of(spark.range(-1000, 2000).filter("id IN (-900, -898, 700, 1500)"))
    filtered_df = filter_by_ids(spark.read.parquet(str(tmp_path / "table")), ids)
    assert sorted(row.id for row in filtered_df.collect()) == [-900, -898, 700]
    assert (
        "And(GreaterThanOrEqual(id,-900),LessThanOrEqual(id,-898))"
        in get_physical_plan(filtered_df)
    )


def test_threshold_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan_of("popular_films"))
    assert (
        "GreaterThanOrEqual(rating,8.0)" in pushed_filters
        and "GreaterThanOrEqual(no_of_votes" in pushed_filters
    )


def test_top_n_per_group_is_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("genre_keywords"))


def test_payloads_are_parsed_once(plan_of):
    assert plan_of("unseen_value_rates").count("from_json(") == 1


def test_upsert_does_not_shuffle_catalogue(plan_of):
    plan = plan_of("upsert_film_updates")
    assert "SortMergeJoin" not in plan and len(re.findall(r"\bExchange ", plan)) == 1
