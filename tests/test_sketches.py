"""Test that sketch results are consistent regardless of how partitions are grouped for merging."""

import pytest

from filmloom.operators import sketches
from filmloom.session import session_settings

NUM_ROWS = 120_000
AGGREGATIONS = {
    "rows": sketches.count(),
    "present": sketches.count("number"),
    "quartiles": sketches.quantiles("number", [0.25, 0.75], 8_192),
    "names": sketches.distinct_count("name", 14),
    "frequent": sketches.frequent_items("name", 1, 1_000),
    "frequent_hash": sketches.frequent_items("xxhash64(name)", 1, 1_000),
}


@pytest.fixture
def table(spark):
    columns = (
        "id % 2 AS side",
        "if(id % 5 = 0, NULL, id) AS number",
        "if(id % 3 = 0, 'hot', string(id)) AS name",
    )
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(*columns)


@pytest.mark.parametrize("run", [1, 5, 1_000])
def test_sketches_are_accurate_for_any_partition_group_size(table, monkeypatch, run):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_RUN", run)
    groups = sketches.aggregate_sketches(table, AGGREGATIONS, ["side"]).collect()
    assert sorted(group.side for group in groups) == [0, 1]
    for group in groups:
        assert (group.rows, group.present) == (NUM_ROWS // 2, NUM_ROWS * 2 // 5)
        assert group.quartiles == pytest.approx(
            [0.25 * NUM_ROWS, 0.75 * NUM_ROWS], abs=0.001 * NUM_ROWS
        )
        assert group.names == pytest.approx(NUM_ROWS / 3, rel=0.03)
        [(name, count)] = group.frequent
        assert name == "hot" and count == pytest.approx(NUM_ROWS / 6, rel=0.02)


def test_handles_empty_shuffle_partitions(spark, table):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = sketches.aggregate_sketches(table, AGGREGATIONS).first()
    assert (actual.rows, actual.frequent[0].item) == (NUM_ROWS, "hot")


def test_handles_empty_input(table):
    empty_df = table.filter("side = 2")
    assert tuple(sketches.aggregate_sketches(empty_df, AGGREGATIONS).first()) == (
        0,
        0,
        None,
        0,
        [],
        [],
    )
    assert sketches.aggregate_sketches(empty_df, AGGREGATIONS, ["side"]).collect() == []


def test_handles_all_null_columns(table):
    actual = sketches.aggregate_sketches(
        table.selectExpr("bigint(NULL) AS number", "string(NULL) AS name"), AGGREGATIONS
    ).first()
    assert (actual.rows, actual.present, actual.quartiles, actual.names) == (
        NUM_ROWS,
        0,
        None,
        0,
    )
