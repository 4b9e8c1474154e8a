"""Test the generic operators against brute-force results, including the code paths used for large inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.operators.counting import encode, integer_histogram, value_counts
from filmloom.operators.lookup import BROADCAST_SETTING, Lookup, join_lookup
from filmloom.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    values_at_ranks,
)
from filmloom.operators.ranking import add_row_numbers
from filmloom.operators.sizing import has_at_most_rows
from filmloom.sources.tables import literal_table
from tests.support import assert_same_rows, index_by_key, get_physical_plan

PROBABILITIES = {"least": 0.0, "q25": 0.25, "q50": 0.5, "q70": 0.7, "most": 1.0}


def generate_edge_case_groups() -> dict[str, list]:
    rng = random.Random(1)
    return {
        "heavy tail": [rng.lognormvariate(15, 3) for _ in range(2000)],
        "one narrow range": [1e9 + rng.random() / 1000 for _ in range(3000)]
        + [1e9 + 1000],
        "one hot value": [5.0] * 2000
        + [rng.uniform(4.999, 5.001) for _ in range(2000)],
        "both signs": [
            rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(500)
        ]
        + [0.0, -0.0, 5e-324],
        "gaps": [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf],
        "single": [7.0],
        "nothing": [None],
    }


@pytest.mark.parametrize(
    ("session", "max_cell_rows"),
    [("spark", 10**6), ("spark", 20), ("shuffling_spark", 5000)],
)
def test_exact_quantiles_match_numpy(request, session, max_cell_rows):
    """Cover no range refinement, repeated refinement, and a single refinement using a shuffle join."""
    groups = generate_edge_case_groups()
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = literal_table(
        request.getfixturevalue(session), rows, "name string, value double"
    ).repartition(3)
    actual = exact_quantiles(
        df,
        "value",
        PROBABILITIES,
        ["name"],
        {"ones": F.lit(1)},
        max_cell_rows=max_cell_rows,
    )
    actual = index_by_key(actual, "name")
    assert set(actual) == set(groups) - {"nothing"}
    for name, row in actual.items():
        values = [
            value
            for value in groups[name]
            if value is not None and math.isfinite(value)
        ]
        assert row["count"] == row["ones"] == len(values)
        tolerance = 1e-15 if name == "one narrow range" else 1e-12
        expected = np.quantile(values, list(PROBABILITIES.values()))
        assert [row[column] for column in PROBABILITIES] == pytest.approx(
            expected, rel=tolerance, abs=0
        )


def test_values_at_ranks_preserves_bigint_precision(spark):
    values = [2**62 + offset for offset in range(300)] + [-(2**63), 2**63 - 1]
    ranks = {"first": "0", "inner": "101", "last": "count - 1", "beyond": "count"}
    df = literal_table(spark, zip(values), "value bigint")
    [row] = values_at_ranks(df, "value", ranks, max_cell_rows=10).collect()
    assert tuple(row) == (302, -(2**63), 2**62 + 100, 2**63 - 1, None)


def test_column_quantiles_interpolate(spark):
    df = literal_table(
        spark,
        [(value, value, None) for value in (1, 2, 3, 10)],
        "a int, b bigint, c double",
    )
    assert column_quantiles(df, {"a": 0.5, "b": 0.7, "c": 0.5}) == {
        "a": 2.5,
        "b": pytest.approx(3.7),
        "c": None,
    }


def test_has_at_most_rows(spark):
    assert [has_at_most_rows(spark.range(10), max_rows) for max_rows in (9, 10)] == [
        False,
        True,
    ]


def make_skewed_df(session):
    """Build a DataFrame where half the rows share one key and a sixth have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END")
    return session.range(12_000, numPartitions=3).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    skewed_df = make_skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(4000, numPartitions=2).selectExpr(
        "id div 2 AS key", "id AS payload"
    )
    assert_same_rows(
        join_lookup(skewed_df, Lookup.of(lookup_df), ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(
        make_skewed_df(session), Lookup.of(session.range(100).toDF("key")), ["key"]
    )
    partition_sizes = Counter(
        joined_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(partition_sizes.values()) < 1.2 * 12_000 / 8


def test_salted_join_handles_empty_input(shuffling_spark):
    assert (
        join_lookup(
            make_skewed_df(shuffling_spark).filter("id < 0"),
            Lookup.of(shuffling_spark.range(5)),
            ["id"],
        ).count()
        == 0
    )


def test_encoding_small_batch_does_not_shuffle_large_lookup(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    lookup = Lookup.of(
        value_counts(
            session.range(3000).selectExpr("string(id % 1000) AS name"), ["name"]
        )
    )
    batch_df = literal_table(
        session, [(1, "7"), (2, "new"), (3, None)], "id int, name string"
    )
    encoded_df = encode(batch_df, lookup, {"name": "frequency"})
    assert not lookup.is_small and "hashpartitioning" not in get_physical_plan(
        encoded_df
    )
    assert dict(encoded_df.collect()) == {1: 3, 2: None, 3: None}


def test_broadcast_limit_is_shared_across_encoded_columns(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(600).selectExpr(
        "string(id % 150) AS a", "string(id % 100) AS b", "string(id % 120) AS c"
    )
    encoded_df = encode(
        df, Lookup.of(value_counts(df, df.columns)), {"a": "x", "b": "y", "c": "z"}
    )
    assert get_physical_plan(encoded_df).count("BroadcastHashJoin") == 1
    assert encoded_df.collect() == [(4, 6, 5)] * 600


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1000).selectExpr("xxhash64(id) AS key")
    sorted_rows = sorted(
        add_row_numbers(df, "number", start=5, order=["key"]).collect()
    )
    assert [row.number for row in sorted_rows] == list(range(5, 1005))
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)
    sparse_df = session.range(1000).filter("id < 100 OR id > 900")
    assert sorted(
        row.number for row in add_row_numbers(sparse_df, "number").collect()
    ) == list(range(1, 200))


def test_histogram_puts_constant_values_in_first_bin(spark):
    bins = index_by_key(
        integer_histogram(spark.range(4).selectExpr("12 AS n"), F.col("n"), 3, "rows"),
        "bin_no",
    )
    assert [bins[bin_no]["rows"] for bin_no in range(3)] == [4, 0, 0]
    assert {(row["bin_from"], row["bin_to"]) for row in bins.values()} == {(12, 12)}
