"""Tests for encoding multiple columns from a single lookup table."""

from filmloom.operators.counting import encode, value_counts
from filmloom.operators.lookup import Lookup
from filmloom.sources.tables import literal_table
from tests.support import get_physical_plan


def test_small_lookup_is_broadcast_once_for_all_columns(spark):
    rows = [(1, "x", "x", None), (2, "x", "", "b:x"), (3, "", "y", "b:x")]
    df = literal_table(spark, rows, "id int, a string, b string, c string")
    encoded_df = encode(
        df,
        Lookup.of(value_counts(df, ["a", "b", "c"])),
        {"a": "in_a", "b": "in_b", "c": "in_c"},
    )
    assert encoded_df.columns == ["id", "in_a", "in_b", "in_c"]
    assert sorted(map(tuple, encoded_df.collect())) == [
        (1, 2, 1, None),
        (2, 2, 1, 2),
        (3, 1, 1, 2),
    ]
    assert get_physical_plan(encoded_df).count("ReusedExchange") == 2
