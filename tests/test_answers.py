"""Tests that the tree ensemble scores only valid films."""

from pyspark.sql import functions as F

from filmloom.features.selection import select_films_for_fitting
from filmloom.models.settings import BoostingSettings
from filmloom.models.training import DesignMatrix
from filmloom.models.tree_sum import TreeEnsemble
from filmloom.scoring.answers import answer
from tests import made_up


def test_rejected_entries_are_not_scored(spark, monkeypatch):
    raw_df = made_up.make_dataframe(
        spark,
        "raw_films",
        [made_up.make_raw_film(key, meta_score=str(90 * key)) for key in (1, 2)],
    )
    films_df = select_films_for_fitting(raw_df).selectExpr(
        "*", "'any' AS model_name", "if(row_id = 1, 'ok', 'invalid') AS status"
    )
    model = DesignMatrix.of(films_df).fit(BoostingSettings(rounds=1))
    rating_udf = F.udf(
        lambda should_score, meta_score: (
            {90: 7.5}[meta_score] if should_score else None
        ),
        "double",
    )
    monkeypatch.setattr(
        TreeEnsemble,
        "prediction",
        lambda _, should_score: rating_udf(should_score, "meta_score"),
    )
    actual = sorted(map(tuple, answer(films_df, "row_id", {"any": model}).collect()))
    assert actual == [
        (1, "any", "ok", 7.5, 2.5, "very_good"),
        (2, "any", "invalid", None, None, None),
    ]
