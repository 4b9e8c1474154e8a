"""Test the dependencies between concurrent training steps."""

import threading

import pytest

from filmloom.errors import NoTrainingFilmsError
from filmloom.features.splits import TrainingSet
from filmloom.models import registry
from filmloom.models.training import DesignMatrix


def test_search_does_not_block_on_design_matrix_or_mask_its_error(
    spark, monkeypatch, tmp_path
):
    search_started = threading.Event()

    def fake_design_matrix(*_):
        assert search_started.wait(20)
        raise NoTrainingFilmsError("no design")

    def fake_search(*_):
        search_started.set()
        raise NoTrainingFilmsError("no folds")

    monkeypatch.setattr(DesignMatrix, "of", fake_design_matrix)
    monkeypatch.setattr(registry, "search", fake_search)
    with pytest.raises(NoTrainingFilmsError, match="no design"):
        registry.train_models(
            TrainingSet(spark.range(0).toDF("fold"), 0, ()), {"tuned": tmp_path}
        )
