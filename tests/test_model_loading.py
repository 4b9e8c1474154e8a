"""Tests for how many times a plan loads the models it trains on demand."""

from filmloom.models.registry import TrainingConfig
from filmloom.models.settings import ForestSettings
from filmloom.models.tree_sum import TreeEnsemble
from filmloom.plans.scoring import score_json_requests


def test_newly_trained_model_is_loaded_once(spark, odd_dir, tmp_path, monkeypatch):
    original_load = TreeEnsemble.load
    loaded_paths = []
    monkeypatch.setattr(
        TreeEnsemble,
        "load",
        lambda session, folder: loaded_paths.append(folder)
        or original_load(session, folder),
    )
    monkeypatch.setattr(
        "filmloom.plans.inputs.model_folders", lambda *_: {"forest": str(tmp_path)}
    )
    scored_df = score_json_requests(
        spark, odd_dir, TrainingConfig(forest=ForestSettings(trees=2, depth=2))
    )
    assert scored_df.filter("prediction IS NOT NULL").count() > 0
    assert len(loaded_paths) == 1
