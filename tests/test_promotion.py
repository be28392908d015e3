"""Yearly model reviews: promotion, recovery from interruption and point-in-time correctness."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from panelcast.config import PooledTreeParams
from panelcast.livestock import PLANT_KEYS
from panelcast.plans import promotion
from panelcast.plans.master import plant_panel
from panelcast.plans.promotion import ModelRegistry, retrain_and_promote
from panelcast.sources.workspace import Workspace
from tests.support import assert_same_rows, rows

FAST_TREE_PARAMS = PooledTreeParams(n_estimators=12, learning_rate=0.4, max_depth=3)
GRAIN = [*PLANT_KEYS, "period"]


def _rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_reviews_are_resumable_and_unaffected_by_future_data(
    spark, data_dir, tmp_path, monkeypatch
):
    def run(workspace_name):
        return retrain_and_promote(
            spark, data_dir, str(tmp_path / workspace_name), params=FAST_TREE_PARAMS
        )

    def interrupt_2024_review(registry, year, *args):
        if year == 2024:
            raise InterruptedError
        original_review(registry, year, *args)

    original_review = ModelRegistry.review
    panel = plant_panel(spark, data_dir)
    Workspace(spark, tmp_path / "early").write(
        "plant_panel", panel.filter(F.year("period") < 2024)
    )
    rows_before_2024 = rows(run("early"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "review", interrupt_2024_review)
        run("stopped")
    monkeypatch.delattr(promotion, "fit_pooled_trees")
    resumed = run("stopped")
    assert_same_rows(rows(resumed.filter(F.year("period") == 2023)), rows_before_2024)
    registry_files = sorted(Path(tmp_path, "stopped", "registry").rglob("part-*"))
    assert rows(run("stopped")) == rows(resumed) and resumed.count() > len(
        rows_before_2024
    )
    assert (
        sorted(Path(tmp_path, "stopped", "registry").rglob("part-*")) == registry_files
    )
