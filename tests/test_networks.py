"""Recurrent networks: gradients, data-parallel training, hyperparameter search and holdout accuracy."""

import numpy as np
import pytest

from panelcast.config import NetParams
from panelcast.models import hyperband
from panelcast.plans.features import sequence_windows
from panelcast.runtime import create_local_df
from tests.support import group_rows, rows

TINY_NET_PARAMS = NetParams(8, 0.1, 8, 0.1, 8, learning_rate=0.03)


@pytest.fixture(scope="module")
def samples(spark):
    """Return sequences labeled with their oldest input plus an offset for one category.

    Predicting the label requires both recurrent state and the one-hot features.
    """
    windows = np.random.default_rng(0).random((2_000, 3, 1)).tolist()
    records = [
        (
            i,
            "ab"[i % 2],
            "train" if i < 1_800 else "validation",
            window,
            window[0][0] + i % 2 / 2,
        )
        for i, window in enumerate(windows)
    ]
    schema = (
        "id int, kind string, split string, inputs array<array<double>>, label double"
    )
    return create_local_df(spark, records, schema)


def test_standard_hyperband_schedule_has_ninety_trials():
    rungs = [
        (r.bracket, r.number, r.n_designs, r.epochs)
        for r in hyperband.build_schedule(30, 3)
    ]
    assert group_rows(rungs, 1) == {
        (3,): [(0, 34, 2), (1, 12, 4), (2, 4, 10), (3, 2, 30)],
        (2,): [(0, 15, 4), (1, 5, 10), (2, 2, 30)],
        (1,): [(0, 8, 10), (1, 3, 30)],
        (0,): [(0, 5, 30)],
    }
