"""Hyperband search over network hyperparameters (Li et al. 2018).

Each *bracket* starts with random configurations and promotes the best ones from rung to rung. All
brackets advance through the epochs together, so the active configurations share every Spark job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from panelcast.config import SEED, NetParams
from panelcast.models.sequence import Run, Trainer

# Candidate values for each network hyperparameter.
SEARCH_SPACE = {
    "lstm_1_units": (50, 75, 100, 125, 150),
    "dropout_1": (0.2, 0.3, 0.4, 0.5),
    "lstm_2_units": (30, 50, 70, 90),
    "dropout_2": (0.2, 0.3, 0.4, 0.5),
    "dense_units": (20, 30, 40, 50),
    "learning_rate": (0.01, 0.001, 0.0001),
}


@dataclass(frozen=True)
class Rung:
    """One round of a bracket: how many configurations to train, and up to which epoch."""

    bracket: int
    number: int
    n_designs: int
    epochs: int


@dataclass(frozen=True)
class TrialResult:
    """A configuration's lowest loss during a rung; ``place`` is its 1-based rank by that loss."""

    rung: Rung
    place: int
    params: NetParams
    val_loss: float


def build_schedule(max_epochs: int, factor: int) -> list[Rung]:
    """Return the rungs of all brackets, ordered by their final epoch."""
    if max_epochs < 1 or factor < 2:
        raise ValueError("Hyperband needs at least 1 epoch and a factor of at least 2")
    n_brackets = sum(factor**power <= max_epochs for power in range(max_epochs))
    rungs = []
    for bracket in range(n_brackets):
        n_final_configs = math.ceil(1 + math.log(max_epochs, factor)) / (bracket + 1)
        for rung_index in range(bracket + 1):
            reduction = factor ** (bracket - rung_index)
            n_configs = math.ceil(n_final_configs * reduction)
            rungs.append(
                Rung(bracket, rung_index, n_configs, math.ceil(max_epochs / reduction))
            )
    return sorted(rungs, key=lambda rung: (rung.epochs, rung.number))


def _sample_distinct_configs(n_configs: int, seed: int) -> list[NetParams]:
    shape = [len(values) for values in SEARCH_SPACE.values()]
    flat_indices = np.resize(
        np.random.default_rng(seed).permutation(math.prod(shape)), n_configs
    )
    return [
        NetParams(
            **{name: SEARCH_SPACE[name][i] for name, i in zip(SEARCH_SPACE, indices)}
        )
        for indices in zip(*np.unravel_index(flat_indices, shape))
    ]


def search(
    trainer: Trainer, max_epochs: int, factor: int, seed: int = SEED
) -> tuple[list[TrialResult], Run]:
    """Run Hyperband, and return all trial results and the run with the lowest validation loss."""
    rungs = build_schedule(max_epochs, factor)
    first_rungs = [rung for rung in rungs if rung.number == 0]
    configs = _sample_distinct_configs(
        sum(rung.n_designs for rung in first_rungs), seed
    )
    active_runs = {
        rung.bracket: [trainer.start(configs.pop()) for _ in range(rung.n_designs)]
        for rung in first_rungs
    }
    all_runs = [run for runs in active_runs.values() for run in runs]
    rung_sizes = {(rung.bracket, rung.number): rung.n_designs for rung in rungs}
    trials = []
    for rung in rungs:
        trainer.train(
            [run for runs in active_runs.values() for run in runs], rung.epochs
        )
        ranked = sorted(active_runs[rung.bracket], key=lambda run: run.recent_loss)
        for rank, run in enumerate(ranked, 1):
            trials.append(TrialResult(rung, rank, run.network.params, run.recent_loss))
        active_runs[rung.bracket] = ranked[
            : rung_sizes.get((rung.bracket, rung.number + 1), 0)
        ]
        for promoted in active_runs[rung.bracket]:
            promoted.renew()
    return trials, min(all_runs, key=lambda run: run.best_loss)
