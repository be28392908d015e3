"""Gradient-boosted trees trained on all rows of a feature table.

Splits and leaf values are computed from aggregates over the whole table, with one Spark job per
tree level. MLlib has no quantile loss; here models for several quantiles share the same jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.config import SEED, FeatureSet, PooledTreeParams
from panelcast.errors import MissingInputError
from panelcast.models.binning import Binning, bin_edges, compute_distributions
from panelcast.models.boosting import Booster
from panelcast.models.forest import TREE_SCHEMA
from panelcast.models.histograms import Trees
from panelcast.models.spread_rows import SpreadRows
from panelcast.operators.encoding import fit_category_levels
from panelcast.runtime import (
    run_concurrently,
    get_shared_root,
    ship_package,
    create_local_df,
)


def bin_and_distribute(
    df: DataFrame,
    features: FeatureSet,
    key: Column,
    is_training: Column,
    n_fits: int,
    max_bins: int,
) -> tuple[Binning, SpreadRows]:
    """Bin a feature table using edges from its training rows; distribute it for ``n_fits`` fits."""
    if max_bins < 2:
        raise ValueError(f"A feature needs at least two bins, not {max_bins}")
    spark = df.sparkSession
    n_rows, levels, distributions = run_concurrently(
        spark,
        df.count,
        lambda: fit_category_levels(df, features.flags),
        lambda: compute_distributions(
            df.filter(is_training), features.numeric, max_bins
        ),
    )
    if not n_rows:
        raise MissingInputError("There are no rows to train on")
    binning = Binning(
        {name: bin_edges(*x, max_bins) for name, x in distributions.items()}, levels
    )
    ship_package(spark)
    get_shared_root(spark)
    keyed_df = df.withColumns({"_key": key, "_is_training": is_training})
    binned_df = binning.encode(keyed_df, ["_key", "_is_training", "quantity"])
    return binning, SpreadRows(binned_df, n_rows, n_fits, binning.slots.dtype)


def fit_pooled_trees(
    df: DataFrame,
    features: FeatureSet,
    targets: Mapping[str, float | None],
    params: PooledTreeParams = PooledTreeParams(),
    *,
    seed: int = SEED,
) -> DataFrame:
    """Fit models that predict ``quantity`` and return them as model store rows.

    Each model's first tree holds its base value and the model's ``feature_names``.

    Args:
        df: A feature table without nulls, whose remaining columns identify a row. It is scanned
            several times, so it should be materialized.
        targets: Maps each model name to the quantile it estimates, or to None for the mean.
    """
    key = F.hash(*df.drop(*features.numeric, "quantity").columns)
    n_fits = len(targets)
    binning, train_rows = bin_and_distribute(
        df, features, key, lit(True), n_fits, params.max_bins
    )
    settings = {
        name: np.full(n_fits, float(value)) for name, value in asdict(params).items()
    }
    quantiles = np.array(list(targets.values()), np.float64)
    with train_rows:
        booster = Booster(train_rows, binning.slots, settings, quantiles, seed)
        rounds = [(booster.base, None), *booster.fit_all()]
    serialized_trees = [
        (
            name,
            _serialize_tree(trees, gains, fit, binning),
            None if round_idx else binning.feature_names,
        )
        for round_idx, (trees, gains) in enumerate(rounds)
        for fit, name in enumerate(targets)
    ]
    tree_rows = [(tree_id, *tree) for tree_id, tree in enumerate(serialized_trees, 1)]
    return create_local_df(
        df.sparkSession, tree_rows, f"{TREE_SCHEMA}, feature_names array<string>"
    )


def _serialize_tree(
    trees: Trees, gains: np.ndarray | None, root: int, binning: Binning
) -> list:
    """Convert one tree to the model store format, with nodes in breadth-first order."""
    queue, nodes = [root], []
    for node in queue:
        _, slot, _, left = trees.splits[:, node].tolist()
        if left == node:
            nodes.append((None, None, None, None, None, trees.values[node]))
        else:
            feature_name = binning.feature_names[binning.slots.feature[slot]]
            children = len(queue), len(queue) + 1
            nodes.append(
                (feature_name, binning.threshold[slot], *children, gains[node], None)
            )
            queue += [left, left + 1]
    return nodes
