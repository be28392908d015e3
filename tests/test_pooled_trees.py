"""Boosted trees pooled across all series: model training and the jobs' holdout accuracy."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from panelcast.config import QUANTILES, FeatureSet, PooledTreeParams
from panelcast.errors import MissingInputError
from panelcast.livestock import PLANT_KEYS
from panelcast.models import boosting, pooled_trees, spread_rows
from panelcast.models.forest import load_forests, score
from panelcast.models.summaries import Ranks, merge
from panelcast.plans.forecasting import batch_predict
from panelcast.runtime import create_local_df
from tests.support import assert_same_rows, to_pandas, rows, query_pandas

FEATURES = FeatureSet(statics=("x", "z"), lags=(), flags=("kind",))
GRAIN = [*PLANT_KEYS, "period"]
SMALL = PooledTreeParams(n_estimators=4, learning_rate=0.25, max_depth=2)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 10, 600)
    z = rng.integers(-3, 3, 600)
    kinds = list("abc") * 200
    y = 50 * (x >= 6) + 20 * (np.array(kinds) == "b") + z + rng.normal(0, 1, 600)
    records = zip(range(600), kinds, x.tolist(), z.tolist(), y.tolist())
    return create_local_df(
        spark, records, "id int, kind string, x int, z int, quantity double"
    )


@pytest.mark.parametrize("subtract_from", [0, 1_000])
def test_boosting_matches_exhaustive_split_search(examples, monkeypatch, subtract_from):
    monkeypatch.setattr(boosting, "_MIN_ROWS_TO_SUBTRACT", subtract_from)
    params = PooledTreeParams(25, max_depth=3, subsample=1, colsample_bytree=1)
    trees = pooled_trees.fit_pooled_trees(examples, FEATURES, {"m": None}, params)
    scored = to_pandas(score(examples, load_forests(trees, ["m"]), FEATURES))
    residual_history = [(scored.quantity - scored.quantity.mean()).to_numpy()]
    candidate_splits = [scored[c] >= v for c in "xz" for v in set(scored[c])]
    candidate_splits = np.array(
        candidate_splits + [scored.kind == kind for kind in "abc"]
    )

    def fit_predict_tree(node_mask, depth):
        residuals = residual_history[-1]

        def score_child(mask):
            return residuals[node_mask & mask].sum() ** 2 / (
                (node_mask & mask).sum() + 1
            )

        if not depth:
            return node_mask * residuals[node_mask].sum() / (node_mask.sum() + 1)
        right = max(
            candidate_splits, key=lambda mask: score_child(mask) + score_child(~mask)
        )
        return fit_predict_tree(node_mask & right, depth - 1) + fit_predict_tree(
            node_mask & ~right, depth - 1
        )

    for _ in range(params.n_estimators):
        residual_history.append(
            residual_history[-1]
            - 0.05 * fit_predict_tree(np.ones(len(scored), bool), 3)
        )
    np.testing.assert_allclose(
        scored.quantity - scored.m, residual_history[-1], atol=1e-5
    )
    assert trees.first().feature_names == ["x", "z", "kind_a", "kind_b", "kind_c"]


def test_models_are_independent_of_partitioning_checkpoints_and_cache_eviction(
    spark, examples, monkeypatch
):
    def fit(df):
        return rows(
            pooled_trees.fit_pooled_trees(
                df, FEATURES, {"mean": None, "high": 0.9}, SMALL
            )
        )

    def evict_cache_then_total(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_total(*args)

    monkeypatch.setattr(boosting, "RANK_POINTS", examples.count())
    expected = fit(examples)
    original_total = spread_rows.SpreadRows.total
    monkeypatch.setattr(spread_rows.SpreadRows, "total", evict_cache_then_total)
    monkeypatch.setattr(spread_rows, "_MAX_PAIRS_PER_TASK", 100)
    monkeypatch.setattr(spread_rows, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(spread_rows, "_FAN_IN", 3)
    assert fit(examples.repartition(3)) == expected


def test_large_leaf_quantiles_are_within_rank_error_bound(spark):
    # Values within a leaf differ by about one part in a million and are far from other leaves' values.
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, 20_000)
    y = 1e6 * (1 + x) + rng.lognormal(-3, 1, len(x))
    records = zip(range(len(x)), x.tolist(), y.tolist())
    df = create_local_df(spark, records, "id int, x int, quantity double")
    features = FeatureSet(statics=("x",), lags=())
    params = PooledTreeParams(1, learning_rate=1, max_depth=2, subsample=1)
    trees = pooled_trees.fit_pooled_trees(df, features, QUANTILES, params)
    scored = to_pandas(score(df, load_forests(trees, list(QUANTILES)), features))
    for name, level in QUANTILES.items():
        assert scored[name].nunique() > 1
        for prediction, leaf_targets in scored.groupby(name).quantity:
            assert (leaf_targets < prediction).mean() == pytest.approx(
                level, abs=1 / boosting.RANK_POINTS
            )


@pytest.mark.parametrize("n_values", [1, 40, 64, 50_000])
def test_merged_quantile_sketches_are_exact_or_within_error_bound(n_values):
    rng = np.random.default_rng(n_values)
    values = rng.standard_cauchy((3, n_values)) ** np.array([[1], [3], [5]])
    groups = np.repeat([0, 1, 3], n_values)
    levels = np.array([0.05, 0.5, 0.3, 0.95])
    blocks = np.array_split(rng.permutation(values.size), 9)
    sketches = [Ranks.of(groups[block], values.ravel()[block], 64) for block in blocks]
    estimates = merge(
        [merge(sketches[start : start + 3]) for start in (0, 3, 6)]
    ).quantiles(levels)
    assert estimates[2] == 0
    for group_values, level, estimate in zip(
        values, levels[[0, 1, 3]], estimates[[0, 1, 3]]
    ):
        if n_values <= 64:
            assert estimate == pytest.approx(np.quantile(group_values, level))
        else:
            assert np.mean(group_values < estimate) == pytest.approx(level, abs=3 / 128)


def test_quantile_models_handle_tied_targets_and_perturbed_features(spark, examples):
    tied_df = examples.withColumn("quantity", (examples.x >= 8).cast("double") * 100)
    params = PooledTreeParams(
        n_estimators=12, learning_rate=0.5, max_depth=1, colsample_bytree=1
    )
    trees = pooled_trees.fit_pooled_trees(tied_df, FEATURES, QUANTILES, params)
    perturbed_df = tied_df.withColumn("x", tied_df.x - 1e-6)
    scored = to_pandas(
        score(perturbed_df, load_forests(trees, list(QUANTILES)), FEATURES)
    )
    for name in QUANTILES:
        np.testing.assert_allclose(scored[name], scored.quantity, atol=1)


@pytest.mark.parametrize("max_bins, threshold", [(256, 2022.5), (2, 2019.5)])
def test_close_values_can_be_split_with_enough_bins(spark, max_bins, threshold):
    records = [(n, 2015 + n % 10, float(n % 10 >= 8)) for n in range(100)]
    df = create_local_df(spark, records, "id int, year int, quantity double")
    features = FeatureSet(calendar=("year",), lags=())
    stump_params = PooledTreeParams(1, max_depth=1, max_bins=max_bins)
    trees = pooled_trees.fit_pooled_trees(df, features, {"m": None}, stump_params)
    assert trees.where("tree_id = 2").first().nodes[0][:2] == ("year", threshold)


def test_finds_best_split_in_high_cardinality_category(spark):
    kind = (
        when(col("id") < 12_000, col("id").cast("string"))
        .otherwise("big")
        .alias("kind")
    )
    df = spark.range(12_100).select("id", kind, lit(0).alias("x"), lit(0).alias("z"))
    df = df.withColumn("quantity", (col("kind") == "big").cast("double"))
    stump_params = PooledTreeParams(1, max_depth=1, colsample_bytree=1)
    trees = pooled_trees.fit_pooled_trees(df, FEATURES, {"m": None}, stump_params)
    assert trees.where("tree_id = 2").first().nodes[0].feature == "kind_big"


def test_training_rejects_empty_input(spark, examples):
    with pytest.raises(MissingInputError, match="no rows"):
        pooled_trees.fit_pooled_trees(examples.limit(0), FEATURES, {"m": None})


def _assert_beats_mean_baseline_on_holdout(predictions, data_dir):
    ordered = query_pandas(data_dir, "point_features").sort_values(
        ["period", *PLANT_KEYS]
    )
    n_test = len(ordered) // 5
    holdout = ordered[-n_test:][[*GRAIN, "quantity"]]
    assert_same_rows(rows(predictions, *holdout), holdout.itertuples(index=False))
    result = to_pandas(predictions)
    baseline_rmse = rmse(result.quantity - ordered.quantity[:-n_test].mean())
    assert rmse(result.quantity - result.prediction) <= 0.7 * baseline_rmse
    return result
