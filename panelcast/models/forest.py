"""Storage format, scoring and feature importance for tree ensembles.

A model store is a table with one row per tree: ``tree_id``, ``model_name`` and ``nodes``, whose
first element is the root. A split routes a row to ``yes_node`` if its feature value is below the
threshold and to ``no_node`` otherwise. A model's score is the sum of the leaf values reached; its
base value is stored as a single-leaf tree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
)

from panelcast.config import FeatureSet
from panelcast.errors import MissingInputError, SizeLimitError
from panelcast.functions.numbers import total
from panelcast.models.arrays import to_float_array
from panelcast.runtime import ship_package

TREE_SCHEMA = (
    "tree_id bigint, model_name string, nodes array<struct<feature: string, threshold: double,"
    " yes_node: int, no_node: int, gain: double, leaf_value: double>>"
)

# Loaded models are broadcast. At 40 bytes per node this is 160 MB, or 60,000 trees of depth 5.
MAX_NODES = 4_000_000
# Score rows in slices of about this many (row, tree) pairs so each slice fits in the CPU cache.
_PAIRS_PER_SLICE = 12_000


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays with one element per node; leaves point to themselves.

    ``roots`` is either 1-D, listing one model's trees, or 2-D, listing the trees per input row.
    """

    feature_names: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, trees: pa.ListArray) -> Forest:
        """Build a forest from the ``nodes`` column of a model's stored trees."""
        sizes = trees.value_lengths().to_numpy().astype(np.intp)
        roots = np.cumsum(sizes) - sizes
        nodes = trees.flatten()

        def get_field(name: str) -> np.ndarray:
            return pc.struct_field(nodes, name).fill_null(0).to_numpy()

        encoded_features = pc.struct_field(nodes, "feature").dictionary_encode()
        is_split = encoded_features.is_valid().to_numpy(zero_copy_only=False)
        child_ids = np.stack([get_field("yes_node"), get_field("no_node")]) + np.repeat(
            roots, sizes
        )
        children = np.where(is_split, child_ids, np.arange(len(nodes))).T.copy()
        depth, level = 0, roots
        while len(level := level[is_split[level]]):
            depth, level = depth + 1, children[level].ravel()
        return cls(
            tuple(encoded_features.dictionary.to_pylist()),
            roots,
            encoded_features.indices.fill_null(0).to_numpy().astype(np.intp),
            get_field("threshold"),
            children,
            get_field("leaf_value"),
            depth,
        )

    def design_matrix(self, n_rows: int, flags: Sequence[pa.Array] = ()) -> np.ndarray:
        """Build a zero matrix with a column per feature, and one-hot encode ``flags`` into it."""
        matrix = np.zeros((n_rows, len(self.feature_names) + 1))
        known_features = pa.array(self.feature_names, pa.string())
        for flag_names in flags:
            # Flags unknown to the model map to the extra last column.
            columns = (
                pc.index_in(flag_names, known_features)
                .fill_null(len(known_features))
                .to_numpy()
            )
            matrix[np.arange(n_rows), columns] = 1
        return matrix

    def predict(
        self, matrix: np.ndarray, columns: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Write ``columns`` into a design matrix by name, and score its rows."""
        for position, name in enumerate(self.feature_names):
            if name in columns:
                matrix[:, position] = columns[name]
        n_rows = len(matrix)
        n_trees = self.roots.shape[-1]
        scores = np.zeros(n_rows)
        if not n_trees:
            return scores
        roots = np.broadcast_to(self.roots, (n_rows, n_trees))
        row_offsets = np.arange(n_rows)[:, None] * matrix.shape[1]
        slice_size = max(1, _PAIRS_PER_SLICE // n_trees)
        for start in range(0, n_rows, slice_size):
            rows = slice(start, start + slice_size)
            nodes = roots[rows]
            for _ in range(self.depth):
                feature_values = matrix.take(
                    self.feature.take(nodes) + row_offsets[rows]
                )
                nodes = self.children.take(
                    2 * nodes + (feature_values >= self.threshold.take(nodes))
                )
            # cumsum adds in tree order, so padding with empty trees gives bit-identical scores.
            scores[rows] = self.value.take(nodes).cumsum(axis=1)[:, -1]
        return scores


def load_forests(
    trees_df: DataFrame, names: Sequence[str], required: bool = True
) -> dict[str, Forest]:
    """Load the named models from a model store, after validating their presence and total size."""
    selected_df = trees_df.filter(col("model_name").isin(*names)).select(
        "tree_id", "model_name", "nodes"
    )
    node_counts = dict(
        selected_df.groupBy("model_name").agg(F.sum(size("nodes"))).collect()
    )
    if required and (missing := [name for name in names if name not in node_counts]):
        raise MissingInputError(
            f"The model store has no model named {', '.join(missing)}"
        )
    if sum(node_counts.values()) > MAX_NODES:
        raise SizeLimitError(
            f"Models {', '.join(names)} have more than {MAX_NODES} nodes"
        )
    table = selected_df.toArrow().sort_by("tree_id")
    nodes = {
        name: table.filter(pc.field("model_name") == name)["nodes"] for name in names
    }
    return {
        name: Forest.from_nodes(column.combine_chunks())
        for name, column in nodes.items()
    }


def flag_columns(features: FeatureSet) -> list[Column]:
    """Map each categorical column to its one-hot feature name, ``<column>_<value>``."""
    return [concat(lit(f"{name}_"), col(name)).alias(name) for name in features.flags]


def score(
    rows: DataFrame, forests: Mapping[str, Forest], features: FeatureSet
) -> DataFrame:
    """Add a score column for each forest, named after its key.

    Features are matched by name, and missing features default to 0.
    """
    ship_package(rows.sparkSession)
    broadcast_forests = rows.sparkSession.sparkContext.broadcast(dict(forests))

    def predict(inputs: pa.Array) -> pa.Array:
        columns = {
            name: to_float_array(inputs.field(name)) for name in features.numeric
        }
        flags = [inputs.field(name) for name in features.flags]
        scores = [
            forest.predict(forest.design_matrix(len(inputs), flags), columns)
            for forest in broadcast_forests.value.values()
        ]
        return pa.StructArray.from_arrays(scores, list(broadcast_forests.value))

    predict_udf = arrow_udf(predict, ", ".join(f"{name} double" for name in forests))
    scores = predict_udf(struct(*features.numeric, *flag_columns(features)))
    return rows.withColumn("_scores", scores).select(*rows.columns, "_scores.*")


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Rank each model's features by mean split gain, with importances normalized to sum to 1."""
    model_window = Window.partitionBy("model_name")
    n_splits = count("*")
    return (
        trees_df.select("model_name", inline("nodes"))
        .filter(col("feature").isNotNull())
        .groupBy("model_name", "feature")
        .agg(
            n_splits.alias("n_splits"),
            (total(col("gain")) / n_splits).alias("mean_gain"),
        )
        .select(
            "model_name",
            "feature",
            row_number()
            .over(model_window.orderBy(desc("mean_gain"), "feature"))
            .alias("place"),
            "n_splits",
            "mean_gain",
            try_divide("mean_gain", F.sum("mean_gain").over(model_window)).alias(
                "importance"
            ),
        )
    )
