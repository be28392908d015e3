"""Build a Merkle manifest of a dataset, with an inclusion proof for each row.

Digests are SHA-256 in lowercase hex, and a parent is the digest of its children's concatenated
digests. Each source has a tree over its rows, whose root is its *subroot*, and a top tree combines
the subroots into the *root*. A node is keyed by its ``tree``, ``level`` and ``slot``.

Proofs are generated per *batch* of adjacent leaves, as an octopus multiproof (Aumasson and
Endignoux, 2018). Each batch lists the minimal set of nodes it cannot derive from its own leaves,
a single join fetches them for all batches, and a task then hashes each shared node once and expands
a proof for every leaf. A full batch fetches a few nodes per level rather than per level and leaf.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    transform,
)
from pyspark.sql.types import StructType

from panelcast.llm.columns import integer_divide
from panelcast.llm.groups import map_groups
from panelcast.operators.columns import verbatim
from panelcast.operators.ordering import with_position
from panelcast.runtime import (
    prepare_skew_join,
    fresh_shared_path,
    materialize,
    create_local_df,
)

DEFAULT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Approximate number of nodes hashed, or leaves proved, per group.
BATCH_LEAVES = 6561

# Id of the tree over the subroots. Source trees are numbered from 0.
_TOP_TREE_ID = -1
_NODE_KEYS = ["tree", "level", "slot"]
_NODE_FIELDS = "tree long, level int, slot long, width long, digest string"
_SUMMARY_FIELDS = (
    "root string, n_sources long, arity int, columns array<string>, id_col string"
)
_PROOF_FIELDS = "subroot string, proof array<struct<before: string, after: string>>"
_PROOF_STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row, encoding each value as ``<UTF-8 length>:<text>`` and each null as a hyphen."""
    texts = [verbatim(name).cast("string") for name in columns]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, bottom-up and from left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: a folder with the tables ``leaves``, ``nodes`` and ``summary``.

    Attributes:
        root: The digest of the whole dataset; None if it has no rows.
        columns: The columns hashed into each leaf, in order.
    """

    spark: SparkSession
    folder: str
    root: str | None
    n_sources: int
    arity: int
    columns: Sequence[str]
    id_col: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest. The summary is written last, so an incomplete manifest fails to load."""
        return cls(spark, folder, *spark.read.parquet(f"{folder}/summary").first())

    @property
    def leaves(self) -> DataFrame:
        """The ``doc_id``, ``source``, ``leaf`` and tree position of each row."""
        return self.spark.read.parquet(f"{self.folder}/leaves")

    def prove(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof`` for the given ids.

        ``ids`` is a single-column DataFrame; None selects all rows. A proof has one step per level,
        with the concatenated digests of the siblings ``before`` and ``after`` the node.
        """
        if ids is None:
            return self._with_proofs(self.leaves)
        is_requested = col("doc_id").eqNullSafe(col("wanted"))
        requested_leaves = self.leaves.join(
            ids.toDF("wanted").distinct(), is_requested, "semi"
        )
        return self._with_proofs(materialize(requested_leaves))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest.

        Returns the columns of :meth:`prove` plus ``root``, ``folded_root`` and ``verified``. Each
        leaf's root is recomputed from the row of ``docs`` with the same id. For duplicate ids, an
        unchanged row is preferred, then the one with the smallest digest. A leaf with no matching
        row has a null ``folded_root`` and is not verified. See also :meth:`unlisted`.
        """
        actual = materialize(self._digests(docs))
        min_by_id = actual.groupBy("found_id").agg(F.min("found").alias("least"))
        leaves = self.leaves
        digests = actual.select("found").distinct()
        compared = (
            leaves.join(prepare_skew_join(digests), col("leaf") == col("found"), "left")
            .join(
                prepare_skew_join(min_by_id),
                col("doc_id").eqNullSafe(col("found_id")),
                "left",
            )
            .select(*leaves.columns, coalesce("found", "least").alias("found"))
        )
        return (
            self._with_proofs(compared, leaves)
            .withColumn("root", lit(self.root).cast("string"))
            .withColumn("folded_root", root_from_proof(col("found"), col("proof")))
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("found")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for the rows of ``docs`` that were added or changed."""
        digests = self._digests(docs).toDF("doc_id", "leaf")
        return digests.join(self.leaves, "leaf", "anti").select("doc_id", "leaf")

    def missing_nodes(self, leaves: DataFrame) -> DataFrame:
        """Return the keys of the nodes that each ``batch`` of ``leaves`` must fetch for its proofs."""
        arity, n_sources = self.arity, self.n_sources

        def find_missing(rows: Iterator[tuple]) -> Iterator[tuple]:
            slots_by_tree = defaultdict(set)
            for row in rows:
                slots_by_tree[row.tree, row.width].add(row.slot)
                slots_by_tree[_TOP_TREE_ID, n_sources].add(row.tree)
            for (tree, width), leaf_slots in slots_by_tree.items():
                for level, known_slots, sibling_ranges in _paths(
                    leaf_slots, width, arity
                ):
                    missing_slots = (
                        slot
                        for siblings in sibling_ranges
                        for slot in siblings
                        if slot not in known_slots
                    )
                    yield from (
                        (row.batch, tree, level, slot) for slot in missing_slots
                    )

        positions = leaves.select("batch", "tree", "width", "slot")
        schema = "batch long, tree long, level int, slot long"
        return map_groups(positions, ["batch"], [], find_missing, schema)

    def _digests(self, docs: DataFrame) -> DataFrame:
        digests = docs.select(verbatim(self.id_col), leaf_digest(self.columns))
        return digests.toDF("found_id", "found")

    def _with_proofs(
        self, leaves: DataFrame, positions: DataFrame | None = None
    ) -> DataFrame:
        """Add the proof columns; ``positions`` is an optional cheaper table of the same leaves."""
        arity, n_sources = self.arity, self.n_sources
        inner_nodes = self.spark.read.schema(_NODE_FIELDS).parquet(
            f"{self.folder}/nodes/*"
        )
        nodes = _leaves_to_nodes(self.leaves).union(inner_nodes).drop("width")
        fetched = self.missing_nodes(leaves if positions is None else positions).join(
            nodes, _NODE_KEYS
        )
        passthrough_schema = leaves.drop("batch", "tree", "width", "slot").schema

        def append_proofs(leaf_table: pa.Table, node_table: pa.Table) -> pa.Table:
            subroots, proofs = _build_batch_proofs(
                leaf_table, node_table, n_sources, arity
            )
            result = leaf_table.select(passthrough_schema.names).append_column(
                "subroot", subroots
            )
            return result.append_column("proof", proofs)

        schema = StructType([*passthrough_schema, *StructType.fromDDL(_PROOF_FIELDS)])
        batches = leaves.groupBy("batch").cogroup(fetched.groupBy("batch"))
        return batches.applyInArrow(append_proofs, schema)


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    arity: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    batch_leaves: int = BATCH_LEAVES,
) -> Manifest:
    """Hash every row in full and write the Merkle trees to a new ``folder``.

    Each source's leaves are sorted by id (nulls first), then by digest; duplicate rows each get a
    leaf. Every ``arity`` consecutive nodes share a parent, as does a final partial group, until one
    node is left. Sources are sorted in byte order, null first. Only ``columns`` are hashed; other
    columns are ignored regardless of their names. An empty table has no leaves and no root.
    """
    if not 2 <= arity <= batch_leaves:
        raise ValueError("arity must be at least 2 and at most batch_leaves")
    spark = docs.sparkSession
    folder = folder or fresh_shared_path(spark)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def build_trees(name: str, nodes: DataFrame, width: int) -> DataFrame:
        """Write all levels above ``nodes`` and return the roots; ``width`` is the maximum tree width."""
        layers = [nodes]
        n_levels = max(n for n in range(64) if arity**n <= batch_leaves)
        while len(layers) == 1 or width > 1:
            level = (len(layers) - 1) * n_levels
            unfinished = layers[-1].filter((col("level") == level) & (col("width") > 1))
            layers.append(
                write_table(
                    f"nodes/{name}_{level}",
                    _build_ancestor_levels(unfinished, arity, n_levels),
                )
            )
            width = -(-width // arity**n_levels)
        return reduce(DataFrame.union, layers).filter(col("width") == 1)

    # The serial number is a tiebreaker that lets duplicate rows spread across range partitions.
    hashed = docs.select(
        verbatim(source_col).alias("source"),
        verbatim(id_col).alias("doc_id"),
        leaf_digest(columns).alias("leaf"),
        monotonically_increasing_id().alias("serial"),
    )
    leaves, n_sources, max_width = _assign_leaf_positions(
        materialize(hashed), batch_leaves
    )
    subroots = build_trees(
        "sources", _leaves_to_nodes(write_table("leaves", leaves)), max_width
    ).select(
        lit(_TOP_TREE_ID).cast("long").alias("tree"),
        lit(0).alias("level"),
        col("tree").alias("slot"),
        lit(n_sources).cast("long").alias("width"),
        "digest",
    )
    root_node = build_trees(
        "top", write_table("nodes/subroots", subroots), n_sources
    ).first()
    summary = root_node and root_node.digest, n_sources, arity, list(columns), id_col
    write_table("summary", create_local_df(spark, [summary], _SUMMARY_FIELDS))
    return Manifest(spark, folder, *summary)


def _assign_leaf_positions(
    hashed: DataFrame, batch_leaves: int
) -> tuple[DataFrame, int, int]:
    """Return the leaves with their tree positions, the source count and the maximum tree width."""

    def get_batch_id(position: Column) -> Column:
        return integer_divide(position - 1, batch_leaves)

    ordered, _ = with_position(hashed, hashed.columns)
    spans = ordered.groupBy("source").agg(F.min("position").alias("start"), count("*"))
    trees, n_sources = with_position(spans.toDF("owner", "start", "width"), ["start"])
    trees = trees.withColumn("tree", col("position") - 1).drop("position")
    # Include the batch in the join key so that a large source does not become a hot key.
    position = col("position")
    start = col("start")
    width = col("width")
    batches = explode(sequence(get_batch_id(start), get_batch_id(start + width - 1)))
    join_condition = [
        col("source").eqNullSafe(col("owner")),
        get_batch_id(position) == col("batch"),
    ]
    leaves = ordered.join(trees.withColumn("batch", batches), join_condition).select(
        "doc_id",
        "source",
        "leaf",
        "batch",
        "tree",
        "width",
        (position - start).alias("slot"),
    )
    return leaves, n_sources, trees.agg(F.max(width)).first()[0] or 0


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    digest = col("leaf").alias("digest")
    return leaves.select("tree", lit(0).alias("level"), "slot", "width", digest)


def _parent_digest(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _build_ancestor_levels(nodes: DataFrame, arity: int, n_levels: int) -> DataFrame:
    """Compute the next ``n_levels`` levels above one level of ``nodes`` in a single shuffle."""

    def hash_block(block: Iterator[tuple]) -> Iterator[tuple]:
        head, *_ = block_nodes = list(block)
        digests, first_slot, width = (
            [node.digest for node in block_nodes],
            head.slot,
            head.width,
        )
        for level in range(head.level + 1, head.level + n_levels + 1):
            if width == 1:
                return
            digests = [
                _parent_digest(digests[i : i + arity])
                for i in range(0, len(digests), arity)
            ]
            first_slot, width = first_slot // arity, -(-width // arity)
            yield from (
                (head.tree, level, slot, width, x)
                for slot, x in enumerate(digests, first_slot)
            )

    blocks = nodes.withColumn("block", integer_divide(col("slot"), arity**n_levels))
    return map_groups(blocks, ["tree", "block"], ["slot"], hash_block, _NODE_FIELDS)


def _paths(
    slots: Collection[int], width: int, arity: int
) -> Iterator[tuple[int, Collection[int], list[range]]]:
    """Yield each level below the root, its slots on the paths from ``slots``, and their sibling ranges."""
    level = 0
    while width > 1:
        parents = {slot // arity for slot in slots}
        yield level, slots, [
            range(p * arity, min((p + 1) * arity, width)) for p in parents
        ]
        level, slots, width = level + 1, parents, -(-width // arity)


def _build_tree_proofs(
    leaves: Mapping[int, str],
    fetched: Mapping[tuple[int, int], str],
    width: int,
    arity: int,
    steps: list[tuple[str, str]],
) -> tuple[str, dict[int, tuple[int, ...]]]:
    """Return a tree's root and each leaf's proof as indices into ``steps``, which is appended to."""
    known_digests, step_indices_by_level = leaves, []
    for level, _, sibling_ranges in _paths(leaves, width, arity):
        parents, step_indices = {}, {}
        for siblings in sibling_ranges:
            digests = [
                known_digests.get(slot) or fetched[level, slot] for slot in siblings
            ]
            parents[siblings.start // arity] = _parent_digest(digests)
            for offset, slot in enumerate(siblings):
                if slot in known_digests:
                    step_indices[slot] = len(steps)
                    steps.append(
                        ("".join(digests[:offset]), "".join(digests[offset + 1 :]))
                    )
        known_digests = parents
        step_indices_by_level.append(step_indices)
    proofs = {0: ()}
    for step_indices in reversed(step_indices_by_level):
        proofs = {
            slot: (index, *proofs[slot // arity])
            for slot, index in step_indices.items()
        }
    return known_digests[0], proofs


def _build_batch_proofs(
    leaves: pa.Table, fetched: pa.Table, n_sources: int, arity: int
) -> tuple[pa.Array, pa.Array]:
    """Return the subroot and proof of each leaf in a batch."""

    def iter_rows(table: pa.Table, *names: str) -> Iterator[tuple]:
        return zip(*(table[name].to_numpy().tolist() for name in names))

    leaves_by_tree = defaultdict(dict)
    fetched_by_tree = defaultdict(dict)
    for tree, width, slot, digest in iter_rows(leaves, "tree", "width", "slot", "leaf"):
        leaves_by_tree[tree, width][slot] = digest
    for tree, level, slot, digest in iter_rows(fetched, *_NODE_KEYS, "digest"):
        fetched_by_tree[tree][level, slot] = digest
    steps, subroots, source_proofs = [], {}, {}
    for (tree, width), digests in leaves_by_tree.items():
        subroots[tree], source_proofs[tree] = _build_tree_proofs(
            digests, fetched_by_tree[tree], width, arity, steps
        )
    _, top_proofs = _build_tree_proofs(
        subroots, fetched_by_tree[_TOP_TREE_ID], n_sources, arity, steps
    )
    positions = list(iter_rows(leaves, "tree", "slot"))
    paths = [source_proofs[tree][slot] + top_proofs[tree] for tree, slot in positions]
    step_indices = pa.array(paths, pa.list_(pa.int32()))
    proofs = pa.ListArray.from_arrays(
        step_indices.offsets,
        pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.values),
    )
    return pa.array([subroots[tree] for tree, _ in positions]), proofs
