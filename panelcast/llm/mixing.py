"""Mix sources to target weights using only Spark SQL.

Each document gets a hash as its random sort key, and each source is sampled in key order, over
multiple epochs if needed, until its budget is reached. Rows are range-partitioned, so a large
source spans many tasks, and a document's prefix sum is the sum within its partition plus the
source's totals in earlier partitions. The sources table is never collected to the driver, so the
number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    integer_divide,
    text_or_empty,
    unique_column_name,
)
from panelcast.operators.ordering import with_position
from panelcast.runtime import materialize

# Adds a ``weight`` column to a table with one row per ``source`` and its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    )
    weight = coalesce(*cases, lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", col("source").isNull())
        ranked, _ = with_position(flagged, ["is_null", "source"])
        pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", lit(list(map(float, pattern)))[pattern_index]
        )

    return assign_weights


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace; null text counts as 0."""
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per row.

    A fraction ``share`` of the total size is allocated to the sources by weight. Each ``target`` is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    A source's ``taken`` values sum to exactly its rounded target: full epochs take every document,
    and the last epoch takes those with the lowest keys, truncating at most one.

    ``size`` defaults to :func:`word_count` of the full text; null or negative sizes count as 0.
    A null source is treated as a separate source, and sources without a positive weight are not
    sampled. Rows with null or duplicate ids are included; key ties are broken by size, and equal
    rows are interchangeable. Other columns are ignored, and empty input gives an empty plan.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    sized = docs.select(
        col(id_col).alias("doc_id"),
        col(source_col).alias("source"),
        greatest(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), id_col).alias("key"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialize before range partitioning, which scans twice, and after, to pin the partitions.
    sort_keys = ("key", "doc_id", "size", "serial")
    partitioned = materialize(sized).repartitionByRange("source", *sort_keys)
    segment_key = struct("source", spark_partition_id().alias("range"))
    partitioned = materialize(
        partitioned.withColumn("piece", segment_key).drop("source")
    )
    segments = partitioned.groupBy("piece").agg(F.sum("size").alias("piece_size"))
    segments = materialize(segments.withColumn("source", col("piece.source")))
    sources = segments.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    targets = source_targets(weights(sources), share, max_epochs)

    def exclusive_prefix_sum(name: str, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(name).over(running_window) - col(name)

    offset = exclusive_prefix_sum(
        "piece_size", Window.partitionBy("source").orderBy("piece")
    )
    offsets = segments.select("piece", offset.alias("offset"))
    offsets = offsets.join(targets, col("piece.source").eqNullSafe(col("source")))
    prefix_sum = col("offset") + exclusive_prefix_sum(
        "size", Window.partitionBy("piece").orderBy(*sort_keys)
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    taken_in_last_epoch = least(
        greatest(budget % epoch_size - prefix_sum, lit(0)), "size"
    )
    taken = integer_divide(budget, epoch_size) * col("size") + taken_in_last_epoch
    return partitioned.join(offsets, "piece").select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken")
    )


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` from ``source``, ``source_size`` and ``weight``.

    Each iteration caps the sources that would exceed their limit at the current rate per unit of
    weight, then raises the rate for the rest. This is Newton's method, so it converges in a few
    aggregations.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    cap = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > cap
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_rate is None or next_rate <= rate:
            target = least(col("weight") * rate, cap).alias("target")
            return sources.select("source", "source_size", target)
        rate = next_rate


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Apply a word-count plan, returning each sampled document once per ``epoch`` (0-based).

    A partially sampled text is truncated after its last sampled word. Rows with the same id, source
    and size are indistinguishable in the plan, so the one whose text sorts first represents them all.
    """
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    join_key = struct(
        col(id_col).alias("doc_id"),
        col(source_col).alias("source"),
        word_count(text_col).cast("long").alias("size"),
    )
    packed = docs.select(join_key.alias(key_col), struct("*").alias(row_col))
    deduplicated = packed.groupBy(key_col).agg(
        min_by(row_col, col(row_col)[text_col]).alias(row_col)
    )
    last_epoch = integer_divide(col("taken") - 1, col("size"))
    sampled = plan.filter(col("taken") > 0).select(
        struct("doc_id", "source", "size").alias(key_col), "size", "taken"
    )
    repeated = deduplicated.join(sampled, key_col).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    text = col(row_col)[text_col]
    n_words = col("taken") - col("epoch") * col("size")
    words_with_whitespace = regexp_extract_all(
        text, lit(f"\\G[{WHITESPACE}]*+{WORD_PATTERN}"), 0
    )
    truncated = array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
    sampled_text = when(n_words < col("size"), truncated).otherwise(text)
    result = (
        col(row_col).withField(text_col, sampled_text).withField("epoch", col("epoch"))
    )
    return repeated.select(inline(array(result)))
