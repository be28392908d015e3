"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage reads the output of the previous one. All but the last preserve their input columns,
regardless of column names. Texts are never truncated, and an empty input produces an empty
output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when, xxhash64

from panelcast.llm import decontamination, jobs, lines, near_duplicates
from panelcast.llm.columns import WORD_PATTERN, unique_column_name
from panelcast.llm.scratch import broadcast_if_small
from panelcast.operators.rows import prevent_filter_pushdown
from panelcast.runtime import repartition_if_few_splits
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace

_UPDATED_COLUMNS = ("doc_id", "text", "n_chars")
# Line deduplication reduces a near duplicate to its few edited lines, which later stages would miss.
_MIN_RETENTION_RATIO = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including those with null or empty text.

    Each row is evaluated on its own text and language, even if its id is null or duplicated.
    """
    quality_df = jobs.quality_verdicts(docs, read_table(spark, sf_dir, "labels"))
    rejected_col = unique_column_name(docs, "rejected")

    def build_join_key(text_hash: Column) -> Column:
        return struct("doc_id", xxhash64("lang", text_hash).alias("hash"))

    rejected_df = quality_df.filter(~col("kept")).select(
        build_join_key(col("text_hash")).alias(rejected_col)
    )
    return docs.join(
        broadcast_if_small(rejected_df, 4),
        build_join_key(xxhash64("text")) == col(rejected_col),
        "anti",
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop mostly duplicate rows.

    A row is dropped if it loses more than half of its characters or all of its words. Otherwise
    ``n_chars``, if present, is updated to the new text length. Rows with no removed lines are
    unchanged, including those with a null text or id.
    """
    # Alias pass-through columns by position so that result columns cannot overwrite them.
    aliases = [
        name if name in _UPDATED_COLUMNS else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = lines.remove_lines(docs.toDF(*aliases), lines.duplicate_lines(docs))
    is_unchanged = size("removed_lines") == 0
    text = col("kept_text")
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length(text))
    has_enough_text = text.rlike(WORD_PATTERN) & (
        length(text) >= _MIN_RETENTION_RATIO * length("text")
    )
    filtered_df = prevent_filter_pushdown(deduped_df, ["kept_text"]).filter(
        is_unchanged | has_enough_text
    )
    updates = {"text": text, "n_chars": n_chars}
    return filtered_df.select([updates.get(name, name) for name in aliases]).toDF(
        *docs.columns
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id or no words belong to no cluster and are kept. Among rows that share an id,
    the one with the minimum text is kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.near_duplicate_classes(docs)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item; rows with a null id are kept."""
    leaks_df = decontamination.find_leaks(docs, jobs.read_test_items(spark, sf_dir))
    return decontamination.drop_contaminated(docs, leaks_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded text.

    A null text produces no token ids.
    """
    return jobs.encoding_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, saving each output as Parquet under the stage name."""
    store = Workspace(spark, workspace)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.save(
            name, stage(spark, repartition_if_few_splits(docs, "doc_id"), sf_dir)
        )
    return docs
