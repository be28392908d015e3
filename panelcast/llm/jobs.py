"""Jobs that run each operator on the full ``documents`` table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftright,
    size,
    trim,
    xxhash64,
)

from panelcast.errors import MissingInputError
from panelcast.llm import (
    byte_bpe,
    conversations,
    decontamination,
    language,
    licenses,
    lines,
    manifest,
    mixing,
    quality,
    substrings,
    toxicity,
)
from panelcast.llm.columns import WHITESPACE, WORD_PATTERN, text_or_empty
from panelcast.llm.near_duplicates import near_duplicate_classes
from panelcast.llm.token_counts import count_tokens
from panelcast.runtime import materialize, repartition_if_few_splits
from panelcast.sources.tables import read_table

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return repartition_if_few_splits(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return true for the 20% of documents held out from training, and for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``benchmark`` as completion tasks, using the last quarter of the words as the answer."""
    words = regexp_extract_all(text_or_empty("text"), lit(WORD_PATTERN), 0)
    n_question_words = size(words) - shiftright(size(words), 2)
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        array_join(F.slice(words, 1, n_question_words), " ").alias("question"),
        array_join(F.slice(words, n_question_words + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-held-out labels."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Find the known licenses that match each document's full text, a paragraph or a line."""
    known_licenses = licenses.load_known_licenses(spark, license_dir)
    return licenses.scan_licenses(read_documents(spark, data_dir), known_licenses)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching evidence."""
    docs = read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_test_items(spark, data_dir))
    return decontamination.flag_contaminated(docs.select("doc_id"), leaks)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document; return word counts and a text digest."""
    docs = read_documents(spark, data_dir)
    deduped = substrings.remove_spans(
        docs, substrings.find_repeated_spans(docs, width=13)
    )
    normalized_text = trim(
        regexp_replace(text_or_empty("kept_text"), f"[{WHITESPACE}]+", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), model_path).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute quality metrics for each document and apply cutoffs calibrated per language."""
    texts = docs.select("doc_id", "lang", "text", xxhash64("text").alias("text_hash"))
    metrics = materialize(quality.measure_quality(texts).drop("text"))
    labeled = metrics.join(labels.select("doc_id", "quality").distinct(), "doc_id")
    return quality.apply_cutoffs(metrics, quality.calibrate_cutoffs(labeled))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the underlying counts."""
    labels = read_table(spark, data_dir, "labels")
    return quality_verdicts(read_documents(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the non-held-out documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    profiles = language.train_language_profiles(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return near_duplicate_classes(
        read_documents(spark, data_dir), threshold=0.8, width=5
    )


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for verifying both steps."""
    return encoding_digests(read_documents(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_documents(spark, data_dir)
    deduped = lines.remove_lines(docs, lines.duplicate_lines(docs))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", n_removed, "removed_lines", "kept_text")


def verify_copy(
    docs: DataFrame, copy: DataFrame, folder: str | None = None
) -> DataFrame:
    """Build a manifest of ``docs`` and verify each row of ``copy`` using its Merkle proof."""
    results = manifest.build_manifest(docs, folder).verify(copy)
    digest = manifest.proof_digest(col("proof")).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mixture 1.5x the corpus size, capped at 2 epochs."""
    docs = read_documents(spark, data_dir)
    weights = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.plan_mixture(docs, weights, share=1.5, max_epochs=2).drop("source")


def conversation_audits(
    rows: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair and digest of the repaired rows."""
    return conversations.audit_conversations(
        conversations.repair_conversations(rows), expected
    )
