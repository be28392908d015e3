"""License detection by matching digests of canonicalized text, in pure Spark SQL.

Differences that the SPDX matching guidelines treat as immaterial are normalized away, and the rest
must match exactly. There is no fuzzy matching: a license with one word changed does not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from panelcast.llm.columns import bind_once, text_or_empty
from panelcast.llm.license_catalog import catalog
from panelcast.runtime import broadcast_by_row_count, create_local_df

# Maps stems of equivalent spellings to their canonical form, per the SPDX matching guidelines.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# A copyright line must have a copyright symbol or year, or start a paragraph. This excludes wrapped
# sentences that begin with "copyright". An "all rights reserved" on the next line is matched too.
_COPYRIGHT_LINE_PATTERN = (
    r"\n(?:[^\p{L}\p{N}\n©(]*+(?:copyright:? *(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\) *\d{4})"
    r"|(?=[^\p{L}\p{N}\n]*+copyright:? )(?<![\p{L}\p{N}][^\n]{0,8}\n))[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_IGNORED_CHARS_PATTERN = r"[^a-z\n&\p{L}\p{N}]+"


def canonicalize_text(text: Column) -> Column:
    """Normalize case and spelling, drop copyright lines, and keep only alphanumerics and newlines."""

    def apply_replacement(column: Column, replacement: tuple[str, str]) -> Column:
        return replace(column, *map(lit, replacement))

    lowercased = reduce(apply_replacement, [("\r\n", "\n"), ("\r", "\n")], lower(text))
    without_copyright = regexp_replace(
        concat(lit("\n"), lowercased), _COPYRIGHT_LINE_PATTERN, "\n"
    )
    wrapped_variants = {
        "copyright\nowner": "copyright\nholder",
        "program\nme": "program\n",
    }
    stripped = regexp_replace(without_copyright, _IGNORED_CHARS_PATTERN, "")
    return reduce(
        apply_replacement, (_SPELLING_VARIANTS | wrapped_variants).items(), stripped
    )


def license_digests(texts: DataFrame) -> DataFrame:
    """Return distinct (``digest``, ``license_id``) rows for a table of ``license_id`` and ``text``.

    Rows with a null value or an empty canonical text are dropped.
    """
    digests = texts.select(
        _digest(canonicalize_text(col("text"))).alias("digest"), "license_id"
    )
    return digests.distinct().dropna().filter(col("digest") != _digest(lit("")))


def load_known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load digests for the built-in catalog and any ``<id>.txt`` files in ``folder``."""
    texts = create_local_df(spark, catalog(), "license_id string, text string")
    if folder:
        license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
        texts = texts.union(
            spark.read.text(folder, wholetext=True).select(license_id, "value")
        )
    return license_digests(texts)


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match documents against the digests in ``known_licenses``, returning one row per document.

    ``digest`` is the SHA-256 of the full canonical text, and ``license_id`` is the license matching
    that text, if any. ``licenses`` is a sorted array that also includes licenses matching a whole
    paragraph or line. Only digests are joined, and only matches are shuffled.

    Null and empty texts match nothing. If two licenses share a digest, both are listed and the
    smaller id becomes ``license_id``. Rows with the same id (including null) and canonical text are
    deduplicated. Texts are never truncated, other columns are ignored, and empty input gives empty
    output. Copyright lines are dropped entirely, including any extra terms they contain.
    """

    def compute_digests(canonical: Column) -> Column:
        parts = concat(
            array(canonical), split(canonical, "\n\n"), split(canonical, "\n")
        )
        return transform(array_distinct(parts), _digest)

    is_full_text = col("digest") == col("entire")
    return (
        docs.select(
            col(id_col),
            bind_once(canonicalize_text(text_or_empty(text_col)), compute_digests),
        )
        .toDF("doc_id", "digests")
        .withColumn("entire", col("digests")[0])
        .select("doc_id", "entire", explode_outer("digests").alias("digest"))
        .join(
            broadcast_by_row_count(known_licenses.select("digest", "license_id")),
            "digest",
            "left",
        )
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", "entire")
        .agg(
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
        .withColumnRenamed("entire", "digest")
    )


def _digest(canonical: Column) -> Column:
    return sha2(replace(canonical, lit("\n")), 256)
