"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col

from panelcast.llm import lines
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    ngrams,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def _shingles(line):
    return Counter(set(ngrams(line.strip(), 10) or [line.strip()]))


def test_keeps_first_line_of_each_cluster(spark):
    originals = [prose(n, 12 + 10 * n) for n in range(8)]
    texts = [
        [" ".join(replace_random_words(words, n, n % 3)) for words in originals]
        for n in range(6)
    ]
    chain = " ".join(prose("chain", 200))
    long_line = " ".join(prose("long", 8_000))
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E80)))
    texts += [
        [chain[30 * n : 30 * n + 600], "", "short", f"short {n}"] for n in range(5)
    ]
    texts += [
        [long_line, cjk_line, "la " * 900, "\tshort \r"],
        [long_line + "!", cjk_line + "😀"],
    ]
    texts += [["la " * 300, " ", " "]]
    lines_by_position = {
        (doc_id, i): line
        for doc_id, text in enumerate(texts)
        for i, line in enumerate(text)
    }
    shingle_sets = {
        pos: _shingles(line) for pos, line in lines_by_position.items() if line.strip()
    }
    roots = corpus.brute_force_clusters(shingle_sets, 0.8)
    removed = {pos for pos, root in roots.items() if pos != root}
    expected = [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(text) if (doc_id, i) not in removed
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, map("\n".join, texts))
    deduped_df = lines.remove_lines(docs, lines.duplicate_lines(docs))
    assert rows(deduped_df, "doc_id", "kept_text") == expected


def _make_threshold_pairs(n_pairs):
    """Return lines of varying length, followed by copies truncated to 80% of their shingles."""
    full_lines = [
        " ".join(prose(n, 200))[: 9 + 5 * (1 + n % 150)] for n in range(n_pairs)
    ]
    return full_lines + [line[: 9 + (len(line) - 9) * 4 // 5] for line in full_lines]


def test_nearly_all_pairs_at_threshold_share_an_lsh_bucket(spark):
    nodes_df = documents(spark, _make_threshold_pairs(600)).toDF("node", "line")
    buckets_df = lines.band_buckets(
        nodes_df, width=10, bands=lines.BANDS, rows=lines.ROWS
    )
    counts_df = buckets_df.groupBy("bucket", (col("node") % 600).alias("pair")).count()
    assert (
        counts_df.filter("count = 2").select("pair").distinct().count() >= 0.999 * 600
    )


def test_removes_lines_at_threshold_by_default(spark):
    # Replace spaces: a trailing one would be stripped, dropping the pair below the threshold.
    texts = [line.replace(" ", "_") for line in _make_threshold_pairs(600)]
    duplicates_df = lines.duplicate_lines(documents(spark, texts))
    assert rows(duplicates_df, "doc_id", "removed_lines") == [
        (doc_id, [0]) for doc_id in range(600, 1200)
    ]


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    records = [
        (1, "a\nb\na"),
        (1, "a\nb\na"),
        (None, "a"),
        (2, None),
        (3, ""),
        (4, "b"),
        (4, None),
    ]
    docs = with_conflicting_columns(table(spark, records))
    deduped_df = lines.remove_lines(docs, lines.duplicate_lines(docs))
    expected = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a"),
        (2, None),
        (3, ""),
        (4, ""),
        (4, None),
    ]
    assert_same_rows(rows(deduped_df, "doc_id", "kept_text"), expected)
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_deletes_signature_files_before_comparing_lines(spark, monkeypatch):
    hub_pairs = lines.hub_pairs
    similar_classes = lines.similar_classes
    signature_files = []
    remaining_files = []

    def spy_hub_pairs(entries, scratch):
        signature_files.extend(Path(urlparse(uri).path) for uri in entries.inputFiles())
        return hub_pairs(entries, scratch)

    def spy_similar_classes(*args):
        remaining_files.extend(filter(Path.exists, signature_files))
        return similar_classes(*args)

    monkeypatch.setattr(lines, "hub_pairs", spy_hub_pairs)
    monkeypatch.setattr(lines, "similar_classes", spy_similar_classes)
    line = " ".join(prose(0, 40))
    assert rows(lines.duplicate_lines(documents(spark, [line, line + "!"]))) == [
        (1, [0])
    ]
    assert signature_files and not remaining_files


def test_grouping_bands_does_not_change_buckets(spark, monkeypatch):
    texts = [*_make_threshold_pairs(40), "la " * 900, "é😀" * 40]
    nodes_df = documents(spark, texts).toDF("node", "line")
    grouped_buckets = rows(lines.band_buckets(nodes_df, width=10, bands=7, rows=3))
    monkeypatch.setattr(lines, "_PLACE_BITS", 0)
    assert grouped_buckets == rows(
        lines.band_buckets(nodes_df, width=10, bands=7, rows=3)
    )
    assert 6 * len(texts) < len(grouped_buckets) < 7 * len(texts)
