"""Tests for quality metrics against plain Python, and for the hypothesis tests that calibrate cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import quality
from panelcast.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    ngrams,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, rows

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_measures(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    counts = Counter(windows := ngrams(words, 8))
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def _binomial_cdf(k, n, rate):
    return sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "é# ", "😀\n"], [5, 2, 1], k=n)) for n in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "x\n \n \nx\nx \n\n"]
    records = [*enumerate(texts), (None, "no id"), (70, texts[70])]
    metrics_df = quality.measure_quality(
        with_conflicting_columns(table(spark, records))
    )
    expected = [(doc_id, *reference_measures(text)) for doc_id, text in records]
    assert_same_rows(rows(metrics_df, "doc_id", *MEASURES), expected)
    assert_conflicting_columns_preserved(metrics_df)


def test_binomial_cdf_is_exact_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (1, 93), (7, 100), (30, 30)]
    cdf_col = quality.binomial_cdf(col("k"), col("n"), 0.05)
    counts_df = create_local_df(spark, [*cases, (5_000, 100_000)], "k long, n long")
    result = rows(counts_df.select("*", cdf_col))
    assert_same_rows(result[:-1], [(k, n, _binomial_cdf(k, n, 0.05)) for k, n in cases])
    assert result[-1][-1] == pytest.approx(0.5038, abs=1e-4)


def _make_measures_df(spark, records):
    """Build synthetic quality metrics from (language, label, symbols per 1,000 words) tuples."""
    records_with_ids = [(doc_id, *record) for doc_id, record in enumerate(records)]
    df = create_local_df(
        spark, records_with_ids, "doc_id long, lang string, quality int, n_symbols long"
    )
    defaults = {
        "n_words": 1_000,
        "word_chars": 5_000,
        "n_capitals": 0,
        "n_lines": 9,
        "n_dup_lines": 0,
    }
    return df.withColumns(
        {name: lit(value) for name, value in {**defaults, "base_failed": False}.items()}
    )


def test_selects_strictest_statistically_valid_cutoff_per_stratum(spark):
    records = (
        [("prose", 1, 0)] * 400 + [("prose", 0, 400)] * 100 + [("prose", None, 900)]
    )
    # In this stratum, minimizing total errors would reject nearly half of the good documents.
    records += [("code", 1, n) for n in range(1_000)] + [("code", 0, 600)] * 2_000
    records += [(lang, 1, 0) for lang in ("x", "y", "z", None)] * 40 + [
        ("x", 0, 400)
    ] * 30
    metrics_df = _make_measures_df(spark, records)
    calibration_df = quality.calibrate_cutoffs(metrics_df.union(metrics_df))
    strata = {row.stratum: row for row in calibration_df.collect()}
    assert strata.keys() == {"prose", "code", quality.OTHER_STRATUM}
    for row in strata.values():
        assert row.p_value == pytest.approx(
            _binomial_cdf(row.n_rejected, row.n_good, 0.05)
        )
        assert row.p_value <= 0.05 / 3 and row.cutoffs.capitals is None
    assert strata["code"].n_good < 800 and 0.95 < strata["code"].cutoffs.symbols < 1.15

    cases = {
        ("prose", 10): True,
        ("prose", 400): False,
        ("code", 900): True,
        ("code", 1_500): False,
        ("unseen", 400): False,
        (None, 0): True,
    }
    unlabeled_df = with_conflicting_columns(
        _make_measures_df(spark, [(lang, None, n) for lang, n in cases])
    )
    result_df = quality.apply_cutoffs(unlabeled_df, calibration_df)
    expected = [
        (*case, kept, [] if kept else ["symbols"]) for case, kept in cases.items()
    ]
    assert_same_rows(
        rows(result_df, "lang", "n_symbols", "kept", "failed_rules"), expected
    )
    assert_conflicting_columns_preserved(result_df, "kept")


def test_cutoff_matches_fixed_sequence_testing(spark):
    records = [("code", 1, n) for n in range(1_000)] + [("code", 0, 600)] * 2_000
    metrics_df = _make_measures_df(spark, records)
    holdout_df = metrics_df.filter("quality = 1 AND pmod(xxhash64(doc_id), 1000) < 700")
    ratios = [n / 1_000 for (n,) in rows(holdout_df, "n_symbols")]
    expected = None
    for cutoff in (2 * 0.01 ** (level / 31) for level in range(32)):
        n_rejected = sum(ratio > cutoff for ratio in ratios)
        if _binomial_cdf(n_rejected, len(ratios), 0.05) > 0.05:
            break
        expected = cutoff, len(ratios), n_rejected
    actual = rows(
        quality.calibrate_cutoffs(metrics_df), "cutoffs.symbols", "n_good", "n_rejected"
    )
    assert actual == [pytest.approx(expected)]


def test_keeps_all_documents_when_labels_are_insufficient(spark):
    metrics_df = _make_measures_df(spark, [("en", 1, 0), ("en", 0, 900)] * 25)
    result_df = quality.apply_cutoffs(metrics_df, quality.calibrate_cutoffs(metrics_df))
    assert set(rows(result_df, "kept")) == {(True,)}
