"""Document quality filters with a calibrated false rejection rate, in pure Spark SQL.

Implements Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents
selects a candidate cutoff for each rule. Increasingly strict versions of the whole rule set are
then tested on the holdout split with exact binomial tests, stopping at the first that fails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    rank,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    with_struct_fields,
    with_lookup_fields,
)
from panelcast.runtime import prepare_skew_join, broadcast_by_row_count, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Strata with too few labels are pooled under this name and calibrated together.
OTHER_STRATUM = "(other)"

_N_CUTOFF_LEVELS = 32


@dataclass(frozen=True)
class Rule:
    """A filter that rejects documents by comparing the ratio of two metrics with a cutoff.

    The cutoff ranges from ``loosest`` to ``strictest``, both positive. If ``loosest`` is the
    larger, ratios above the cutoff are rejected; otherwise ratios below it are.
    """

    name: str
    numerator: str
    denominator: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate geometrically from ``loosest`` (level 1) to ``strictest``; 0 disables the rule."""
        fraction = (level - 1) / (_N_CUTOFF_LEVELS - 1)
        return when(
            level > 0, self.loosest * F.pow(self.strictest / self.loosest, fraction)
        )

    def rejects(self, cutoff: Column) -> Column:
        ratio = try_divide(self.numerator, self.denominator)
        is_rejected = (
            ratio > cutoff if self.loosest > self.strictest else ratio < cutoff
        )
        return coalesce(is_rejected, lit(False))

    def first_rejecting_level(self) -> Column:
        """Return the lowest level that rejects a document, or the maximum level + 1 if none does."""
        levels = sequence(lit(1), lit(_N_CUTOFF_LEVELS))
        return (
            size(F.filter(levels, lambda level: ~self.rejects(self.cutoff(level)))) + 1
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", loosest=2.0, strictest=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", loosest=0.9, strictest=0.2),
    Rule("capitals", "n_capitals", "word_chars", loosest=0.9, strictest=0.1),
    Rule("long_words", "word_chars", "n_words", loosest=30.0, strictest=7.0),
    Rule("short_words", "word_chars", "n_words", loosest=1.2, strictest=3.5),
)


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add quality metrics computed over each full text, and the result of the two fixed rules.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words
    in a repeated 8-gram). ``base_failed`` flags texts with under 20 words or over 30% repeated words.

    Null and empty texts score 0 on every metric and therefore fail. Each row is measured
    independently, including duplicates, and existing columns with these names are overwritten.
    """
    text = text_or_empty(text_col)

    def count_chars(character_class: str) -> Column:
        return length(regexp_replace(text, f"[^{character_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    metrics = bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_metrics(words, lines)),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    metrics_df = with_struct_fields(docs, metrics)
    return metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    labelled_df: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    holdout_fraction: float = 0.7,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per ``stratum`` with its per-rule ``cutoffs`` and holdout test statistics.

    ``labelled_df`` is the output of :func:`measure_quality` with a label of 1 (good) or 0. With
    probability at least ``1 - error_probability``, the cutoffs of every stratum reject at most
    ``max_false_rejection`` of the good documents that pass the fixed rules. A Bonferroni correction
    is applied across strata; fixed-sequence testing within each stratum needs no further
    correction. ``n_good``, ``n_rejected`` and ``p_value`` describe the last test that passed.

    Null strata and those too small to pass any test are pooled as ``(other)``, which is also the
    fallback for unlabelled strata; its guarantee holds only for the pool as a whole. If no test
    passes, the cutoffs are null and reject nothing. Rows with a null label or id are ignored, and
    duplicate rows count once.
    """
    if not all(
        0 < x < 1 for x in (max_false_rejection, error_probability, holdout_fraction)
    ):
        raise ValueError("Rates and probabilities must lie strictly between 0 and 1")
    samples_df = materialize(
        labelled_df.filter(~col("base_failed"))
        .select(
            col(id_col).alias("doc_id"),
            _stratum(stratum_col).alias("stratum"),
            (col(label_col).cast("double") > 0).alias("is_good"),
            (pmod(xxhash64(id_col), 1000) < 1000 * holdout_fraction).alias(
                "is_holdout"
            ),
            array(*(rule.first_rejecting_level() for rule in rules)).alias("failing"),
        )
        .dropna()
        .distinct()
    )
    samples_df = _pool_small_strata(samples_df, max_false_rejection, error_probability)
    candidates_df = materialize(
        _select_cutoff_levels(samples_df.filter(~col("is_holdout")))
    )
    significance_level = error_probability / max(candidates_df.count(), 1)

    # ``easing`` is subtracted from every rule's level. A document is rejected if easing <= excess.
    excess = array_max(
        zip_with("levels", "failing", lambda level, fail_level: level - fail_level)
    )
    holdout_df = samples_df.filter("is_holdout AND is_good").join(
        broadcast_by_row_count(candidates_df), "stratum"
    )
    easing = col("easing")
    n_rejected = col("n_rejected")
    test_order_window = Window.partitionBy("stratum").orderBy(easing.desc())
    passed_tests_df = (
        holdout_df.groupBy("stratum", excess.alias("excess"))
        .count()
        .withColumn("easing", explode(sequence(lit(0), lit(_N_CUTOFF_LEVELS - 1))))
        .groupBy("stratum", "easing")
        .agg(
            F.sum("count").alias("n_good"),
            F.sum(col("count") * (col("excess") >= easing).cast("int")).alias(
                "n_rejected"
            ),
        )
        .withColumn(
            "p_value", binomial_cdf(n_rejected, col("n_good"), max_false_rejection)
        )
        .withColumn("worst_so_far", F.max("p_value").over(test_order_window))
        .filter(col("worst_so_far") <= significance_level)
        .groupBy("stratum")
        .agg(F.min(struct("easing", "n_good", "n_rejected", "p_value")).alias("test"))
    )
    cutoffs = struct(
        *(
            rule.cutoff(col("levels")[index] - col("test.easing")).alias(rule.name)
            for index, rule in enumerate(rules)
        )
    )
    calibration_df = candidates_df.join(passed_tests_df, "stratum", "left").withColumn(
        "cutoffs", cutoffs
    )
    return materialize(
        calibration_df.select("stratum", "cutoffs", "test.*").drop("easing")
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    calibration_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if all calibrated and fixed rules pass.

    A ratio passes if it equals its cutoff or has a zero denominator.
    """
    pooled_cutoffs = (
        calibration_df.filter(col("stratum") == OTHER_STRATUM)
        .select("cutoffs.*")
        .first()
    )

    def evaluate_rules(match: Column) -> Column:
        def get_name_if_failed(rule: Rule) -> Column:
            fallback = lit(pooled_cutoffs[rule.name] if pooled_cutoffs else None)
            cutoff = when(match.isNull(), fallback).otherwise(
                match["cutoffs"][rule.name]
            )
            return when(rule.rejects(cutoff), rule.name)

        failed_rules = array_compact(array(*map(get_name_if_failed, rules)))
        passes_all_rules = ~col("base_failed") & (size(failed_rules) == 0)
        return struct(
            failed_rules.alias("failed_rules"), passes_all_rules.alias("kept")
        )

    lookup_df = broadcast_by_row_count(calibration_df.select("stratum", "cutoffs"))
    return with_lookup_fields(
        metrics_df, _stratum(stratum_col), lookup_df, evaluate_rules
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, summed in log space."""

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + log((n - i + 1) / i) + math.log(p / (1 - p))
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = n * math.log1p(-p)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    log_total = aggregate(sequence(lit(1), k), initial, add_term)["total"]
    return exp(when(k > 0, log_total).otherwise(log_p_zero))


def _stratum(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(OTHER_STRATUM))


def _pool_small_strata(
    df: DataFrame, max_false_rejection: float, error_probability: float
) -> DataFrame:
    """Pool strata whose holdout is too small to pass a test even with zero rejections."""
    n_good = count_if(col("is_holdout") & col("is_good")).alias("n_good")
    min_p_value = F.pow(1 - max_false_rejection, "n_good")
    sizes_df = df.groupBy("stratum").agg(n_good)
    max_strata = sizes_df.filter(min_p_value <= error_probability).count() + 1
    testable_stratum = when(
        min_p_value <= error_probability / max_strata, col("stratum")
    )
    joined_df = df.join(prepare_skew_join(sizes_df), "stratum")
    return joined_df.withColumn(
        "stratum", testable_stratum.otherwise(OTHER_STRATUM)
    ).drop("n_good")


def _select_cutoff_levels(df: DataFrame) -> DataFrame:
    """Select per-stratum ``levels`` that maximize each rule's bad minus good rows rejected.

    Ties are broken by total gain across all strata, then by taking the median level. A rule with
    no gain is disabled.
    """
    net_bad_count = F.sum(when(col("is_good"), -1).otherwise(1)).alias("worth")
    gain = F.sum(col("worth") * (col("first") <= col("level")).cast("int")).alias(
        "gain"
    )
    gains_df = (
        df.select("stratum", "is_good", posexplode("failing").alias("rule", "first"))
        .groupBy("stratum", "rule", "first")
        .agg(net_bad_count)
        .withColumn("level", explode(sequence(lit(0), lit(_N_CUTOFF_LEVELS))))
        .groupBy("stratum", "rule", "level")
        .agg(gain)
    )
    total_gains_df = gains_df.groupBy("rule", "level").agg(
        F.sum("gain").alias("overall")
    )
    rank_window = Window.partitionBy("stratum", "rule").orderBy(
        desc("gain"), desc("overall")
    )
    tied_levels = sort_array(collect_list("level"))
    best_level = when(tied_levels[0] == 0, 0).otherwise(
        tied_levels[shiftright(size(tied_levels), 1)]
    )
    return (
        gains_df.join(total_gains_df, ["rule", "level"])
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") == 1)
        .groupBy("stratum", "rule")
        .agg(best_level.alias("level"))
        .groupBy("stratum")
        .agg(sort_array(collect_list(struct("rule", "level")))["level"].alias("levels"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. A cheap hash check rules out most texts."""
    n_windows = size(words) - REPEAT_WINDOW + 1

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), n_windows)
        return transform(
            starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)

    hashes = map_windows(lambda window, _: xxhash64(window))
    windows = map_windows(
        lambda window, start: struct(
            concat_ws(" ", window).alias("text"), start.alias("start")
        )
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(windows), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
