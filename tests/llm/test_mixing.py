"""Tests for source mixing, checked against exact budget redistribution and sampling in key order."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from panelcast.llm import jobs, mixing
from panelcast.runtime import create_local_df
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns, words_of
from tests.support import assert_same_rows, rows

SCHEMA = "doc_id long, source string, text string"


def _reference_targets(sizes, weights, share, max_epochs):
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0),
        Fraction(share) * sizes.total(),
        set(sizes),
    )
    while remaining and (total_weight := sum(weights[source] for source in uncapped)):
        for source in uncapped:
            targets[source] += remaining * weights[source] / total_weight
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        remaining = sum(
            targets[source] - max_epochs * sizes[source] for source in over_cap
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def _reference_plan(docs, weight_pattern, share, max_epochs):
    keyed_docs = rows(
        docs.select(xxhash64(lit(0), "doc_id"), "doc_id", "source", "text")
    )
    sorted_docs = sorted(
        (key, len(words_of(text)), doc_id, source)
        for key, doc_id, source, text in keyed_docs
    )
    sizes = Counter()
    for _, size, _, source in sorted_docs:
        sizes[source] += size
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weight_pattern))
    )
    for source, target in _reference_targets(sizes, weights, share, max_epochs).items():
        source_docs = [
            (doc_id, size)
            for _, size, doc_id, doc_source in sorted_docs
            if doc_source == source
        ]
        plan_rows = [[*doc, sizes[source], float(target), 0] for doc in source_docs]
        budget = int(target + Fraction(1, 2))
        row_cycle = cycle(plan_rows)
        while budget:
            row = next(row_cycle)
            row[-1] += min(row[1], budget)
            budget -= min(row[1], budget)
        yield from plan_rows


def _make_docs_df(spark):
    sources = ["hot"] * 8 + ["a", "B", None, "\uffff", "😀", ""]
    records = [(n, sources[n % 14], " ".join(prose(n, n % 23))) for n in range(400)]
    records += [(1_000 + n, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None, "a", "no id"),
        (2_000, "wordless", None),
        *[(3_000, "B", "a b c")] * 40,
    ]
    return create_local_df(spark, records, SCHEMA).repartition(3)


@pytest.mark.parametrize("share, max_epochs", [(1.5, 2), (0.02, 1), (0.3, 4), (3, 2)])
def test_samples_each_source_to_its_exact_budget(
    spark, many_partitions, share, max_epochs
):
    docs = with_conflicting_columns(_make_docs_df(spark)).withColumn(
        "size", lit("mine")
    )
    plan_df = mixing.plan_mixture(
        docs, mixing.cyclic_weights([5, 2, 1]), share, max_epochs
    )
    assert_same_rows(
        rows(plan_df.drop("source")),
        _reference_plan(docs, [5, 2, 1], share, max_epochs),
    )


def test_source_mixture_job_matches_reference_without_python_workers(spark, data_dir):
    plan_df = jobs.source_mixture(spark, data_dir)
    expected = _reference_plan(
        jobs.read_documents(spark, data_dir), jobs.SOURCE_WEIGHTS, 1.5, 2
    )
    assert_same_rows(rows(plan_df), expected)
    assert [dtype for _, dtype in plan_df.dtypes] == ["bigint"] * 3 + [
        "double",
        "bigint",
    ]
    physical_plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "SinglePartition" not in physical_plan


def test_mixture_matches_planned_word_count_per_document(spark):
    docs = with_conflicting_columns(_make_docs_df(spark))
    weights = mixing.named_weights({"hot": 1, None: 1, "B": 2})
    plan_df = mixing.plan_mixture(docs, weights, share=0.05, max_epochs=3, seed=7)
    mixed_df = mixing.apply_mixture(docs, plan_df)
    texts = dict(rows(docs, "doc_id", "text"))
    planned_counts = Counter()
    actual_counts = Counter()
    for doc_id, n_words in rows(plan_df, "doc_id", "taken"):
        planned_counts[doc_id] += n_words
    sampled_rows = rows(mixed_df, "doc_id", "source", "epoch", "text")
    for doc_id, _, _, text in sampled_rows:
        assert texts[doc_id].startswith(text)
        actual_counts[doc_id] += len(words_of(text))
    assert actual_counts == planned_counts and {
        epoch for _, _, epoch, _ in sampled_rows
    } == {0, 1, 2}
    assert {source for _, source, *_ in sampled_rows} == {"hot", None, "B"}
    assert 0 < sum(text != texts[doc_id] for doc_id, *_, text in sampled_rows) <= 3
    corpus.assert_conflicting_columns_preserved(mixed_df)


def test_supports_custom_size_column_and_is_deterministic_per_seed(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'a' AS source", "nullif(id % 5, 0) AS n"
    )
    weights = mixing.named_weights({}, others=1)
    baseline, repartitioned, reseeded = (
        rows(
            mixing.plan_mixture(df, weights, 0.5, seed=seed, size=col("n")),
            "doc_id",
            "taken",
        )
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert sum(dict(baseline).values()) == sum(dict(reseeded).values()) == 100


def test_empty_input_returns_empty_mixture(spark):
    docs = create_local_df(spark, [], SCHEMA)
    plan_df = mixing.plan_mixture(docs, mixing.cyclic_weights([1]))
    assert rows(plan_df) == rows(mixing.apply_mixture(docs, plan_df)) == []
