"""Tests for union-find and within-bucket similarity search, checked against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import linking
from panelcast.llm.components import connected_components
from panelcast.llm.scratch import ScratchDir
from panelcast.runtime import create_local_df
from tests.llm.corpus import brute_force_clusters, smallest_connected
from tests.support import rows


def _without_roots(clusters):
    return {node: root for node, root in clusters.items() if node != root}


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 200) for n in range(100, 150)),
        (7, 7),
        (60, 60),
    ]
    edges += [(50, 51), (51, 52), (52, 50), (51, 50)]
    with ScratchDir(spark) as scratch:
        edges_df = create_local_df(spark, [*edges, (None, 1)], "x long, y long")
        roots = rows(connected_components(edges_df, scratch))
    expected = smallest_connected({node for edge in edges for node in edge}, edges)
    assert roots == sorted(_without_roots(expected).items())


@pytest.fixture
def classes_of_one_bucket(spark, monkeypatch):
    """Return a function that clusters one bucket's sets and counts the final pass's candidate pairs."""
    remaining_pairs = linking._remaining_pairs
    pair_counts = []

    def spy_remaining_pairs(*args):
        pairs_df = remaining_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def run(sets):
        monkeypatch.setattr(linking, "_remaining_pairs", spy_remaining_pairs)
        contents_df = create_local_df(
            spark, enumerate(map(list, sets)), "node long, content array<long>"
        )
        with ScratchDir(spark) as scratch:
            pairs_df = linking.hub_pairs(
                contents_df.select("node", lit(1).alias("bucket")), scratch
            )
            roots = rows(
                linking.similar_classes(
                    pairs_df, contents_df, lambda x: x, 0.8, scratch
                )
            )
        expected = brute_force_clusters(dict(enumerate(map(Counter, sets))), 0.8)
        assert dict(roots) == _without_roots(expected)
        return dict(roots), sum(pair_counts)

    return run


def test_finds_all_links_when_hub_is_dissimilar(classes_of_one_bucket, monkeypatch):
    monkeypatch.setattr("panelcast.llm.scratch._MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(linking, "_HOLDERS_PER_SALT", 10)
    rng = random.Random(1)
    sets = [rng.sample(range(1, 15), rng.randint(4, 11)) for _ in range(70)]
    roots, _ = classes_of_one_bucket([range(21, 25), range(21, 26), *sets])
    assert roots[1] == 0 and 10 < len(roots) < 60


def test_near_duplicates_and_shared_passage_need_no_final_pass_pairs(
    classes_of_one_bucket,
):
    passage = range(1, 61)
    sets_with_passage = [
        [*passage, *range(1_000 * n, 1_000 * n + 30)] for n in range(1, 101)
    ]
    near_duplicates = [[*passage, -n] for n in range(1, 101)]
    roots, n_pairs = classes_of_one_bucket(
        [*sets_with_passage, sets_with_passage[7][1:], *near_duplicates]
    )
    assert roots[100] == 7 and n_pairs == 0


@pytest.fixture
def last_search_alone(monkeypatch):
    """Force each probe's first attempt to fail, and record the nodes the final pass examines."""
    probes = linking._probes
    eligible_holders = linking._eligible_holders
    examined_nodes = set()

    def patched_probes(*args):
        return probes(*args).withColumn("likeliest", col("hub"))

    def spy_eligible_holders(*args):
        holders_df = eligible_holders(*args)
        examined_nodes.update(node for (node,) in rows(holders_df, "node"))
        return holders_df

    monkeypatch.setattr(linking, "_probes", patched_probes)
    monkeypatch.setattr(linking, "_eligible_holders", spy_eligible_holders)
    return examined_nodes


def test_final_pass_compares_fragments_and_skips_full_copies(
    classes_of_one_bucket, last_search_alone
):
    # Both linked pairs are exactly at the threshold, and the fifth fragment is just below it.
    fragments = [range(length) for length in (16, 20, 50, 40, 63)]
    near_duplicates = [
        [x for x in range(200) if x != omitted] for omitted in range(100, 200)
    ]
    roots, _ = classes_of_one_bucket([*fragments, *near_duplicates, range(200)])
    assert (roots[1], roots[3]) == (0, 2) and 4 not in roots
    assert last_search_alone <= set(range(len(fragments)))


def test_final_pass_alone_finds_all_links(classes_of_one_bucket, last_search_alone):
    rng = random.Random(2)
    sets = [rng.sample(range(1, 15), rng.randint(4, 11)) for _ in range(70)]
    roots, n_pairs = classes_of_one_bucket(sets)
    assert len(roots) > 10 and n_pairs > 10


def test_small_bucket_skips_inverted_index(classes_of_one_bucket, monkeypatch):
    monkeypatch.delattr(linking, "_entries")
    rng = random.Random(3)
    sets = [rng.sample(range(1, 13), rng.randint(5, 10)) for _ in range(30)]
    roots, _ = classes_of_one_bucket([range(21, 25), range(21, 26), *sets])
    assert roots[1] == 0 and len(roots) > 3


def _make_near_duplicates(n_sets):
    """Return variants of a base set with a few spans replaced, some just below the similarity threshold."""
    rng, sets = random.Random(4), []
    for set_id in range(1, n_sets + 1):
        starts = rng.sample(range(0, 100, 5), rng.randint(1, 4))
        replaced = {start + offset for start in starts for offset in range(5)}
        sets.append([x + 1_000 * set_id * (x in replaced) for x in range(100)])
    return [*sets, range(100)]


def test_large_bucket_index_has_one_row_per_shared_difference(
    classes_of_one_bucket, monkeypatch
):
    entries, row_counts = linking._entries, []

    def spy_entries(members):
        row_counts.append(entries(members).count())
        return entries(members)

    monkeypatch.setattr(linking, "_entries", spy_entries)
    classes_of_one_bucket(_make_near_duplicates(150))
    assert row_counts == [100]


def test_splitting_large_bucket_preserves_all_links(
    classes_of_one_bucket, last_search_alone, monkeypatch
):
    entries, posting_lengths = linking._entries, []

    def spy_entries(members):
        posting_lengths.extend(
            len(holders) for (holders,) in rows(entries(members), "holders")
        )
        return entries(members)

    monkeypatch.setattr(linking, "_entries", spy_entries)
    monkeypatch.setattr(linking, "_MEMBERS_PER_SECTION", 5)
    isolated_pairs = [
        range(-20 * n, -20 * n + length) for n in range(1, 6) for length in (9, 10)
    ]
    roots, _ = classes_of_one_bucket([*isolated_pairs, *_make_near_duplicates(90)])
    assert [roots[n] for n in range(1, 10, 2)] == [0, 2, 4, 6, 8] and max(
        posting_lengths
    ) <= 10
