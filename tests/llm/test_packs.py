"""Tests for grouping packed items, checked against a plain Python group-by."""

import random
from itertools import groupby
from operator import itemgetter

from panelcast.llm.packs import group_packed_items
from panelcast.runtime import create_local_df
from tests.support import rows


def test_groups_items_by_key_within_each_owner(spark):
    rng = random.Random(0)
    keys = [
        -(2**63),
        -1,
        0,
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(60)),
    ]
    records = [
        (n % 2, 5, [(key, n) for key in rng.sample(keys, n % 21)]) for n in range(80)
    ]
    schema = "owner int, n_packs long, items array<struct<key: long, value: int>>"
    packs = rows(
        group_packed_items(create_local_df(spark, records, schema)), "owner", "groups"
    )
    actual = [
        [(owner, *item.values()) for item in group]
        for owner, groups in packs
        for group in groups
    ]
    items = sorted(
        (owner, *item) for owner, _, row_items in records for item in row_items
    )
    assert sorted(actual) == [
        list(group) for _, group in groupby(items, itemgetter(0, 1))
    ]
    assert len(packs) == 2 * 5
