"""Merge partial task results on the executors in a deterministic order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

from pyspark import RDD

Value = TypeVar("Value")


def tree_reduce_by_key(
    parts_rdd: RDD[tuple[tuple[int, int], Value]],
    n_parts: int,
    merge: Callable[[Sequence[Value]], Value],
    fan_in: int,
    n_fetched: int = 1,
    n_keys: int = 1,
) -> dict[int, Value]:
    """Reduce ``((key, part_index), value)`` records to one merged value per key.

    Part indices must be below ``n_parts``. Tasks merge ``fan_in`` adjacent parts at a time until at
    most ``n_fetched`` values per key remain to be collected. Unlike ``treeReduce``, this merges in
    index order, so reruns are bit-identical, and reduces each key separately, so no task has to
    hold the values of every key.
    """

    def merge_in_order(indexed_values: Iterable[tuple]) -> Value:
        return merge([value for _, value in sorted(indexed_values, key=itemgetter(0))])

    def key_by_parent(part: tuple) -> tuple:
        (key, part_index), value = part
        return (key, part_index // fan_in), (part_index, value)

    while n_parts > n_fetched:
        n_parts = math.ceil(n_parts / fan_in)
        n_partitions = min(n_parts * n_keys, parts_rdd.getNumPartitions())
        parts_rdd = (
            parts_rdd.map(key_by_parent)
            .groupByKey(n_partitions)
            .mapValues(merge_in_order)
        )
    collected = sorted(parts_rdd.collect(), key=itemgetter(0))
    return {
        key: merge_in_order(group)
        for key, group in groupby(collected, lambda part: part[0][0])
    }
