"""Group large numbers of small items by shuffling them as sorted arrays, not one row per item."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.columns import bind_once

ITEMS_PER_PACK = 8_000


def pack_count(n_items: Column) -> Column:
    """Return the number of packs needed to hold ``n_items`` items, at least 1."""
    return greatest(ceil(n_items / ITEMS_PER_PACK), lit(1))


def group_packed_items(df: DataFrame) -> DataFrame:
    """Replace the ``items`` array column with ``groups``, one sorted array of items per key.

    An item is a struct whose first field is ``key``, a 64-bit hash. All other columns act as
    grouping columns. They must include ``n_packs``, the number of output rows that the hash range
    is partitioned into. A group is never split, so the caller must limit the items per key.
    """
    group_cols = df.drop("items").columns
    merged_items = sort_array(flatten(collect_list("items"))).alias("items")

    def get_pack_id(item: Column) -> Column:
        return shiftright(shiftrightunsigned(item["key"], 33) * col("n_packs"), 31)

    return (
        df.groupBy(*group_cols, pmod(xxhash64(get("items", 0)), "n_packs"))
        .agg(merged_items)
        .select(
            *group_cols,
            explode(_split_into_runs(col("items"), get_pack_id)).alias("items"),
        )
        .groupBy(*group_cols, get_pack_id(col("items")[0]))
        .agg(merged_items)
        .select(
            *group_cols,
            _split_into_runs(col("items"), lambda item: item["key"]).alias("groups"),
        )
    )


def _split_into_runs(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Split an array into runs of consecutive items with the same ``key_fn`` value."""

    def split_array(items: Column) -> Column:
        def get_run_end(item: Column, index: Column) -> Column:
            return when(
                ~key_fn(item).eqNullSafe(key_fn(get(items, index + 1))), index + 1
            )

        def slice_runs(ends: Column) -> Column:
            def slice_run(end: Column, run_index: Column) -> Column:
                start = coalesce(get(ends, run_index - 1), lit(0))
                return F.slice(items, start + 1, end - start)

            return transform(ends, slice_run)

        return bind_once(array_compact(transform(items, get_run_end)), slice_runs)

    return bind_once(items, split_array)
