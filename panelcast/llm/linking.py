"""Cluster similar sets from MinHash buckets without enumerating all pairs in a bucket.

Each member of a bucket is compared with one representative, the *hub*. This clusters any number of
near-duplicates with one comparison each. A member outside its hub's class may still match another
member, but only one with overlapping differences from the hub, and a prefix filter (Bayardo, Ma
and Srikant, 2007) on those differences finds every such pair. For hubs with few members, direct
pairwise comparison is cheaper than the filter. The resulting classes are identical to those from
verifying all pairs in all buckets.

For large hubs, an inverted index is built once, mapping each difference to the members that have
it (its *holders*). Only probes and holders that pass the filter's bounds are exploded into rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.columns import bind_once
from panelcast.llm.components import connected_components, with_root
from panelcast.llm.packs import pack_count, group_packed_items
from panelcast.llm.scratch import ScratchDir
from panelcast.runtime import repartition_across_cores, get_target_parallelism

_ROUNDING_TOLERANCE = 1e-6
# The prefix filter shuffles every difference, so it only pays off if it saves many comparisons.
_MAX_DIRECT_MEMBERS = 64
# Larger hubs are indexed in sections to bound the posting list of a difference all members share.
_MEMBERS_PER_SECTION = 20_000
_HOLDERS_PER_SALT = 2_000
# One column per 64-bit word in the parity sketch of a member's differences from its hub.
_SKETCH_COLUMNS = tuple(f"sketch_{index}" for index in range(16))


def hub_pairs(entries: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return distinct ``hub``, ``node`` pairs for multi-node buckets, at most one per membership.

    ``entries`` has distinct rows of ``node`` and ``bucket``. The hub is the member with the largest
    total bucket size. Among near-duplicates it is closest to the original, so most will match it.
    """
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = scratch.lookup(bucket_sizes.filter(col("size") > 1))
    node_buckets = collect_set(struct("bucket", "size")).alias("own")
    total_size = aggregate(
        "own.size", lit(0).cast("long"), lambda acc, x: acc + x
    ).alias("company")
    by_node = entries.join(shared_buckets, "bucket").groupBy("node").agg(node_buckets)
    members = scratch.save(
        by_node.select("node", total_size, explode("own.bucket").alias("bucket"))
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("hub")
    )
    pairs = members.join(scratch.lookup(hubs, members), "bucket").select("hub", "node")
    return scratch.save(pairs.filter(col("hub") != col("node")).distinct())


def paired_nodes(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return a lookup table of the nodes in :func:`hub_pairs`; only their content is needed."""
    return scratch.lookup(
        pairs.select(explode(array("hub", "node")).alias("node")).distinct()
    )


def similar_classes(
    pairs: DataFrame,
    contents: DataFrame,
    elements: Callable[[Column], Column],
    threshold: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``node`` and ``root`` of the classes connected by Jaccard similarity >= ``threshold``.

    Args:
        pairs: The result of :func:`hub_pairs`.
        contents: One row per node in ``pairs``, with ``node`` and ``content``.
        elements: Maps ``content`` to its set, an array of 64-bit hashes that may have duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def meets_threshold(n_shared: Column, other_size_col: str) -> Column:
        return n_shared / (col("size") + col(other_size_col) - n_shared) >= threshold

    compared = scratch.save(_compare_to_hub(pairs, contents, elements))
    hub_edges = compared.filter(meets_threshold(col("n_shared"), "hub_size")).select(
        "hub", "node"
    )
    roots = connected_components(hub_edges, scratch, compared)

    def select_other_side(members: DataFrame, *extra_cols: str) -> DataFrame:
        return members.select(
            "hub",
            *_with_other_prefix("node", "size", "n_shared", "differences", *extra_cols),
        )

    def filter_similar(joined: DataFrame) -> DataFrame:
        n_common_diffs = F.size(array_intersect("differences", "other_differences"))
        return joined.filter(
            meets_threshold(_intersection_size(n_common_diffs), "other_size")
        ).select("node", "other_node")

    def verify_candidates(candidates: DataFrame, members: DataFrame) -> DataFrame:
        left = candidates.join(members, ["hub", "node"])
        return filter_similar(
            left.join(select_other_side(members), ["hub", "other_node"])
        )

    def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
        edges = scratch.save(roots.union(new_edges))
        has_new_edges = scratch.n_rows(edges) > scratch.n_rows(roots)
        return connected_components(edges, scratch, edges) if has_new_edges else roots

    multi_class = _multi_class_hub_members(
        with_root(compared, scratch.lookup(roots)), scratch
    )
    is_small_hub = col("n_members") <= _MAX_DIRECT_MEMBERS
    small_hubs = multi_class.filter(is_small_hub)
    large_hubs = scratch.save(multi_class.filter(~is_small_hub))
    direct_pairs = small_hubs.join(
        select_other_side(small_hubs, "root").hint("merge"), "hub"
    )
    direct_edges = filter_similar(direct_pairs.filter(col("root") < col("other_root")))
    if not scratch.n_rows(large_hubs):
        return merge_components(roots, direct_edges)

    # Two sets match if their intersection is at least this fraction of their summed sizes.
    part = threshold / (1 + threshold)
    entries = scratch.save(_entries(large_hubs))
    probes = scratch.save(_probes(entries, part, scratch))
    if not scratch.n_rows(probes):
        return merge_components(roots, direct_edges)
    # One edge is enough to join a class, so each probe first tries only its best candidate.
    best_candidates = probes.select(
        "hub", "node", col("likeliest").alias("other_node")
    ).distinct()
    roots = merge_components(
        roots, direct_edges.union(verify_candidates(best_candidates, large_hubs))
    )

    root_lookup = scratch.lookup(roots)
    probes = with_root(with_root(probes, root_lookup), root_lookup, "main", "main_root")
    probes = probes.filter(col("root") != col("main_root"))
    pending_hubs = probes.select("hub").distinct()
    pending_members = large_hubs.select(compared.columns).join(
        scratch.lookup(pending_hubs, large_hubs), "hub"
    )
    members = scratch.save(
        with_root(pending_members, root_lookup).withColumns(_parity_sketch())
    )
    remaining = _remaining_pairs(members, entries, probes, part, scratch)
    return merge_components(roots, verify_candidates(remaining, members))


def _compare_to_hub(
    pairs: DataFrame, contents: DataFrame, elements: Callable[[Column], Column]
) -> DataFrame:
    """Compute both set sizes, ``n_shared`` and ``differences`` (node-only, then hub-only elements)."""
    joined = pairs.join(contents, "node").join(
        contents.toDF("hub", "hub_content"), "hub"
    )
    node_elements = array_distinct(elements(col("content")))
    hub_elements = elements(col("hub_content"))
    n_shared = F.size("own") - F.size("added")
    return (
        joined.withColumns({"own": node_elements, "hubs": hub_elements})
        .withColumn("added", array_except("own", "hubs"))
        .withColumn("lost", array_except("hubs", "own"))
        .select(
            "hub",
            "node",
            F.size("own").alias("size"),
            (n_shared + F.size("lost")).alias("hub_size"),
            n_shared.alias("n_shared"),
            concat("added", "lost").alias("differences"),
        )
    )


def _with_other_prefix(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _intersection_size(n_common_diffs: Column) -> Column:
    """Return the intersection size of two members of a hub, given their common difference count."""
    return col("n_shared") + col("other_n_shared") - col("hub_size") + n_common_diffs


def _overlap_surplus(holder: Column, part: float) -> Column:
    """Return a member's overlap with the hub minus its share of the overlap a match requires."""
    return holder["n_shared"] - part * holder["size"]


def _entries(members: DataFrame) -> DataFrame:
    """Build the inverted index: ``holders`` per section and difference that may span classes."""
    hub_cols = ("hub", "hub_size", "main", "n_packs")
    holder_cols = ("node", "root", "size", "n_shared")

    def to_posting(element: Column, index: Column) -> Column:
        is_added = index < col("size") - col("n_shared")
        return struct(element.alias("key"), *holder_cols, is_added.alias("is_added"))

    def may_span_classes(group: Column) -> Column:
        is_multi_class = array_min(group["root"]) != array_max(group["root"])
        return (col("n_sections") > 1) | ((F.size(group) > 1) & is_multi_class)

    n_sections = ceil(col("n_members") / _MEMBERS_PER_SECTION)
    differences = members.select(
        *hub_cols,
        n_sections.alias("n_sections"),
        pmod(xxhash64("node"), n_sections).alias("section"),
        transform("differences", to_posting).alias("items"),
    )
    group = explode(F.filter("groups", may_span_classes)).alias("group")
    return (
        group_packed_items(differences)
        .select(*hub_cols, group)
        .select(
            *hub_cols,
            col("group")[0]["key"].alias("element"),
            col("group")[0]["is_added"].alias("is_added"),
            arrays_zip(*(col("group")[name].alias(name) for name in holder_cols)).alias(
                "holders"
            ),
        )
    )


def _multi_class_hub_members(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the members of hubs with multiple classes, with the largest class as ``main``."""
    n_differences = col("size") + col("hub_size") - 2 * col("n_shared")
    class_stats = members.groupBy("hub", "root").agg(
        count("*").alias("count"), F.sum(n_differences).alias("n_differences")
    )
    hub_stats = class_stats.groupBy("hub").agg(
        when(count("*") > 1, F.max(struct("count", "root"))["root"]).alias("main"),
        F.sum("count").alias("n_members"),
        pack_count(F.sum("n_differences")).alias("n_packs"),
    )
    return members.join(scratch.lookup(hub_stats.dropna()), "hub")


def _cross_class_differences(entries: DataFrame, part: float) -> DataFrame:
    """Return the differences that span classes, with the best candidate holder as ``likeliest``.

    Differences with identical holders yield the same candidates, so they are deduplicated to one
    row and counted in ``n_alike``.
    """
    surpluses = transform(
        "holders", lambda x: struct(_overlap_surplus(x, part).alias("offer"), x["node"])
    )
    best_holder = array_max(surpluses).cast("struct<offer: double, node: long>")
    is_multi_class = F.min(array_min("holders.root")) != F.max(
        array_max("holders.root")
    )
    return (
        entries.select("*", inline(array(best_holder)))
        .groupBy("hub", "element", "is_added")
        .agg(
            F.sum(F.size("holders")).alias("n_holders"),
            when(is_multi_class, bit_xor(xxhash64("holders.node"))).alias("company"),
            F.max("offer").alias("best_offer"),
            max_by("node", "offer").alias("likeliest"),
        )
        .dropna(subset="company")
        .groupBy("hub", "n_holders", "company")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("element", "best_offer", "likeliest")
            ),
            count("*").cast("int").alias("n_alike"),
            count_if("is_added").cast("int").alias("n_added"),
        )
        .drop("company")
    )


def _probes(entries: DataFrame, part: float, scratch: ScratchDir) -> DataFrame:
    """Return the differences that members outside their hub's ``main`` class must probe for matches.

    Each such member sorts its differences from most to least frequent. If the ``k``-th is the
    rarest one shared with a candidate, the two share at most k, so a difference is only probed if
    k is enough for a match. A text with a common passage and enough unique words has no probes, so
    it generates no candidates.

    Each probe carries two bounds: a candidate needs an overlap surplus of at least ``lacking`` and
    at most ``max_size`` elements. This keeps a fragment of the hub from probing its full copies.
    """
    hub_cols = ("hub", "hub_size", "main")
    size = col("size")
    n_shared = col("n_shared")

    def to_probe_item(holder: Column) -> Column:
        sort_keys = (
            holder["node"].alias("key"),
            (-col("n_holders")).alias("rarity"),
            "element",
        )
        holder_cols = (holder[name].alias(name) for name in ("size", "n_shared"))
        return struct(
            *sort_keys, *holder_cols, "n_alike", "n_added", "best_offer", "likeliest"
        )

    def apply_prefix_filter(differences: Column) -> Column:
        def to_probe(difference: Column, index: Column) -> Column:
            k = index + 1
            is_last = ~get(differences, k)["element"].eqNullSafe(difference["element"])
            min_surplus = part * size + col("hub_size") - n_shared - k
            max_surplus = least(difference["best_offer"], (1 - part) * col("max_size"))
            fields = {name: difference[name] for name in ("element", "likeliest")}
            fields |= {
                "n_holders": -difference["rarity"],
                "k": k,
                "lacking": min_surplus,
            }
            probe = struct(*(value.alias(name) for name, value in fields.items()))
            return when(
                is_last & (min_surplus <= max_surplus + _ROUNDING_TOLERANCE), probe
            )

        return array_compact(transform(differences, to_probe))

    non_main_holders = F.filter("holders", lambda holder: holder["root"] != col("main"))
    cross_class = entries.join(
        scratch.lookup(_cross_class_differences(entries, part)), ["hub", "element"]
    )
    items = cross_class.select(
        *hub_cols, "n_packs", transform(non_main_holders, to_probe_item).alias("items")
    )
    first = col("group")[0]
    member_cols = {
        "node": first["key"],
        "size": first["size"],
        "n_shared": first["n_shared"],
    }
    differences = flatten(transform("group", lambda x: array_repeat(x, x["n_alike"])))
    return (
        group_packed_items(items)
        .select(*hub_cols, explode("groups").alias("group"))
        .withColumns(member_cols)
        .withColumn(
            "n_added", aggregate("group.n_added", lit(0), lambda acc, x: acc + x)
        )
        .withColumn(
            "max_size",
            floor((n_shared + col("n_added") + _ROUNDING_TOLERANCE) / part - size),
        )
        .select(
            "hub",
            "node",
            "main",
            "n_added",
            "max_size",
            inline(bind_once(differences, apply_prefix_filter)),
        )
    )


def _parity_sketch() -> dict[str, Column]:
    """Build sketch columns whose Hamming distance is a lower bound on the symmetric difference size."""

    def build_word(index: int) -> Column:
        word_diffs = F.filter(
            "differences",
            lambda x: shiftrightunsigned(x, 6) % len(_SKETCH_COLUMNS) == index,
        )
        bit_masks = lit([1 << bit for bit in range(63)] + [-1 << 63])
        zero = lit(0).cast("long")
        return aggregate(
            word_diffs, zero, lambda acc, x: acc.bitwiseXOR(bit_masks[x.bitwiseAND(63)])
        )

    return {name: build_word(index) for index, name in enumerate(_SKETCH_COLUMNS)}


def _remaining_pairs(
    members: DataFrame,
    entries: DataFrame,
    probes: DataFrame,
    part: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the cross-class candidates (``hub``, ``node``, ``other_node``) that pass all bounds."""
    member_cols = ("size", "n_shared", *_SKETCH_COLUMNS)
    join_keys = ["hub", "element", "salt"]
    # Salt the holders of a frequent difference and replicate its probes to every salt, so that the
    # comparisons are spread over many tasks whether or not the probe side can be broadcast.
    n_salts = ceil(col("n_holders") / _HOLDERS_PER_SALT)
    n_salts = least(n_salts, lit(get_target_parallelism(members.sparkSession)))
    salted_probes = scratch.save(
        probes.drop("main", "likeliest")
        .join(members.select("hub", "node", "hub_size", *member_cols), ["hub", "node"])
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    holder_salt = pmod(xxhash64("node"), n_salts).alias("salt")
    holders = (
        _eligible_holders(entries, salted_probes, part, scratch)
        .join(members, ["hub", "node"])
        .filter(_should_probe("first_seeker", "root"))
        .select(
            "hub",
            "element",
            holder_salt,
            *_with_other_prefix("node", "root", *member_cols),
        )
    )
    total_size = col("size") + col("other_size")
    hamming_distance = sum(
        bit_count(col(x).bitwiseXOR(col(f"other_{x}"))) for x in _SKETCH_COLUMNS
    )
    max_hub_overlap = least("n_shared", "other_n_shared")
    upper_bounds = (
        _intersection_size(col("k")),
        max_hub_overlap + col("n_added"),
        (total_size - hamming_distance) / 2,
    )
    probe_lookup = scratch.lookup(
        salted_probes.drop("n_holders", "lacking", "max_size"), salted_probes
    )
    return (
        repartition_across_cores(holders, *join_keys)
        .join(probe_lookup, join_keys)
        .filter(
            _should_probe("root", "other_root")
            & (least(*upper_bounds) + _ROUNDING_TOLERANCE >= part * total_size)
        )
        .select("hub", "node", "other_node")
        .distinct()
    )


def _eligible_holders(
    entries: DataFrame, seekers: DataFrame, part: float, scratch: ScratchDir
) -> DataFrame:
    """Return the holders of each probed difference that satisfy the loosest bounds of its probes.

    Other holders cannot match any of those probes, so they skip the sketch join and the comparison.
    """
    loosest_bounds = seekers.groupBy("hub", "element", "main_root", "n_holders").agg(
        F.min("lacking").alias("lacking"),
        F.max("max_size").alias("max_size"),
        F.min("root").alias("first_seeker"),
    )

    def is_eligible(holder: Column) -> Column:
        has_enough_overlap = _overlap_surplus(
            holder, part
        ) + _ROUNDING_TOLERANCE >= col("lacking")
        return has_enough_overlap & (holder["size"] <= col("max_size"))

    node = explode(F.filter("holders", is_eligible)["node"]).alias("node")
    probed_entries = entries.join(
        scratch.lookup(loosest_bounds, seekers), ["hub", "element"]
    )
    return probed_entries.select(
        "hub", "element", "n_holders", "main_root", "first_seeker", node
    )


def _should_probe(probe_root_col: str, holder_root_col: str) -> Column:
    """Keep one direction per pair, since two members outside the main class probe each other."""
    return (col(holder_root_col) == col("main_root")) | (
        col(holder_root_col) > col(probe_root_col)
    )
