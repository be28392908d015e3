"""Audit conversations for errors and repair their structure with minimum-cost edits.

A conversation's rows are ordered by ``turn`` (nulls first), then by role and text. A row is *blank*
if it contains only whitespace, otherwise a *duplicate* if its role and text appeared earlier, and
otherwise *truncated* if it lacks sentence-ending punctuation. The edit operations are defined in
:mod:`panelcast.llm.edit_search`.

A task holds at most one *segment* of rows at a time, and most conversations fit in one. Longer ones
are split, each segment is searched for every pair of entry and exit states, and the resulting small
tables are merged in a tree reduction to resolve the states at segment boundaries. The result is the
same as searching the whole conversation at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    sha2,
    transform,
    xxhash64,
)

from panelcast.llm import edit_search
from panelcast.llm.columns import integer_divide
from panelcast.llm.edit_search import ASSISTANT, START, UNUSABLE_SYMBOL, USER
from panelcast.llm.groups import map_groups
from panelcast.operators.ordering import with_position
from panelcast.runtime import prepare_skew_join, materialize

SEGMENT_ROWS = 128
AUDIT_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SORT_COLUMNS = ("turn", "role", "text")
_FAN_IN = 4096
_MAX_BROADCAST_IDS = 1_000_000
_ROUTES_FIELD = "routes array<array<array<long>>>"
_SEGMENT_FIELDS = (
    "segment long, first struct<turn: long, role: string>, last struct<turn: long, role: string>, "
    + "".join(f"{name} long, " for name in AUDIT_COUNT_COLUMNS)
    + "audit string, turns array<struct<turn: long, role: string, text: string>>"
)


def repair_conversations(
    rows: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return repaired segments, the input to :func:`repaired_turns` and :func:`audit_conversations`.

    Null text is treated as blank, and a null or empty role as invalid. Rows with a null id are
    dropped, and repeated rows count as duplicates. Texts and conversations may be any length. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    if not 1 <= segment_rows <= 2 * SEGMENT_ROWS:
        raise ValueError(f"segment_rows must be from 1 to {2 * SEGMENT_ROWS}")
    rows = rows.select(
        col(id_col).alias("conv_id"),
        col(turn_col).cast("long").alias("turn"),
        col(role_col).cast("string").alias("role"),
        col(text_col).cast("string").alias("text"),
    )
    rows = rows.dropna(subset="conv_id").fillna("", ["role", "text"])
    # Hash collisions are harmless: at worst, both conversations take the segmented path.
    id_hash = xxhash64("conv_id")
    row_counts = rows.groupBy(id_hash.alias("id_hash")).count()
    long_ids = materialize(
        row_counts.filter(col("count") > segment_rows).select("id_hash")
    )
    if (n_long := long_ids.count()) <= _MAX_BROADCAST_IDS:
        long_ids = broadcast(long_ids)
    short_df, long_df = (
        rows.join(long_ids, id_hash == col("id_hash"), how) for how in ("anti", "semi")
    )
    whole_df = map_groups(
        short_df,
        ["conv_id"],
        _SORT_COLUMNS,
        _repair_conversation,
        _schema_with_conv_id(rows, _SEGMENT_FIELDS),
    )
    whole_df = whole_df.withColumn("is_whole", lit(True))
    if not n_long:
        return whole_df
    return whole_df.union(
        _repair_in_segments(long_df, segment_rows).withColumn("is_whole", lit(False))
    )


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments into ``conv_id``, ``place``, ``turn``, ``role`` and ``text`` rows.

    ``place`` increases within a conversation but may have gaps. Inserted rows have a null ``turn``.
    """
    rows = segments.select(
        "conv_id", "segment", posexplode("turns").alias("offset", "row")
    )
    # Leave room for one insertion before each row and two after the last row.
    position = col("segment") * (4 * SEGMENT_ROWS + 2) + col("offset")
    return rows.select("conv_id", position.alias("place"), "row.*")


def audit_conversations(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return ``AUDIT_COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` for each conversation.

    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent rows. The digest covers the repaired rows formatted as ``role:text`` lines. If
    ``expected`` is given, the output has one row per ``conv_id`` in it, even those with no data.
    """
    lines = transform("turns", lambda row: concat(row["role"], lit(":"), row["text"]))
    segments = segments.withColumn("transcript", array_join(lines, "\n")).drop("turns")
    digest = sha2("transcript", 256).alias("repaired_sha256")
    whole_df = segments.filter("is_whole").select(
        "conv_id", *AUDIT_COUNT_COLUMNS, "audit", digest
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in whole_df.dtypes)
    segmented_df = map_groups(
        segments.filter("NOT is_whole"),
        ["conv_id"],
        ["segment"],
        _aggregate_segments,
        schema,
    )
    if expected is None:
        return whole_df.union(segmented_df)
    defaults = dict.fromkeys(AUDIT_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    expected_ids = expected.select("conv_id").dropna().distinct()
    return expected_ids.join(whole_df.union(segmented_df), "conv_id", "left").fillna(
        defaults
    )


def _schema_with_conv_id(df: DataFrame, fields: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields}"


def _encode_turn(role: str, text: str, is_duplicate: bool) -> str:
    content = text.rstrip(_WHITESPACE)
    if is_duplicate or not content:
        return UNUSABLE_SYMBOL
    role_code = role[0] if role.startswith(("s", "u", "a")) else "o"
    return role_code if content[-1] in _SENTENCE_ENDS else role_code.upper()


def _count_sequence_errors(turn_roles: Sequence[Sequence]) -> tuple[int, int]:
    """Count skipped turn numbers and invalid role transitions in ``(turn, role)`` pairs."""
    n_skipped = n_illegal = 0
    for (turn, role), (next_turn, next_role) in pairwise(turn_roles):
        n_skipped += 0 if turn is None else max(next_turn - turn - 1, 0)
        n_illegal += role[:1] + next_role[:1] not in ("su", "ua", "au")
    return n_skipped, n_illegal


def _repair_segment(
    rows: Sequence[tuple], segment: int, symbols: str, *states: int | None
) -> tuple:
    """Repair one segment given its entry and exit states, and return its output row."""
    cost, audit = edit_search.cheapest_edits(symbols, *states)
    state = states[0]
    remaining = zip(rows, symbols)
    turns = []
    for edit in audit:
        row, symbol = (None, "") if edit == "I" else next(remaining)
        state = edit_search.next_state(state, edit, symbol)
        if edit == "I":
            turns.append((None, _ROLES[state], ""))
        elif edit != "D":
            turns.append(
                (row.turn, row.role if edit == "K" else _ROLES[state], row.text)
            )
    turn_roles = [(row.turn, row.role) for row in rows]
    gaps, illegal = _count_sequence_errors(turn_roles)
    blank = sum(not row.text.strip(_WHITESPACE) for row in rows)
    error_counts = (
        gaps,
        blank,
        symbols.count(UNUSABLE_SYMBOL) - blank,
        sum(map(str.isupper, symbols)),
        illegal,
    )
    return (
        rows[0].conv_id,
        segment,
        turn_roles[0],
        turn_roles[-1],
        *error_counts,
        cost,
        audit,
        turns,
    )


def _repair_conversation(group: Iterator[tuple]) -> Iterator[tuple]:
    rows, first_seen = list(group), {}
    symbols = "".join(
        _encode_turn(
            row.role, row.text, first_seen.setdefault((row.role, row.text), idx) < idx
        )
        for idx, row in enumerate(rows)
    )
    yield _repair_segment(rows, 0, symbols, START, None)


def _repair_in_segments(rows: DataFrame, segment_rows: int) -> DataFrame:
    def search_group(group: Iterator[tuple]) -> Iterator[tuple]:
        records = list(group)
        symbols = "".join(
            _encode_turn(x.role, x.ending, x.position > x.earliest) for x in records
        )
        yield records[0].conv_id, records[
            0
        ].segment, symbols, edit_search.compute_routes(symbols)

    def repair_group(group: Iterator[tuple]) -> Iterator[tuple]:
        head, *_ = records = list(group)
        yield _repair_segment(
            records, head.segment, head.symbols, head.first, head.last
        )

    # A unique tiebreaker lets range partitioning spread even identical rows across partitions.
    numbered = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    positioned, n_rows = with_position(numbered, ["conv_id", *_SORT_COLUMNS, "serial"])
    positioned = positioned.withColumn(
        "segment", integer_divide(col("position") - 1, segment_rows)
    )
    features = positioned.select(
        "conv_id", "segment", "position", "role", _last_char(), _content_digest()
    )
    first_seen = features.groupBy("conv_id", "digest").agg(
        F.min("position").alias("earliest")
    )
    features = features.join(prepare_skew_join(first_seen), ["conv_id", "digest"]).drop(
        "digest"
    )
    keys = ["conv_id", "segment"]
    schema = _schema_with_conv_id(
        rows, f"segment long, symbols string, {_ROUTES_FIELD}"
    )
    segment_routes = materialize(
        map_groups(features, keys, ["position"], search_group, schema)
    )
    states = _resolve_boundary_states(
        segment_routes.drop("symbols"), -(-n_rows // segment_rows)
    )
    rows_with_states = positioned.join(
        segment_routes.drop("routes").join(states, keys), keys
    )
    return map_groups(
        rows_with_states,
        keys,
        ["position"],
        repair_group,
        _schema_with_conv_id(rows, _SEGMENT_FIELDS),
    )


def _last_char() -> Column:
    return right(rtrim("text", lit(_WHITESPACE)), lit(1)).alias("ending")


def _content_digest() -> Column:
    return sha2(concat(sha2("role", 256), "text"), 256).alias("digest")


def _resolve_boundary_states(segment_routes: DataFrame, n_segments: int) -> DataFrame:
    """Compute the ``first`` and ``last`` state of each ``segment`` from its ``routes``."""

    def merge_child_routes(group: Iterator[tuple]) -> Iterator[tuple]:
        head, *_ = records = list(group)
        yield head.conv_id, head.parent, edit_search.merge_routes(
            [x.routes for x in records]
        )

    def resolve_child_states(group: Iterator[tuple]) -> Iterator[tuple]:
        head, *_ = records = list(group)
        states = edit_search.boundary_states(
            [x.routes for x in records], head.first, head.last
        )
        return ((x.conv_id, x.segment, *pair) for x, pair in zip(records, states))

    keys = ["conv_id", "parent"]
    children = segment_routes.withColumn(
        "parent", integer_divide(col("segment"), _FAN_IN)
    )
    if n_segments <= _FAN_IN:
        with_parent_states = children.withColumns(
            {"first": lit(START), "last": lit(None).cast("int")}
        )
    else:
        schema = _schema_with_conv_id(segment_routes, f"segment long, {_ROUTES_FIELD}")
        parents = materialize(
            map_groups(children, keys, ["segment"], merge_child_routes, schema)
        )
        parent_states = _resolve_boundary_states(parents, -(-n_segments // _FAN_IN))
        with_parent_states = children.join(
            parent_states.withColumnRenamed("segment", "parent"), keys
        )
    schema = _schema_with_conv_id(segment_routes, "segment long, first int, last int")
    return map_groups(
        with_parent_states, keys, ["segment"], resolve_child_states, schema
    )


def _aggregate_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Combine segments into one audit row, streaming them in order because SHA-256 is sequential."""
    totals = dict.fromkeys(AUDIT_COUNT_COLUMNS, 0)
    edits = []
    digest = sha256()
    previous = None
    separator = ""
    for segment in segments:
        if previous:
            gaps, illegal = _count_sequence_errors(
                [previous.last.values(), segment.first.values()]
            )
            totals["gaps"] += gaps
            totals["illegal"] += illegal
        for name in AUDIT_COUNT_COLUMNS:
            totals[name] += getattr(segment, name)
        if segment.transcript:
            digest.update((separator + segment.transcript).encode())
            separator = "\n"
        edits.append(segment.audit)
        previous = segment
    yield previous.conv_id, *totals.values(), "".join(edits), digest.hexdigest()
