"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from panelcast.llm import conversations, edit_search, jobs
from panelcast.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, group_rows, rows

SCHEMA = "conv_id long, turn long, role string, text string"
_CAN_GO_ON = re.compile("s?(ua)*u?")
_IS_COMPLETE = re.compile("(s?(ua)+)?")


def _enumerate_repairs(turns, keep_best):
    """Return (cost, audit, rows) per repair; ``keep_best`` prunes each step to the best per last role."""

    def get_role_initials(repair):
        return "".join(role[:1] or "?" for role, _ in repair[2])

    def extend_repairs(repairs, options):
        candidates = [
            (c + n, a + e, r + added) for c, a, r in repairs for n, e, added in options
        ]
        candidates = [
            repair
            for repair in candidates
            if _CAN_GO_ON.fullmatch(get_role_initials(repair))
        ]
        if not keep_best:
            return candidates
        return list(
            {
                get_role_initials(x)[-1:]: x for x in sorted(candidates, reverse=True)
            }.values()
        )

    inserts = [(0, "", [])]
    inserts += [
        (3 * n, "I" * n, [(role, "") for role in roles])
        for n in (1, 2)
        for roles in product(("user", "assistant"), repeat=n)
    ]
    repairs = [(0, "", [])]
    for role, text, defect in turns:
        options, truncation_penalty = [(4, "D", [])], 3 * (defect == "truncated")
        if defect not in ("blank", "duplicate"):
            options += [(truncation_penalty, "K", [(role, text)])]
            options += [
                (3 + truncation_penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        steps = [(n + m, e + f, a + b) for n, e, a in inserts for m, f, b in options]
        repairs = extend_repairs(repairs, steps)
    return [
        x
        for x in extend_repairs(repairs, inserts)
        if _IS_COMPLETE.fullmatch(get_role_initials(x))
    ]


def reference_audit(records):
    """Return the expected audit, without the ID, for one conversation's (turn, role, text) rows."""
    normalized = [(turn, role or "", text or "") for turn, role, text in records]
    turns, seen = [], set()
    for _, role, text in sorted(normalized, key=lambda row: (row[0] is not None, *row)):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in seen:
            turns.append((role, text, "duplicate" if non_whitespace else "blank"))
        else:
            turns.append(
                (role, text, None if non_whitespace[-1] in ".!?" else "truncated")
            )
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in records} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    defect_counts = [
        [turn[2] for turn in turns].count(x)
        for x in ("blank", "duplicate", "truncated")
    ]
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = min(_enumerate_repairs(turns, keep_best=True))
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
    return (
        n_gaps,
        *defect_counts,
        n_invalid_transitions,
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def reference_audits(records):
    conv_ids = {record[0] for record in records} - {None}
    return [
        (conv_id, *reference_audit([row[1:] for row in records if row[0] == conv_id]))
        for conv_id in conv_ids
    ]


def _generate_conversation(conv_id, n_rows):
    rng = random.Random(conv_id)
    for turn in range(n_rows):
        roles = [
            ("user", "assistant")[turn % 2],
            "user",
            "assistant",
            "system",
            "tool",
            None,
        ]
        texts = [f"Line {turn}.", f"Line {turn}", "Again? \n", " \t", None]
        role = rng.choices(roles, [9, 2, 2, 1, 1, 1])
        text = rng.choices(texts, [9, 3, 2, 1, 1])
        yield conv_id, rng.choice([2 * turn] * 6 + [2 * turn + 2, None]), *role, *text


def test_search_finds_lexicographically_smallest_min_cost_edits():
    for symbols in (x for n in range(5) for x in product("suaoUAx", repeat=n)):
        defects = [
            "blank" if x == "x" else "truncated" if x.isupper() else None
            for x in symbols
        ]
        turns = [
            (symbol.lower(), "", defect) for symbol, defect in zip(symbols, defects)
        ]
        expected = min(_enumerate_repairs(turns, keep_best=len(turns) > 3))[:2]
        assert edit_search.cheapest_edits("".join(symbols)) == expected


@pytest.mark.parametrize("symbols", ["a" * 256, "o" * 256, "sU" * 128, "x" * 256])
def test_max_length_segment_routes_match_merged_halves(symbols):
    routes = edit_search.compute_routes(symbols)
    halves = [edit_search.compute_routes(symbols[:128])] * 2
    assert edit_search.merge_routes(halves) == routes


def test_repairs_and_audits_example_conversation(spark):
    records = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi there"),
        (1, 5, "user", "Bye."),
        (1, 6, "assistant", " "),
    ]
    segments_df = conversations.repair_conversations(
        create_local_df(spark, records, SCHEMA)
    )
    transcript = b"system:Be brief.\nuser:Hello?\nassistant:Bye."
    digest = hashlib.sha256(transcript).hexdigest()
    assert rows(conversations.audit_conversations(segments_df)) == [
        (1, 2, 1, 1, 1, 3, 15, "KKDDRD", digest)
    ]
    repaired = rows(conversations.repaired_turns(segments_df), "turn", "role")
    assert repaired == [(0, "system"), (1, "user"), (5, "assistant")]


@pytest.mark.parametrize("segment_rows, fan_in", [(128, 4096), (3, 12)])
def test_segmenting_long_conversations_preserves_results(
    spark, many_partitions, monkeypatch, segment_rows, fan_in
):
    monkeypatch.setattr(conversations, "_FAN_IN", fan_in)
    records = [row for n in range(120) for row in _generate_conversation(n, 1 + n % 9)]
    records += [
        *_generate_conversation(200, 400),
        *[(201, 1, "user", "Same.")] * 150,
        *[(202, 1, "user", "")] * 140,
    ]
    turns_df = create_local_df(spark, records, SCHEMA).repartition(3)
    segments_df = conversations.repair_conversations(
        turns_df, segment_rows=segment_rows
    )
    expected = reference_audits(records)
    assert_same_rows(rows(conversations.audit_conversations(segments_df)), expected)
    assert (
        segments_df.agg(F.max(regexp_count("audit", lit("[DKR]")))).first()[0]
        == segment_rows
    )
    repaired = group_rows(
        rows(conversations.repaired_turns(segments_df).drop("turn")), 1
    )
    for conv_id, *_, digest in expected:
        lines = [f"{role}:{text}" for _, role, text in repaired.get((conv_id,), [])]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == digest


def test_handles_edge_case_rows_extra_columns_and_empty_conversations(spark):
    roles = ["user", "", None, "Assistant", "supervisor", "😀", "usher"]
    records = [(n % 3, n, roles[n % 7], text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None, 1, "user", "Lost."),
        (5, None, None, None),
        (5, None, "agent", "Yes!\xa0"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, records, SCHEMA)
    ).withColumn("count", lit("mine"))
    expected_ids_df = create_local_df(
        spark, [(n,) for n in (0, 1, 2, 5, 9, 9, None)], "conv_id long"
    )
    empty_audit = (9, *reference_audit([]))
    assert empty_audit == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    result = rows(jobs.conversation_audits(turns_df, expected_ids_df))
    assert_same_rows(result, [*reference_audits(records), empty_audit])
    assert rows(jobs.conversation_audits(turns_df.limit(0))) == []
