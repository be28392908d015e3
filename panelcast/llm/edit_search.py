"""Minimum-cost conversation repair using iterative-deepening A* (IDA*, Korf 1985).

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. A *state* is the role of the most recent turn. Each row is encoded as one symbol: the first
letter of its role (``o`` for any other role), uppercase if the row is truncated, or ``x`` if it
must be deleted. An *audit* is an edit script with one letter per edit: Delete, Insert, Keep or
Rerole (change the role). A *segment* is a run of consecutive rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import inf

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3
UNUSABLE_SYMBOL = "x"

_KEEP_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
# Number of turns that must be inserted to end a conversation from each state.
_CLOSING_COSTS = (0, 2, 1, 0)

# For each entry state of a segment, the reachable (exit state, minimum cost) pairs, sorted by
# audit in ASCII order.
Routes = Sequence[Sequence[tuple[int, int]]]


def next_state(state: int, edit: str, symbol: str = "") -> int | None:
    """Return the state after an edit, or None if the row cannot be kept in this state."""
    if edit == "K":
        return _KEEP_TRANSITIONS.get((state, symbol.lower()))
    if edit == "D":
        return state
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def _candidate_edits(state: int, symbol: str) -> list[tuple[str, int, int, int]]:
    """Return (edit, cost, rows consumed, next state) for each valid edit, in ASCII order."""
    penalty = TRUNCATED_COST * symbol.isupper()
    costs = {"D": DELETE_COST, "I": INSERT_COST}
    if symbol != UNUSABLE_SYMBOL:
        costs |= {"K": penalty, "R": REROLE_COST + penalty}
    moves = [
        (e, cost, int(e != "I"), next_state(state, e, symbol))
        for e, cost in costs.items()
    ]
    return [move for move in moves if move[-1] is not None]


def _lower_bounds(symbols: str) -> list[int]:
    """Return a lower bound on the repair cost of each suffix, valid for any entry state.

    On top of the fixed costs, each row with an unknown role needs an edit, as does each pair of
    adjacent usable rows with the same role. Only non-overlapping pairs are counted.
    """

    def edit_cost(symbol: str) -> int:
        return min(
            INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST * symbol.isupper()
        )

    bounds = [0]
    fixed_cost = 0
    suffix_cost = 0
    cost_after_next = 0
    next_symbol = ""
    for symbol in reversed(symbols):
        if symbol == UNUSABLE_SYMBOL:
            fixed_cost += DELETE_COST
        else:
            fixed_cost += TRUNCATED_COST * symbol.isupper()
            min_cost = suffix_cost + edit_cost(symbol) * (symbol in "oO")
            if symbol.lower() == next_symbol.lower():
                pair_cost = min(edit_cost(symbol), edit_cost(next_symbol))
                min_cost = max(min_cost, cost_after_next + pair_cost)
            suffix_cost, cost_after_next, next_symbol = min_cost, suffix_cost, symbol
        bounds.append(fixed_cost + suffix_cost)
    return bounds[::-1]


def _exit_costs(last: int | None) -> list[float]:
    if last is None:
        return [INSERT_COST * n_turns for n_turns in _CLOSING_COSTS]
    return [0 if state == last else inf for state in STATES]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(
    symbols: str, first: int = START, last: int | None = None
) -> tuple[float, str]:
    """Return the minimum repair cost and its audit, breaking ties by ASCII order.

    The search starts in state ``first`` and ends in state ``last``, or ends the conversation if
    ``last`` is None. The cost is infinite if no repair exists.

    A depth-first search tries edits in ASCII order under a cost bound. After each failed iteration
    the bound rises to the lowest cost not yet ruled out, so the first complete path is optimal.
    Lower bounds of failed (row, state) nodes are memoized to prune other paths and later iterations.
    """
    bounds = _lower_bounds(symbols)
    exit_costs = _exit_costs(last)
    memoized_bounds: dict[tuple[int, int], float] = {}
    reversed_edits: list[str] = []

    def search(row: int, state: int, budget: float) -> float:
        """Return the remaining cost if within ``budget``, else a lower bound that exceeds it."""
        if row == len(symbols):
            if exit_costs[state] <= budget and last is None:
                reversed_edits.append("I" * _CLOSING_COSTS[state])
            return exit_costs[state]
        # START and SYSTEM are unreachable from here; stop to avoid trying inserts forever.
        if state >= USER and last in (START, SYSTEM):
            return inf
        if (min_cost := memoized_bounds.get((row, state), bounds[row])) > budget:
            return min_cost
        min_cost = inf
        for edit, cost, n_rows, new_state in _candidate_edits(state, symbols[row]):
            min_cost = min(
                min_cost, cost + search(row + n_rows, new_state, budget - cost)
            )
            if min_cost <= budget:
                reversed_edits.append(edit)
                return min_cost
        memoized_bounds[row, state] = min_cost
        return min_cost

    bound = bounds[0]
    while bound < (cost := search(0, first, bound)) < inf:
        bound = cost
    return cost, "".join(reversed(reversed_edits))


def compute_routes(symbols: str) -> Routes:
    """Compute the routes through a conversation segment for every entry state."""

    def routes_from(first: int) -> list[tuple[int, int]]:
        results = ((*cheapest_edits(symbols, first, last), last) for last in STATES)
        feasible = sorted(
            (audit, last, cost) for cost, audit, last in results if cost < inf
        )
        return [(last, cost) for _, last, cost in feasible]

    return list(map(routes_from, STATES))


def _extend_routes(
    segments: Iterable[Routes], first: int
) -> list[tuple[int, int, tuple]]:
    """Return (exit state, cost, linked list of prior states) per best route over ``segments``."""
    routes = [(first, 0, ())]
    for segment in segments:
        # A segment's audits are prefix-free, so the extended routes stay sorted by audit.
        extended = [
            (last, cost + segment_cost, (state, path))
            for state, cost, path in routes
            for last, segment_cost in segment[state]
        ]
        by_cost_desc = sorted(
            range(len(extended)), key=lambda i: (extended[i][1], i), reverse=True
        )
        routes = [
            extended[i]
            for i in sorted({extended[i][0]: i for i in by_cost_desc}.values())
        ]
    return routes


def merge_routes(segments: Sequence[Routes]) -> Routes:
    """Merge the routes of consecutive segments into those of one combined segment."""
    return [
        [route[:2] for route in _extend_routes(segments, first)] for first in STATES
    ]


def boundary_states(
    segments: Sequence[Routes], first: int, last: int | None
) -> Iterator[tuple[int, int | None]]:
    """Return each segment's (entry, exit) states along the overall minimum-cost route."""
    exit_costs = _exit_costs(last)
    *_, path = min(
        _extend_routes(segments, first),
        key=lambda route: route[1] + exit_costs[route[0]],
    )
    states = [last]
    while path:
        state, path = path
        states.append(state)
    states.reverse()
    return zip(states, states[1:])
