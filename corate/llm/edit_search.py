"""Branch-and-bound search for the minimum-cost edits that make a conversation's roles alternate.

A repaired conversation is either empty or an optional system turn followed by user/assistant pairs.
Its *state* is the initial of the most recent role. The search processes a piece of a conversation
as one *layer* per row, picking one move in each. An *audit* is the edit script, encoded as D
(delete), I (insert), K (keep) and R (reassign role). Cost ties are broken by its ASCII order.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# Fault codes. Each row gets the first that applies, or SOUND if it has no fault.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

START, SYSTEM, USER, ASSISTANT = _STATES = "^sua"

# An audit over pieces encodes the index of each piece's chosen move as an offset from this letter.
FIRST_CHOICE = "A"

_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MIN_EDIT_COST = min(DELETE_COST - TRUNCATED_COST, INSERT_COST, REROLE_COST)
_MAX_AUDIT_SENTINEL = "~"


class Move(NamedTuple):
    """An edit script with its state transitions and cost.

    ``states`` holds the entry state followed by the state after each letter of ``audit``.
    """

    audit: str
    states: str
    cost: int


Layer = dict[str, list[Move]]
Bounds = list[dict[str, int]]

_TERMINAL_MOVES = [
    Move("", START, 0),
    Move("", ASSISTANT, 0),
    Move("I", USER + ASSISTANT, INSERT_COST),
]


def moves_through_rows(
    initials: str, faults: str, is_first: bool, is_last: bool
) -> list[Move]:
    """Return the best move through a piece for each feasible pair of entry and exit states.

    A piece that spans a whole conversation has exactly one.
    """
    rows = list(zip(initials, faults))
    layers = {row: _build_layer(_row_moves(*row)) for row in set(rows)}
    return _best_moves(
        [layers[row] for row in rows], _suffix_bounds(rows), is_first, is_last
    )


def moves_through_pieces(
    pieces: Sequence[Sequence[Move]], is_first: bool, is_last: bool
) -> list[Move]:
    """Return the best move through a run of pieces for each feasible pair of entry and exit states.

    Each piece is given as its candidate moves, sorted by audit.
    """
    layers = [
        _build_layer(
            Move(
                chr(ord(FIRST_CHOICE) + i), move.states[0] + move.states[-1], move.cost
            )
            for i, move in enumerate(moves)
        )
        for moves in pieces
    ]
    min_costs = [min(move.cost for move in moves) for moves in pieces]
    bounds = [dict.fromkeys(_STATES, sum(min_costs[i:])) for i in range(len(pieces))]
    return _best_moves(layers, bounds, is_first, is_last)


def _row_moves(initial: str, fault: str) -> Iterator[Move]:
    """Yield a row's candidate moves from every state.

    Consecutive inserts are omitted because they are never optimal. An insert before a delete is
    omitted because inserting after the delete is equivalent.
    """
    for state in _STATES:
        yield Move("D", state + state, DELETE_COST)
        if fault in (BLANK, DUPLICATE):
            continue
        for insert_prefix, states in (("", state), ("I", state + _NEXT_ROLE[state])):
            cost = INSERT_COST * len(insert_prefix) + TRUNCATED_COST * (
                fault == TRUNCATED
            )
            expected_role = _NEXT_ROLE[states[-1]]
            if initial == expected_role or (states[-1], initial) == (START, SYSTEM):
                yield Move(insert_prefix + "K", states + initial, cost)
            if initial != expected_role:
                yield Move(
                    insert_prefix + "R", states + expected_role, cost + REROLE_COST
                )


def _build_layer(moves: Iterable[Move]) -> Layer:
    """Group moves by entry state, in descending order so the smallest audit is popped first."""
    ordered = sorted(moves, reverse=True)
    return {
        state: [move for move in ordered if move.states[0] == state]
        for state in _STATES
    }


def _suffix_bounds(rows: Sequence[tuple[str, str]]) -> Bounds:
    """Compute a lower bound on the remaining repair cost for each row and state.

    Each fault adds its unavoidable cost. A row that is neither user nor assistant needs an edit,
    unless it can be the opening system turn. Each disjoint pair of adjacent rows with the same role
    also needs an edit.
    """
    bounds, fault_cost, unpaired_edits, has_system_turn = [], 0, 0, False
    edits = dict.fromkeys(_STATES, 0)
    for initial, fault in reversed(rows):
        if fault in (BLANK, DUPLICATE):
            fault_cost += DELETE_COST
        elif initial in (USER, ASSISTANT):
            conflict_edits, unpaired_edits = unpaired_edits + 1, edits[initial]
            edits = {
                s: unpaired_edits if _NEXT_ROLE[s] == initial else conflict_edits
                for s in _STATES
            }
        else:
            unpaired_edits, has_system_turn = (
                unpaired_edits + 1,
                has_system_turn or initial == SYSTEM,
            )
            edits = dict.fromkeys(_STATES, unpaired_edits)
        fault_cost += TRUNCATED_COST * (fault == TRUNCATED)
        min_edits = edits | {START: edits[START] - has_system_turn}
        bounds.append(
            {state: fault_cost + _MIN_EDIT_COST * n for state, n in min_edits.items()}
        )
    return bounds[::-1]


def _best_moves(
    layers: list[Layer], bounds: Bounds, is_first: bool, is_last: bool
) -> list[Move]:
    bounds = bounds + 2 * [dict.fromkeys(_STATES, 0)]
    best = []
    for exit_moves in (
        [_TERMINAL_MOVES] if is_last else [[Move("", state, 0)] for state in _STATES]
    ):
        # START and SYSTEM are unreachable after a user turn.
        allowed_states = (
            START + SYSTEM if exit_moves[-1].states in (START, SYSTEM) else _STATES
        )
        for entry_state in START if is_first else allowed_states:
            best += _find_min_cost_move(
                [*layers, _build_layer(exit_moves)], bounds, entry_state, allowed_states
            )
    return sorted(best)


def _find_min_cost_move(
    layers: list[Layer], bounds: Bounds, entry_state: str, allowed_states: str
) -> list[Move]:
    """Return the best move through all layers via ``allowed_states``, or ``[]`` if none exists.

    The incumbent starts as a cost limit, which is raised until a solution is found. Prefixes are
    popped in ASCII order, so one that revisits a node at equal or higher cost is dominated. Once
    the stack is empty, the incumbent is guaranteed to be optimal.
    """
    slack = _MIN_EDIT_COST
    while True:
        incumbent = (bounds[0][entry_state] + slack, _MAX_AUDIT_SENTINEL)
        solution = []
        was_pruned = False
        min_cost_by_node: dict[tuple[int, str], int] = {}
        stack = [(0, "", entry_state, 0)]
        while stack:
            depth, audit, states, cost = stack.pop()
            state = states[-1]
            if state not in allowed_states or cost >= min_cost_by_node.get(
                (depth, state), inf
            ):
                continue
            min_cost_by_node[depth, state] = cost
            if (cost + bounds[depth][state], audit) >= incumbent:
                was_pruned = True
            elif depth == len(layers):
                incumbent = (cost, audit)
                solution = [Move(audit, states, cost)]
            else:
                stack += [
                    (
                        depth + 1,
                        audit + move.audit,
                        states + move.states[1:],
                        cost + move.cost,
                    )
                    for move in layers[depth][state]
                ]
        if solution or not was_pruned:
            return solution
        slack *= 2
