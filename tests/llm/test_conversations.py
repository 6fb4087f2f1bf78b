"""Tests that compare conversation repair with brute-force search. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product

import pytest

from corate.llm.conversations import (
    repair_conversations,
    repair_report,
    get_repaired_turns,
)
from corate.llm.edit_search import moves_through_rows
from corate.llm.queries import conversation_repairs
from tests.llm.support import documents, sort_nulls_first, read_table_rows
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def enumerate_repairs(role_codes, defects):
    """Return (cost, audit) for every valid edit sequence with up to two insertions per gap."""
    inserts = [
        ("I" * len(roles), roles, 2 * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [inserts]
    for role_code, defect in zip(role_codes, defects):
        penalty = defect == "t"
        keep_or_relabel = [
            ("K", role_code, penalty),
            ("R", "u", 2 + penalty),
            ("R", "a", 2 + penalty),
        ]
        steps += [[("D", "", 3)] + keep_or_relabel * (defect not in "bd"), inserts]
    repairs = [("", "", 0)]
    for options in steps:
        candidates = (
            tuple(x + y for x, y in zip(*pair)) for pair in product(repairs, options)
        )
        repairs = [
            repair for repair in candidates if re.fullmatch("s?(ua)*u?", repair[1])
        ]
    return [
        (cost, audit)
        for audit, roles, cost in repairs
        if re.fullmatch("(s?(ua)+)?", roles)
    ]


def find_min_cost_repair(rows, defects):
    """Return the cheapest repair as (cost, audit, lines), using Dijkstra's algorithm over edits."""
    queue, visited = [(0, "", 0, "^", ())], set()
    while True:
        cost, audit, i, prev_role, lines = heappop(queue)
        if i == len(rows) and prev_role in "^a":
            return cost, audit, lines
        if (i, prev_role) in visited:
            continue
        visited.add((i, prev_role))
        edits = [("I", 2, role, "") for role in ROLES.values()]
        if i < len(rows):
            heappush(queue, (cost + 3, audit + "D", i + 1, prev_role, lines))
        if i < len(rows) and defects[i] not in "bd":
            penalty = defects[i] == "t"
            edits += [("R", 2 + penalty, role, rows[i][1]) for role in ROLES.values()]
            edits += [("K", penalty, *rows[i])]
        for edit, edit_cost, role, text in edits:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                next_state = i + (edit != "I"), role[0], (*lines, f"{role}:{text}")
                heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def reference_report(rows):
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages, defects = [turn[1:] for turn in sort_nulls_first(turns)], ""
        for i, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            flags = {
                "b": not last_char,
                "d": (role, text) in messages[:i],
                "t": last_char not in ".!?",
                "-": True,
            }
            defects += next(filter(flags.get, flags))
        turn_numbers = {turn[0] for turn in turns} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, lines = find_min_cost_repair(messages, defects)
        digest = sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (
                conv_id,
                n_gaps,
                *map(defects.count, "bdt"),
                n_invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return sort_nulls_first(report)


def generate_noisy_turns(
    conv_id,
    n_rows,
    roles=("user", "assistant") * 3 + ("system", "tool", "User", "", None),
):
    rng = random.Random(conv_id or 0)

    def random_text():
        word = f"w{rng.randrange(2 * n_rows)}"
        return rng.choice(
            [None, "", " \v\n", word, f"{word}. ", f"{word}? \n"] + [f"{word}."] * 8
        )

    def random_turn():
        return None if rng.random() < 0.05 else rng.randrange(-2, 2 * n_rows)

    return [
        (conv_id, random_turn(), rng.choice(roles), random_text())
        for _ in range(n_rows)
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_search_finds_min_cost_repair(n_rows):
    for role_codes, defects in product(
        product("suax", repeat=n_rows), product("-tb", repeat=n_rows)
    ):
        (move,) = moves_through_rows("".join(role_codes), "".join(defects), True, True)
        assert (move.cost, move.audit) == min(enumerate_repairs(role_codes, defects))


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief"),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Anyone?"),
        (7, 3, "user", "Yes!"),
        (7, 6, "assistant", " "),
    ]
    chunks = repair_conversations(make_df(spark, rows, TURNS_SCHEMA))
    assert collect_sorted_rows(repair_report(chunks))[0][:8] == (
        7,
        2,
        1,
        1,
        1,
        3,
        11,
        "KKDIKRD",
    )
    assert collect_sorted_rows(get_repaired_turns(chunks).drop("conv_id", "piece")) == [
        (0, "system", "Be brief", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Anyone?", "K", 2),
        (4, "assistant", "Yes!", "R", 3),
    ]


def test_sample_conversations_match_brute_force(spark, sample_dir):
    report = conversation_repairs(spark, sample_dir)
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_sorted_rows(report) == reference_report(rows)


@pytest.mark.parametrize("piece_rows", [7, 128])
def test_handles_edge_cases_and_skew_for_any_chunk_size(strained, piece_rows):
    rows = [
        row
        for conv_id in range(1, 120)
        for row in generate_noisy_turns(conv_id, conv_id % 17 + 1)
    ]
    rows += (
        generate_noisy_turns(None, 30)
        + generate_noisy_turns(-1, 340)
        + generate_noisy_turns(-2, 150, ["system"])
    )
    rows += [(-3, 5, "user", "Again.")] * 140 + [
        (-4, i, "user", None) for i in range(140)
    ]
    rows += [
        (-5, i, "user", "long " * 100_000 + suffix) for i, suffix in enumerate(".!.")
    ]
    chunks = repair_conversations(documents(strained, rows, TURNS_SCHEMA), piece_rows)
    assert collect_sorted_rows(repair_report(chunks)) == reference_report(rows)
    assert (
        chunks.selectExpr("max(length(replace(audit, 'I', '')))").first()[0]
        == piece_rows
    )


def test_handles_empty_table_and_gap_count_overflow(spark):
    assert repair_report(
        repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
    overflow_rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")]
    report = repair_report(
        repair_conversations(make_df(spark, overflow_rows, TURNS_SCHEMA))
    )
    assert collect_sorted_rows(report.select("gaps", "audit")) == [(None, "KK")]
