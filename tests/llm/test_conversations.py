"""Repairs of conversations against a search by least cost over all edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from quillstack.llm import conversations as C

ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
TEXTS = ["Yes.", "No?", "cut off", " ", "", None, "a ", "Go!\n", "1.", "2.", "3.", "4.", "5."]


def _cheapest(turns):
    """Cost and edits by Dijkstra's algorithm; of equal costs, the first edits in alphabetical order."""
    ways, done = [(0, "", 0, "")], set()
    following = {"": "su", "s": "u", "a": "u", "u": "a"}
    while True:
        cost, edits, i, before = heapq.heappop(ways)
        if i == len(turns) and before in ("", "a"):
            return cost, edits
        if (i, before) in done:
            continue
        done.add((i, before))
        fitting = "a" if before == "u" else "u"
        heapq.heappush(ways, (cost + 2, edits + "I", i, fitting))
        if i < len(turns):
            initial, useless, unfinished = turns[i]
            heapq.heappush(ways, (cost + 3, edits + "D", i + 1, before))
            if not useless:
                heapq.heappush(ways, (cost + 2 + unfinished, edits + "R", i + 1, fitting))
                if initial and initial in following[before]:
                    heapq.heappush(ways, (cost + unfinished, edits + "K", i + 1, initial))


def _repair(rows):
    """The expected row for turns ``(turn, role, text)`` and the mended turns."""
    rows = sorted(rows, key=lambda r: [(x is not None, x) for x in r])
    numbers = {t for t, _, _ in rows if t is not None}
    seen, states, counts, illegal = set(), [], [0, 0, 0], 0
    rows = [(" " if r is None else r, " " if x is None else x) for _, r, x in rows]
    for i, (role, text) in enumerate(rows):
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
        seen.add((role, text))
        states.append((role[:1], fault in (0, 1), fault == 2))
        illegal += i > 0 and rows[i - 1][0][:1] + role[:1] not in ("su", "ua", "au")
    cost, edits = _cheapest(states)
    mended, left = [], iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if mended and mended[-1][0] == "user" else "user"
        if edit != "D":
            mended.append((role, text))
    digest = sha256("\n".join(f"{r}:{t}" for r, t in mended).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts, illegal, cost, edits, digest), mended


def _conversations(count):
    rng = random.Random(4)
    for conv_id in range(count):
        yield conv_id, [(rng.choice([None, *range(8)]), rng.choice(ROLES), rng.choice(TEXTS))
                        for _ in range(rng.choice([1, 2, 3, 6, 12, 25]))]


def test_repairs_equal_the_least_cost_search(spark):
    made = dict(_conversations(300))
    turns = spark.createDataFrame([(c, *row, "x") for c, rows in made.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    repairs = C.find_repairs(turns)
    expected = {c: _repair(rows) for c, rows in made.items()}
    assert {r.conv_id: tuple(r)[1:] for r in repairs.collect()} == {c: row for c, (row, _) in expected.items()}

    mended = {c: [] for c in made}
    for row in C.apply_repairs(turns, repairs).orderBy("conv_id", "position").collect():
        mended[row.conv_id].append((row.role, row.text))
    assert mended == {c: turns for c, (_, turns) in expected.items()}


def test_long_conversations_are_searched_piece_by_piece(monkeypatch):
    monkeypatch.setattr(C, "PIECE_TURNS", 4)
    for _, rows in _conversations(400):
        repair = C._Repair(1)
        for row in sorted(rows, key=lambda r: [(x is not None, x) for x in r]):
            repair.add(*row)
        assert repair.result()[1:] == _repair(rows)[0]


def test_a_very_long_conversation():
    repair = C._Repair(1)
    for i in range(40_000):
        repair.add(i, "user" if i % 3 else "assistant", f"{i}.")
    assert repair.result()[7].count("D") + repair.result()[7].count("K") > 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = C.find_repairs(empty)
    assert repairs.count() == 0 and C.apply_repairs(empty, repairs).count() == 0


def test_turns_without_a_conversation_are_one(spark):
    turns = spark.createDataFrame([(None, 1, "assistant", "B."), (None, 0, "user", "A.")],
                                  "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.audit) for r in C.find_repairs(turns).collect()] == [(None, "KK")]
    assert C.apply_repairs(turns, C.find_repairs(turns)).count() == 2
