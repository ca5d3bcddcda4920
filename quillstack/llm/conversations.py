"""Structure of conversations: what is broken, and the cheapest edits that mend it.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant. Each turn is kept (``K``), given
the role that fits its place (``R``) or deleted (``D``), and turns without text
can be inserted (``I``). The edits are found by iterative-deepening A*: a
depth-first search in the order D, I, K, R under a cost bound that grows until
a path ends in a sound conversation. States that failed are remembered with
the budget they failed with. So the first path found is the cheapest and, of
equally cheap ones, the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, RENAME, INSERT, UNFINISHED = 3, 2, 2, 1

#: Turns searched at once. A longer conversation is searched piece by piece.
PIECE_TURNS = 512

# Places in a conversation: nothing yet, after the system turn, after an assistant turn, after a user turn.
START, SYSTEM, ASSISTANT, USER = range(4)
ENDS = (START, ASSISTANT)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}

#: What it costs at most to go on from one place as one could from any other.
DETOUR = 6

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


@dataclass(frozen=True)
class Turn:
    """What the search needs to know of a turn; ``useless`` turns must be deleted."""

    initial: str
    useless: bool
    unfinished: bool


def _least_costs(turns: list[Turn]) -> list[int]:
    """A lower bound of the cost from each turn on.

    Every wrong pair of neighbours needs an edit at one of them or between
    them, and an edit mends at most two pairs, which follow one another.
    """
    least, after, wrong = [0], "", 0
    for turn in reversed(turns):
        cost = least[-1]
        if turn.useless:
            cost += DELETE
        else:
            wrong = wrong + 1 if after and turn.initial + after not in SOUND_PAIRS else 0
            cost += turn.unfinished * UNFINISHED + (wrong % 2) * min(RENAME, INSERT, DELETE - UNFINISHED)
            after = turn.initial
        least.append(cost)
    return least[::-1]


def cheapest_edits(turns: list[Turn], place: int, goals: tuple[int, ...], most: float,
                   last: bool = True) -> tuple[int, str, int] | None:
    """Cost and edits of the best way from ``place`` over all turns to one of ``goals``, and the goal.

    None if it costs more than ``most``. Turns are inserted after the last one only if ``last``.
    """
    least = _least_costs(turns)
    failed: dict[tuple[int, int], int] = {}
    bound = least[0]

    def steps(i: int, place: int, cost: int) -> Iterator[tuple[str, int, int, int]]:
        role = ASSISTANT if place == USER else USER
        turn = turns[i] if i < len(turns) else None
        if turn:
            yield "D", i + 1, place, cost + DELETE
        if turn or last:
            yield "I", i, role, cost + INSERT
        if turn and not turn.useless:
            if (place, turn.initial) in _KEPT:
                yield "K", i + 1, _KEPT[place, turn.initial], cost + turn.unfinished * UNFINISHED
            yield "R", i + 1, role, cost + RENAME + turn.unfinished * UNFINISHED

    while bound <= most:
        path = [("", 0, place, 0)]
        open_steps = [steps(0, place, 0)]
        if not turns and place in goals:
            return 0, "", place
        while path:
            step = next(open_steps[-1], None)
            if step is None:  # no way on from here within the bound
                open_steps.pop()
                _, i, at, cost = path.pop()
                failed[i, at] = bound - cost
                continue
            _, i, at, cost = step
            if cost + least[i] > bound or failed.get((i, at), -1) >= bound - cost:
                continue
            path.append(step)
            if i == len(turns) and at in goals:
                return cost, "".join(edit for edit, *_ in path), at
            open_steps.append(steps(i, at, cost))
        bound += 1
    return None


class _Repair:
    """One conversation, read turn by turn.

    Between pieces it holds the best way to each place so far: its cost, its
    edits, and the digest of the turns it leaves. Of earlier turns it keeps
    only hashes.
    """

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.seen: set[bytes] = set()
        self.turn_numbers = [None, None, 0]  # least, greatest, and how many different ones
        self.counts = dict.fromkeys(("blank", "duplicate", "unfinished", "illegal"), 0)
        self.before = None
        self.ways = {START: (0, "", sha256(), True)}
        self.piece: list[tuple[Turn, str, str]] = []

    def add(self, number: int | None, role: str | None, text: str | None) -> None:
        role, text = (" " if x is None else x for x in (role, text))
        least, greatest, different = self.turn_numbers
        if number is not None and number != greatest:  # numbers arrive in ascending order
            self.turn_numbers = [number if least is None else least, number, different + 1]
        if len(self.piece) == PIECE_TURNS:
            self._search(last=False)
        key = sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()[:16]
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if key in self.seen else
                 "unfinished" if end not in ".!?" else None)
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.before = role[:1]
        self.piece.append((Turn(role[:1], fault in ("blank", "duplicate"), fault == "unfinished"), role, text))

    def _search(self, last: bool) -> None:
        turns = [turn for turn, _, _ in self.piece]
        ways: dict[int, tuple] = {}
        if last:
            targets, most = [ENDS], float("inf")
        else:
            targets = [(place,) for place in range(4)]
            most = DETOUR + min(cost + cheapest_edits(turns, place, tuple(range(4)), float("inf"), last)[0]
                                for place, (cost, *_) in self.ways.items())
        for goals in targets:
            found = []
            for place, (cost, edits, *_) in self.ways.items():
                way = cheapest_edits(turns, place, goals, most - cost, last)
                if way:
                    found.append((cost + way[0], edits + way[1], place, way[1], way[2]))
            if found:
                cost, edits, place, new, goal = min(found)
                ways[goal] = (cost, edits, *self._digest(place, new))
        self.ways, self.piece = ways, []

    def _digest(self, place: int, edits: str) -> tuple:
        _, _, digest, empty = self.ways[place]
        digest, turns = digest.copy(), iter(self.piece)
        for edit in edits:
            _, role, text = (None, "", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            if edit in "IR":
                role = "assistant" if place == USER else "user"
            place = _KEPT[place, role[0]]
            digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            empty = False
        return digest, empty

    def result(self) -> tuple:
        self._search(last=True)
        cost, edits, digest, _ = min(self.ways.values(), key=lambda way: way[:2])
        least, greatest, different = self.turn_numbers
        gaps = 0 if least is None else greatest - least + 1 - different
        return self.conv_id, gaps, *self.counts.values(), cost, edits, digest.hexdigest()


REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _ordered() -> list:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the edits that mend it, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by number, null first, then role and text. A null
    role or text counts as one space. Each turn's first fault counts: ``blank``,
    ``duplicate`` (an earlier turn has its role and text) or ``truncated`` (no
    end of sentence). ``gaps`` are missing numbers, ``illegal`` neighbours whose
    roles cannot follow one another. ``audit`` has the edits, ``repaired_sha256``
    covers the lines ``role:text`` of the mended conversation. Rows without
    ``conv_id`` are one conversation. Each conversation streams through one
    task, which holds a piece of it, its edits and a hash of each turn.
    """
    struct = StructType.fromDDL(REPAIR)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.result())
                    current = _Repair(conv_id)
                current.add(*turn)
            yield _batch(done)
        if current:
            yield _batch([current.result()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in arrow]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    chosen = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return chosen.repartition("conv_id").sortWithinPartitions("conv_id", *_ordered()).mapInArrow(run, struct)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    ``repairs`` are those found in ``turns`` by ``find_repairs``. Conversations
    of which nothing is left have no rows.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(*_ordered())
    space = F.lit(" ")
    numbered = turns.select("conv_id", F.row_number().over(by_turn).alias("number"),
                            F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("at")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    edits = edits.select("*", F.count_if(F.col("edit") != "I").over(in_order).alias("number"))
    own = edits.where("edit in ('K', 'R')").alias("e").join(numbered.alias("t"), (
        F.col("e.conv_id").eqNullSafe(F.col("t.conv_id"))) & (F.col("e.number") == F.col("t.number")))
    kept = reduce(DataFrame.unionByName, [
        own.select("e.conv_id", "e.at", "e.edit", "t.role", "t.text"),
        edits.where("edit = 'I'").select("conv_id", "at", "edit", F.lit("").alias("role"), F.lit("").alias("text"))])
    # After an optional system turn, users and assistants take turns.
    system = (F.col("edit") == "K") & F.col("role").startswith("s")
    place = F.count_if(~system).over(in_order)
    role = F.when(F.col("edit") == "K", F.col("role")).when(place % 2 == 1, "user").otherwise("assistant")
    return kept.select("conv_id", F.row_number().over(in_order).alias("position"), role.alias("role"), "text")
