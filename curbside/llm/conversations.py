"""Repair of chat conversations whose turns are damaged or out of order.

A sound conversation is a system turn or none, then pairs of a user and an
assistant turn. The cheapest edits that make a conversation sound are found by
iterative deepening: a depth-first search tries the edits of each turn in the
order of their letters under a bound on the cost, which grows until the search
succeeds. What failed once with as much left to spend is not tried again.

Turns stream through the search in order, so a conversation of any length
takes a small, fixed number of turns in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAPS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
# What the repaired turns so far end with: nothing, or the role of this initial.
NOTHING, ENDS = "", ("", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
# Turns that are searched at once.
SEGMENT = 16


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None


def least_costs(turns: list[Turn]) -> list[int]:
    """A lower bound on the cost of the turns from each one on. A faulty turn
    costs its deletion at least. Of two sound neighbours whose roles may not
    follow each other, one is edited."""
    least = [0] * (len(turns) + 2)
    for i in range(len(turns) - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i].fault else 0)
        pair = turns[i:i + 2]
        if len(pair) == 2 and not any(t.fault for t in pair) and pair[1].role[:1] not in FOLLOWS.get(pair[0].role[:1], ""):
            least[i] = max(least[i], least[i + 2] + REROLE)
    return least


def cheapest_edits(turns: list[Turn], start: str, goals: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from the end ``start``
    to one of ``goals``: of equally cheap ones the first in ASCII order. The
    letters are those of keep, rerole, delete and insert. None where no edits
    lead there."""
    if not any(goal not in ("", "s") or start in ("", goal) for goal in goals):
        return None
    least = least_costs(turns)
    bound = least[0]
    while bound <= DELETE * len(turns) + 2 * INSERT:
        failed: dict[tuple[int, str], int] = {}
        excess = []

        def search(i: int, end: str, left: int) -> str | None:
            if i == len(turns) and end in goals:
                return ""
            if failed.get((i, end), -1) >= left:
                return None
            following = FOLLOWS[end][-1]
            steps = [("I", INSERT, i, following)]
            if i < len(turns):
                turn = turns[i]
                steps.insert(0, ("D", DELETE, i + 1, end))
                if turn.fault in (None, "truncated"):
                    added = CUT_OFF if turn.fault else 0
                    if turn.role[:1] and turn.role[:1] in FOLLOWS[end]:
                        steps.append(("K", added, i + 1, turn.role[0]))
                    steps.append(("R", REROLE + added, i + 1, following))
            for letter, cost, then, reached in steps:
                if cost + least[then] > left:
                    excess.append(cost + least[then] - left)
                    continue
                rest = search(then, reached, left - cost)
                if rest is not None:
                    return letter + rest
            failed[i, end] = left
            return None

        found = search(0, start, bound)
        if found is not None:
            return bound, found
        bound += min(excess)
    return None


def repaired_lines(turns: list[Turn], edits: str, end: str) -> Iterator[str]:
    """``role:text`` of each turn after the edits."""
    at = 0
    for letter in edits:
        role, text = NAMES[FOLLOWS[end][-1]], ""
        if letter != "I":
            turn, at = turns[at], at + 1
            if letter == "D":
                continue
            role, text = turn.role if letter == "K" else role, turn.text
        end = role[0]
        yield f"{role}:{text}"


@dataclass
class Path:
    """The best repair so far that ends in a certain way."""

    cost: int = 0
    edits: str = ""
    digest: object = field(default_factory=hashlib.sha256)
    lines: tuple | None = None
    empty: bool = True

    def extended(self, turns: list[Turn], end: str, cost: int, edits: str, with_text: bool) -> Path:
        new = "\n".join(repaired_lines(turns, edits, end))
        some = edits.count("D") < len(edits)
        digest = self.digest.copy()
        if some:
            digest.update((new if self.empty else "\n" + new).encode())
        return Path(self.cost + cost, self.edits + edits, digest,
                    (self.lines, new) if with_text and some else self.lines, self.empty and not some)

    def text(self) -> str:
        parts, at = [], self.lines
        while at:
            at, part = at
            parts.append(part)
        return "\n".join(reversed(parts))


class Conversation:
    """Counts and repairs of one conversation, fed with its turns in order."""

    def __init__(self, conv_id: int | None, with_text: bool):
        self.conv_id, self.with_text = conv_id, with_text
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbers = 0
        self.first = self.last = self.before = None
        self.waiting: list[Turn] = []
        self.paths = {NOTHING: Path()}

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        body = text.strip(GAPS)
        fault = "blank" if not body else "duplicate" if repeated else None if body[-1] in ".!?" else "truncated"
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if number is not None and number != self.last:
            self.first, self.last, self.numbers = number if self.first is None else self.first, number, self.numbers + 1
        if len(self.waiting) == SEGMENT:
            self.advance([(end,) for end in FOLLOWS])
        self.waiting.append(Turn(role, text, fault))

    def advance(self, goals: list[tuple[str, ...]]) -> None:
        """Search the waiting turns from every end reached so far."""
        reached = {}
        for wanted in goals:
            options = []
            for end, path in self.paths.items():
                found = cheapest_edits(self.waiting, end, wanted)
                if found:
                    options.append((path.cost + found[0], path.edits + found[1], end, found))
            if options:
                *_, end, found = min(options)
                reached[wanted[0]] = self.paths[end].extended(self.waiting, end, *found, self.with_text)
        self.paths, self.waiting = reached, []

    def result(self) -> dict:
        self.advance([ENDS])
        path = self.paths[ENDS[0]]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": path.cost,
                "audit": path.edits, "repaired_sha256": path.digest.hexdigest()} | (
                    {"repaired": path.text()} if self.with_text else {})


def repair(turns: DataFrame, ids: DataFrame | None = None, with_text: bool = True) -> DataFrame:
    """One row for each conversation in ``turns`` (``conv_id``, ``turn``: its
    number, ``role``, ``text``).

    ``gaps`` counts the numbers missing between the first and the last turn.
    ``blank``, ``duplicate`` (role and text stood earlier) and ``truncated``
    (no full stop, exclamation or question mark at the end) count turns by
    their first fault, and ``illegal`` the neighbours whose roles may not
    follow each other. ``audit`` holds a letter for each edit of the repair and
    ``cost`` what they cost: K keeps a turn, R makes it a user's or
    assistant's (1), D deletes it (2) and I inserts an empty one (5). Blank
    and duplicate turns are always deleted, and a truncated one that stays
    costs 5 more. ``repaired`` has ``role:text`` of each turn after the repair
    on lines of their own, and ``repaired_sha256`` its digest.

    Turns are taken by number, those without one first, and by role and text
    where numbers are equal. A null role or text counts as one space. Rows
    without a ``conv_id`` form a conversation. Conversations in ``ids``
    (``conv_id``) without any turn get a row of zeros and empty texts. Further
    columns are ignored.
    """
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if ids is not None:
        missing = ids.select("conv_id").distinct().select("conv_id", *[F.lit(None).alias(c) for c in ("turn", "role", "text")])
        given = given.unionByName(missing)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (given.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))
    kinds = {"conv_id": pa.int64(), **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
             "audit": pa.string(), "repaired_sha256": pa.string()} | ({"repaired": pa.string()} if with_text else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(done, pa.schema(list(kinds.items())))

        for batch in batches:
            for conv_id, number, role, text, repeated in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "repeated"))):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.result())
                    current = Conversation(conv_id, with_text)
                if role is not None:
                    current.add(number, role, text, repeated)
            yield rows()
            done.clear()
        if current:
            done.append(current.result())
            yield rows()

    return ordered.mapInArrow(run, ", ".join(f"{c} {'string' if k == pa.string() else 'long'}" for c, k in kinds.items()))
