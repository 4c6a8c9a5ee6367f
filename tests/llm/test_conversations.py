"""Repairs of conversations against an exhaustive search. All turns are made up
for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from curbside.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_hand(turns):
    """Cost, letters and lines of the best repair, keeping the best way to each
    end after every turn."""
    seen, counts, ways = set(), [0, 0, 0], {"": (0, "", ())}

    def better(new, end, way):
        if end not in new or way < new[end]:
            new[end] = way

    def inserted(ways):
        for _ in range(3):
            for end, (cost, edits, lines) in list(ways.items()):
                role = {"u": "user", "a": "assistant"}[NEXT[end]]
                better(ways, role[0], (cost + 5, edits + "I", (*lines, role + ":")))
        return ways

    for role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        fault = 0 if not text.strip(" \t\n\v\f\r") else 1 if (role, text) in seen else 2 if text.strip()[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        new = {}
        for end, (cost, edits, lines) in inserted(ways).items():
            better(new, end, (cost + 2, edits + "D", lines))
            if fault in (None, 2):
                more = cost + (5 if fault == 2 else 0)
                named = {"u": "user", "a": "assistant"}[NEXT[end]]
                better(new, named[0], (more + 1, edits + "R", (*lines, f"{named}:{text}")))
                if role[:1] == NEXT[end] or (end == "" and role[:1] == "s"):
                    better(new, role[0], (more, edits + "K", (*lines, f"{role}:{text}")))
        ways = new
    cost, edits, lines = min(way for end, way in inserted(ways).items() if end in ("", "a"))
    return (*counts, cost, edits, "\n".join(lines))


def made_up(rng, size):
    words = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ünder.", "So be it.", "1.", "2.", "3.", "4.", "5."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    return [(rng.choice(roles), rng.choice(words) if rng.random() < 0.5 else f"Line {rng.random()}.") for _ in range(size)]


@pytest.mark.parametrize("segment", [3, 16])
def test_repairs(spark, monkeypatch, segment):
    rng = random.Random(segment)
    chats = {i: made_up(rng, rng.randint(1, 14)) for i in range(250)}
    chats[900] = [("user", f"Again {i}.") for i in range(150)]
    chats[901] = made_up(rng, 400)
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    for turns in chats.values():
        conversation = conversations.Conversation(1, True)
        seen = set()
        for i, (role, text) in enumerate(turns):
            role, text = " " if role is None else role, " " if text is None else text
            conversation.add(i, role, text, (role, text) in seen)
            seen.add((role, text))
        got = conversation.result()
        blank, duplicate, truncated, cost, edits, repaired = by_hand(turns)
        assert (got["blank"], got["duplicate"], got["truncated"]) == (blank, duplicate, truncated)
        assert (got["cost"], got["audit"], got["repaired"]) == (cost, edits, repaired)
        assert got["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert got["gaps"] == 0


def test_tables(spark):
    rng = random.Random(1)
    chats = {i: made_up(rng, 6) for i in range(40)} | {None: made_up(rng, 3)}
    rows = [(i, 2 * n, *turn, "x") for i, turns in chats.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 77)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert set(got) == {*chats, 77}
    for i, turns in chats.items():
        assert (got[i].blank, got[i].duplicate, got[i].truncated, got[i].cost, got[i].audit, got[i].repaired) == by_hand(turns)
        assert got[i].gaps == len(turns) - 1
    assert tuple(got[77])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest(), "")


def test_turns_without_a_number_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hello?", "x"), (1, 4, "assistant", "Yes.", "x"), (1, 4, "assistant", "Yes.", "x"),
            (1, 7, "user", "Bye", "x"), (2, None, "system", "Be kind.", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversations.repair(table).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].audit, got[1].cost) == (2, 1, 1, 1, "KKDD", 4)
    assert (got[2].gaps, got[2].audit, got[2].cost, got[2].repaired) == (0, "D", 2, "")
    assert conversations.repair(table.limit(0)).count() == 0
