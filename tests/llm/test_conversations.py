"""Repairs against every possible way to edit a short conversation."""

import itertools
import random
import re

import pytest

from agora.llm import conversations
from agora.llm.conversations import BLANK, DUPLICATE, TRUNCATED, Repair

FITS = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Try every row of edits, with up to two insertions before each turn and at the end."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        for inserted in itertools.product(range(3), repeat=len(turns) + 1):
            cost = 3 * sum(inserted)
            audit = "".join("I" * n + e for n, e in zip(inserted, edits)) + "I" * inserted[-1]
            if best and (cost, audit) > best and cost >= best[0]:
                continue
            slots = []
            for n, e, (initial, fault) in zip(inserted, edits, turns):
                slots += ["ua"] * n
                if e == "D":
                    cost += 4
                    continue
                if fault in (BLANK, DUPLICATE):
                    cost += 1000
                cost += 3 * (e == "R") + 3 * (fault == TRUNCATED)
                slots.append(initial if e == "K" else "ua")
            slots += ["ua"] * inserted[-1]
            if any(FITS.fullmatch("".join(roles)) for roles in itertools.product(*slots)):
                best = min(best or (cost, audit), (cost, audit))
    return best[1]


def run(turns):
    repair, audit = Repair(), ""
    for turn in turns:
        audit += "".join(edits for _, edits, _ in repair.add(turn, *turn))
    return audit + "".join(edits for _, edits, _ in repair.end())


@pytest.mark.parametrize("length", range(5))
def test_repairs_are_the_cheapest_and_first(length):
    chosen = random.Random(length)
    for _ in range(60 if length < 4 else 8):
        turns = [(chosen.choice("suuaa "), chosen.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(length)]
        assert run(turns) == cheapest(turns), turns


def test_turns_are_given_out_as_soon_as_they_are_certain():
    repair, most, edits = Repair(), 0, 0
    for i in range(30_000):
        edits += len(list(repair.add(i, "uaua u"[i % 6], TRUNCATED if i % 5 == 0 else None)))
        most = max(most, len(repair.open))
    assert most < 50 and edits + len(list(repair.end())) == 30_000


def test_odd_turns(spark):
    """Made-up chat turns: no number, no role, no text, repeats, a foreign role, and columns of clashing names."""
    rows = [
        (1, None, "system", "Be kind.", 0), (1, 1, "user", "Hello", 0), (1, 1, "user", "Hello", 0), (1, 2, None, "Hi!", 0),
        (2, 5, "user", None, 0), (3, 0, "tool", "x?\n", 0), (None, 0, "user", "Yes.", 0), (None, 1, "assistant", "No. ", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, copy int")
    found = {}
    for r in conversations.repair(turns).collect():
        found.setdefault(r.conv_id, []).append((r.turn, r.edit, r.fault, r.old_role, r.role, r.text, r.cost))
    assert found == {
        1: [
            (None, "K", None, "system", "system", "Be kind.", 0), (1, "K", "truncated", "user", "user", "Hello", 3),
            (1, "D", "duplicate", "user", None, "Hello", 4), (2, "R", None, " ", "assistant", "Hi!", 3),
        ],
        2: [(5, "D", "blank", "user", None, " ", 4)],
        3: [(0, "D", None, "tool", None, "x?\n", 4)],
        None: [(0, "K", None, "user", "user", "Yes.", 0), (1, "K", None, "assistant", "assistant", "No. ", 0)],
    }
    assert conversations.repair(turns.limit(0)).collect() == []
