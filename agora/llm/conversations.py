"""Repair the structure of conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept, given another role or deleted, and empty turns are inserted. The cheapest way is the
best path through the few states that such a conversation can be in. Paths are held as a tree of edits that point
back; each edit counts what still points to it, and goes when nothing does. As soon as all paths share the
oldest undecided edit, it is given out. So a task holds the undecided end of one conversation, not
the whole of it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: An unfinished turn that stays costs this much more.
UNFINISHED = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: The state is the initial of the last turn that stays; each allows these next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Turns to insert at the end of the conversation.
CLOSING = {"": "", "s": "ua", "u": "a", "a": ""}
#: What is inserted before a user's or an assistant's turn.
BEFORE = {"u": "a", "a": "u"}
#: What can follow one state can follow any other for at most so much more: an insertion and a deletion.
SWITCH = COSTS[INSERT] + COSTS[DELETE]

SPACE = " \t\n\v\f\r"


@cache
def _steps(state: str, initial: str, fault: str | None) -> list[tuple[str, int, str]]:
    """``(next state, cost, edits)``: the cheapest way to each state that a turn can lead to from ``state``.

    Two ways between the same states never have the same cost and edits of which one begins with the other, so
    the lesser edits stay the lesser whatever follows.
    """
    ways = [(state, COSTS[DELETE], DELETE)]
    extra = UNFINISHED if fault == TRUNCATED else 0
    if fault not in (BLANK, DUPLICATE):
        before = [(state, 0, "")]
        # An inserted turn is a user's or an assistant's; two in a row never pay before another turn.
        before += [(s, COSTS[INSERT], INSERT) for s in NEXT[state] if s != "s"]
        for at, cost, edits in before:
            ways += [
                (s, cost + extra + (COSTS[KEEP] if s == initial else COSTS[REROLE]), edits + (KEEP if s == initial else REROLE))
                for s in NEXT[at] if s == initial or s != "s"
            ]
    best: dict[str, tuple[int, str]] = {}
    for to, cost, edits in ways:
        best[to] = min(best.get(to, (cost, edits)), (cost, edits))
    return [(to, *way) for to, way in best.items()]


class _Edit:
    """A turn's edits on one path: what leads there, and how many later edits or open paths rest on it."""

    __slots__ = ("before", "state", "edits", "uses")

    def __init__(self, before: _Edit | None, state: str, edits: str):
        self.before, self.state, self.edits, self.uses = before, state, edits, 0
        if before:
            before.uses += 1


class Repair:
    """The open paths through one conversation."""

    def __init__(self) -> None:
        #: ``(cost, edit)`` of the best path to each state, least edits first: the order of the paths' whole edits.
        self.paths: list[tuple[int, _Edit]] = [(0, _Edit(None, "", ""))]
        #: For each undecided turn, the turn and its edits that some path rests on, by state.
        self.open: deque[tuple[Any, dict[str, _Edit]]] = deque()

    def add(self, turn: Any, initial: str, fault: str | None) -> Iterator[tuple[Any, str, str]]:
        """Take the next turn; gives ``(turn, edits, state after them)`` of all turns that are now decided."""
        best: dict[str, tuple[int, int, str, _Edit]] = {}
        for rank, (cost, last) in enumerate(self.paths):
            for state, more, edits in _steps(last.state, initial, fault):
                # Paths of equal cost: all earlier edits count first, and their order is the rank.
                way = (cost + more, rank, edits, last)
                if state not in best or way[:3] < best[state][:3]:
                    best[state] = way
        limit = min(way[0] for way in best.values()) + SWITCH
        made = {state: _Edit(last, state, edits) for state, (cost, _, edits, last) in best.items() if cost <= limit}
        for edit in made.values():
            edit.uses = 1
        ended = [last for _, last in self.paths]
        self.paths = [(best[s][0], made[s]) for s in sorted(made, key=lambda s: best[s][1:3])]
        self.open.append((turn, made))
        for edit in ended:
            self._drop(edit, len(self.open) - 2)
        yield from self._decided()

    def _drop(self, edit: _Edit | None, at: int) -> None:
        """One path fewer rests on ``edit``, which belongs to open turn ``at``."""
        while edit and at >= 0:
            edit.uses -= 1
            if edit.uses:
                return
            del self.open[at][1][edit.state]
            edit, at = edit.before, at - 1

    def _decided(self) -> Iterator[tuple[Any, str, str]]:
        while self.open and len(self.open[0][1]) == 1:
            turn, edits = self.open.popleft()
            (edit,) = edits.values()
            edit.before = None
            yield turn, edit.edits, edit.state

    def end(self) -> Iterator[tuple[Any, str, str]]:
        """Close the conversation: the turns still undecided, then ``(None, edits, initials)`` of turns inserted at the end."""
        closed = [(cost + COSTS[INSERT] * len(CLOSING[last.state]), rank) for rank, (cost, last) in enumerate(self.paths)]
        chosen = min(closed)[1]
        for rank, (_, last) in enumerate(self.paths):
            if rank != chosen:
                self._drop(last, len(self.open) - 1)
        last = self.paths[chosen][1]
        yield from self._decided()
        if CLOSING[last.state]:
            yield None, INSERT * len(CLOSING[last.state]), CLOSING[last.state]


def _faults(turns: DataFrame) -> DataFrame:
    """Adds ``fault``: the first that a turn has. A conversation's turns are together already, so this shuffles nothing."""
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return turns.withColumn("copy", F.row_number().over(same)).withColumn("fault", (
        F.when(ending == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED)
    )).drop("copy")


EDITS = "{id} {kind}, turn long, edit string, fault string, old_role string, role string, text string, cost int"


def repair(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for every edit, each conversation's in order and in one partition.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an empty turn). A blank turn, or one whose role
    and text came earlier, is always deleted. Of equally cheap repairs the one whose edits read least as text is taken.
    ``fault`` is blank, duplicate, truncated (no full stop, exclamation or question mark at the end) or null;
    ``old_role`` is null for an insertion and ``role`` for a deletion.

    Turns are taken in the order of their number, nulls first, then of role and text, so repeated numbers have a
    defined order. A null role or text counts as one space, and a role that begins with none of s, u and a never fits.
    Turns without a conversation's id form one conversation. A conversation goes through one task, as a stream.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"),
    ).repartition("conversation")
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text"]
    rows = _faults(rows).select("conversation", "turn", "role", "text", "fault").sortWithinPartitions(*order)
    kind = rows.schema["conversation"].dataType.simpleString()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(conversation: Any, decided: Iterator[tuple[Any, str, str]]) -> Iterator[tuple]:
            for turn, edits, state in decided:
                inserted = state if turn is None else BEFORE.get(state, "") * edits.count(INSERT)
                for initial in inserted:
                    yield conversation, None, INSERT, None, None, ROLES[initial], "", COSTS[INSERT]
                if turn is not None:
                    number, role, text, fault = turn
                    edit = edits[-1]
                    new = {KEEP: role, REROLE: ROLES.get(state), DELETE: None}[edit]
                    cost = COSTS[edit] + (UNFINISHED if fault == TRUNCATED and edit != DELETE else 0)
                    yield conversation, number, edit, fault, role, new, text, cost

        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        repair, current, schema, found = None, None, None, []
        for part in batches:
            if schema is None:
                strings = [(name, pa.string()) for name in ("edit", "fault", "old_role", "role", "text")]
                schema = pa.schema([(id_col, part.schema.field(0).type), ("turn", pa.int64()), *strings, ("cost", pa.int32())])
            for conversation, number, role, text, fault in zip(*(column.to_pylist() for column in part.columns)):
                if repair is None or conversation != current:
                    if repair:
                        found += lines(current, repair.end())
                    repair, current = Repair(), conversation
                found += lines(current, repair.add((number, role, text, fault), role[:1], fault))
            if found:
                yield batch(found)
                found = []
        if repair:
            found += lines(current, repair.end())
        if found:
            yield batch(found)

    return rows.mapInArrow(edited, EDITS.format(id=id_col, kind=kind))
