"""Repairing the turn structure of conversations.

A sound conversation has an optional system turn and then user and assistant turns
by turns, ending with the assistant; it may also be empty.  Faulty turns are blank,
repeat an earlier turn, or break off in the middle of a sentence.  Each conversation
gets the cheapest edits that make it sound; of equally cheap ones, those whose
letters come first in the alphabet:

    K  keep a turn                       0
    R  give a turn the role that fits    3
    D  delete a turn                     4   required for blank and repeated turns
    I  insert a turn without text        3
       leave a turn that breaks off      3   on top of K or R

The edits are found by a Viterbi search over what the repaired turns end with.  A
search would normally remember every turn until the conversation is over.  Here the
best ways to the few states form a tree with reference counts, and edits that all of
them share are passed on at once, so a task holds only what is still undecided,
however long a conversation is.  Ties are settled by comparing the undecided edits
in full; the rest is equal.

Turns are taken by number, null first, then by role and text.  Null roles and texts
count as empty; rows without a conversation id form one conversation.  An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.llm.text import SPACES

REROLE, DELETE, INSERT, BREAKS_OFF = 3, 4, 3, 3
#: What the repaired turns end with: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: Undecided edits above which those that are shared are looked for.
CHECK_ABOVE = 64
EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("edit", pa.string()),
        ("turn", pa.int64()),
        ("fault", pa.string()),
        ("old_role", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


class _Edit:
    """One edit, linked to the edit before it; refs counts the ways that still go on from it.

    jump leads to an edit further back, so that a search for the place where two ways
    part takes a number of steps that grows with the logarithm of their length.
    """

    __slots__ = ("before", "jump", "letter", "row", "number", "refs")

    def __init__(self, before: _Edit | None, letter: str, row: tuple | None):
        self.before, self.letter, self.row, self.refs = before, letter, row, 0
        self.number, self.jump = 0, self
        if before:
            far = before.jump
            self.number = before.number + 1
            self.jump = far.jump if before.number - far.number == far.number - far.jump.number else before


def _comes_first(a: _Edit, b: _Edit) -> bool:
    """Whether the letters up to a sort before those up to b, by the first that differ."""
    shorter, number = a.number < b.number, min(a.number, b.number)
    while a.number > number:
        a = a.jump if a.jump.number >= number else a.before
    while b.number > number:
        b = b.jump if b.jump.number >= number else b.before
    if a is b:
        return shorter
    while a.before is not b.before:
        a, b = (a.before, b.before) if a.jump is b.jump else (a.jump, b.jump)
    return a.letter < b.letter


class Repair:
    """The search over one conversation; add() and finish() yield edits as they are decided."""

    def __init__(self):
        self.root = _Edit(None, "", None)
        self.ways = {START: (0, self.root)}
        self.root.refs = 1
        self.check_at = CHECK_ABOVE
        self._step(dict(self.ways))

    def _offer(self, ways: dict, state: int, cost: int, edit: _Edit):
        held = ways.get(state)
        if held is None or cost < held[0] or (cost == held[0] and _comes_first(edit, held[1])):
            ways[state] = (cost, edit)

    def _step(self, ways: dict):
        """Make ways the best ones, after adding insertions and dropping what can't win."""
        for state in (START, SYSTEM, ASSISTANT):
            if state in ways:
                cost, edit = ways[state]
                self._offer(ways, USER, cost + INSERT, _Edit(edit, "I", (None, None, None, "user", "")))
        if USER in ways:
            cost, edit = ways[USER]
            self._offer(ways, ASSISTANT, cost + INSERT, _Edit(edit, "I", (None, None, None, "assistant", "")))
        # After an assistant turn, all can follow that can follow the other two, a system turn deleted.
        done = ways[ASSISTANT][0]
        for state, more in ((START, DELETE), (SYSTEM, 0)):
            if state in ways and ways[state][0] > done + more:
                del ways[state]
        old, self.ways = self.ways, ways
        for _, edit in ways.values():
            self._hold(edit)
        for _, edit in old.values():
            self._release(edit)

    def _hold(self, edit: _Edit):
        edit.refs += 1
        while edit.refs == 1 and edit.before:
            edit = edit.before
            edit.refs += 1

    def _release(self, edit: _Edit):
        edit.refs -= 1
        while edit.refs == 0 and edit.before:
            edit = edit.before
            edit.refs -= 1

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[_Edit]:
        ways: dict = {}
        for state, (cost, edit) in self.ways.items():
            self._offer(ways, state, cost + DELETE, _Edit(edit, "D", (turn, fault, role, None, None)))
            if fault in ("blank", "duplicate"):
                continue
            cost += BREAKS_OFF if fault else 0
            kept = NEXT.get(role[:1], {}).get(state)
            if kept is not None:
                self._offer(ways, kept, cost, _Edit(edit, "K", (turn, fault, role, role, text)))
            to, name = (ASSISTANT, "assistant") if state == USER else (USER, "user")
            self._offer(ways, to, cost + REROLE, _Edit(edit, "R", (turn, fault, role, name, text)))
        self._step(ways)
        last = next(iter(self.ways.values()))[1]
        if last.number - self.root.number > self.check_at:
            yield from self._decided(last)
            self.check_at = max(CHECK_ABOVE, 2 * (last.number - self.root.number))

    def _decided(self, last: _Edit) -> Iterator[_Edit]:
        """Edits up to where the ways part, which are then forgotten."""
        path = []
        while last is not self.root:
            path.append(last)
            last = last.before
        while path and self.root.refs == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root
            self.root.row = None

    def finish(self) -> Iterator[_Edit]:
        ends: dict = {}
        for state in (START, ASSISTANT):
            if state in self.ways:
                self._offer(ends, 0, *self.ways[state])
        path, edit = [], ends[0][1]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        yield from reversed(path)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation: conv_id, edit, turn, fault, old_role, role, text.

    Role and text are those of the repaired turn, null for deleted ones.  A conversation's
    rows stand in one partition, in order.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    # A partition by conversation serves this window as well, so texts are shuffled once.
    numbered = (
        rows.repartition("conv_id").withColumn("same", same)
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(*order)))
    )
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(trimmed == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ready = numbered.select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy").sortWithinPartitions("conv_id", *order, "copy")

    def repair(batches):
        search, current, out = None, None, []
        for batch in batches:
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns[:5])):
                if search is None or conv != current:
                    if search:
                        out += ((current, e.letter, *e.row) for e in search.finish())
                    search, current = Repair(), conv
                out += ((conv, e.letter, *e.row) for e in search.add(*row))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), EDITS)], schema=EDITS)
                out = []
        if search:
            out = [(current, e.letter, *e.row) for e in search.finish()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), EDITS)], schema=EDITS)

    return ready.mapInArrow(repair, "conv_id long, edit string, turn long, fault string, old_role string, role string, text string")


class _Report:
    """Figures of one conversation, summed up edit by edit."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.letters, self.lines, self.digest = bytearray(), 0, hashlib.sha256()

    def add(self, edit, turn, fault, old_role, role, text):
        self.letters += edit.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (BREAKS_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.digest.hexdigest()


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of repair_conversations' result, which must not have been shuffled since.

    gaps (turn numbers missing between the first and last), turns by fault, illegal (neighbouring
    roles that can't follow each other), the edits' cost and letters, and a SHA-256 of the
    repaired turns, written as role:text lines.
    """
    names = [field.split()[0] for field in REPORT.split(", ")]

    def report(batches):
        held, current = None, None
        for batch in batches:
            rows = []
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or conv != current:
                    if held:
                        rows.append((current, *held.row()))
                    held, current = _Report(), conv
                held.add(*edit)
            if rows:
                yield as_batch(rows)
        if held:
            yield as_batch([(current, *held.row())])

    def as_batch(rows):
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return edits.mapInArrow(report, REPORT)
