"""Repair of damaged conversations at the least cost.

A conversation should read: at most one system turn, then user and assistant
in turns, the assistant last; or hold no turn at all. Its turns are compared by
the first letter of their role (s, u, a). Edits reach such an order:

=======  ====  =======================================================
Keep     0     the turn stays (5 if its text is cut off)
Rerole   1     it becomes a user or assistant turn (5 more if cut off)
Delete   2     the only way for blank and repeated turns
Insert   5     a user or assistant turn with empty text
=======  ====  =======================================================

Of the cheapest repairs, the one whose edit letters (K, R, D, I) come first in
ASCII order is taken.

**Method.** A Viterbi search reads the turns in order and keeps the best path,
the survivor, for each of the four states that the order can be in. Paths are
a tree of backpointers that counts the references to each step. As soon as all
survivors descend from one step, everything up to it is decided, passed on and
forgotten, so memory holds the undecided end only, however long a conversation
is. Survivors of the same state and cost are compared over all their undecided
edits.

**Faults.** A turn's first fault counts: blank (nothing but white space),
duplicate (role and text seen earlier in the conversation), truncated (the
last character that is no white space isn't one of ``.!?``).

Turns are ordered by number (null first), then role and text. Null roles and
texts read as empty; rows without a conversation id form one conversation;
repeated rows are duplicates; other columns are ignored; an empty table gives
no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from velostat.llm.batches import SLICE_BYTES, text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States of the order: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT},
           ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
# The user or assistant turn that can come next in each state.
NEXT_TURN = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"),
             ASSISTANT: (USER, "user")}
# What it costs at most to go on from one state (first) as if in another: a
# survivor that costs more than this above the other can never win.
DETOUR = {(ASSISTANT, START): DELETE_COST, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): INSERT_COST,
          (USER, START): INSERT_COST + DELETE_COST, (USER, SYSTEM): INSERT_COST,
          (USER, ASSISTANT): INSERT_COST,
          (START, ASSISTANT): 0, (START, SYSTEM): 0, (START, USER): INSERT_COST}
SEARCH_EVERY = 64  # undecided steps before looking for a common ancestor


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    kind: str
    role: str
    text: str
    cost: int


class Step:
    """What a path does with one turn, behind the step ``before``.
    ``references`` counts the later steps and survivors that build on it."""

    __slots__ = ("before", "edits", "references")

    def __init__(self, before: Step | None, edits: tuple[Edit, ...]):
        self.before, self.edits, self.references = before, edits, 0
        if before is not None:
            before.references += 1


def comes_first(a: Step, b: Step) -> bool:
    """Whether the edit letters of path ``a`` come before those of ``b``. Both
    have as many steps, so only the part since they separated counts."""
    ours, theirs = [], []
    while a is not b:
        ours.append("".join(edit.kind for edit in a.edits))
        theirs.append("".join(edit.kind for edit in b.edits))
        a, b = a.before, b.before
    return "".join(reversed(ours)) < "".join(reversed(theirs))


def release(step: Step, root: Step) -> None:
    """Drop a path that no survivor needs any longer, back to the first step
    that others build on."""
    while step is not root and not step.references:
        step.before.references -= 1
        step = step.before


def steps_since(root: Step, step: Step) -> list[Step]:
    path = []
    while step is not root:
        path.append(step)
        step = step.before
    return path[::-1]


def ways(state: int, turn: Turn) -> Iterator[tuple[int, tuple[Edit, ...]]]:
    """(next state, edits) of everything that can happen to a turn. A missing
    turn is inserted right before one that stays; more than one never pays
    off."""
    yield state, (Edit(DELETE, turn.role, turn.text, DELETE_COST),)
    if turn.fault in (BLANK, DUPLICATE):
        return
    cost = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    initial = turn.role[:1]
    keep = Edit(KEEP, turn.role, turn.text, cost)
    if initial in FOLLOWS[state]:
        yield FOLLOWS[state][initial], (keep,)
    following, role = NEXT_TURN[state]
    if initial in FOLLOWS[following]:
        yield FOLLOWS[following][initial], (Edit(INSERT, role, "", INSERT_COST), keep)
    yield following, (Edit(REROLE, role, turn.text, cost + REROLE_COST),)


def missing_end(state: int) -> tuple[Edit, ...]:
    """The turns to insert where a conversation may not end yet."""
    added: tuple[Edit, ...] = ()
    while state not in COMPLETE:
        state, role = NEXT_TURN[state]
        added += (Edit(INSERT, role, "", INSERT_COST),)
    return added


def best_survivors(survivors: dict[int, tuple[int, Step]], root: Step,
                   moves: Iterable[tuple[int, int, tuple[Edit, ...]]]) -> dict[int, tuple[int, Step]]:
    """The survivors after one more step, given as (state before, state after,
    edits). Replaced paths are dropped."""
    best: dict[int, tuple[int, Step]] = {}
    for state, following, edits in moves:
        cost = survivors[state][0] + sum(edit.cost for edit in edits)
        if following in best and cost > best[following][0]:
            continue
        step = Step(survivors[state][1], edits)
        if (following not in best or cost < best[following][0]
                or comes_first(step, best[following][1])):
            best[following], step = (cost, step), best.get(following, (0, None))[1]
        if step is not None:
            release(step, root)
    for state in list(best):
        if any(other in best and best[other][0] + extra < best[state][0]
               for (other, like), extra in DETOUR.items() if like == state):
            release(best.pop(state)[1], root)
    for _, step in best.values():
        step.references += 1
    for _, step in survivors.values():
        step.references -= 1
        release(step, root)
    return best


def repair_turns(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits of the cheapest repair, in order, deleted turns included.
    They come as soon as they are decided."""
    root = Step(None, ())
    root.references = 1
    survivors = {START: (0, root)}
    waiting = 0
    for turn in turns:
        survivors = best_survivors(survivors, root, [
            (state, following, edits) for state in survivors for following, edits in ways(state, turn)])
        waiting += 1
        if waiting >= SEARCH_EVERY:
            path = steps_since(root, next(iter(survivors.values()))[1])
            decided = 0
            while decided < len(path) and root.references == 1:
                root = path[decided]
                root.before = None
                yield from root.edits
                decided += 1
            # Paths that stay apart are looked at again when twice as long.
            waiting = 0 if decided else -len(path)
    survivors = best_survivors(survivors, root, [
        (state, START, missing_end(state)) for state in survivors])
    for step in steps_since(root, survivors[START][1]):
        yield from step.edits


TURN_COLUMNS = ["conv_id", "turn", "role", "text", "fault"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation's in order and in one
    partition. Repeats are found by a window, which sorts on disk, so that no
    task has to remember what a conversation said."""
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.row_number().over(said) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    return (turns.withColumn("fault", fault).select(*TURN_COLUMNS).sortWithinPartitions(
        "conv_id", "turn", "role", "text", F.col("fault").eqNullSafe(DUPLICATE)))


def conversations_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, Iterator[Turn]]]:
    """Each conversation's id and its turns, which are read as they are used."""
    rows = ((batch.column("conv_id")[at], *row) for batch in text_slices(batches)
            for at, row in enumerate(zip(*(batch.column(name).to_pylist() for name in TURN_COLUMNS))))
    for _, turns in groupby(rows, key=itemgetter(1)):
        first = next(turns)
        yield first[0], (Turn(*row[2:]) for row in chain([first], turns))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repairs, one row per edit: ``conv_id``, ``place`` (from 0),
    ``edit`` (K, R, D or I), ``role``, ``text`` and ``cost``. Without the rows
    of edit D, the conversations are in order."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in conversations_of(batches):
            for place, edit in enumerate(repair_turns(turns)):
                yield conv_id, place, *edit

    return _map_turns(conversations, rows, "place long, edit string, role string, text string, cost long")


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``; ``gaps``, the turn numbers that
    are missing between the first and the last; the number of ``blank``,
    ``duplicate`` and ``truncated`` turns; ``illegal``, the neighbours whose
    roles may not follow each other; ``cost`` and ``audit``, the letters of the
    edits; and ``repaired_sha256``, the digest of the repaired turns as lines
    ``role:text``."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in conversations_of(batches):
            seen = Seen()
            audit, cost, digest, between = [], 0, hashlib.sha256(), b""
            for edit in repair_turns(seen.watch(turns)):
                audit.append(edit.kind)
                cost += edit.cost
                if edit.kind != DELETE:
                    digest.update(between + f"{edit.role}:{edit.text}".encode())
                    between = b"\n"
            yield (conv_id, seen.gaps, *seen.faults.values(), seen.illegal, cost, "".join(audit),
                   digest.hexdigest())

    return _map_turns(conversations, rows, "gaps long, blank long, duplicate long, truncated long, "
                                           "illegal long, cost long, audit string, repaired_sha256 string")


class Seen:
    """Counts of the turns that pass by."""

    def __init__(self):
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def watch(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        for turn in turns:
            if turn.fault:
                self.faults[turn.fault] += 1
            if self.initial is not None and self.initial + turn.role[:1] not in LEGAL_PAIRS:
                self.illegal += 1
            self.initial = turn.role[:1]
            if turn.number is not None and turn.number != self.last:
                self.first = turn.number if self.first is None else self.first
                self.last = turn.number
                self.numbers += 1
            yield turn

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.numbers if self.numbers else 0


def _map_turns(conversations: DataFrame, rows, fields: str) -> DataFrame:
    """Apply ``rows`` to the ordered turns of each partition. Its tuples begin
    with the conversation's id and are written in batches of bounded size."""
    names = ["conv_id", *(field.split()[0] for field in fields.split(", "))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > SLICE_BYTES:
                yield as_batch(held)
                held, size = [], 0
        if held:
            yield as_batch(held)

    def as_batch(held: list[tuple]) -> pa.RecordBatch:
        ids, *columns = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array([value.as_py() for value in ids], ids[0].type), *map(pa.array, columns)], names=names)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return ordered_turns(conversations).mapInArrow(run, f"conv_id {id_type}, {fields}")
