"""Conversation repair against a search of all repairs. The turns are made up
for the test."""

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from velostat.llm import turn_repair
from velostat.llm.turn_repair import Turn, repair_summaries, repair_turns, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
ORDER = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, turns = set(), []
    for _, number, role, text in rows:
        solid = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append(Turn(number, role, text, fault))
    return turns


def all_repairs(turns):
    """The cheapest repair, first by letters, of all: every edit of every turn,
    with up to two inserted turns before it."""
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(at, roles):
        options = []
        if not re.fullmatch("s?(ua)*u?", roles):
            return None  # nothing can mend this beginning
        for added in ("", "u", "a", "ua", "au"):
            before = roles + added
            new = tuple((names[initial], "") for initial in added)
            if at == len(turns):
                if ORDER.fullmatch(before):
                    options.append((5 * len(added), "I" * len(added), new))
                continue
            turn = turns[at]
            edits = [("D", 2, "", ())]
            if turn.fault not in ("blank", "duplicate"):
                late = 5 * (turn.fault == "truncated")
                edits += [("K", late, turn.role[:1] or "?", ((turn.role, turn.text),)),
                          ("R", late + 1, "u", (("user", turn.text),)),
                          ("R", late + 1, "a", (("assistant", turn.text),))]
            for kind, cost, initial, line in edits:
                # Full pairs can't change what may follow: one stands for all.
                later = best(at + 1, re.sub(r"^(s?ua)(ua)+", r"\1", before + initial))
                if later:
                    options.append((5 * len(added) + cost + later[0],
                                    "I" * len(added) + kind + later[1], new + line + later[2]))
        return min(options, default=None)

    return best(0, "")


def made_up(draw, size):
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    texts = ["Yes.", "No!", "well", " ", "", "Why?\n", "so\t", "A. b", "c.", "d.", "e.", "f.", "g", "h?"]
    return [(1, at, draw.choice(roles), draw.choice(texts)) for at in range(size)]


def test_cheapest_repair():
    draw = random.Random(4)
    for _ in range(1500):
        turns = faults_of(made_up(draw, draw.randint(0, 7)))
        edits = list(repair_turns(turns))
        lines = tuple((edit.role, edit.text) for edit in edits if edit.kind != "D")
        assert (sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits), lines) == \
            all_repairs(turns), turns


def test_early_output_changes_nothing(monkeypatch):
    """A long conversation is passed on in parts, the same as at once."""
    draw = random.Random(6)
    turns = [turn._replace(fault=None if turn.fault == "duplicate" else turn.fault)
             for turn in faults_of(made_up(draw, 3000))]
    early, read = [], []
    for edit in repair_turns(read.append(turn) or turn for turn in turns):
        early.append((len(read), edit))
    assert early[0][0] < 200  # the first edits came long before the last turn was read
    monkeypatch.setattr(turn_repair, "SEARCH_EVERY", 10_000)
    assert [edit for _, edit in early] == list(repair_turns(turns))


def test_conversations(spark):
    draw = random.Random(9)
    rows = []
    for conv_id in range(60):
        for _, at, role, text in made_up(draw, draw.randint(1, 7)):
            number = draw.choice([at, at, at * 2, None])
            rows += [(conv_id, number, role, text)] * draw.choice([1, 1, 1, 2])
    rows += [(None, 1, "user", "Hello."), (None, 2, None, None)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA).repartition(3)
    found = {row.conv_id: row for row in repair_summaries(docs).collect()}
    edits = {}
    for row in repaired_turns(docs).orderBy("conv_id", "place").collect():
        edits.setdefault(row.conv_id, []).append(row)
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
    rows = [(c, n, role or "", text or "") for c, n, role, text in rows]
    for conv_id, group in groupby(sorted(rows, key=order), key=lambda row: row[0]):
        turns = faults_of(group)
        cost, audit, lines = all_repairs(turns)
        got = found.pop(conv_id)
        numbers = [turn.number for turn in turns if turn.number is not None]
        pairs = zip(turns, turns[1:])
        assert got[1:] == (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(turn.fault == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")),
            sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest())
        assert "".join(row.edit for row in edits[conv_id]) == audit
    assert not found


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repair_summaries(docs).collect() == repaired_turns(docs).collect() == []
