"""Conversation repair against a trial of all edits.  All turns are made up for the tests."""

import random
import re
from itertools import product

import pytest

from seriescast.llm import conversations
from seriescast.llm.conversations import Paths, repair_summary, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def best_edits(turns):
    """Cost and letters of the best edits, from all edits with up to two insertions in each place."""
    options = []
    for role, spoiled, truncated in turns:
        extra = 3 * truncated
        own = [("D", 4, "")] + ([] if spoiled else [("K", extra, role), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")])
        options += [INSERTS, own]
    found = []
    for path in product(*options, INSERTS):
        if re.fullmatch("(s?(ua)+)?", "".join(roles for _, _, roles in path)):
            found.append((sum(cost for _, cost, _ in path), "".join(letters for letters, _, _ in path)))
    return min(found)


INSERTS = [("", 0, ""), ("I", 3, "u"), ("I", 3, "a"), ("II", 6, "ua"), ("II", 6, "au")]


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_paths_equal_a_trial_of_all_edits(stretch):
    rng = random.Random(5)
    for _ in range(300):
        turns = [(rng.choice("suaut"), rng.random() < .2, rng.random() < .3) for _ in range(rng.randint(0, 3))]
        paths, letters = Paths(), ""
        for at in range(0, len(turns), stretch):
            paths.advance(turns[at:at + stretch])
            letters += paths.settle()
        if not turns:
            paths.advance([])
        cost, expected = best_edits(turns)
        assert letters + paths.settle(end=True) == expected, turns


def plain_summary(rows):
    """Faults, audit and repaired lines of one conversation of a few turns, by plain loops."""
    rows = sorted(((r[1], r[2] or "", r[3] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    marks, faults, seen = [], [], set()
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        marks.append((role[:1] or "-", fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = best_edits(marks)
    numbers = {r[0] for r in rows if r[0] is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") or not a[1] or not b[1] for a, b in zip(rows, rows[1:], strict=False))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "illegal": illegal, "cost": cost,
            "audit": audit, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}}


def test_summaries_equal_plain_loops_on_odd_turns(spark):
    rng = random.Random(8)
    texts = [None, "", " \t\r\n", "Yes.", "Yes.", "No", "Why? ", "é中\U0001f600!", "x" * 100000 + ".", "a\x0b"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts), "clash")
            for conv in [None, *range(150)] for _ in range(rng.randint(1, 3))]
    found = repair_summary(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert len(found) == len(groups)
    for row in found:
        own = row.asDict()
        assert {k: own[k] for k in plain_summary(groups[row["conv_id"]])} == plain_summary(groups[row["conv_id"]])


def test_long_conversation_keeps_few_turns_open(spark, monkeypatch):
    turns = [(1, k, "user" if k % 3 else "assistant", f"Turn {k}.", None) for k in range(5000)]
    edits = repair_turns(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [e["place"] for e in edits] == list(range(len(edits)))
    kept = "".join(e["role"][0] for e in edits if e["edit"] != "D")
    assert re.fullmatch("(ua)+", kept) and sum(e["edit"] != "I" for e in edits) == 5000
    monkeypatch.setattr(conversations, "STRETCH", 10**6)
    whole = Paths()
    whole.advance([(role[0], False, False) for _, _, role, _, _ in turns])
    assert whole.settle(end=True) == "".join(e["edit"] for e in edits)


def test_repaired_lines_and_empty_table(spark):
    import hashlib

    rows = [(4, 1, "system", "Be kind.", None), (4, 2, "assistant", "Hello!", None), (4, 4, "user", "Hm", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    row = repair_summary(repair_turns(frame)).first()
    assert (row["gaps"], row["illegal"], row["truncated"], row["cost"], row["audit"]) == (1, 1, 1, 7, "KIKD")
    assert row["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Hello!").hexdigest()
    assert repair_summary(repair_turns(frame.limit(0))).count() == 0
