"""Repair who speaks when in conversations by the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user's and an assistant's turn.  Every turn is kept, given another role or
deleted, and empty turns can be inserted.  Which edits are best is one shortest
path through a graph whose nodes say how many turns are done and who spoke last.
A path's weight is a single integer: its high digits are the cost, its low ones
the edits' letters in order, with zeros at the end, so that the smallest integer
is the cheapest path and, among equals, the first in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits in the order of their initials: delete, insert, keep, change the role.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Who spoke last.  A conversation may end before anyone did, or after the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = NOBODY, ASSISTANT
#: Who speaks next if a role can be chosen, and what a kept turn's initial leads to.
NEXT = USER, USER, ASSISTANT, USER
FOLLOWS = {(NOBODY, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(last, "u"): USER for last in (NOBODY, SYSTEM, ASSISTANT)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns after which the edits that all open paths share are settled.
STRETCH = 256
BLANKS = " \t\n\v\f\r"

COUNTS = "blank", "duplicate", "truncated", "illegal", "cost"
EDIT = ("conv_id long, place long, edit string, cost long, role string, text string, turn long, fault string, "
        "illegal boolean, new_turn boolean")
SUMMARY = f"conv_id long, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"


def arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(","))])


class Paths:
    """Smallest weight of a path to each node of the current turn.

    All paths to one node that cost the same differ in a letter before the
    shorter one ends, since longer ones hold more insertions.  So the smallest
    weight stays the right one whatever follows.
    """

    def __init__(self):
        self.open = {NOBODY: (0, "")}  # cost and letters since the last settled edit

    def advance(self, turns: list[tuple[str, bool, bool]]) -> None:
        """Take more turns: each the initial of its role, whether it must go, and whether it is truncated."""
        width = max(len(letters) for _, letters in self.open.values()) + 2 * len(turns) + 2

        def put(nodes: dict, last: int, path: tuple[int, int], cost: int, letter: int) -> None:
            weight = path[0] + (cost << 4 * width) + (letter << 4 * (width - 1 - path[1]))
            if last not in nodes or weight < nodes[last][0]:
                nodes[last] = weight, path[1] + 1

        nodes = {last: (int(f"{cost:x}{_digits(letters):0<{width}}", 16), len(letters))
                 for last, (cost, letters) in self.open.items()}
        for initial, spoiled, truncated in turns:
            self._insert(nodes, put)
            after, extra = {}, TRUNCATED_COST * truncated
            for last, path in nodes.items():
                put(after, last, path, DELETE_COST, DELETE)
                if not spoiled:
                    put(after, NEXT[last], path, REROLE_COST + extra, REROLE)
                    if (last, initial) in FOLLOWS:
                        put(after, FOLLOWS[last, initial], path, extra, KEEP)
            nodes = after
        self._insert(nodes, put)
        self.open = {last: (weight >> 4 * width, _letters(f"{weight & (1 << 4 * width) - 1:0{width}x}"[:length]))
                     for last, (weight, length) in nodes.items()}

    @staticmethod
    def _insert(nodes: dict, put) -> None:
        for last in (NOBODY, SYSTEM, ASSISTANT, USER):  # the user's last, so that a whole pair can be inserted
            if last in nodes:
                put(nodes, NEXT[last], nodes[last], INSERT_COST, INSERT)

    def settle(self, end: bool = False) -> str:
        """Edits that no later turn can change; at the end of the conversation, all that are left."""
        if end:
            return min(self.open[last] for last in ENDS if last in self.open)[1]
        sure = commonprefix([letters for _, letters in self.open.values()])
        least = min(cost for cost, _ in self.open.values())
        self.open = {last: (cost - least, letters[len(sure):]) for last, (cost, letters) in self.open.items()}
        return sure


def _digits(letters: str) -> str:
    return letters.translate({ord(letter): str(k) for k, letter in enumerate(LETTERS, 1)})


def _letters(digits: str) -> str:
    return digits.translate({ord(str(k)): letter for k, letter in enumerate(LETTERS, 1)})


class Repair:
    """Edits one conversation while its turns arrive; only turns whose edit is still open are held."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.paths, self.held, self.new = conv_id, Paths(), [], 0
        self.last, self.place = NOBODY, 0

    def add(self, turn: dict) -> Iterator[dict]:
        self.held.append(turn)
        self.new += 1
        if self.new == STRETCH:
            yield from self.edited(end=False)

    def edited(self, end: bool) -> Iterator[dict]:
        self.paths.advance([(t["role"][:1], t["fault"] in ("blank", "duplicate"), t["fault"] == "truncated")
                            for t in self.held[len(self.held) - self.new:]])
        self.new, done = 0, 0
        for edit in self.paths.settle(end):
            turn = {"text": ""} if edit == "I" else self.held[done]
            done += edit != "I"
            role, text, cost = turn.get("role"), turn["text"], TRUNCATED_COST * (turn.get("fault") == "truncated")
            if edit == "D":
                role, text, cost = None, None, DELETE_COST
            elif edit == "K":
                self.last = FOLLOWS[self.last, role[:1]]
            else:
                self.last = NEXT[self.last]
                role, cost = ROLES[self.last], cost + (INSERT_COST if edit == "I" else REROLE_COST)
            yield {**turn, "conv_id": self.conv_id, "place": self.place, "edit": edit, "cost": cost, "role": role, "text": text}
            self.place += 1
        del self.held[:done]


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, those of a conversation together and in order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken by number (nulls first), then role and text.  The first
    fault of each counts: ``blank``, ``duplicate`` (an earlier turn has the
    same role and text) or ``truncated`` (the last character that isn't white
    space ends no sentence).  Null roles and texts count as empty, rows without
    a ``conv_id`` as one conversation.  An empty table gives an empty result.

    ``edit`` is D, I, K or R; ``role`` and ``text`` are those after it, null
    for deleted turns; ``turn`` and ``fault`` are null for inserted ones.
    ``illegal`` says that the turn may not follow the one before it, as given;
    ``new_turn`` that its number is the first of its kind.

    One task reads a conversation as a stream and holds a few turns of it.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")
    talk = Window.partitionBy("conv_id").orderBy(*order)
    ink = F.rtrim("text", F.lit(BLANKS))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # Both windows and the stream use this one shuffle.
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    rows = rows.select(
        "conv_id", "turn", "role", "text",
        F.when(ink == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.substring(ink, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
        (~F.concat(F.substring(F.lag("role").over(talk), 1, 1), F.lit(">"), F.substring("role", 1, 1))
         .isin("s>u", "u>a", "a>u")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(talk))).alias("new_turn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, out = None, []
        for batch in batches:
            for turn in batch.to_pylist():
                if repair is None or turn["conv_id"] != repair.conv_id:
                    out.extend(repair.edited(end=True) if repair else ())
                    repair = Repair(turn["conv_id"])
                out.extend(repair.add(turn))
            yield pa.RecordBatch.from_pylist(out, arrow_schema(EDIT))
            out = []
        if repair:
            yield pa.RecordBatch.from_pylist(list(repair.edited(end=True)), arrow_schema(EDIT))

    return rows.sortWithinPartitions("conv_id", *order).mapInArrow(run, EDIT)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation from ``repair_turns``, whose order it relies on.

    ``gaps`` counts missing numbers between the first and the last turn;
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` the turns with that
    fault; ``cost`` and ``audit`` are the edits' sum and initials;
    ``repaired_sha256`` is the digest of the lines ``role:text`` after repair.
    """

    def row(conv_id: int | None, sums: dict, audit: list[str], digest) -> dict:
        gaps = sums["last"] - sums["first"] + 1 - sums["turns"] if sums["turns"] else 0
        return {"conv_id": conv_id, "gaps": gaps, **{c: sums[c] for c in COUNTS}, "audit": "".join(audit),
                "repaired_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []
        for batch in batches:
            for edit in batch.to_pylist():
                if edit["place"] == 0:
                    out.extend([row(*current)] if current else [])
                    current = edit["conv_id"], dict.fromkeys((*COUNTS, "turns", "first", "last"), 0), [], hashlib.sha256()
                    between = ""
                _, sums, audit, digest = current
                audit.append(edit["edit"])
                sums["cost"] += edit["cost"]
                sums["illegal"] += bool(edit["illegal"])
                if edit["fault"]:
                    sums[edit["fault"]] += 1
                if edit["new_turn"]:
                    sums["first"] = sums["first"] if sums["turns"] else edit["turn"]
                    sums["last"], sums["turns"] = edit["turn"], sums["turns"] + 1
                if edit["edit"] != "D":
                    digest.update(f"{between}{edit['role']}:{edit['text']}".encode())
                    between = "\n"
            yield pa.RecordBatch.from_pylist(out, arrow_schema(SUMMARY))
            out = []
        if current:
            yield pa.RecordBatch.from_pylist([row(*current)], arrow_schema(SUMMARY))

    return edits.mapInArrow(run, SUMMARY)

