"""Repair of the role structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. A turn is faulty when it is blank, when its role and text
came before, or when it breaks off before a sentence ends. Blank and repeated turns have to go; any
turn may be deleted, given to the other role or kept, and empty turns may be inserted.

The cheapest repair is found by weighted interval parsing. The grammar is in Chomsky normal
form: its symbols stand for the ways from one place in the role pattern to another, and a way
over a span of turns is a way over its left part followed by one over its right part.
A cell holds the least (cost, audit) of every symbol over a span, where the audit names the edits in
order. Inserted turns are rules without a turn; the cells of single turns are closed
under them, and thereby all others. As a way can be cut anywhere, one cut of each
span is enough: spans of one turn are combined to spans of two, four and so on, which
takes n log n steps for n turns. Equal costs go to the first audit in ASCII order.

Turns are spread by conversation and sorted within tasks. Each conversation streams by twice:
first its turns without texts, of which a few bytes each are kept and parsed, then its
texts, which go straight into the digest of the repaired conversation. So a very long
conversation or text needs no more memory than its audit and the digests of its turns.

Turns are ordered by number, null first, then by role and digest of the text; so copies
of a turn are neighbours, and all but the first are repeated turns. Null roles and texts count as empty. A null
conversation id is an id like any other. Roles are told apart by their first letter. An empty table gives
an empty result. Other columns of the input don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: Places in the role pattern: the start, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Ways over a turn of each role.
STEPS = {
    "s": [(START, SYSTEM)],
    "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
LAST = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns up to which parsed conversations are remembered; most look alike.
KNOWN_TURNS = 64
NAMES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]

REPAIRS = """conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string"""


def _put(cell: Cell, way: tuple[int, int], value: tuple[int, str]) -> None:
    if way not in cell or value < cell[way]:
        cell[way] = value


def combine(left: Cell, right: Cell) -> Cell:
    """The least repairs over two neighbouring spans."""
    cell: Cell = {}
    for (a, b), (cost, audit) in left.items():
        for (c, d), (more, edits) in right.items():
            if b == c:
                _put(cell, (a, d), (cost + more, audit + edits))
    return cell


def _inserted() -> Cell:
    """The least ways without any turn, by inserted ones."""
    one: Cell = {way: (INSERT, "I") for role in "ua" for way in STEPS[role]}
    ways: Cell = {(p, p): (0, "") for p in range(4)}
    while True:
        further = dict(ways)
        for way, value in combine(ways, one).items():
            _put(further, way, value)
        if further == ways:
            return ways
        ways = further


INSERTED = _inserted()


@lru_cache(maxsize=64)
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: ``-`` has to go, others are a role letter, in upper case when truncated."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        for role in "ua":
            for way in STEPS[role]:
                _put(cell, way, (REROLE + extra, "R"))
        for way in STEPS.get(kind.lower(), ()):
            _put(cell, way, (extra, "K"))
    return combine(combine(INSERTED, cell), INSERTED)


def parse(kinds: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation with these turns."""
    if not kinds:
        return 0, ""
    spans = [turn_cell(kind) for kind in kinds]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][START, end] for end in LAST if (START, end) in spans[0])


_parse_known = lru_cache(maxsize=1 << 16)(parse)


class Conversation:
    """One conversation while its turns stream by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.kinds, self.seen = conv_id, [], set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.role, self.audit, self.at, self.digest, self.written = "", None, 0, hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, state: str, text_key: bytes) -> None:
        """Take in a turn without its text; ``state`` is blank, truncated or whole."""
        letter, key = role[:1], (role, text_key)
        if self.kinds and self.role + letter not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = letter
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        kind = letter if letter in STEPS else "o"
        if state == "blank":
            self.blank += 1
            kind = "-"
        elif key in self.seen:
            self.duplicate += 1
            kind = "-"
        elif state == "truncated":
            self.truncated += 1
            kind = kind.upper()
        self.seen.add(key)
        self.kinds.append(kind)

    def solve(self) -> None:
        kinds = "".join(self.kinds)
        self.cost, self.audit = (_parse_known if len(kinds) <= KNOWN_TURNS else parse)(kinds)
        self.seen.clear()

    def write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written, self.role = self.written + 1, role[:1]

    def other_role(self) -> str:
        return "assistant" if self.written and self.role == "u" else "user"

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.write(self.other_role(), "")
            self.at += 1

    def text(self, role: str, text: str) -> None:
        """Apply the edits up to the next turn's to that turn."""
        if self.audit is None:
            self.solve()
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.write(role if edit == "K" else self.other_role(), text)

    def result(self) -> tuple:
        if self.audit is None:
            self.solve()
        self.insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost)
        return self.conv_id, *counts, self.audit, self.digest.hexdigest()


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPAIRS.split(",")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

    now = None
    for batch in batches:
        done = []
        for conv_id, step, turn, role, key, state, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    done.append(now.result())
                now = Conversation(conv_id)
            if step == 1:
                now.add(turn, role, state, key)
            elif step == 2:
                now.text(role, text)
        if done:
            yield rows(done)
    if now is not None:
        yield rows([now.result()])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name further
    ``conv_id`` that have no turns left; they get a row too. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbouring roles that can't follow each other. The audit has a letter per
    edit: Keep, Rerole, Delete, Insert. The digest is that of the lines ``role:text``.
    """
    plain = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("key", F.unhex(F.md5("text")))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    state = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "whole").otherwise("truncated")
    none = F.lit(None).cast("string")
    rows = plain.select("conv_id", F.lit(1).alias("step"), "turn", "role", "key", state.alias("state"), none.alias("text"))
    rows = rows.unionByName(
        plain.select("conv_id", F.lit(2).alias("step"), "turn", "role", "key", none.alias("state"), "text")
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumn("step", F.lit(0)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "step", "turn", "role", "key")
    return ordered.mapInArrow(_repair_sorted, REPAIRS)
