"""Secret scans: all rules in one pass over the bytes of a text.

The rules are compiled together into one minimal deterministic automaton, which
reads a text once and reports where each rule first matches. From such a place the
rule's own automata take over: the reversed one finds where the match begins, the
forward one where it ends, and the search for the rule's next match goes on from
there. So spans are leftmost, longest and non-overlapping for each rule, as
a regular expression engine finds them.

Spans are in code points, the end exclusive. Null and empty texts have none. Each
row is read by itself, so repeated rows, null ids and columns of any name pass
through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.automaton import compile_rows, parse, reverse
from playlog.sources.tables import table_path


class Rule(NamedTuple):
    """A kind of secret: what comes before it, the secret itself and its least length.

    No match of a rule may begin inside the unfinished start of another match of it.
    """

    kind: str
    before: str
    secret: str
    least: int = 1


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _longest(row: list, data: bytes, at: int, step: int, stop: int) -> int:
    """The last place, from ``at`` on towards ``stop``, where the automaton accepts.

    No pattern holds a zero byte, so a state that a zero byte keeps is the dead one.
    """
    best = at
    while at != stop and not (row is row[0] and not row[256]):
        row = row[data[at] if step > 0 else data[at - 1]]
        at += step
        if row[256]:
            best = at
    return best


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        whole = [parse(f"(({r.before})({r.secret}))") for r in rules]
        self.together = compile_rows(whole, anywhere=True)
        self.alone = [compile_rows([t], anywhere=True) for t in whole]
        self.forward = [compile_rows([t], anywhere=False) for t in whole]
        self.backward = [compile_rows([reverse(t)], anywhere=False) for t in whole]
        self.prefix = [compile_rows([parse(r.before)], anywhere=False) for r in rules]

    def first_ends(self, data: bytes) -> dict[int, int]:
        """Where each rule's first match is first complete: one step for each byte."""
        row, found = self.together, {}
        for at, byte in enumerate(data, 1):
            row = row[byte]
            if row[256]:
                for rule in row[256]:
                    found.setdefault(rule, at)
        return found

    def matches(self, rule: int, data: bytes, end: int) -> Iterator[tuple[int, int]]:
        """All matches of one rule, given where its first one is first complete."""
        after = 0
        while end:
            start = _longest(self.backward[rule], data, end, -1, after)
            after = _longest(self.forward[rule], data, start, 1, len(data))
            yield start, after
            row, end = self.alone[rule], 0
            for at in range(after, len(data)):
                row = row[data[at]]
                if row[256]:
                    end = at + 1
                    break

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Spans ``(kind, start, end)`` by start, then in the order of the rules."""
        data = (text or "").encode("utf-8", "replace")
        found = []
        for rule, end in self.first_ends(data).items():
            for start, stop in self.matches(rule, data, end):
                own = start if not self.rules[rule].before else _longest(self.prefix[rule], data, start, 1, stop)
                if stop - own >= self.rules[rule].least:
                    found.append((start, rule, stop))
        plain = len(data) == len(text or "")
        return [
            (self.rules[rule].kind, *(at if plain else len(data[:at].decode()) for at in (start, stop)))
            for start, rule, stop in sorted(found)
        ]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> SecretScanner:
    """The compiled rules, once per worker."""
    return SecretScanner(rules)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of each text as an array of ``kind``, ``start`` and ``end``."""

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(
                lambda t: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner(rules).scan(t)],
            )

    return spans(text)


def redact(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Each text with its secrets replaced by ``[kind]``; null stays null."""

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in scanner(rules).scan(text):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(clean, na_action="ignore")

    return cleaned(text)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``: counts by kind, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
    joined = F.array_join(
        F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(kinds, rule.kind))).cast("bigint").alias(f"n_{rule.kind}")
        for rule in RULES
    ]
    return found.withColumn("spans", joined).select(
        "doc_id", *counts, F.sha2("spans", 256).alias("base_sha256"), "spans"
    )
