"""Shared lines against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from playlog.llm import line_dedup

ROWS = "doc_id bigint, text string, line string, `hash` int, word string"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def plain(rows, min_docs, min_chars, keep_first):
    seen = {}
    documents = {(i, text or "") for i, text in rows}
    for doc in documents:
        for at, line in enumerate(doc[1].split("\n")):
            if len(key_of(line)) >= min_chars:
                seen.setdefault(key_of(line), {}).setdefault(doc, at)
    common = {k: v for k, v in seen.items() if len(v) >= min_docs}
    out = []
    for i, text in rows:
        doc, kept = (i, text or ""), []
        for at, line in enumerate(doc[1].split("\n")):
            found = common.get(key_of(line))
            first = found and min(found, key=lambda d: (d[0] is not None, d[0] or 0))
            if not found or (keep_first and doc == first and at == found[doc]):
                kept.append(line)
        out.append((i, doc[1].count("\n") + 1, kept))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    lines = ["Share this", " share THIS\t", "", "  ", "É", "é", "x", "own\x0b", "long " * 3000, *map(str, range(30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(50)]
    texts += [None, "", "\n", "\n".join(["x"] * 200 + ["only here"] + ["x"] * 70)]
    return [*enumerate(texts, -3), (5, texts[8]), (5, texts[8]), (None, "x\nShare this")]


@pytest.mark.parametrize("min_docs, min_chars, keep_first", [(10, 1, False), (3, 2, False), (4, 1, True), (2, 0, False)])
def test_common_lines(spark, rows, min_docs, min_chars, keep_first):
    table = spark.createDataFrame([(*r, None, 1, "w") for r in rows], ROWS).repartition(3)
    got = line_dedup.clean_documents(table, min_docs=min_docs, min_chars=min_chars, keep_first=keep_first)
    found = sorted(((r.doc_id, len(r.lines), r.kept) for r in got.collect()), key=str)
    assert found == sorted(plain(rows, min_docs, min_chars, keep_first), key=str)


def test_bitmaps_end_with_the_last_dropped_line(spark):
    text = "\n".join(["own"] * 130 + ["both"])
    table = spark.createDataFrame([(1, text), (2, "both"), (3, "neither")], "doc_id bigint, text string")
    got = {r.doc_id: r.dropped for r in line_dedup.dropped_lines(table, min_docs=2).collect()}
    assert got == {1: [0, 0, 1 << 2], 2: [1]}


def test_report_of_shared_lines(spark, rows, tmp_path):
    spark.createDataFrame([(*r, None, 1, "w") for r in rows], ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in line_dedup.drop_common_lines(spark, str(tmp_path)).collect()]
    want = [
        (i, n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        for i, n, kept in plain(rows, 10, 1, False)
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert line_dedup.clean_documents(spark.createDataFrame([], ROWS)).count() == 0
    assert line_dedup.clean_documents(spark.createDataFrame([], ROWS).where(F.lit(True)), keep_first=True).count() == 0
