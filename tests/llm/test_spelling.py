"""Spelling variants against a comparison of all words; the words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from playlog.llm import spelling

ROWS = "word int, text string, rank string"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    around = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(around[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 8))) for _ in range(300)]
    words += ["aaaaa", "aaaaaa", "aaaaab", "baaaaa", "Grey×s", "letters", "leters", "Lettters", "x" * 3000, "x" * 2999]
    chosen = [" ".join(rng.choice(words[: rng.randint(1, len(words))]) + rng.choice([",", "", "\n", "7"]) for _ in range(40)) for _ in range(120)]
    return [None, "", "1 2 3", *chosen, chosen[0], *["x" * 3000, "x" * 2999 + " leters"] * 4]


def test_variants(spark, texts):
    table = spark.createDataFrame([(1, t, None) for t in texts], ROWS).repartition(5)
    found = [tuple(r) for r in spelling.variants(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(texts)
    assert any(r[1] and r[1] != r[2] for r in found)


def test_nodes_are_numbered_alike_in_all_partitions(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(400)}
    rows = spelling.number_nodes(spark.createDataFrame([(w,) for w in words], "word string").repartition(7), "word").collect()
    numbers = {(r.word[:i], node) for r in rows for i, node in enumerate(r.nodes)}
    assert len(numbers) == len({a for a, _ in numbers}) == len({b for _, b in numbers})
    assert [r.word for r in sorted(rows, key=lambda r: r["rank"])] == sorted(words)


def test_no_words(spark):
    for rows in ([], [(1, None, None)], [(1, "some rare words here", None)]):
        assert spelling.variants(spark.createDataFrame(rows, ROWS)).count() == 0
