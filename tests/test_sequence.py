"""Chunked ordered scans against plain Python on random sequences."""

from __future__ import annotations

import random

import pytest

from playlog.functions.sequence import positions, run_starts, running_max


def _python_runs(values):
    starts, prev = [], object()
    for i, v in enumerate(values, start=1):
        if v is None or prev is None or v != prev or i == 1:
            start = i
        starts.append(start)
        prev = v
    return starts


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("chunk_rows", [1, 2, 3])
def test_scans_match_python(spark, seed, chunk_rows):
    rng = random.Random(seed)
    rows, expected = [], {}
    for user in ("u1", "u2", "u3"):
        n = rng.randint(1, 40)
        values = [rng.choice(["a", "a", "b", None]) for _ in range(n)]
        for i, v in enumerate(values):
            rows.append((user, i, v, i // chunk_rows, rng.randint(0, 9)))
        expected[user] = (values, _python_runs(values))
    df = spark.createDataFrame(rows, "user_id string, t int, v string, chunk int, x int")

    got = run_starts(df, ["user_id"], ["t"], "chunk", "v", "start").collect()
    for r in got:
        assert r.start == expected[r.user_id][1][r.t]

    pos = positions(df, ["user_id"], ["t"], "chunk", pos_col="pos", prev_of="v", prev_col="prev",
                    first_col="first").collect()
    for r in pos:
        values = expected[r.user_id][0]
        assert r.pos == r.t + 1
        assert r.prev == (values[r.t - 1] if r.t > 0 else None)
        assert r.first == (r.t == 0)

    xs = {(r.user_id, r.t): r.x for r in df.collect()}
    maxed = running_max(df, ["user_id"], ["t"], "chunk", "x", "m").collect()
    excl = running_max(df, ["user_id"], ["t"], "chunk", "x", "e", exclusive=True).collect()
    for r in maxed:
        assert r.m == max(xs[(r.user_id, i)] for i in range(r.t + 1))
    for r in excl:
        want = max((xs[(r.user_id, i)] for i in range(r.t)), default=None)
        assert r.e == want
