"""Similar listeners against a comparison of every two of them."""

from __future__ import annotations

import random

import pytest
from helpers import assert_same_rows, duck, rows_of, sql_rows

from playlog.operators import likeness
from playlog.operators.likeness import SIMILAR_LISTENERS_SQL, similar_listeners
from playlog.sources.tables import read_table

PLAYS = "user_id string, song_id string"


def plain(plays, n):
    songs = {}
    for user, song in plays:
        if song is not None:
            songs.setdefault(user, set()).add(song)
    out = []
    for user, own in songs.items():
        near = [(-len(own & s) / len(own | s), o, len(own & s)) for o, s in songs.items() if o != user and own & s]
        out += [(user, k, o, both, round(-x, 9)) for k, (x, o, both) in enumerate(sorted(near)[:n], start=1)]
    return out


@pytest.mark.parametrize("popular", [0, 6, 1000])
def test_every_way_to_find_pairs_gives_the_same(spark, popular):
    rng = random.Random(3)
    plays = []
    for user in range(70):
        songs = [int(rng.paretovariate(0.6)) % 90 for _ in range(rng.randint(1, 25))]
        plays += [(f"u{user}", f"s{song}") for song in songs]
    plays += [(f"fan{i}", "s1") for i in range(15)]  # listeners of one hit
    plays += [("alone", "own song"), ("silent", None), ("u1", None), ("twin a", "x"), ("twin b", "x")]
    got = similar_listeners(spark.createDataFrame(plays, PLAYS), n=4, popular=popular)
    assert_same_rows(rows_of(got), plain(plays, 4))


def test_no_plays(spark):
    assert similar_listeners(spark.createDataFrame([], PLAYS)).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stored_plays(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = similar_listeners(read_table(spark, tables, "listening"), popular=8)
    assert_same_rows(rows_of(got), sql_rows(duck(tables), SIMILAR_LISTENERS_SQL))


def test_listeners_of_many_hits_are_dealt_into_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(likeness, "BLOCK", 8)
    monkeypatch.setattr(likeness, "OTHER_BLOCK", 8)
    monkeypatch.setattr(likeness, "BLOCK_HITS", 2, raising=False)
    tastes = spark.range(8).selectExpr(
        "concat('u', id) user_id", "10L + id songs", "sequence(id, id + 7) hits", "8 n_hits"
    )
    found = likeness.alike_by_hits(tastes, tastes, 1)
    others = {}
    for r in found.collect():
        others.setdefault(r.user_id, []).append(r.other_user_id)
        a, b = int(r.user_id[1:]), int(r.other_user_id[1:])
        assert r.shared_songs == 8 - abs(a - b)
    assert max(map(len, others.values())) > 1  # one from each block
