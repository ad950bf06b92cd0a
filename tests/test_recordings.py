"""Reissued songs against a union-find version, and recommendations for separate tastes."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from helpers import rows_of

from playlog.functions.components import components
from playlog.operators.recommend import recommend_songs
from playlog.operators.recordings import merge_reissued_songs
from playlog.sources.tables import Store

SONG = "spotify_id string, isrc string, name string, artists_names string"
LISTENING = "user_id string, song_id string"


def plain(songs, plays):
    root = {s[0]: s[0] for s in songs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    first = {}
    for song_id, isrc, name, credit in songs:
        for key in ((isrc,), (name, credit)):
            if key[0]:
                a, b = sorted((find(first.setdefault(key, song_id)), find(song_id)))
                root[b] = a
    counts = Counter()
    for _, song_id in plays:
        if song_id in root:
            counts[find(song_id)] += 1
    return {(s[0], find(s[0]), counts[find(s[0])]) for s in songs}


def test_reissues(spark):
    rng = random.Random(15)
    songs = [(f"c{i:03}", f"code{i // 2}", f"chain {(i + 1) // 2}", "X") for i in range(200)]  # one long chain
    songs += [(f"n{i:03}", None, "Intro", "Various") for i in range(300)]  # one very common name
    songs += [("e1", "", "", "A"), ("e2", "", "", "A"), ("e3", None, None, "A"), ("e4", None, None, "A")]
    songs += [("f1", None, "One", "A"), ("f2", None, "one", "A"), ("f3", None, "One ", "A"), ("f4", None, "One", "B")]
    songs += [("g1", "Intro", "Own", "Z")]
    rng.shuffle(songs)
    ids = [s[0] for s in songs] + ["unknown", None]
    plays = [("u", rng.choice(ids)) for _ in range(900)]
    got = merge_reissued_songs(spark.createDataFrame(songs, SONG), spark.createDataFrame(plays, LISTENING))
    assert {tuple(r) for r in got.collect()} == plain(songs, plays)
    assert got.count() == len(songs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reissues_of_stored_songs(spark, sf001, odd, folder):
    s = Store(spark, odd if folder == "odd" else sf001)
    songs = rows_of(s.song.select("spotify_id", "isrc", "name", "artists_names"))
    plays = rows_of(s.listening.select("user_id", "song_id"))
    assert set(rows_of(merge_reissued_songs(s.song, s.listening))) == plain(songs, plays)


def test_components_of_text_nodes(spark):
    links = spark.createDataFrame([("b", "c"), ("a", "c"), ("x", "y"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in components(links).collect()} == {("b", "a"), ("c", "a"), ("y", "x")}


def test_components_of_numbers(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (22, 21), (30, 30)]
    got = components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == dict.fromkeys(range(2, 13), 1) | {21: 20, 22: 20}


def test_recommendations_follow_taste(spark):
    rng = random.Random(4)
    plays, played = [], {}
    for group in "ab":
        for user in range(60):
            songs = rng.sample(range(70), rng.randint(5, 40))
            played[f"{group}{user}"] = {f"{group}-{s}" for s in songs}
            plays += [(f"{group}{user}", f"{group}-{s}") for s in songs for _ in range(rng.randint(1, 4))]
    plays += [("a0", "not stored"), ("a1", None), ("new", "not stored")]
    songs = [(f"{g}-{s}", None, f"name {s}", g) for g in "ab" for s in range(80)]
    got = recommend_songs(spark.createDataFrame(plays, LISTENING), spark.createDataFrame(songs, SONG)).collect()
    by_user = {}
    for r in got:
        assert (r.name, r.artists_names) == (f"name {r.song_id[2:]}", r.song_id[0])
        by_user.setdefault(r.user_id, {})[r["rank"]] = r.song_id
    anyone = set().union(*played.values())
    assert set(by_user) == set(played)
    for user, best in by_user.items():
        assert sorted(best) == list(range(1, 21)) and len(set(best.values())) == 20
        assert not set(best.values()) & played[user] and set(best.values()) <= anyone
    own = sum(r.user_id[0] == r.song_id[0] for r in got)
    assert own >= 0.9 * len(got)


def test_few_candidates_are_all_recommended(spark):
    plays = spark.createDataFrame([("u1", "s1"), ("u1", "s2"), ("u2", "s2"), ("u3", "s3")], LISTENING)
    songs = spark.createDataFrame([(f"s{i}", None, "n", "a") for i in range(1, 6)], SONG)
    got = recommend_songs(plays, songs).collect()
    found = {}
    for r in got:
        found.setdefault(r.user_id, set()).add(r.song_id)
    assert found == {"u1": {"s3"}, "u2": {"s1", "s3"}, "u3": {"s1", "s2"}}
    assert recommend_songs(plays.limit(0), songs).count() == 0
