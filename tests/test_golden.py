"""Focused scenarios on small hand-built inputs (all data made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

import builders as b
from playlog.functions.expressions import parse_instant
from playlog.operators import analytics as A
from playlog.operators import lookup as L
from playlog.operators import normalize as N
from playlog.operators import playlists as PL
from playlog.operators import plays as Y
from playlog.sources.status import cursor_pull_status, offset_pull_status

UTC = dt.timezone.utc


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None)


def test_local_track_key_digest(spark):
    t = b.track(None, "Kitchen take 3", ["Zoe", "Abe", "Zoe"], local=True)
    plays, _, items = b.frames(spark, plays=[b.play_page("u1", 1, 0, [b.play(t, "2021-03-04T10:00:00Z")])])
    key = N.identify_local_tracks(N.all_tracks(plays, items)).collect()
    want = hashlib.sha256(b"Kitchen take 3:Abe, Zoe, Zoe:None").hexdigest()
    assert [r.local_id for r in key] == [f"local:{want}"]


def test_local_key_ignores_duration(spark):
    t1 = b.track(None, "Demo", ["Me"], local=True, duration=1000, album_id=None)
    t2 = b.track(None, "Demo", ["Me"], local=True, duration=2000, album_id=None)
    plays, _, items = b.frames(spark, plays=[b.play_page("u1", 1, 0, [
        b.play(t1, "2021-03-04T10:00:00Z"), b.play(t2, "2021-03-04T10:05:00Z")])])
    assert N.identify_local_tracks(N.all_tracks(plays, items)).count() == 1


def test_instant_shapes(spark):
    df = spark.createDataFrame(
        [("2021-05-06T07:08:09.123Z",), ("2021-05-06T07:08:09Z",), ("2021-05-06T07:08:09",),
         ("2020-02-30T10:00:00Z",), ("yesterday",), (None,), ("2021-05-06 07:08:09",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    assert [naive(x) if x else None for x in got] == [
        dt.datetime(2021, 5, 6, 7, 8, 9, 123000), dt.datetime(2021, 5, 6, 7, 8, 9),
        dt.datetime(2021, 5, 6, 7, 8, 9), None, None, None, None,
    ]


def test_cursor_pagination_complete_and_broken(spark):
    t = b.track("t1")
    good = [
        b.play_page("u1", 1, 0, [b.play(t, "2021-03-04T10:00:00Z")], before="2"),
        b.play_page("u1", 1, 1, [b.play(t, "2021-03-04T09:00:00Z")], before="1", request_cursor="2"),
        b.play_page("u1", 1, 2, [b.play(t, "2021-03-04T08:00:00Z")], before=None, request_cursor="1"),
    ]
    broken = [
        b.play_page("u1", 2, 0, [b.play(t, "2021-03-04T10:00:00Z")], before="9"),
        b.play_page("u1", 2, 1, [b.play(t, "2021-03-04T09:00:00Z")], before=None, request_cursor="8"),
    ]
    gap = [
        b.play_page("u2", 3, 0, [b.play(t, "2021-03-04T10:00:00Z")], before="9"),
        b.play_page("u2", 3, 2, [b.play(t, "2021-03-04T09:00:00Z")], before=None, request_cursor="9"),
    ]
    plays, _, _ = b.frames(spark, plays=good + broken + gap + [good[1]])
    got = {r.pull_id: (r.pages, r.items, r.complete) for r in cursor_pull_status(plays).collect()}
    assert got == {1: (3, 3, True), 2: (2, 2, False), 3: (2, 2, False)}


def test_offset_pagination(spark):
    pl = b.playlist("p1", "Mix")
    lists = [b.playlist_page("u1", 1, 0, [pl], 1)]
    t = b.track("t1")
    items = [
        b.item_page("u1", 1, "p1", 0, [b.entry(t)], 3),
        b.item_page("u1", 1, "p1", 1, [b.entry(t)], 3, offset=1),
        b.item_page("u1", 1, "p1", 2, [b.entry(t)], 3, offset=2),
        b.item_page("u1", 2, "p1", 0, [b.entry(t)], 2),
    ]
    _, plist, ipages = b.frames(spark, playlists=lists, items=items)
    rows = {(r.feed, r.pull_id, r.playlist_id): (r.retrieved, r.total, r.complete)
            for r in offset_pull_status(plist, ipages).collect()}
    assert rows[("playlists", 1, None)] == (1, 1, True)
    assert rows[("entries", 1, "p1")] == (3, 3, True)
    assert rows[("entries", 2, "p1")] == (1, 2, False)


def _plays(spark, pull_items, stored):
    pages = [b.play_page("u1", pull, 0, items) for pull, items in pull_items]
    plays, _, _ = b.frames(spark, plays=pages)
    return plays, b.listening(spark, stored)


def test_first_pull_numbers_newest_first_and_reports_open_hole(spark):
    t1, t2 = b.track("t1"), b.track("t2")
    plays, stored = _plays(spark, [(1, [b.play(t2, "2021-03-04T18:21:07Z"),
                                        b.play(t1, "2021-03-04T18:17:32Z")])], [])
    cut = Y.cut_at_anchor(plays, stored)
    numbered = {r.song_id: r.listening_id for r in Y.number_plays(cut.added, stored).collect()}
    assert numbered == {"t2": 1, "t1": 2}
    rep = Y.pull_report(cut).collect()[0]
    assert (rep.matched, rep.added, rep.hole, rep.hole_from) == (False, 2, True, None)
    assert naive(rep.hole_to) == dt.datetime(2021, 3, 4, 18, 17, 32)
    assert naive(rep.newest_played_at) == dt.datetime(2021, 3, 4, 18, 21, 7)


def test_overlap_stops_at_anchor_and_unseen_keeps_older(spark):
    t0, t1, t2 = b.track("t0"), b.track("t1"), b.track("t2")
    stored = [("u1", 1, "t1", b.at(18, 17, 32), "playlist", None, "pl1")]
    feed = [b.play(t2, "2021-03-04T18:21:07Z"), b.play(t1, "2021-03-04T18:17:32Z"),
            b.play(t0, "2021-03-04T18:12:40Z")]
    plays, listening = _plays(spark, [(1, feed)], stored)
    cut = Y.cut_at_anchor(plays, listening)
    added = Y.number_plays(cut.added, listening).collect()
    assert [(r.song_id, r.listening_id) for r in added] == [("t2", 2)]
    assert Y.pull_report(cut).collect()[0].matched is True
    unseen = sorted(r.song_id for r in Y.new_plays_unseen(plays, listening).collect())
    assert unseen == ["t0", "t2"]


def test_nothing_new(spark):
    t2 = b.track("t2")
    stored = [("u1", 1, "t2", b.at(18, 21, 7), None, None, None)]
    plays, listening = _plays(spark, [(1, [b.play(t2, "2021-03-04T18:21:07Z")])], stored)
    rep = Y.pull_report(Y.cut_at_anchor(plays, listening)).collect()[0]
    assert (rep.matched, rep.added, rep.hole) == (True, 0, False)


def test_later_pull_uses_anchor_added_by_earlier_pull(spark):
    t = [b.track(f"t{i}") for i in range(4)]
    pulls = [
        (1, [b.play(t[1], "2021-03-04T10:01:00Z"), b.play(t[0], "2021-03-04T10:00:00Z")]),
        (2, [b.play(t[3], "2021-03-04T10:03:00Z"), b.play(t[2], "2021-03-04T10:02:00Z"),
             b.play(t[1], "2021-03-04T10:01:00Z"), b.play(t[0], "2021-03-04T10:00:00Z")]),
    ]
    plays, listening = _plays(spark, pulls, [])
    cut = Y.cut_at_anchor(plays, listening)
    added = sorted((r.pull_id, r.song_id) for r in cut.added.collect())
    assert added == [(1, "t0"), (1, "t1"), (2, "t2"), (2, "t3")]


def test_two_listeners_number_independently(spark):
    pages = [b.play_page("u1", 1, 0, [b.play(b.track("a"), "2021-03-04T10:00:00Z")]),
             b.play_page("u2", 2, 0, [b.play(b.track("b"), "2021-03-04T10:00:00Z")])]
    plays, _, _ = b.frames(spark, plays=pages)
    listening = b.listening(spark, [("u2", 7, "x", b.at(9, 0, 0), None, None, None)])
    got = {r.user_id: r.listening_id for r in
           Y.number_plays(Y.cut_at_anchor(plays, listening).added, listening).collect()}
    assert got == {"u1": 1, "u2": 8}


def _playlist_case(spark, stored_ids, snapshot, name="Rainy Walks", listed=True, total=None):
    pl = b.playlist("p1", name)
    lists = [b.playlist_page("u1", 5, 0, [pl] if listed else [], 1 if listed else 0)]
    entries = [b.entry(b.track(s, name=f"name {s}")) for s in snapshot]
    items = [b.item_page("u1", 5, "p1", 0, entries, len(entries) if total is None else total)]
    _, plist, ipages = b.frames(spark, playlists=lists, items=items)
    stored = b.songinplaylist(spark, [(s, "p1", b.T0) for s in stored_ids])
    return plist, ipages, stored


def test_playlist_add_remove_rename(spark):
    plist, ipages, stored = _playlist_case(spark, ["t1"], ["t1", "t2"], name="Rainy Walks Again")
    d = PL.diff(plist, ipages, stored)
    changes = [(r.change, r.song_id, r.song_name, r.playlist_name)
               for r in PL.playlist_changes(d).collect()]
    assert changes == [("added", "t2", "name t2", "Rainy Walks Again")]
    added = PL.sync_membership(stored, d).where("song_id = 't2'").collect()[0]
    assert naive(added.added_at) == dt.datetime(2019, 11, 2, 6, 40)

    plist, ipages, stored = _playlist_case(spark, ["t1", "t2", "t2"], ["t1"])
    d = PL.diff(plist, ipages, stored)
    assert [(r.change, r.song_id) for r in PL.playlist_changes(d).collect()] == [("deleted", "t2")]
    assert sorted(r.song_id for r in PL.sync_membership(stored, d).collect()) == ["t1"]


def test_incomplete_snapshot_deletes_nothing(spark):
    plist, ipages, stored = _playlist_case(spark, ["t1", "t2"], ["t1"], total=2)
    d = PL.diff(plist, ipages, stored)
    assert d.removals.count() == 0
    assert PL.sync_membership(stored, d).count() == 2


def test_emptied_playlist_is_cleared_and_duplicates_added(spark):
    plist, ipages, stored = _playlist_case(spark, ["t1"], [])
    d = PL.diff(plist, ipages, stored)
    assert PL.sync_membership(stored, d).count() == 0
    plist, ipages, stored = _playlist_case(spark, [], ["t3", "t3"])
    d = PL.diff(plist, ipages, stored)
    assert PL.sync_membership(stored, d).count() == 2


def test_upsert_latest_version_and_null_owner(spark):
    lists = [b.playlist_page("u1", 1, 0, [b.playlist("p1", "Old")], 1),
             b.playlist_page("u1", 2, 0, [b.playlist("p1", "New", owner=None)], 1)]
    _, plist, _ = b.frames(spark, playlists=lists)
    stored = spark.createDataFrame([("p1", None, None, None, "Stored", True, "x"),
                                    ("p9", None, None, None, "Other", None, None)],
                                   "spotify_id string, api_url string, web_url string, cover_url string, name string, is_public boolean, owner_name string")
    got = {r.spotify_id: (r.name, r.owner_name) for r in PL.upsert_playlists(stored, plist).collect()}
    assert got == {"p1": ("New", None), "p9": ("Other", None)}


def test_context_uris(spark):
    t = b.track("t1")
    feed = [b.play(t, "2021-03-04T10:00:00Z", "album", "spotify:album:AL"),
            b.play(t, "2021-03-04T10:01:00Z", "playlist", "spotify:user:U:playlist:P"),
            b.play(t, "2021-03-04T10:02:00Z", "playlist", "spotify:playlist"),
            b.play(t, "2021-03-04T10:03:00Z", "artist", "spotify:artist:AR"),
            b.play(t, "2021-03-04T10:04:00Z", None, None)]
    plays, _, _ = b.frames(spark, plays=[b.play_page("u1", 1, 0, feed)])
    got = [(r.context, r.album_id, r.playlist_id)
           for r in N.extract_listenings(plays).orderBy("item_pos").collect()]
    assert got == [("album", "AL", None), ("playlist", None, "U"), ("playlist", None, None),
                   ("artist", None, None), (None, None, None)]


def test_rejects(spark):
    bad_local = b.track(None, local=False)
    feed = [b.play(None, "2021-03-04T10:00:00Z"), b.play(bad_local, "2021-03-04T10:00:00Z"),
            b.play(b.track("t1"), "not a time"), b.play(b.track("t2"), "2021-03-04T10:00:00Z")]
    plays, _, items = b.frames(spark, plays=[b.play_page("u1", 1, 0, feed)])
    got = [(r.item_pos, r.reason) for r in N.reject_bad_records(plays, items).orderBy("item_pos").collect()]
    assert got == [(0, "no_track"), (1, "no_id"), (2, "bad_time")]


def _listen(spark, rows):
    return b.listening(spark, [
        (u, i, s, b.at(10, m, 0), c, a, None) for i, (u, s, m, c, a) in enumerate(rows, start=1)
    ])


def test_loops_interleaved_users(spark):
    seq = ["a", "a", "b", "a", "a", "a"]
    rows = [("u1", s, i * 2, None, None) for i, s in enumerate(seq)]
    rows += [("u2", s, i * 2 + 1, None, None) for i, s in enumerate(["c", "d", "c", "d", "c", "d"])]
    listening = _listen(spark, rows)
    song = b.songs(spark, [(s, None, None, s, None, 1, False, None, False, 1, None, 1, None, None, "x")
                           for s in "abcd"])
    got = {r.song_id: (r.nb_loops, r.total_looped, r.longest_loop, r.avg_loop_length)
           for r in A.most_looped_songs(listening, song).collect()}
    assert got == {"a": (2, 5, 3, 2.5)}


def test_null_song_breaks_loops(spark):
    rows = [("u1", "a", 0, None, None), ("u1", None, 1, None, None), ("u1", "a", 2, None, None)]
    song = b.songs(spark, [("a", None, None, "a", None, 1, False, None, False, 1, None, 1, None, None, "x")])
    assert A.most_looped_songs(_listen(spark, rows), song).count() == 0


def test_decades_and_context_albums(spark):
    song = b.songs(spark, [(f"s{i}", None, None, "n", None, 1, False, None, False, 1, None, 1,
                            f"al{i}", None, "x") for i in range(3)])
    album = spark.createDataFrame(
        [(f"al{i}", None, None, None, "n", d, None, None) for i, d in enumerate(["1987", "1987-06", "1987-06-15"])],
        "spotify_id string, api_url string, web_url string, cover_url string, name string, release_date string, release_date_precision string, type string",
    )
    playlist = spark.createDataFrame([("p1", None, None, None, "TOP SONGS", None, None)],
                                     "spotify_id string, api_url string, web_url string, cover_url string, name string, is_public boolean, owner_name string")
    sip = b.songinplaylist(spark, [(f"s{i}", "p1", None) for i in range(3)])
    assert [tuple(r) for r in A.playlist_decades(song, sip, playlist, album).collect()] == [("1980", 3)]
    listening = _listen(spark, [("u1", "s0", 0, "album", "al0"), ("u1", "s1", 1, "playlist", None)])
    assert [(r.album_id, r.play_count) for r in A.top_albums(listening, album).collect()] == [("al0", 1)]


def test_top_limit_ties_keep_lower_key(spark):
    listening = _listen(spark, [("u1", "b", 0, None, None), ("u1", "a", 1, None, None)])
    song = b.songs(spark, [(s, None, None, s, None, 1, False, None, False, 1, None, 1, None, None, c)
                           for s, c in [("a", "A"), ("b", "A, B")]])
    assert [r.song_id for r in A.top_songs(listening, song, n=1).collect()] == ["a"]
    assert sorted(r.artists_names for r in A.top_artists(listening, song).collect()) == ["A", "A, B"]


def test_history_epoch_truncates(spark):
    listening = b.listening(spark, [("u1", 1, "s", dt.datetime(2021, 5, 6, 7, 8, 9, 123000, tzinfo=UTC),
                                     None, None, None)])
    r = L.song_history(listening).collect()[0]
    assert (r.listening_id, r.played_at, r.context) == (1, 1620284889, None)


def _songs_for_search(spark, rows):
    return b.songs(spark, [(i, None, None, n, None, 1, False, None, False, 1, None, 1, None, None, c)
                           for i, n, c in rows])


def test_append_rows_to_a_table_folder(spark, tmp_path):
    from playlog.operators import normalize as N2
    from playlog.sources.tables import append_table, read_table

    out = str(tmp_path)
    stored = b.listening(spark, [("u1", 1, "t1", b.at(9, 0, 0), None, None, None)])
    append_table(stored, out, "listening")
    feed = [b.play(b.track("t1"), "2021-03-04T09:00:00Z"), b.play(b.track("t2"), "2021-03-04T10:00:00Z")]
    plays, _, _ = b.frames(spark, plays=[b.play_page("u1", 1, 0, feed)])
    append_table(N2.accepted_plays(plays), out, "listening")
    got = read_table(spark, out, "listening").collect()
    assert sorted((r.song_id, r.listening_id or 0) for r in got) == [("t1", 0), ("t1", 1), ("t2", 0)]


def test_transform_tracks_with_a_python_function(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def upper(names):
        return names.str.upper()

    upper.__annotations__ = {"names": pd.Series, "return": pd.Series}
    shout = pandas_udf(upper, "string")

    plays, _, _ = b.frames(spark, plays=[b.play_page("u1", 1, 0, [b.play(b.track("t1", "quiet"), "2021-03-04T09:00:00Z")])])
    from playlog.sources.pages import play_items

    out = N.transform_tracks(play_items(plays), lambda t: t.withField("name", shout(t["name"])))
    assert [r.track.name for r in out.collect()] == ["QUIET"]


def test_duplicate_pages_keep_one_chosen_copy(spark):
    from playlog.sources.pages import PLAY_PAGE_KEY, dedupe_pages

    full = [b.play(b.track("t1"), "2021-03-04T10:00:00Z"), b.play(b.track("t2"), "2021-03-04T09:00:00Z")]
    holed = [b.play(None, "2021-03-04T10:00:00Z"), b.play(b.track("t2"), "2021-03-04T09:00:00Z")]
    later = b.T0 + dt.timedelta(minutes=5)
    pages = [
        b.play_page("u1", 1, 0, holed), b.play_page("u1", 1, 0, full),
        b.play_page("u1", 2, 0, full), b.play_page("u1", 2, 0, full),
        b.play_page("u1", 3, 0, full), b.play_page("u1", 3, 0, holed, fetched=later),
        b.play_page("u1", 4, 0, full),
    ]
    plays, _, _ = b.frames(spark, plays=pages)
    kept = {r.pull_id: sum(i.track is not None for i in r.body["items"])
            for r in dedupe_pages(plays, PLAY_PAGE_KEY).collect()}
    assert kept == {1: 2, 2: 2, 3: 2, 4: 2}
    narrow = dedupe_pages(plays, PLAY_PAGE_KEY, F.size("body.items").alias("n")).collect()
    assert sorted(r.pull_id for r in narrow) == [1, 2, 3, 4]
