"""The distributed sync jobs against step-by-step Python versions of the rules."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, rows_of

import bruteforce as B
from playlog.operators import playlists as PL
from playlog.operators import plays as Y
from playlog.sources.pages import ITEM_PAGE_KEY, PLAY_PAGE_KEY, PLAYLIST_PAGE_KEY
from playlog.sources.tables import Store


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def store(request, spark):
    import os

    from helpers import data_root

    return Store(spark, os.path.join(data_root(), request.param))


def test_anchor_cut_matches_sequential_rule(store):
    pages = B.pages(store.play_pages, PLAY_PAGE_KEY)
    stored = [r.asDict() for r in store.listening.select("user_id", "played_at").collect()]
    want_added, want_report = B.play_sync(pages, stored)

    cut = Y.cut_at_anchor(store.play_pages, store.listening)
    got_added = rows_of(
        cut.added.select("user_id", "pull_id", "page_no", "item_pos", "song_id", "played_at")
    )
    assert _sorted(got_added) == _sorted(want_added)

    got_report = rows_of(
        Y.pull_report(cut).select(
            "user_id", "pull_id", "matched", "added", "newest_played_at", "hole",
            "hole_from", "hole_to",
        )
    )
    assert _sorted(got_report) == _sorted(
        [tuple(B._naive(x) if hasattr(x, "tzinfo") else x for x in r) for r in want_report]
    )


def test_numbering_continues_each_listener(store):
    cut = Y.cut_at_anchor(store.play_pages, store.listening)
    numbered = Y.number_plays(cut.added, store.listening)
    got = numbered.select("user_id", "listening_id", "pull_id", "page_no", "item_pos").collect()
    top = {r[0]: r[1] for r in store.listening.groupBy("user_id").max("listening_id").collect()}
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: (r.pull_id, r.page_no, r.item_pos))
        ids = [r.listening_id for r in rows]
        start = top.get(user) or 0
        assert ids == list(range(start + 1, start + 1 + len(rows)))


def test_playlist_diff_matches_sequential_application(store):
    plists = B.pages(store.playlist_pages, PLAYLIST_PAGE_KEY)
    items = B.pages(store.item_pages, ITEM_PAGE_KEY)
    stored = [r.asDict() for r in store.songinplaylist.collect()]
    want_add, want_rem, want_final = B.playlist_sync(plists, items, stored)

    d = PL.diff(store.playlist_pages, store.item_pages, store.songinplaylist)
    got_add = rows_of(d.additions.select("pull_id", "playlist_id", "entry_pos", "song_id", "added_at"))
    got_rem = rows_of(d.removals.select("pull_id", "playlist_id", "song_id"))
    got_final = rows_of(PL.sync_membership(store.songinplaylist, d))
    assert _sorted(got_add) == _sorted(want_add)
    assert _sorted(got_rem) == _sorted(want_rem)
    assert _sorted(got_final) == _sorted([(s, p, B._naive(a)) for s, p, a in want_final])


def test_timeline_follows_the_snapshots(store):
    items = B.pages(store.item_pages, ITEM_PAGE_KEY)
    stored = [r.asDict() for r in store.songinplaylist.collect()]
    added, removed, final = B.playlist_sync(B.pages(store.playlist_pages, PLAYLIST_PAGE_KEY), items, stored)
    fetched = {None: None}
    for r in rows_of(store.item_pages.select("pull_id", "playlist_id", "fetched_at")):
        fetched[r[:2]] = min(r[2], fetched.get(r[:2], r[2]))
    changes = {(pull, playlist, song, True) for pull, playlist, _, song, _ in added} | {(*r, False) for r in removed}
    began = {(r["playlist_id"], r["song_id"]): None for r in stored if r["song_id"] is not None}
    want = []
    for pull, playlist, song, held in sorted(changes):
        if held:
            began[playlist, song] = (pull, playlist)
        else:
            want.append((playlist, song, began.pop((playlist, song)), (pull, playlist)))
    assert set(began) == {(p, s) for s, p, _ in final if s is not None}
    want += [(*pair, start, None) for pair, start in began.items()]
    want = [(p, s, a and a[0], b and b[0], fetched[a], fetched[b]) for p, s, a, b in want]

    d = PL.diff(store.playlist_pages, store.item_pages, store.songinplaylist)
    assert_same_rows(rows_of(PL.playlist_timeline(store.songinplaylist, store.item_pages, d)), want)


def test_unseen_rule_is_idempotent(store, spark):
    fresh = Y.new_plays_unseen(store.play_pages, store.listening)
    numbered = Y.number_plays(fresh, store.listening)
    stored_again = Y.append_plays(store.listening, numbered)
    assert Y.new_plays_unseen(store.play_pages, stored_again).count() == 0


def test_run_sync_writes_what_the_queries_return(spark, tmp_path):
    import os

    from helpers import data_root

    from playlog.plans import sync

    tables = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "next")
    written = sync.run_sync(spark, tables, out, what="all")
    assert set(written) >= {"song", "listening", "songinplaylist", "playlist", "pull_report"}

    def same(name, df):
        got = spark.read.parquet(written[name])
        assert sorted(rows_of(got), key=str) == sorted(rows_of(df.select(*got.columns)), key=str)

    same("listening", sync.sync_listenings(spark, tables))
    same("songinplaylist", sync.sync_playlists(spark, tables))
    same("song", sync.sync_all(spark, tables))
    same("playlist", sync.upsert_playlists(spark, tables))
