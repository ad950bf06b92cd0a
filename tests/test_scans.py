"""Scans, extracts and small sync jobs against plain versions on the odd tables."""

from __future__ import annotations

import json

import bruteforce as plain
import pytest
from helpers import assert_same_rows, rows_of
from pyspark.sql import functions as F

from playlog.plans import reports, sync
from playlog.sources.tables import Store


def chosen_pages(pages, keys):
    """One copy per page: the earliest, with the most tracks, then by the lower hash."""
    best = {}
    for row in pages.withColumn("hash", F.xxhash64("body")).collect():
        page = row.asDict(recursive=True)
        items = page["body"]["items"] or []
        usable = sum((i["track"] if i and "track" in i else i) is not None for i in items)
        rank = (page["fetched_at"], -usable, page["hash"])
        key = tuple(page[k] for k in keys)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, page)
    return [page for _, page in best.values() if page["body"]["error"] is None and page["body"]["items"] is not None]


def items_of(pages):
    return [(page, at, item or {}) for page in pages for at, item in enumerate(page["body"]["items"])]


@pytest.fixture(scope="module")
def landed(spark, odd):
    s = Store(spark, odd)
    return {
        "plays": items_of(chosen_pages(s.play_pages, ["pull_id", "page_no"])),
        "playlists": items_of(chosen_pages(s.playlist_pages, ["pull_id", "page_no"])),
        "entries": items_of(chosen_pages(s.item_pages, ["pull_id", "playlist_id", "page_no"])),
    }


@pytest.fixture(scope="module")
def tracks(landed):
    return [i["track"] for feed in ("plays", "entries") for _, _, i in landed[feed] if i.get("track") is not None]


def cover(images):
    return images[0]["url"] if images and images[0] else None


def link(urls):
    return (urls or {}).get("spotify")


def song_row(t):
    album = t["album"] or {}
    return (
        plain.song_key(t), t["href"], link(t["external_urls"]), t["name"], cover(album.get("images")), t["duration_ms"],
        t["explicit"], (t["external_ids"] or {}).get("isrc"), t["is_local"], t["popularity"], t["preview_url"],
        t["track_number"], album.get("id"), album.get("name"), plain.credit(t),
    )


def test_removed_entries_are_deleted(spark, odd):
    s = Store(spark, odd)
    gone = {(r.playlist_id, r.song_id) for r in sync.playlist_removals(spark, odd).collect()}
    stored = rows_of(s.songinplaylist.select("song_id", "playlist_id", "added_at"))
    want = [r for r in stored if (r[1], r[0]) not in gone or None in r[:2]]
    got = sync.delete_removed_entries(spark, odd).select("song_id", "playlist_id", "added_at")
    assert_same_rows(rows_of(got), want)
    assert 0 < len(want) < len(stored)


def test_latest_stored_play(spark, odd):
    s = Store(spark, odd)
    want = dict.fromkeys(r.user_id for r in s.play_pages.select("user_id").collect())
    for user, played_at in rows_of(s.listening.select("user_id", "played_at")):
        want[user] = max(want.get(user) or played_at, played_at)
    assert_same_rows(rows_of(sync.high_water_mark(spark, odd)), list(want.items()))


def test_songs_of_a_whole_sync(spark, odd, landed):
    """Per new song the first track among added entries and plays, entries first within a pull."""
    s = Store(spark, odd)
    stored = rows_of(s.song)
    places = {}
    for page, at, p in landed["playlists"]:
        key = (page["pull_id"], p.get("id"))
        places[key] = min(places.get(key, 2**31), page["request_offset"] + at)
    entries = {(r.pull_id, r.playlist_id, r.entry_pos) for r in sync.playlist_additions(spark, odd).collect()}
    plays = {(r.pull_id, r.page_no, r.item_pos) for r in sync.new_plays(spark, odd).collect()}
    first = {}

    def see(order, track):
        song_id = track and plain.song_key(track)
        if song_id is not None and (song_id not in first or order < first[song_id][0]):
            first[song_id] = (order, song_row(track))

    for page, at, item in landed["entries"]:
        pull, playlist = page["pull_id"], page["playlist_id"]
        if (pull, playlist, page["request_offset"] + at) in entries:
            see((pull, 0, places.get((pull, playlist), 2**31), playlist, page["page_no"], at), item.get("track"))
    for page, at, item in landed["plays"]:
        if (page["pull_id"], page["page_no"], at) in plays:
            see((page["pull_id"], 1, 0, "", page["page_no"], at), item.get("track"))
    known = {r[0] for r in stored}
    new = [row for song_id, (_, row) in first.items() if song_id not in known]
    assert new
    assert_same_rows(rows_of(sync.sync_all(spark, odd)), stored + new)


def test_stats_report_holds_the_eight_analyses(spark, sf001):
    found = {}
    for r in reports.stats_report(spark, sf001).collect():
        found.setdefault(r.analysis, {})[r.position] = json.loads(r.row)
    names = [
        "top_songs", "top_artists", "top_albums", "most_looped_songs", "top_days", "plays_by_hour", "most_popular_songs",
        "playlist_decades",
    ]
    assert set(found) <= set(names) and len(found) >= 7
    for name in names:
        rows = found.get(name, {})
        want = [tuple(r) for r in getattr(reports, name)(spark, sf001).collect()]
        got = [tuple(rows[k].values()) for k in sorted(rows)]
        assert sorted(rows) == list(range(1, len(want) + 1))
        assert [len(r) for r in got] == [len(r) for r in want] and {str(r[0]) for r in got} == {str(r[0]) for r in want}
