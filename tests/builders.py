"""Small hand-built landed pages and stored tables for focused tests.

All names, ids and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from playlog.sources.schemas import (
    ITEM_PAGES,
    LISTENING_TABLE,
    PLAY_PAGES,
    PLAYLIST_PAGES,
    SONG_TABLE,
    SONGINPLAYLIST_TABLE,
)

T0 = dt.datetime(2021, 3, 4, tzinfo=dt.timezone.utc)


def artist(name, id_=None):
    return {"id": id_, "name": name, "href": None, "uri": None, "external_urls": None}


def track(id_, name="song", artists=("someone",), local=False, album_id="al1", popularity=37,
          duration=201500, release="2004-09-21"):
    album = None if album_id is None else {
        "id": album_id, "name": f"album {album_id}", "href": f"https://api/albums/{album_id}",
        "uri": None, "external_urls": {"spotify": f"https://web/albums/{album_id}"},
        "album_type": "album", "release_date": release, "release_date_precision": "day",
        "total_tracks": 10, "images": [{"url": f"https://img/{album_id}", "height": 1, "width": 1}],
    }
    arts = [a if isinstance(a, dict) else artist(a, None if local else f"ar-{a}") for a in artists]
    return {
        "id": id_, "name": name, "href": None if id_ is None else f"https://api/tracks/{id_}",
        "uri": None, "external_urls": {"spotify": None if id_ is None else f"https://web/{id_}"},
        "duration_ms": duration, "explicit": False, "is_local": local, "popularity": popularity,
        "preview_url": None, "track_number": 4, "disc_number": 1,
        "external_ids": {"isrc": None}, "album": album, "artists": arts,
    }


def play(track_, played_at, context_type="playlist", uri="spotify:playlist:pl1"):
    ctx = None if context_type is None else {"type": context_type, "uri": uri, "href": None,
                                             "external_urls": None}
    return {"played_at": played_at, "track": track_, "context": ctx}


def play_page(user, pull, page_no, items, before=None, request_cursor=None, error=None,
              fetched=None):
    body = {
        "items": None if error else items,
        "cursors": None if before is None else {"before": before, "after": None},
        "limit": 50, "href": None,
        "error": None if error is None else {"status": error, "message": "failed"},
    }
    return (user, pull, page_no, request_cursor, fetched or T0, body)


def playlist(id_, name, public=True, owner="owner"):
    return {
        "id": id_, "name": name, "href": f"https://api/playlists/{id_}", "uri": None,
        "external_urls": {"spotify": f"https://web/playlists/{id_}"}, "public": public,
        "collaborative": False, "description": None,
        "owner": None if owner is None else {"id": "o", "display_name": owner, "type": "user"},
        "images": [], "snapshot_id": "s", "tracks": {"href": None, "total": 0},
    }


def playlist_page(user, pull, page_no, items, total, offset=0, error=None, fetched=None):
    body = {"items": None if error else items, "total": None if error else total,
            "offset": offset, "limit": 50,
            "error": None if error is None else {"status": error, "message": "failed"}}
    return (user, pull, page_no, offset, fetched or T0, body)


def entry(track_, added_at="2019-11-02T06:40:00Z"):
    return {"added_at": added_at, "is_local": False, "added_by": {"id": "u"}, "track": track_}


def item_page(user, pull, playlist_id, page_no, items, total, offset=0, error=None, fetched=None):
    body = {"items": None if error else items, "total": None if error else total,
            "offset": offset, "limit": 100,
            "error": None if error is None else {"status": error, "message": "failed"}}
    return (user, pull, playlist_id, page_no, offset, fetched or T0, body)


def frames(spark: SparkSession, plays=(), playlists=(), items=()):
    return (
        spark.createDataFrame(list(plays), PLAY_PAGES),
        spark.createDataFrame(list(playlists), PLAYLIST_PAGES),
        spark.createDataFrame(list(items), ITEM_PAGES),
    )


def listening(spark, rows):
    return spark.createDataFrame(list(rows), LISTENING_TABLE)


def songs(spark, rows):
    return spark.createDataFrame(list(rows), SONG_TABLE)


def songinplaylist(spark, rows):
    return spark.createDataFrame(list(rows), SONGINPLAYLIST_TABLE)


def at(h, m, s, ms=0):
    return dt.datetime(2021, 3, 4, h, m, s, ms * 1000, tzinfo=dt.timezone.utc)
