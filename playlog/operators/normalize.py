"""Normalising landed tracks, playlists and plays into stored row shapes.

Every mapper is a whole-table projection of built-in expressions over the
exploded pages; nothing here runs Python per row. Feed order, the order the
service returned things in, is kept as ``seq``:

    (pull_id, phase, playlist list position, playlist id, page_no, item_pos)

with phase 0 for playlist entries and 1 for plays, and playlists that a
pull did not list placed after the listed ones, by id. Every "first
version wins" rule downstream takes the minimum ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.expressions import (
    context_part,
    credit,
    first_image_url,
    is_keyable_local,
    local_track_id,
    parse_instant,
    song_key,
)
from playlog.sources.pages import entry_items, play_items, playlist_listing

UNLISTED = 2**31 - 1


def transform_tracks(items: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace the ``track`` column by ``fn(track)``.

    ``fn`` maps a track struct Column to a track struct Column; it can be
    built from Spark expressions or wrap the caller's ``pandas_udf``.
    """
    return items.withColumn("track", fn(F.col("track")))


def key_local_tracks(track: Column) -> Column:
    """The application's track transform: give id-less local tracks their key."""
    return F.when(track.isNull(), track).otherwise(
        track.withField("id", song_key(track))
    )


def landed_tracks(
    play_pages: DataFrame,
    item_pages: DataFrame,
    playlist_pages: DataFrame | None = None,
    plays: DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Non-NULL tracks of both feeds with their feed position ``seq``.

    Columns: ``user_id, pull_id, phase, seq, track``. Without
    ``playlist_pages`` every playlist counts as unlisted. ``plays`` and
    ``entries`` default to all items of the landed pages; pass filtered
    item frames (complete pulls, added rows) to restrict the tracks.
    """
    plays = play_items(play_pages) if plays is None else plays
    entries = entry_items(item_pages) if entries is None else entries
    if playlist_pages is not None:
        listed = (
            playlist_listing(playlist_pages)
            .select("pull_id", F.col("playlist.id").alias("playlist_id"), "list_pos")
            .where(F.col("playlist_id").isNotNull())
            .groupBy("pull_id", "playlist_id")
            .agg(F.min("list_pos").alias("list_pos"))
        )
        entries = entries.join(listed, ["pull_id", "playlist_id"], "left")
    else:
        entries = entries.withColumn("list_pos", F.lit(None).cast("int"))

    def seq(phase, list_pos, playlist_id):
        return F.struct(
            F.col("pull_id").alias("pull_id"),
            F.lit(phase).alias("phase"),
            F.coalesce(list_pos, F.lit(UNLISTED)).alias("list_pos"),
            F.coalesce(playlist_id, F.lit("")).alias("playlist_id"),
            F.col("page_no").alias("page_no"),
            F.col("item_pos").alias("item_pos"),
        )

    e = entries.where(F.col("track").isNotNull()).select(
        "user_id", "pull_id", F.lit(0).alias("phase"),
        seq(0, F.col("list_pos"), F.col("playlist_id")).alias("seq"), "track",
    )
    p = plays.where(F.col("track").isNotNull()).select(
        "user_id", "pull_id", F.lit(1).alias("phase"),
        seq(1, F.lit(None).cast("int"), F.lit(None).cast("string")).alias("seq"), "track",
    )
    return e.unionByName(p)


def all_tracks(play_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Every non-NULL track of both feeds (duplicate pages once)."""
    return (
        play_items(play_pages).select("track")
        .unionByName(entry_items(item_pages).select("track"))
        .where(F.col("track").isNotNull())
    )


def identify_local_tracks(tracks: DataFrame) -> DataFrame:
    """``track_name, credit, local_id`` per distinct id-less local track."""
    return (
        tracks.where(is_keyable_local("track"))
        .select(
            F.col("track.name").alias("track_name"),
            credit("track.artists").alias("credit"),
            local_track_id("track").alias("local_id"),
        )
        .distinct()
    )


def artist_credits(tracks: DataFrame) -> DataFrame:
    """``song_id, credit`` per distinct pair; tracks without a key give none."""
    return (
        tracks.select(song_key("track").alias("song_id"), credit("track.artists").alias("credit"))
        .where(F.col("song_id").isNotNull())
        .distinct()
    )


def song_row(track: str = "track") -> list[Column]:
    """Song table columns built from a track struct column."""
    t = F.col(track)
    return [
        song_key(t).alias("spotify_id"),
        t["href"].alias("api_url"),
        t["external_urls"]["spotify"].alias("web_url"),
        t["name"].alias("name"),
        first_image_url(t["album"]["images"]).alias("cover_url"),
        t["duration_ms"].alias("duration"),
        t["explicit"].alias("explicit"),
        t["external_ids"]["isrc"].alias("isrc"),
        t["is_local"].alias("is_local"),
        t["popularity"].alias("popularity"),
        t["preview_url"].alias("preview_url"),
        t["track_number"].alias("track_number"),
        t["album"]["id"].alias("album_id"),
        t["album"]["name"].alias("album_name"),
        credit(t["artists"]).alias("artists_names"),
    ]


def album_row(album: Column) -> list[Column]:
    return [
        album["id"].alias("spotify_id"),
        album["href"].alias("api_url"),
        album["external_urls"]["spotify"].alias("web_url"),
        first_image_url(album["images"]).alias("cover_url"),
        album["name"].alias("name"),
        album["release_date"].alias("release_date"),
        album["release_date_precision"].alias("release_date_precision"),
        album["album_type"].alias("type"),
    ]


def artist_row(artist: Column) -> list[Column]:
    return [
        artist["id"].alias("spotify_id"),
        artist["href"].alias("api_url"),
        artist["external_urls"]["spotify"].alias("web_url"),
        artist["name"].alias("name"),
    ]


def not_local(track: str = "track") -> Column:
    return ~F.coalesce(F.col(track)["is_local"], F.lit(False))


def extract_songs(tracks: DataFrame) -> DataFrame:
    """Song rows, one per distinct version."""
    return tracks.select(*song_row()).where(F.col("spotify_id").isNotNull()).distinct()


def extract_albums(tracks: DataFrame) -> DataFrame:
    """Album rows of non-local tracks, one per distinct version."""
    return (
        tracks.where(not_local() & F.col("track.album.id").isNotNull())
        .select(*album_row(F.col("track.album")))
        .distinct()
    )


def extract_artists(tracks: DataFrame) -> DataFrame:
    """Credited artists of non-local tracks, one row per distinct version."""
    return (
        tracks.where(not_local())
        .select(F.explode("track.artists").alias("a"))
        .where(F.col("a.id").isNotNull())
        .select(*artist_row(F.col("a")))
        .distinct()
    )


def playlist_row(playlist: Column) -> list[Column]:
    return [
        playlist["id"].alias("spotify_id"),
        playlist["href"].alias("api_url"),
        playlist["external_urls"]["spotify"].alias("web_url"),
        first_image_url(playlist["images"]).alias("cover_url"),
        playlist["name"].alias("name"),
        playlist["public"].alias("is_public"),
        playlist["owner"]["display_name"].alias("owner_name"),
    ]


def extract_playlists(playlist_pages: DataFrame) -> DataFrame:
    """Playlist rows, one per distinct listed version."""
    return playlist_listing(playlist_pages).select(*playlist_row(F.col("playlist"))).distinct()


def listening_columns(items: DataFrame, keep_track: bool = False) -> DataFrame:
    """Play fact columns from play items (``track``, ``context``, text time).

    With ``keep_track`` the nested ``track`` is kept as a last column.
    """
    ctx = F.col("context.type")
    part = context_part(F.col("context.uri"))
    extra = ["track"] if keep_track else []
    return items.select(
        "user_id",
        "pull_id",
        "page_no",
        "item_pos",
        song_key("track").alias("song_id"),
        parse_instant("played_at_text").alias("played_at"),
        ctx.alias("context"),
        F.when(ctx == "album", part).alias("album_id"),
        F.when(ctx == "playlist", part).alias("playlist_id"),
        *extra,
    )


def extract_listenings(play_pages: DataFrame) -> DataFrame:
    """One play fact per landed item with a track."""
    return listening_columns(play_items(play_pages).where(F.col("track").isNotNull()))


def accepted_plays(
    play_pages: DataFrame, complete_pulls: DataFrame | None = None, keep_track: bool = False
) -> DataFrame:
    """Play facts that can be stored: a track, a key and a readable time.

    With ``complete_pulls`` (``pull_id`` rows), only those pulls count.
    """
    items = play_items(play_pages)
    if complete_pulls is not None:
        items = items.join(complete_pulls.select("pull_id"), "pull_id", "left_semi")
    return listening_columns(items.where(F.col("track").isNotNull()), keep_track).where(
        F.col("song_id").isNotNull() & F.col("played_at").isNotNull()
    )


def reject_bad_records(play_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Every landed play or entry that cannot be stored, with the reason.

    ``no_track``: the track is NULL; ``no_id``: no id and not a local
    track; ``bad_time`` (plays only): the play time is unreadable.
    """
    def reason(with_time: bool) -> Column:
        r = F.when(F.col("track").isNull(), "no_track").when(
            F.col("track.id").isNull() & not_local(), "no_id"
        )
        if with_time:
            r = r.when(parse_instant("played_at_text").isNull(), "bad_time")
        return r

    plays = play_items(play_pages).select(
        F.lit("plays").alias("feed"), "user_id", "pull_id",
        F.lit(None).cast("string").alias("playlist_id"), "page_no", "item_pos",
        reason(True).alias("reason"),
    )
    entries = entry_items(item_pages).select(
        F.lit("entries").alias("feed"), "user_id", "pull_id", "playlist_id", "page_no",
        "item_pos", reason(False).alias("reason"),
    )
    return plays.unionByName(entries).where(F.col("reason").isNotNull())
