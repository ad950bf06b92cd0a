"""Mending what earlier syncs left wrong in the stored tables.

Two kinds of damage are found from the tables alone: plays stored again under a new id, because a
pull missed its anchor, and songs without links to artists that landed tracks credit.
Corrections are rows; applying them gives tables in which none is found again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.normalize import artist_row


def repeated_plays(listening: DataFrame) -> DataFrame:
    """``user_id, listening_id, song_id`` of plays stored again; the lowest id of a play stays."""
    play = ["user_id", "played_at", "song_id"]
    known = listening.where(F.col("song_id").isNotNull())
    first = known.groupBy(*play).agg(F.min("listening_id").alias("first"), F.max("listening_id").alias("last"))
    again = first.where(F.col("last") > F.col("first")).select(*play, "first")
    return (
        known.join(again, play).where(F.col("listening_id") > F.col("first"))
        .select("user_id", "listening_id", "song_id").distinct()
    )


def credits(play_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """``song_id, seq, artist`` for every artist with an id on a landed track with an id.

    All pages count, of incomplete pulls too. ``seq`` orders credits by pull, plays last.
    """
    parts = []
    for pages, phase, playlist in ((item_pages, 0, F.col("playlist_id")), (play_pages, 1, F.lit(""))):
        seq = F.struct(
            "pull_id", F.lit(phase).alias("phase"), playlist.alias("playlist_id"), "page_no", "item_pos", "artist_pos"
        )
        tracks = pages.select("pull_id", *(["playlist_id"] if phase == 0 else []), "page_no", F.posexplode("body.items").alias("item_pos", "item"))
        parts.append(
            tracks.where(F.col("item.track.id").isNotNull())
            .select("*", F.posexplode("item.track.artists").alias("artist_pos", "artist"))
            .where(F.col("artist.id").isNotNull())
            .select(F.col("item.track.id").alias("song_id"), seq.alias("seq"), "artist")
        )
    return parts[0].unionByName(parts[1])


def missing_links(credited: DataFrame, song: DataFrame, songbyartist: DataFrame) -> DataFrame:
    """``song_id, artist_id`` of credits that stored songs lack; local songs have no links."""
    songs = song.where(~F.coalesce("is_local", F.lit(False))).select(F.col("spotify_id").alias("song_id"))
    pairs = credited.select("song_id", F.col("artist.id").alias("artist_id")).distinct()
    return pairs.join(songs, "song_id", "left_semi").join(songbyartist, ["song_id", "artist_id"], "left_anti")


def credited_artists(credited: DataFrame, links: DataFrame, artist: DataFrame) -> DataFrame:
    """Stored artists and those that ``links`` need, each as first landed."""
    needed = links.select("artist_id").distinct().join(
        artist.select(F.col("spotify_id").alias("artist_id")), "artist_id", "left_anti"
    )
    new = (
        credited.withColumn("artist_id", F.col("artist.id"))
        .join(needed, "artist_id", "left_semi")
        .groupBy("artist_id")
        .agg(F.min_by(F.struct(*artist_row(F.col("artist"))), "seq").alias("row"))
        .select("row.*")
    )
    return artist.unionByName(new)
