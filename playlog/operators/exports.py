"""Plays from listeners' own data exports, which give a minute and names but no ids.

An export row is ``user_id, end_time`` (cut to the minute), ``artist_name, track_name,
ms_played``. A stored song matches it when its name is the track name and one of its linked artists has
the artist name; case and spaces matter, and null equals nothing. Namesakes make several songs match.

Whether a row is stored already is decided from the side of the stored plays: those in the minutes
that the export touches are given the names of their song and artists, which are few, and rows with
equal names drop out. So rows never meet all songs that match them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_COLUMNS = ["user_id", "end_time", "artist_name", "track_name", "ms_played"]


def song_names(song: DataFrame, songbyartist: DataFrame, artist: DataFrame) -> DataFrame:
    """``song_id, track_name, artist_name``: every name pair that a stored song answers to."""
    links = songbyartist.select("song_id", "artist_id").distinct()
    names = song.where(F.col("name").isNotNull()).select(F.col("spotify_id").alias("song_id"), F.col("name").alias("track_name"))
    artists = artist.where(F.col("name").isNotNull()).select(
        F.col("spotify_id").alias("artist_id"), F.col("name").alias("artist_name")
    )
    return names.join(links, "song_id").join(artists, "artist_id").select("song_id", "track_name", "artist_name").distinct()


def missing_plays(export: DataFrame, listening: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct export rows that aren't stored yet, with ``song_id`` of the lowest matching song.

    ``song_id`` is null where no stored song matches.
    """
    rows = export.select(*EXPORT_COLUMNS).distinct()
    minute = F.date_trunc("minute", "played_at").alias("end_time")
    stored = (
        listening.select("user_id", minute, "song_id")
        .join(rows.select("user_id", "end_time").distinct(), ["user_id", "end_time"], "left_semi")
        .join(names, "song_id")
        .select("user_id", "end_time", "track_name", "artist_name")
    )
    matches = names.groupBy("track_name", "artist_name").agg(F.min("song_id").alias("song_id"))
    left = rows.join(stored, ["user_id", "end_time", "track_name", "artist_name"], "left_anti")
    return left.join(matches, ["track_name", "artist_name"], "left").select(*EXPORT_COLUMNS, "song_id")
