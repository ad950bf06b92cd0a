"""Songs stored under several ids, brought together as one recording.

Songs with the same recording code are one recording, and so are songs with the same
name and credit; chains of such pairs count too. Each song is linked only to the
first song of every group it is in, so a name that very many songs share costs one link per
song, and the chains are followed as connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.components import components, group_links


def recordings(song: DataFrame) -> DataFrame:
    """``song_id`` and ``recording_id``, the lowest id of its recording, per stored song.

    Text compares exactly. Null and empty codes and names connect nothing.
    """
    def key(kind: str, value: str, credit: Column) -> Column:
        return F.when(
            (F.col(value) != "") & credit.isNotNull(),
            F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), credit.alias("credit")),
        )

    keys = F.array(key("code", "isrc", F.lit("")), key("name", "name", F.col("artists_names")))
    rows = song.select(F.col("spotify_id").alias("song_id"), F.explode(keys).alias("key"))
    found = components(group_links(rows, "song_id", "key"))
    return (
        song.select(F.col("spotify_id").alias("song_id"))
        .join(found.withColumnRenamed("node", "song_id"), "song_id", "left")
        .select("song_id", F.coalesce("component", "song_id").alias("recording_id"))
    )


def merge_reissued_songs(song: DataFrame, listening: DataFrame) -> DataFrame:
    """``song_id, recording_id, plays``: the plays of all songs of the recording."""
    same = recordings(song)
    played = listening.groupBy("song_id").agg(F.count(F.lit(1)).alias("own"))
    totals = same.join(played, "song_id", "left").groupBy("recording_id").agg(
        F.coalesce(F.sum("own"), F.lit(0)).alias("plays")
    )
    return same.join(totals, "recording_id").select("song_id", "recording_id", "plays")
