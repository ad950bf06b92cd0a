"""How often listeners break a song off before its end.

A play's time is taken as the moment it ended, so a play that ended sooner after the listener's
previous one than the song lasts was skipped. Previous plays are found day by day with a
carry between days, never in one task per listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.sequence import day_chunk, positions


def skipped_songs(listening: DataFrame, song: DataFrame) -> DataFrame:
    """``song_id, name, artists_names, plays, skipped, skip_share`` per played stored song.

    Plays equal in listener, time and song count once; plays at the same instant share the
    previous one. A listener's first play and a play of a song without a duration aren't skipped.
    """
    instants = listening.select("user_id", "played_at").distinct().withColumn("day", day_chunk("played_at"))
    ended = positions(instants, ["user_id"], ["played_at"], "day", prev_of="played_at", prev_col="before")
    plays = listening.where(F.col("song_id").isNotNull()).select("user_id", "played_at", "song_id").distinct()
    gap = (F.unix_micros("played_at") - F.unix_micros("before")).alias("gap")
    gaps = plays.join(ended.select("user_id", "played_at", "before"), ["user_id", "played_at"]).select("song_id", gap)
    songs = song.select(F.col("spotify_id").alias("song_id"), "name", "artists_names", "duration")
    counts = gaps.join(songs, "song_id").groupBy("song_id", "name", "artists_names").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("gap") < F.col("duration") * 1000).alias("skipped")
    )
    return counts.withColumn("skip_share", F.col("skipped") / F.col("plays"))


# Reference SQL over the same tables.
SKIPPED_SONGS_SQL = """
WITH ended AS (
    SELECT user_id, played_at, lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS before
    FROM (SELECT DISTINCT user_id, played_at FROM listening)
), plays AS (
    SELECT DISTINCT user_id, played_at, song_id FROM listening
)
SELECT s.spotify_id AS song_id, s.name, s.artists_names, count(*) AS plays,
       count(*) FILTER (WHERE epoch_us(p.played_at) - epoch_us(e.before) < s.duration * 1000) AS skipped,
       count(*) FILTER (WHERE epoch_us(p.played_at) - epoch_us(e.before) < s.duration * 1000) / count(*) AS skip_share
FROM plays p JOIN ended e USING (user_id, played_at) JOIN song s ON s.spotify_id = p.song_id
GROUP BY s.spotify_id, s.name, s.artists_names
"""
