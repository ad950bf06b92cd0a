"""Entry points for the analytical reports: ``fn(spark, tables_dir) -> DataFrame``.

Each reads the stored tables of ``tables_dir`` with their declared schemas
and runs one job of :mod:`playlog.operators.analytics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import analytics as A
from playlog.operators import likeness, recommend, recordings, skips
from playlog.sources.tables import Store


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most played songs over all stored plays."""
    s = Store(spark, tables_dir)
    return A.top_songs(s.listening, s.song)


def top_songs_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 most played songs."""
    s = Store(spark, tables_dir)
    return A.top_songs(s.listening, s.song, per_user=True)


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most played artist credit strings."""
    s = Store(spark, tables_dir)
    return A.top_artists(s.listening, s.song)


def top_artists_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 most played artist credit strings."""
    s = Store(spark, tables_dir)
    return A.top_artists(s.listening, s.song, per_user=True)


def top_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 albums most played as the play's context."""
    s = Store(spark, tables_dir)
    return A.top_albums(s.listening, s.album)


def top_albums_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 albums most played as the play's context."""
    s = Store(spark, tables_dir)
    return A.top_albums(s.listening, s.album, per_user=True)


def most_looped_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 songs most played in back-to-back repeats."""
    s = Store(spark, tables_dir)
    return A.most_looped_songs(s.listening, s.song)


def most_looped_songs_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 songs most played in back-to-back repeats."""
    s = Store(spark, tables_dir)
    return A.most_looped_songs(s.listening, s.song, per_user=True)


def top_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 UTC days with the most stored plays."""
    return A.top_days(Store(spark, tables_dir).listening)


def top_days_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 UTC days with the most plays."""
    return A.top_days(Store(spark, tables_dir).listening, per_user=True)


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plays per UTC hour of the day."""
    return A.plays_by_hour(Store(spark, tables_dir).listening)


def plays_by_hour_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays per UTC hour of the day."""
    return A.plays_by_hour(Store(spark, tables_dir).listening, per_user=True)


def most_popular_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 stored songs with the highest popularity and their artists."""
    s = Store(spark, tables_dir)
    return A.most_popular_songs(s.song, s.songbyartist, s.artist)


def playlist_decades(
    spark: SparkSession, tables_dir: str, playlist_name: str = "TOP SONGS"
) -> DataFrame:
    """Entries per release decade for the playlists named ``playlist_name``."""
    s = Store(spark, tables_dir)
    return A.playlist_decades(s.song, s.songinplaylist, s.playlist, s.album, playlist_name)


def decades_by_playlist_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per release decade for every playlist name."""
    s = Store(spark, tables_dir)
    return A.decades_by_playlist_name(s.song, s.songinplaylist, s.playlist, s.album)


def cumulative_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's running play count of each song over time."""
    return A.cumulative_plays(Store(spark, tables_dir).listening)


def plays_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored plays per ISO weekday and UTC hour."""
    return A.plays_by_weekday_hour(Store(spark, tables_dir).listening)


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's longest run of consecutive listening days."""
    return A.listening_streaks(Store(spark, tables_dir).listening)


def top_songs_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 10 most played songs per UTC month."""
    s = Store(spark, tables_dir)
    return A.top_songs_by_month(s.listening, s.song)


def year_in_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's calendar years in numbers and favourites."""
    s = Store(spark, tables_dir)
    return A.year_in_review(s.listening, s.song, s.album)


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's listening sessions, split at gaps over 30 minutes."""
    return A.listening_sessions(Store(spark, tables_dir).listening)


def stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight classic analyses in one long result set.

    One row per result row: ``analysis`` names the analysis (in the order
    top songs, top artists, top albums, most looped, top days, plays by
    hour, most popular, playlist decades), ``position`` is the row's place
    in that analysis's order, ``label`` is the row's key as text and
    ``value`` its main measure; ``row`` holds the whole result row as JSON
    with NULLs kept. Positions come from a window over each finished result
    set, which is at most 100 rows (24 hours, or one row per decade), so
    ranking it in one partition is bounded.
    """
    s = Store(spark, tables_dir)
    parts = [
        ("top_songs", A.top_songs(s.listening, s.song), "song_id", "play_count",
         ["play_count DESC", "song_id"]),
        ("top_artists", A.top_artists(s.listening, s.song), "artists_names", "play_count",
         ["play_count DESC", "artists_names NULLS FIRST"]),
        ("top_albums", A.top_albums(s.listening, s.album), "album_id", "play_count",
         ["play_count DESC", "album_id"]),
        ("most_looped_songs", A.most_looped_songs(s.listening, s.song), "song_id",
         "total_looped", ["total_looped DESC", "song_id"]),
        ("top_days", A.top_days(s.listening), "day", "play_count", ["play_count DESC", "day"]),
        ("plays_by_hour", A.plays_by_hour(s.listening), "hourofday", "play_count",
         ["hourofday"]),
        ("most_popular_songs", A.most_popular_songs(s.song, s.songbyartist, s.artist),
         "song_id", "popularity", ["popularity DESC NULLS LAST", "song_id"]),
        ("playlist_decades",
         A.playlist_decades(s.song, s.songinplaylist, s.playlist, s.album), "decade",
         "song_count", ["decade NULLS FIRST"]),
    ]
    out = None
    for number, (name, df, label, value, order) in enumerate(parts, start=1):
        ranked = df.selectExpr(
            f"'{name}' AS analysis",
            f"{number} AS analysis_no",
            f"row_number() OVER (ORDER BY {', '.join(order)}) AS position",
            f"CAST({label} AS STRING) AS label",
            f"CAST({value} AS BIGINT) AS value",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS row",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out.orderBy("analysis_no", "position").drop("analysis_no")



def merge_reissued_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored song with its recording and the plays of all its reissues."""
    s = Store(spark, tables_dir)
    return recordings.merge_reissued_songs(s.song, s.listening)


def recommend_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty songs for each listener that they never played."""
    s = Store(spark, tables_dir)
    return recommend.recommend_songs(s.listening, s.song)


def similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten others with the most similar taste, for each listener."""
    return likeness.similar_listeners(Store(spark, tables_dir).listening)


def skipped_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each played song was broken off before its end."""
    s = Store(spark, tables_dir)
    return skips.skipped_songs(s.listening, s.song)
