"""Lookups over stored tables: generic selection, song rows, play history,
and parameterised SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.expressions import epoch_seconds


def select_matching(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] | None = None,
    **selectors,
) -> DataFrame:
    """Rows equal to every selector, projected to ``columns``, optionally sorted.

    Selectors are ANDed equalities; a NULL column value never matches, and
    no selector at all keeps every row. ``order_by`` sorts ascending.
    """
    cond = F.lit(True)
    for name, value in selectors.items():
        cond = cond & (F.col(name) == F.lit(value))
    out = df.where(cond)
    if order_by:
        out = out.orderBy(*order_by)
    return out.select(*columns)


def lookup_songs(song: DataFrame, ids: DataFrame, id_col: str = "song_id") -> DataFrame:
    """Stored song rows for the looked-up ids; unknown ids give nothing.

    ``ids`` is reduced to distinct values first (map-side), so a hot id
    costs one row per task before the semi-join.
    """
    wanted = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id")).distinct()
    return song.join(wanted, song["spotify_id"] == wanted["_id"], "left_semi")


def song_history(listening: DataFrame, song_id: str | None = None) -> DataFrame:
    """Every play with a song id, oldest first per song, times as epoch seconds.

    With ``song_id``, only that song's plays; the filter reaches the table's files.
    Sorting uses the full-precision ``played_at``; the output truncates it
    to whole seconds. The global sort range-partitions on the whole sort
    key, so a hot song spreads over several tasks.
    """
    return (
        listening.where(F.col("song_id").isNotNull() if song_id is None else F.col("song_id") == song_id)
        .orderBy("song_id", "played_at", "listening_id", "user_id")
        .select(
            "user_id",
            "listening_id",
            "song_id",
            epoch_seconds("played_at").alias("played_at"),
            "context",
            "album_id",
            "playlist_id",
        )
    )


def adhoc_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    text: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run parameterised Spark SQL over the given tables.

    Each table is registered as a temporary view under its name; named
    parameters (``:name``) are bound from ``args`` by Spark, never by
    string formatting. The caller's own temporary views of those names are put back.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(text, args=dict(args or {}))
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


SELECT_MATCHING_SQL = """
SELECT user_id, listening_id, album_id, played_at
FROM listening WHERE context = 'album'
ORDER BY played_at, user_id, listening_id
"""

LOOKUP_SONGS_SQL = """
SELECT * FROM song
WHERE spotify_id IN (SELECT song_id FROM listening WHERE song_id IS NOT NULL)
"""

SONG_HISTORY_SQL = """
SELECT user_id, listening_id, song_id, floor(epoch(played_at))::BIGINT AS played_at,
       context, album_id, playlist_id
FROM listening WHERE song_id IS NOT NULL
ORDER BY song_id, listening.played_at, listening_id, user_id
"""
