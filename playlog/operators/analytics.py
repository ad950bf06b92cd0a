"""Listening analytics over the stored tables.

Every job counts before it joins: plays are first reduced per key (song,
credit, album, day, hour) with map-side partial aggregation, so a hot song
never moves more than one partial count per task, and only the reduced
rows meet the dimension tables. Top-k uses ``orderBy().limit()`` (a single
``TakeOrderedAndProject``) or, per listener, ``row_number() <= n`` which
Spark turns into a ``WindowGroupLimit`` that trims each partition before
the shuffle.

Ties are broken by the group key ascending (binary string order, NULL
first), so every limit is deterministic. Orphan plays (a ``song_id`` with
no song row) drop out of song-keyed results before the limit, so a top-100
still has 100 rows when the most played id is an orphan.

``per_user=True`` adds ``user_id`` to the grouping and applies the limit
per listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import day_text, decade_of, epoch_seconds, hour_text
from playlog.functions.sequence import day_chunk, positions, run_starts, running_max


def top_k(df: DataFrame, order, n: int, per: list[str] | None = None) -> DataFrame:
    """Keep the first ``n`` rows by ``order``, globally or within ``per``."""
    if not per:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*per).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
        .orderBy(*per, *order)
    )


def _keys(per_user: bool) -> list[str]:
    return ["user_id"] if per_user else []


def top_songs(listening: DataFrame, song: DataFrame, n: int = 100, per_user: bool = False):
    """Most played songs, grouped by id so that namesakes stay apart."""
    keys = _keys(per_user)
    counts = (
        listening.where(F.col("song_id").isNotNull())
        .groupBy(*keys, "song_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    joined = counts.join(
        song.select(
            F.col("spotify_id").alias("song_id"), "name", "artists_names"
        ),
        "song_id",
    ).select(*keys, "song_id", "name", "artists_names", "play_count")
    return top_k(joined, [F.desc("play_count"), F.asc("song_id")], n, keys)


def top_artists(listening: DataFrame, song: DataFrame, n: int = 100, per_user: bool = False):
    """Most played credit strings; 'A, B' is its own group, apart from 'A'.

    A NULL credit forms one group whose count is 0, as ``count(column)``
    skips NULLs.
    """
    keys = _keys(per_user)
    per_song = listening.groupBy(*keys, "song_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_song.join(
        song.select(F.col("spotify_id").alias("song_id"), "artists_names"), "song_id"
    )
    counts = joined.groupBy(*keys, "artists_names").agg(
        F.coalesce(
            F.sum(F.when(F.col("artists_names").isNotNull(), F.col("n"))), F.lit(0)
        )
        .cast("bigint")
        .alias("play_count")
    )
    return top_k(counts, [F.desc("play_count"), F.asc_nulls_first("artists_names")], n, keys)


def top_albums(listening: DataFrame, album: DataFrame, n: int = 100, per_user: bool = False):
    """Albums most played as the play's context, not as the song's album."""
    keys = _keys(per_user)
    counts = (
        listening.where(F.col("context") == "album")
        .groupBy(*keys, "album_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    joined = counts.join(
        album.select(F.col("spotify_id").alias("album_id"), "name"), "album_id"
    ).select(*keys, "album_id", "name", "play_count")
    return top_k(joined, [F.desc("play_count"), F.asc("album_id")], n, keys)


def loop_runs(listening: DataFrame) -> DataFrame:
    """One row per maximal run of one song within a listener's plays.

    Plays are ordered by ``played_at`` then ``listening_id``; a NULL
    ``song_id`` breaks runs. Returns ``user_id, song_id, run_length`` for
    runs of non-NULL songs (length 1 included).
    """
    plays = listening.select("user_id", "listening_id", "song_id", "played_at").withColumn(
        "_day", day_chunk("played_at")
    )
    labelled = run_starts(
        plays, ["user_id"], ["played_at", "listening_id"], "_day", "song_id", "_run"
    )
    return (
        labelled.where(F.col("song_id").isNotNull())
        .groupBy("user_id", "_run")
        .agg(F.max("song_id").alias("song_id"), F.count(F.lit(1)).alias("run_length"))
        .drop("_run")
    )


def most_looped_songs(
    listening: DataFrame, song: DataFrame, n: int = 100, per_user: bool = False
):
    """Songs most played in back-to-back repeats (runs of two or more)."""
    keys = _keys(per_user)
    loops = loop_runs(listening).where(F.col("run_length") >= 2)
    stats = loops.groupBy(*keys, "song_id").agg(
        F.count(F.lit(1)).alias("nb_loops"),
        F.sum("run_length").cast("bigint").alias("total_looped"),
        F.max("run_length").cast("bigint").alias("longest_loop"),
    )
    stats = stats.withColumn(
        "avg_loop_length", F.col("total_looped").cast("double") / F.col("nb_loops")
    )
    joined = stats.join(
        song.select(F.col("spotify_id").alias("song_id"), "name", "artists_names"),
        "song_id",
    ).select(
        *keys, "song_id", "name", "artists_names", "nb_loops", "total_looped",
        "longest_loop", "avg_loop_length",
    )
    return top_k(joined, [F.desc("total_looped"), F.asc("song_id")], n, keys)


def top_days(listening: DataFrame, n: int = 100, per_user: bool = False):
    """UTC days with the most plays; every stored row counts."""
    keys = _keys(per_user)
    counts = listening.groupBy(*keys, day_text("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("play_count")
    )
    return top_k(counts, [F.desc("play_count"), F.asc("day")], n, keys)


def plays_by_hour(listening: DataFrame, per_user: bool = False):
    """Plays per two-digit UTC hour of day; hours without plays are absent."""
    keys = _keys(per_user)
    return (
        listening.groupBy(*keys, hour_text("played_at").alias("hourofday"))
        .agg(F.count(F.lit(1)).alias("play_count"))
        .orderBy(*keys, "hourofday")
    )


def most_popular_songs(
    song: DataFrame, songbyartist: DataFrame, artist: DataFrame, n: int = 20
):
    """Songs with the highest stored popularity and their linked artist names.

    Names are sorted by code point and joined with ','; a duplicated link
    repeats its name; a song without a link reaching an artist row drops out.
    """
    linked = songbyartist.join(
        artist.select(F.col("spotify_id").alias("artist_id"), F.col("name").alias("artist_name")),
        "artist_id",
    )
    order = [F.desc_nulls_last("popularity"), F.asc("song_id")]
    songs = song.select(F.col("spotify_id").alias("song_id"), "name", "popularity")
    best = top_k(songs.join(linked, "song_id", "left_semi"), order, n)
    names = linked.join(best, "song_id").groupBy("song_id", "name", "popularity").agg(
        F.array_join(F.array_sort(F.collect_list("artist_name")), ",").alias("artists")
    )
    return names.select("song_id", "artists", "name", "popularity").orderBy(*order)


def _count_decades(entries: DataFrame, song: DataFrame, album: DataFrame, *keys: str) -> DataFrame:
    """Entries per release decade and ``keys``, counted per song before any join."""
    counts = entries.groupBy(*keys, "song_id").agg(F.count(F.lit(1)).alias("entries"))
    songs = song.select(F.col("spotify_id").alias("song_id"), "album_id")
    albums = album.select(F.col("spotify_id").alias("album_id"), decade_of("release_date").alias("decade"))
    return (
        counts.join(songs, "song_id")
        .join(albums, "album_id")
        .groupBy(*keys, "decade")
        .agg(F.sum("entries").alias("song_count"))
        .orderBy(*[F.asc_nulls_first(k) for k in (*keys, "decade")])
    )


def playlist_decades(
    song: DataFrame,
    songinplaylist: DataFrame,
    playlist: DataFrame,
    album: DataFrame,
    playlist_name: str = "TOP SONGS",
):
    """Entries per release decade for every playlist named exactly ``playlist_name``."""
    chosen = playlist.where(F.col("name") == F.lit(playlist_name)).select(
        F.col("spotify_id").alias("playlist_id")
    )
    return _count_decades(songinplaylist.join(chosen, "playlist_id", "left_semi"), song, album)


def decades_by_playlist_name(
    song: DataFrame, songinplaylist: DataFrame, playlist: DataFrame, album: DataFrame
):
    """Entries per (playlist name, release decade) for all playlists at once."""
    names = playlist.select(F.col("spotify_id").alias("playlist_id"), F.col("name").alias("playlist_name"))
    return _count_decades(songinplaylist.join(names, "playlist_id"), song, album, "playlist_name")
    return (
        rows.groupBy("playlist_name", decade_of("release_date").alias("decade"))
        .agg(F.count(F.lit(1)).alias("song_count"))
        .orderBy(F.asc_nulls_first("playlist_name"), F.asc_nulls_first("decade"))
    )


def cumulative_plays(listening: DataFrame):
    """Running play count of each (listener, song) over time.

    ``y`` is the play's 1-based position by ``played_at`` then
    ``listening_id``, so equal times still get different numbers; ``x`` is
    ``played_at`` in whole epoch seconds.
    """
    in_order = Window.partitionBy("user_id", "song_id").orderBy("played_at", "listening_id")
    return listening.where(F.col("song_id").isNotNull()).select(
        "user_id",
        "song_id",
        "listening_id",
        epoch_seconds("played_at").alias("x"),
        F.row_number().over(in_order).cast("bigint").alias("y"),
    )


def plays_by_weekday_hour(listening: DataFrame) -> DataFrame:
    """Plays per ISO weekday (1 = Monday ... 7 = Sunday) and two-digit UTC hour."""
    return (
        listening.groupBy(
            (F.weekday(F.to_date("played_at")) + 1).alias("weekday"),
            hour_text("played_at").alias("hourofday"),
        )
        .agg(F.count(F.lit(1)).alias("play_count"))
        .orderBy("weekday", "hourofday")
    )


def listening_streaks(listening: DataFrame) -> DataFrame:
    """Each listener's longest run of consecutive UTC days with plays.

    Plays are first reduced to one row per (listener, day), so the window
    that finds runs sorts at most one row per calendar day of a listener's
    history, however many plays they have. Ties keep the earliest run.
    """
    days = listening.groupBy("user_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    w = Window.partitionBy("user_id").orderBy("day")
    runs = days.withColumn("_run", F.date_sub("day", F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("user_id", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("plays").alias("plays"),
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("days"), F.asc("first_day"))
    return (
        streaks.withColumn("_rank", F.row_number().over(best))
        .where("_rank = 1")
        .select(
            "user_id",
            F.date_format("first_day", "yyyy-MM-dd").alias("streak_start"),
            F.date_format("last_day", "yyyy-MM-dd").alias("streak_end"),
            F.col("days").cast("bigint").alias("days"),
            F.col("plays").cast("bigint").alias("plays"),
        )
        .orderBy("user_id")
    )


def top_songs_by_month(listening: DataFrame, song: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's ``n`` most played songs per UTC month ('yyyy-MM').

    Counted per (listener, month, song) before the join; ties by song id.
    """
    counts = (
        listening.where(F.col("song_id").isNotNull())
        .groupBy("user_id", F.date_format("played_at", "yyyy-MM").alias("month"), "song_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    joined = counts.join(
        song.select(F.col("spotify_id").alias("song_id"), "name", "artists_names"), "song_id"
    ).select("user_id", "month", "song_id", "name", "artists_names", "play_count")
    return top_k(joined, [F.desc("play_count"), F.asc("song_id")], n, ["user_id", "month"])


def year_in_review(listening: DataFrame, song: DataFrame, album: DataFrame) -> DataFrame:
    """Each listener's UTC calendar years: plays, minutes, songs, artists and favourites.

    ``plays`` counts every play. Minutes, songs, artists and the top song and artist
    come from plays of stored songs; a joint credit is an artist of its own. The top
    album is the stored album most played as such. Ties go to the lowest id or credit.
    Without such plays the counts are 0 and the favourites NULL. Plays are counted per
    song and album before they meet those tables.
    """
    year = ["user_id", "year"]
    plays = (
        listening.groupBy(
            "user_id",
            F.year("played_at").alias("year"),
            "song_id",
            F.when(F.col("context") == "album", F.col("album_id")).alias("album_id"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def favourite(value: str, key: str) -> F.Column:
        return F.min_by(value, F.struct(-F.col("n"), F.col(key)))

    songs = (
        plays.groupBy(*year, "song_id").agg(F.sum("n").alias("n"))
        .join(song.select(F.col("spotify_id").alias("song_id"), "name", "duration", "artists_names"), "song_id")
    )
    artists = songs.groupBy(*year, "artists_names").agg(F.sum("n").alias("n"))
    albums = (
        plays.groupBy(*year, "album_id").agg(F.sum("n").alias("n"))
        .join(album.select(F.col("spotify_id").alias("album_id"), "name"), "album_id")
    )
    parts = [
        plays.groupBy(*year).agg(F.sum("n").alias("plays")),
        songs.groupBy(*year).agg(
            (F.sum(F.coalesce("duration", F.lit(0)) * F.col("n")) / 60000).alias("minutes"),
            F.count("song_id").alias("songs"),
            favourite("song_id", "song_id").alias("top_song_id"),
            favourite("name", "song_id").alias("top_song"),
        ),
        artists.groupBy(*year).agg(
            F.count("artists_names").alias("artists"),
            favourite("artists_names", "artists_names").alias("top_artist"),
        ),
        albums.groupBy(*year).agg(
            favourite("album_id", "album_id").alias("top_album_id"), favourite("name", "album_id").alias("top_album")
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("plays", "minutes", "songs", "artists")]
    tops = [F.max(c).alias(c) for c in ("top_song_id", "top_song", "top_artist", "top_album_id", "top_album")]
    return rows.groupBy(*year).agg(*counts, *tops)


def listening_sessions(listening: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each listener's plays split into sessions at gaps over ``gap_minutes``.

    One row per session: first and last play time, plays, distinct songs
    and length in minutes. Plays are ordered by ``played_at`` then
    ``listening_id``; the previous play and the running session start come
    from the chunked scans, so a heavy listener never sorts in one task.
    """
    plays = listening.select("user_id", "listening_id", "song_id", "played_at").withColumn(
        "_day", day_chunk("played_at")
    )
    order = ["played_at", "listening_id"]
    scanned = positions(
        plays, ["user_id"], order, "_day", pos_col="_pos", prev_of="played_at",
        prev_col="_prev", first_col="_first",
    )
    gap = F.unix_micros("played_at") - F.unix_micros("_prev")
    starts = scanned.withColumn(
        "_start",
        F.when(F.col("_first") | (gap > F.lit(gap_minutes * 60 * 1_000_000)), F.col("_pos")),
    )
    labelled = running_max(starts, ["user_id"], order, "_day", "_start", "_session")
    return (
        labelled.groupBy("user_id", "_session")
        .agg(
            F.min("played_at").alias("session_start"),
            F.max("played_at").alias("session_end"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("song_id").alias("songs"),
        )
        .withColumn(
            "minutes",
            (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0),
        )
        .drop("_session")
        .orderBy("user_id", "session_start")
    )


TOP_SONGS_SQL = """
SELECT l.song_id, s.name, s.artists_names, count(*)::BIGINT AS play_count
FROM listening l JOIN song s ON l.song_id = s.spotify_id
GROUP BY l.song_id, s.name, s.artists_names
ORDER BY play_count DESC, l.song_id
LIMIT 100
"""

TOP_SONGS_PER_USER_SQL = """
SELECT l.user_id, l.song_id, s.name, s.artists_names, count(*)::BIGINT AS play_count
FROM listening l JOIN song s ON l.song_id = s.spotify_id
GROUP BY l.user_id, l.song_id, s.name, s.artists_names
QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY count(*) DESC, l.song_id) <= 100
"""

TOP_ARTISTS_SQL = """
SELECT s.artists_names, count(s.artists_names)::BIGINT AS play_count
FROM listening l JOIN song s ON l.song_id = s.spotify_id
GROUP BY s.artists_names
ORDER BY play_count DESC, s.artists_names ASC NULLS FIRST
LIMIT 100
"""

TOP_ARTISTS_PER_USER_SQL = """
SELECT l.user_id, s.artists_names, count(s.artists_names)::BIGINT AS play_count
FROM listening l JOIN song s ON l.song_id = s.spotify_id
GROUP BY l.user_id, s.artists_names
QUALIFY row_number() OVER (
    PARTITION BY l.user_id ORDER BY count(s.artists_names) DESC, s.artists_names ASC NULLS FIRST
) <= 100
"""

TOP_ALBUMS_SQL = """
SELECT l.album_id, a.name, count(*)::BIGINT AS play_count
FROM listening l JOIN album a ON l.album_id = a.spotify_id
WHERE l.context = 'album'
GROUP BY l.album_id, a.name
ORDER BY play_count DESC, l.album_id
LIMIT 100
"""

TOP_ALBUMS_PER_USER_SQL = """
SELECT l.user_id, l.album_id, a.name, count(*)::BIGINT AS play_count
FROM listening l JOIN album a ON l.album_id = a.spotify_id
WHERE l.context = 'album'
GROUP BY l.user_id, l.album_id, a.name
QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY count(*) DESC, l.album_id) <= 100
"""

_LOOPS_SQL = """
WITH ordered AS (
    SELECT user_id, song_id, played_at, listening_id,
           lag(song_id) OVER w AS prev, row_number() OVER w AS rn
    FROM listening
    WINDOW w AS (PARTITION BY user_id ORDER BY played_at, listening_id)
), flagged AS (
    SELECT *, CASE WHEN rn = 1 OR song_id IS NULL OR prev IS NULL OR song_id <> prev
                   THEN 1 ELSE 0 END AS is_start
    FROM ordered
), labelled AS (
    SELECT *, sum(is_start) OVER (
        PARTITION BY user_id ORDER BY played_at, listening_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
), runs AS (
    SELECT user_id, run, max(song_id) AS song_id, count(*) AS run_length
    FROM labelled WHERE song_id IS NOT NULL
    GROUP BY user_id, run HAVING count(*) >= 2
)
"""

MOST_LOOPED_SONGS_SQL = _LOOPS_SQL + """
SELECT r.song_id, s.name, s.artists_names,
       count(*)::BIGINT AS nb_loops, sum(run_length)::BIGINT AS total_looped,
       max(run_length)::BIGINT AS longest_loop,
       sum(run_length)::DOUBLE / count(*) AS avg_loop_length
FROM runs r JOIN song s ON s.spotify_id = r.song_id
GROUP BY r.song_id, s.name, s.artists_names
ORDER BY total_looped DESC, r.song_id
LIMIT 100
"""

MOST_LOOPED_SONGS_PER_USER_SQL = _LOOPS_SQL + """
SELECT r.user_id, r.song_id, s.name, s.artists_names,
       count(*)::BIGINT AS nb_loops, sum(run_length)::BIGINT AS total_looped,
       max(run_length)::BIGINT AS longest_loop,
       sum(run_length)::DOUBLE / count(*) AS avg_loop_length
FROM runs r JOIN song s ON s.spotify_id = r.song_id
GROUP BY r.user_id, r.song_id, s.name, s.artists_names
QUALIFY row_number() OVER (PARTITION BY r.user_id ORDER BY sum(run_length) DESC, r.song_id) <= 100
"""

TOP_DAYS_SQL = """
SELECT strftime(timezone('UTC', played_at), '%Y-%m-%d') AS day, count(*)::BIGINT AS play_count
FROM listening GROUP BY day ORDER BY play_count DESC, day LIMIT 100
"""

TOP_DAYS_PER_USER_SQL = """
SELECT user_id, strftime(timezone('UTC', played_at), '%Y-%m-%d') AS day,
       count(*)::BIGINT AS play_count
FROM listening GROUP BY user_id, day
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, day) <= 100
"""

PLAYS_BY_HOUR_SQL = """
SELECT strftime(timezone('UTC', played_at), '%H') AS hourofday, count(*)::BIGINT AS play_count
FROM listening GROUP BY hourofday ORDER BY hourofday
"""

PLAYS_BY_HOUR_PER_USER_SQL = """
SELECT user_id, strftime(timezone('UTC', played_at), '%H') AS hourofday,
       count(*)::BIGINT AS play_count
FROM listening GROUP BY user_id, hourofday ORDER BY user_id, hourofday
"""

MOST_POPULAR_SONGS_SQL = """
SELECT s.spotify_id AS song_id, string_agg(a.name, ',' ORDER BY a.name) AS artists,
       s.name, s.popularity
FROM song s
JOIN songbyartist sa ON s.spotify_id = sa.song_id
JOIN artist a ON sa.artist_id = a.spotify_id
GROUP BY s.spotify_id, s.name, s.popularity
ORDER BY s.popularity DESC NULLS LAST, s.spotify_id
LIMIT 20
"""

PLAYLIST_DECADES_SQL = """
SELECT substr(a.release_date, 1, 3) || '0' AS decade, count(*)::BIGINT AS song_count
FROM songinplaylist sip
JOIN playlist p ON p.spotify_id = sip.playlist_id
JOIN song s ON s.spotify_id = sip.song_id
JOIN album a ON a.spotify_id = s.album_id
WHERE p.name = 'TOP SONGS'
GROUP BY decade ORDER BY decade NULLS FIRST
"""

DECADES_BY_PLAYLIST_NAME_SQL = """
SELECT p.name AS playlist_name, substr(a.release_date, 1, 3) || '0' AS decade,
       count(*)::BIGINT AS song_count
FROM songinplaylist sip
JOIN playlist p ON p.spotify_id = sip.playlist_id
JOIN song s ON s.spotify_id = sip.song_id
JOIN album a ON a.spotify_id = s.album_id
GROUP BY playlist_name, decade ORDER BY playlist_name NULLS FIRST, decade NULLS FIRST
"""

CUMULATIVE_PLAYS_SQL = """
SELECT user_id, song_id, listening_id, floor(epoch(played_at))::BIGINT AS x,
       row_number() OVER (PARTITION BY user_id, song_id ORDER BY played_at, listening_id)::BIGINT AS y
FROM listening WHERE song_id IS NOT NULL
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT isodow(timezone('UTC', played_at)) AS weekday,
       strftime(timezone('UTC', played_at), '%H') AS hourofday, count(*)::BIGINT AS play_count
FROM listening GROUP BY weekday, hourofday ORDER BY weekday, hourofday
"""

LISTENING_STREAKS_SQL = """
WITH days AS (
    SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS day, count(*) AS plays
    FROM listening GROUP BY user_id, day
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
    FROM days
), streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
           sum(plays) AS plays
    FROM runs GROUP BY user_id, run
)
SELECT user_id, strftime(first_day, '%Y-%m-%d') AS streak_start,
       strftime(last_day, '%Y-%m-%d') AS streak_end, days::BIGINT AS days, plays::BIGINT AS plays
FROM streaks
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, first_day) = 1
ORDER BY user_id
"""

LISTENING_SESSIONS_SQL = """
WITH ordered AS (
    SELECT user_id, listening_id, song_id, played_at,
           lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, listening_id) AS prev
    FROM listening
), flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR epoch_us(played_at) - epoch_us(prev) > 1800000000
                   THEN 1 ELSE 0 END AS is_start
    FROM ordered
), labelled AS (
    SELECT *, sum(is_start) OVER (
        PARTITION BY user_id ORDER BY played_at, listening_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*)::BIGINT AS plays, count(DISTINCT song_id)::BIGINT AS songs,
       (epoch_us(max(played_at)) - epoch_us(min(played_at))) / 60000000.0 AS minutes
FROM labelled GROUP BY user_id, session
ORDER BY user_id, session_start
"""

TOP_SONGS_BY_MONTH_SQL = """
SELECT l.user_id, strftime(timezone('UTC', l.played_at), '%Y-%m') AS month, l.song_id, s.name,
       s.artists_names, count(*)::BIGINT AS play_count
FROM listening l JOIN song s ON l.song_id = s.spotify_id
GROUP BY l.user_id, month, l.song_id, s.name, s.artists_names
QUALIFY row_number() OVER (PARTITION BY l.user_id, month ORDER BY count(*) DESC, l.song_id) <= 10
"""

YEAR_IN_REVIEW_SQL = """
WITH p AS (
    SELECT *, year(timezone('UTC', played_at))::INT AS year FROM listening
), s AS (
    SELECT p.user_id, p.year, p.song_id, s.name, s.duration, s.artists_names
    FROM p JOIN song s ON p.song_id = s.spotify_id
), top_songs AS (
    SELECT user_id, year, song_id, name FROM s GROUP BY user_id, year, song_id, name
    QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, song_id) = 1
), top_artists AS (
    SELECT user_id, year, artists_names FROM s GROUP BY user_id, year, artists_names
    QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, artists_names) = 1
), top_albums AS (
    SELECT p.user_id, p.year, p.album_id, a.name
    FROM p JOIN album a ON p.album_id = a.spotify_id AND p.context = 'album'
    GROUP BY p.user_id, p.year, p.album_id, a.name
    QUALIFY row_number() OVER (PARTITION BY p.user_id, p.year ORDER BY count(*) DESC, p.album_id) = 1
), sums AS (
    SELECT user_id, year, sum(coalesce(duration, 0)) / 60000 AS minutes, count(DISTINCT song_id) AS songs,
           count(DISTINCT artists_names) AS artists
    FROM s GROUP BY ALL
)
SELECT c.user_id, c.year, c.plays, coalesce(minutes, 0)::DOUBLE AS minutes, coalesce(songs, 0) AS songs,
       coalesce(artists, 0) AS artists, t.song_id AS top_song_id, t.name AS top_song,
       r.artists_names AS top_artist, b.album_id AS top_album_id, b.name AS top_album
FROM (SELECT user_id, year, count(*) AS plays FROM p GROUP BY ALL) c
LEFT JOIN sums USING (user_id, year)
LEFT JOIN top_songs t USING (user_id, year)
LEFT JOIN top_artists r USING (user_id, year)
LEFT JOIN top_albums b USING (user_id, year)
"""
