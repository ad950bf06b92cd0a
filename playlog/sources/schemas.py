"""Declared schemas for landed API pages and stored tables.

Landed pages are always read with these schemas, never inferred, so a
missing or extra field in the files cannot silently change a job's types.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


URLS = _s(("spotify", StringType()))
IMAGE = _s(("url", StringType()), ("height", IntegerType()), ("width", IntegerType()))
ERROR = _s(("status", IntegerType()), ("message", StringType()))

ARTIST = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("href", StringType()),
    ("uri", StringType()),
    ("external_urls", URLS),
)

ALBUM = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("href", StringType()),
    ("uri", StringType()),
    ("external_urls", URLS),
    ("album_type", StringType()),
    ("release_date", StringType()),
    ("release_date_precision", StringType()),
    ("total_tracks", IntegerType()),
    ("images", ArrayType(IMAGE)),
)

TRACK = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("href", StringType()),
    ("uri", StringType()),
    ("external_urls", URLS),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
    ("is_local", BooleanType()),
    ("popularity", IntegerType()),
    ("preview_url", StringType()),
    ("track_number", IntegerType()),
    ("disc_number", IntegerType()),
    ("external_ids", _s(("isrc", StringType()))),
    ("album", ALBUM),
    ("artists", ArrayType(ARTIST)),
)

CONTEXT = _s(
    ("type", StringType()),
    ("uri", StringType()),
    ("href", StringType()),
    ("external_urls", URLS),
)

PLAY_ITEM = _s(("played_at", StringType()), ("track", TRACK), ("context", CONTEXT))

PLAY_PAGES = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("pull_id", LongType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("request_cursor", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField(
            "body",
            _s(
                ("items", ArrayType(PLAY_ITEM)),
                ("cursors", _s(("before", StringType()), ("after", StringType()))),
                ("limit", IntegerType()),
                ("href", StringType()),
                ("error", ERROR),
            ),
            True,
        ),
    ]
)

PLAYLIST_RESOURCE = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("href", StringType()),
    ("uri", StringType()),
    ("external_urls", URLS),
    ("public", BooleanType()),
    ("collaborative", BooleanType()),
    ("description", StringType()),
    ("owner", _s(("id", StringType()), ("display_name", StringType()), ("type", StringType()))),
    ("images", ArrayType(IMAGE)),
    ("snapshot_id", StringType()),
    ("tracks", _s(("href", StringType()), ("total", IntegerType()))),
)

PLAYLIST_PAGES = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("pull_id", LongType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("request_offset", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField(
            "body",
            _s(
                ("items", ArrayType(PLAYLIST_RESOURCE)),
                ("total", IntegerType()),
                ("offset", IntegerType()),
                ("limit", IntegerType()),
                ("error", ERROR),
            ),
            True,
        ),
    ]
)

ENTRY = _s(
    ("added_at", StringType()),
    ("is_local", BooleanType()),
    ("added_by", _s(("id", StringType()))),
    ("track", TRACK),
)

ITEM_PAGES = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("pull_id", LongType(), True),
        StructField("playlist_id", StringType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("request_offset", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField(
            "body",
            _s(
                ("items", ArrayType(ENTRY)),
                ("total", IntegerType()),
                ("offset", IntegerType()),
                ("limit", IntegerType()),
                ("error", ERROR),
            ),
            True,
        ),
    ]
)

# Stored tables, columns in table order.
ARTIST_TABLE = _s(
    ("spotify_id", StringType()),
    ("api_url", StringType()),
    ("web_url", StringType()),
    ("name", StringType()),
)

ALBUM_TABLE = _s(
    ("spotify_id", StringType()),
    ("api_url", StringType()),
    ("web_url", StringType()),
    ("cover_url", StringType()),
    ("name", StringType()),
    ("release_date", StringType()),
    ("release_date_precision", StringType()),
    ("type", StringType()),
)

PLAYLIST_TABLE = _s(
    ("spotify_id", StringType()),
    ("api_url", StringType()),
    ("web_url", StringType()),
    ("cover_url", StringType()),
    ("name", StringType()),
    ("is_public", BooleanType()),
    ("owner_name", StringType()),
)

SONG_TABLE = _s(
    ("spotify_id", StringType()),
    ("api_url", StringType()),
    ("web_url", StringType()),
    ("name", StringType()),
    ("cover_url", StringType()),
    ("duration", LongType()),
    ("explicit", BooleanType()),
    ("isrc", StringType()),
    ("is_local", BooleanType()),
    ("popularity", IntegerType()),
    ("preview_url", StringType()),
    ("track_number", IntegerType()),
    ("album_id", StringType()),
    ("album_name", StringType()),
    ("artists_names", StringType()),
)

SONGBYARTIST_TABLE = _s(("song_id", StringType()), ("artist_id", StringType()))

SONGINPLAYLIST_TABLE = _s(
    ("song_id", StringType()),
    ("playlist_id", StringType()),
    ("added_at", TimestampType()),
)

LISTENING_TABLE = _s(
    ("user_id", StringType()),
    ("listening_id", LongType()),
    ("song_id", StringType()),
    ("played_at", TimestampType()),
    ("context", StringType()),
    ("album_id", StringType()),
    ("playlist_id", StringType()),
)

SEARCH_QUERIES_TABLE = _s(("query_id", LongType()), ("query", StringType()))

TABLES = {
    "play_pages": PLAY_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "item_pages": ITEM_PAGES,
    "artist": ARTIST_TABLE,
    "album": ALBUM_TABLE,
    "playlist": PLAYLIST_TABLE,
    "song": SONG_TABLE,
    "songbyartist": SONGBYARTIST_TABLE,
    "songinplaylist": SONGINPLAYLIST_TABLE,
    "listening": LISTENING_TABLE,
    "search_queries": SEARCH_QUERIES_TABLE,
}

STORED_TABLES = (
    "song",
    "album",
    "artist",
    "songbyartist",
    "playlist",
    "songinplaylist",
    "listening",
)
