"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instants as the service writes them: date, 'T', time, optional fraction,
# optional 'Z'. Anything else (offsets, blanks, other layouts) is unreadable.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

# The characters Python's str.split() treats as whitespace, as a regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def col_or(c):
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Read ISO text as a UTC instant; NULL when missing or unreadable.

    The text is validated against :data:`INSTANT_PATTERN` first and then
    given an explicit 'Z', so the result never depends on the session zone.
    Impossible dates such as February 30 read as NULL.
    """
    t = col_or(text)
    utc_text = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(INSTANT_PATTERN), utc_text.try_cast("timestamp"))


def epoch_seconds(ts) -> Column:
    """Whole UTC epoch seconds, truncated (a .881 fraction is dropped)."""
    return F.unix_seconds(col_or(ts))


def credit(artists) -> Column:
    """Artist names sorted by code point, duplicates kept, joined with ', '.

    A NULL name is written 'None'; an empty list gives ''.
    """
    names = F.transform(col_or(artists), lambda a: F.coalesce(a["name"], F.lit("None")))
    return F.array_join(F.array_sort(names), ", ")


def local_track_id(track) -> Column:
    """Stable key for a local track: 'local:' + SHA-256 of 'name:credit:None'.

    The duration slot is always the text 'None', so versions of a local
    track that differ only in duration share one key.
    """
    t = col_or(track)
    text = F.concat_ws(
        ":",
        F.coalesce(t["name"], F.lit("None")),
        credit(t["artists"]),
        F.lit("None"),
    )
    return F.concat(F.lit("local:"), F.sha2(text, 256))


def is_keyable_local(track) -> Column:
    t = col_or(track)
    return t["id"].isNull() & F.coalesce(t["is_local"], F.lit(False))


def song_key(track) -> Column:
    """Track id, or the local key for a local track without id, else NULL."""
    t = col_or(track)
    return F.when(t["id"].isNotNull(), t["id"]).when(is_keyable_local(t), local_track_id(t))


def first_image_url(images) -> Column:
    """URL of the first image, NULL when the list is NULL or empty."""
    return F.try_element_at(col_or(images), F.lit(1))["url"]


def context_part(uri) -> Column:
    """Third ':'-separated part of a context URI; NULL if absent or too short."""
    return F.try_element_at(F.split(col_or(uri), ":"), F.lit(3))


def words_of(text) -> Column:
    """Lowercase then split on whitespace, dropping empty pieces."""
    pieces = F.split(F.lower(col_or(text)), WHITESPACE_CLASS + "+")
    return F.filter(pieces, lambda w: w != "")


def space_tokens(text) -> Column:
    """Lowercase then split on the space character only, dropping empty pieces."""
    return F.filter(F.split(F.lower(col_or(text)), " "), lambda w: w != "")


def day_text(ts) -> Column:
    """UTC day as 'yyyy-MM-dd' (session zone must be UTC)."""
    return F.date_format(col_or(ts), "yyyy-MM-dd")


def hour_text(ts) -> Column:
    """Two-digit UTC hour of day (session zone must be UTC)."""
    return F.date_format(col_or(ts), "HH")


def decade_of(release_date) -> Column:
    """First three characters of a release date followed by '0'."""
    return F.concat(F.substring(col_or(release_date), 1, 3), F.lit("0"))
