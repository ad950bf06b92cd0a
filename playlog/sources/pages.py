"""Flattening landed API pages into one row per item.

A fetcher lands one row per fetched page. Pages can land twice (sometimes
with different content), so each page key keeps exactly one copy: the
earliest ``fetched_at``, then the copy with more usable items (items with a
track), then the lower hash of the body, which makes the choice
deterministic whatever the file or partition order. Exact copies are
interchangeable, so any one of them is kept. The earliest copy is also the
one a stream has already processed when another lands. Error pages and
pages with NULL ``items`` contribute no items.

Positions are carried from the scan (``page_no``, ``item_pos``, the list
position of a playlist) because every later "first" and "last" rule is
defined by feed order, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import parse_instant
from playlog.sources.checkpoints import stored_once

PLAY_PAGE_KEY = ("pull_id", "page_no")
PLAYLIST_PAGE_KEY = ("pull_id", "page_no")
ITEM_PAGE_KEY = ("pull_id", "playlist_id", "page_no")


def _usable_items(pages: DataFrame) -> F.Column:
    element = pages.schema["body"].dataType["items"].dataType.elementType
    if "track" in element.fieldNames():
        kept = F.array_compact(F.col("body.items.track"))
    else:
        kept = F.array_compact(F.col("body.items"))
    return F.coalesce(F.size(kept), F.lit(0))


def page_rank(pages: DataFrame) -> F.Column:
    """Orders the copies of a page; the least one counts."""
    return F.struct(
        F.col("fetched_at").alias("fetched"),
        (-_usable_items(pages)).alias("missing"),
        F.xxhash64("body").alias("hash"),
    )


def dedupe_pages(pages: DataFrame, keys: Sequence[str], *columns) -> DataFrame:
    """Keep one copy per page key: earliest fetch, most usable items, lower hash.

    Duplicates are rare, so the page keys that occur more than once are
    found first from the key columns alone (a narrow scan and a small
    aggregate) and written once, so that Spark knows how few they are and
    joins them without moving the pages. Pages with a unique key pass
    straight through; only pages whose key repeats are ranked.

    With ``columns`` (names or Columns), only the keys and those columns
    are kept. Such narrow rows are cheap to move, so then every copy is
    ranked by one window over the page key, without the repeated-key pass.
    """
    keys = list(keys)
    keep = [F.col(k) for k in keys] + (
        [F.col(c) if isinstance(c, str) else c for c in columns]
        if columns
        else [F.col(c) for c in pages.columns if c not in keys]
    )
    order = [F.asc("_fetched"), F.desc("_usable"), F.asc("_hash")]
    if columns:
        ranked = pages.select(
            *keep,
            F.col("fetched_at").alias("_fetched"),
            _usable_items(pages).alias("_usable"),
            F.xxhash64("body").alias("_hash"),
        )
        w = Window.partitionBy(*keys).orderBy(*order)
        return (
            ranked.withColumn("_copy", F.row_number().over(w))
            .where("_copy = 1")
            .drop("_copy", "_fetched", "_usable", "_hash")
        )
    repeated = stored_once(
        pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    )
    flagged = pages.join(repeated, keys, "left")
    single = flagged.where(F.col("_copies").isNull()).select(*keep)
    ranked = flagged.where(F.col("_copies").isNotNull()).select(
        *keep,
        F.col("fetched_at").alias("_fetched"),
        _usable_items(pages).alias("_usable"),
        F.xxhash64("body").alias("_hash"),
    )
    w = Window.partitionBy(*keys).orderBy(*order)
    chosen = (
        ranked.withColumn("_copy", F.row_number().over(w))
        .where("_copy = 1")
        .drop("_copy", "_fetched", "_usable", "_hash")
    )
    return single.unionByName(chosen)


def _usable(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("body.error").isNull() & F.col("body.items").isNotNull())


def play_items(play_pages: DataFrame) -> DataFrame:
    """One row per recently-played item with its nested track and context.

    Columns: ``user_id, pull_id, page_no, item_pos, played_at_text, track,
    context``.
    """
    pages = _usable(dedupe_pages(play_pages, PLAY_PAGE_KEY))
    return pages.select(
        "user_id", "pull_id", "page_no", F.posexplode("body.items").alias("item_pos", "item")
    ).select(
        "user_id",
        "pull_id",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.played_at").alias("played_at_text"),
        F.col("item.track").alias("track"),
        F.col("item.context").alias("context"),
    )


def scan_plays(play_pages: DataFrame) -> DataFrame:
    """Flat view of every landed play item, complete pulls or not."""
    return play_items(play_pages).select(
        "user_id",
        "pull_id",
        "page_no",
        "item_pos",
        "played_at_text",
        parse_instant("played_at_text").alias("played_at"),
        F.col("track.id").alias("track_id"),
        F.col("track.name").alias("track_name"),
        F.col("track.is_local").alias("is_local"),
        F.col("context.type").alias("context_type"),
        F.col("context.uri").alias("context_uri"),
    )


def playlist_listing(playlist_pages: DataFrame) -> DataFrame:
    """One row per listed playlist with its nested resource.

    Columns: ``user_id, pull_id, page_no, list_pos, playlist``.
    """
    pages = _usable(dedupe_pages(playlist_pages, PLAYLIST_PAGE_KEY))
    return pages.select(
        "user_id",
        "pull_id",
        "page_no",
        "request_offset",
        F.posexplode("body.items").alias("pos", "playlist"),
    ).select(
        "user_id",
        "pull_id",
        "page_no",
        (F.col("request_offset") + F.col("pos")).cast("int").alias("list_pos"),
        "playlist",
    )


def scan_playlists(playlist_pages: DataFrame) -> DataFrame:
    """Flat view of every listed playlist, in listing order."""
    return playlist_listing(playlist_pages).select(
        "user_id",
        "pull_id",
        "list_pos",
        F.col("playlist.id").alias("playlist_id"),
        F.col("playlist.name").alias("name"),
        F.col("playlist.public").alias("is_public"),
        F.col("playlist.owner.display_name").alias("owner_name"),
        F.col("playlist.snapshot_id").alias("snapshot_id"),
        F.col("playlist.tracks.total").alias("tracks_total"),
    )


def entry_items(item_pages: DataFrame) -> DataFrame:
    """One row per playlist entry with its nested track.

    Columns: ``user_id, pull_id, playlist_id, page_no, item_pos, entry_pos,
    added_at_text, track``.
    """
    pages = _usable(dedupe_pages(item_pages, ITEM_PAGE_KEY))
    return pages.select(
        "user_id",
        "pull_id",
        "playlist_id",
        "page_no",
        "request_offset",
        F.posexplode("body.items").alias("item_pos", "item"),
    ).select(
        "user_id",
        "pull_id",
        "playlist_id",
        "page_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        (F.col("request_offset") + F.col("item_pos")).cast("int").alias("entry_pos"),
        F.col("item.added_at").alias("added_at_text"),
        F.col("item.track").alias("track"),
    )


def scan_playlist_items(item_pages: DataFrame) -> DataFrame:
    """Flat view of every landed playlist entry."""
    return entry_items(item_pages).select(
        "user_id",
        "pull_id",
        "playlist_id",
        "entry_pos",
        parse_instant("added_at_text").alias("added_at"),
        F.col("track.id").alias("track_id"),
        F.col("track.name").alias("track_name"),
        F.col("track.is_local").alias("track_is_local"),
    )
