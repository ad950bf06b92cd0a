"""Was a pull read completely?

A sync must never act on a partly read pull: a lost page of a playlist
snapshot would look like deleted entries, and a broken cursor chain would
look like a hole in the history. These jobs decide completeness per pull
from the landed pages alone, with one small aggregation per pull (pages
per pull are few, bounded by the page limits of the service).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.pages import (
    PLAY_PAGE_KEY,
    dedupe_pages,
    playlist_listing,
)


def _item_count() -> F.Column:
    return F.coalesce(F.when(F.col("body.items").isNotNull(), F.size("body.items")), F.lit(0))


def _is_error() -> F.Column:
    return F.col("body.error").isNotNull() | F.col("body.items").isNull()


def cursor_pull_status(play_pages: DataFrame) -> DataFrame:
    """Per recently-played pull: pages, items and whether the chain is whole.

    Complete means pages 0..n-1 without a gap, no error page, each later
    page's ``request_cursor`` equal to the previous page's
    ``cursors.before``, and a NULL cursor on the last page only.
    """
    pages = dedupe_pages(
        play_pages,
        PLAY_PAGE_KEY,
        "user_id",
        "request_cursor",
        F.col("body.cursors.before").alias("before"),
        (F.col("body.cursors").isNull() | F.col("body.cursors.before").isNull()).alias("ended"),
        _is_error().alias("bad"),
        _item_count().alias("n_items"),
    )
    w = Window.partitionBy("pull_id").orderBy("page_no")
    pages = pages.withColumn("_prev_before", F.lag("before").over(w)).withColumn(
        "_prev_page", F.lag("page_no").over(w)
    )
    linked = (F.col("page_no") == 0) | (
        (F.col("_prev_page") == F.col("page_no") - 1)
        & F.coalesce(F.col("request_cursor") == F.col("_prev_before"), F.lit(False))
    )
    agg = pages.groupBy("pull_id").agg(
        F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_items").cast("int").alias("items"),
        F.min("page_no").alias("_min"),
        F.max("page_no").alias("_max"),
        F.bool_and(~F.col("bad")).alias("_clean"),
        F.bool_and(linked).alias("_linked"),
        F.max_by("ended", "page_no").alias("_last_ended"),
        F.sum(F.when(F.col("ended"), 1).otherwise(0)).alias("_n_ended"),
    )
    complete = (
        (F.col("_min") == 0)
        & (F.col("_max") == F.col("pages") - 1)
        & F.col("_clean")
        & F.col("_linked")
        & F.col("_last_ended")
        & (F.col("_n_ended") == 1)
    )
    return agg.select(
        "user_id", "pull_id", "pages", "items", F.coalesce(complete, F.lit(False)).alias("complete")
    )


def _offset_status(pages: DataFrame, keys: list[str]) -> DataFrame:
    facts = dedupe_pages(
        pages,
        [*keys, "page_no"],
        "user_id",
        _item_count().alias("n_items"),
        F.when(F.col("body.error").isNull(), F.col("body.total")).alias("page_total"),
        _is_error().alias("bad"),
    )
    agg = facts.groupBy(*keys).agg(
        F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_items").cast("int").alias("retrieved"),
        F.max_by("page_total", "page_no").alias("total"),
        F.min("page_no").alias("_min"),
        F.max("page_no").alias("_max"),
        F.bool_and(~F.col("bad")).alias("_clean"),
    )
    complete = (
        (F.col("_min") == 0)
        & (F.col("_max") == F.col("pages") - 1)
        & F.col("_clean")
        & (F.col("retrieved") == F.col("total"))
    )
    return agg.withColumn("complete", F.coalesce(complete, F.lit(False))).drop(
        "_min", "_max", "_clean"
    )


def listing_status(playlist_pages: DataFrame) -> DataFrame:
    """Completeness of each pull's playlist list (one row per pull)."""
    lists = _offset_status(playlist_pages, ["pull_id"])
    return lists.select(
        F.lit("playlists").alias("feed"),
        "user_id",
        "pull_id",
        F.lit(None).cast("string").alias("playlist_id"),
        "pages",
        "retrieved",
        "total",
        "complete",
    )


def snapshot_status(item_pages: DataFrame) -> DataFrame:
    """Completeness of each (pull, playlist) that has entry pages."""
    return _offset_status(item_pages, ["pull_id", "playlist_id"])


def offset_pull_status(playlist_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Completeness of each playlist listing and each playlist snapshot.

    Rows with ``feed = 'playlists'`` cover a pull's playlist list (its
    ``playlist_id`` is NULL); rows with ``feed = 'entries'`` cover one
    playlist's entries in one pull, for every playlist listed in that pull
    or having entry pages in it. A listed playlist without entry pages is
    incomplete.
    """
    lists = listing_status(playlist_pages)
    entries = snapshot_status(item_pages)
    listed = (
        playlist_listing(playlist_pages)
        .select("pull_id", F.col("playlist.id").alias("playlist_id"), F.col("user_id").alias("_lister"))
        .where(F.col("playlist_id").isNotNull())
        .dropDuplicates(["pull_id", "playlist_id"])
    )
    entries = entries.join(listed, ["pull_id", "playlist_id"], "full_outer").select(
        F.lit("entries").alias("feed"),
        F.coalesce("user_id", "_lister").alias("user_id"),
        "pull_id",
        "playlist_id",
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("retrieved", F.lit(0)).alias("retrieved"),
        "total",
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )
    return lists.unionByName(entries)
