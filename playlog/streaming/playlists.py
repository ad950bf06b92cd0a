"""Continuous playlist membership from landed listing and entry pages.

Listing pages and entry pages arrive as two streams, unioned into one
envelope so that a micro-batch sees both. A snapshot is applied once its
entry pages are complete and its pull's listing names it; until then its
pages wait in the ``pending`` state. Per playlist, the last applied
snapshot (pull id and song-id set) is kept as state: the next snapshot is
compared with it, and snapshots older than it are skipped. Each batch
writes its applied snapshots, additions, removals, the change feed and
the playlist versions of complete listings; membership at any time is
the stored rows with those additions and removals applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.operators import playlists as PL
from playlog.operators.normalize import playlist_row
from playlog.sources.pages import playlist_listing
from playlog.operators.merge import upsert
from playlog.sources.schemas import ITEM_PAGES, PLAYLIST_PAGES
from playlog.sources.status import listing_status
from playlog.streaming.common import EVERY, compact, page_stream, read_batch, read_batches, write_batch

ENVELOPE = (
    "feed string, user_id string, pull_id bigint, playlist_id string, page_no int, "
    "request_offset int, fetched_at timestamp, "
    f"list_body {PLAYLIST_PAGES['body'].dataType.simpleString()}, "
    f"item_body {ITEM_PAGES['body'].dataType.simpleString()}"
)
APPLIED = "playlist_id string, pull_id bigint"
LISTED = "pull_id bigint, playlist_id string, list_pos int, playlist_name string"
APPLIED_IDS = "playlist_id string, pull_id bigint, song_id string"
ADDITIONS = (
    "user_id string, pull_id bigint, playlist_id string, entry_pos int, song_id string, "
    "added_at timestamp"
)
REMOVALS = "user_id string, pull_id bigint, playlist_id string, song_id string"
VERSIONS = (
    "spotify_id string, api_url string, web_url string, cover_url string, name string, "
    "is_public boolean, owner_name string, pull_id bigint, list_pos int"
)


def envelope(list_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    lists = list_pages.select(
        F.lit("playlists").alias("feed"), "user_id", "pull_id",
        F.lit(None).cast("string").alias("playlist_id"), "page_no", "request_offset",
        "fetched_at", F.col("body").alias("list_body"),
        F.lit(None).cast(ITEM_PAGES["body"].dataType).alias("item_body"),
    )
    items = item_pages.select(
        F.lit("entries").alias("feed"), "user_id", "pull_id", "playlist_id", "page_no",
        "request_offset", "fetched_at",
        F.lit(None).cast(PLAYLIST_PAGES["body"].dataType).alias("list_body"),
        F.col("body").alias("item_body"),
    )
    return lists.unionByName(items)


def _split(env: DataFrame) -> tuple[DataFrame, DataFrame]:
    lists = env.where(F.col("feed") == "playlists").select(
        "user_id", "pull_id", "page_no", "request_offset", "fetched_at",
        F.col("list_body").alias("body"),
    )
    items = env.where(F.col("feed") == "entries").select(
        "user_id", "pull_id", "playlist_id", "page_no", "request_offset", "fetched_at",
        F.col("item_body").alias("body"),
    )
    return lists, items


class PlaylistApply:
    """The per-batch function of the playlist stream."""

    def __init__(self, spark: SparkSession, songinplaylist: DataFrame, state_dir: str):
        self.spark = spark
        self.stored = songinplaylist
        self.state_dir = state_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, state = self.spark, self.state_dir
        kept = {"applied": APPLIED, "applied_ids": APPLIED_IDS, "listed": LISTED}
        compact(spark, state, {name: _schema(spark, ddl) for name, ddl in kept.items()}, batch_id)
        env = batch.unionByName(read_batch(spark, state, "pending", _schema(spark, ENVELOPE), batch_id - 1))
        env = env.persist()
        lists, items = _split(env)

        applied_rows = read_batches(spark, state, "applied", _schema(spark, APPLIED), batch_id)
        last = applied_rows.groupBy("playlist_id").agg(F.max("pull_id").alias("pull_id"))
        applied_ids = read_batches(spark, state, "applied_ids", _schema(spark, APPLIED_IDS), batch_id)
        listed_now = PL.listed_playlists(lists)
        listed = (
            listed_now.unionByName(read_batches(spark, state, "listed", _schema(spark, LISTED), batch_id))
            .groupBy("pull_id", "playlist_id")
            .agg(F.min_by("playlist_name", "list_pos").alias("playlist_name"),
                 F.min("list_pos").alias("list_pos"))
        )
        d = PL.diff(lists, items, self.stored, applied=last, applied_ids=applied_ids, listed=listed)
        write_batch(listed_now, state, "listed", batch_id)

        done = d.snapshots.select("playlist_id", "pull_id")
        write_batch(done, state, "applied", batch_id)
        write_batch(PL.snapshot_ids(d), state, "applied_ids", batch_id)
        write_batch(PL.playlist_additions(d), state, "additions", batch_id)
        write_batch(PL.playlist_removals(d), state, "removals", batch_id)
        write_batch(PL.playlist_changes(d), state, "changes", batch_id)

        complete_lists = listing_status(lists).where("complete").select("pull_id")
        versions = (
            playlist_listing(lists)
            .join(complete_lists, "pull_id", "left_semi")
            .select(*playlist_row(F.col("playlist")), "pull_id", "list_pos")
        )
        write_batch(versions, state, "versions", batch_id)

        newest = last.unionByName(done).groupBy("playlist_id").agg(F.max("pull_id").alias("_last"))
        waiting = (
            env.where(F.col("feed") == "entries")
            .join(done, ["playlist_id", "pull_id"], "left_anti")
            .join(newest, "playlist_id", "left")
            .where(F.col("_last").isNull() | (F.col("pull_id") > F.col("_last")))
            .drop("_last")
        )
        open_lists = listing_status(lists).where("NOT complete").select("pull_id")
        kept_lists = env.where(F.col("feed") == "playlists").join(open_lists, "pull_id", "left_semi")
        write_batch(waiting.unionByName(kept_lists), state, "pending", batch_id)
        env.unpersist()


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def start(
    spark: SparkSession,
    tables_dir: str,
    songinplaylist: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the playlist stream over ``tables_dir``'s landed listing and entry pages."""
    source = envelope(
        page_stream(spark, tables_dir, "playlist_pages", max_files),
        page_stream(spark, tables_dir, "item_pages", max_files),
    )
    writer = source.writeStream.foreachBatch(PlaylistApply(spark, songinplaylist, state_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def membership(spark: SparkSession, songinplaylist: DataFrame, state_dir: str) -> DataFrame:
    """The songinplaylist table the stream has produced so far."""
    adds = read_batches(spark, state_dir, "additions", _schema(spark, ADDITIONS), EVERY)
    rems = read_batches(spark, state_dir, "removals", _schema(spark, REMOVALS), EVERY)
    return PL.sync_membership_from(songinplaylist, adds, rems)


def change_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every change the stream has applied so far."""
    ddl = (
        "pull_id bigint, playlist_id string, playlist_name string, change string, "
        "entry_pos int, song_id string, song_name string"
    )
    return read_batches(spark, state_dir, "changes", _schema(spark, ddl), EVERY)


def playlists(spark: SparkSession, playlist: DataFrame, state_dir: str) -> DataFrame:
    """The playlist table with every complete listing the stream has seen, latest wins."""
    versions = read_batches(spark, state_dir, "versions", _schema(spark, VERSIONS), EVERY)
    ordered = versions.withColumn("_order", F.struct("pull_id", "list_pos")).drop("pull_id", "list_pos")
    return upsert(playlist, ordered, "spotify_id", "_order")
