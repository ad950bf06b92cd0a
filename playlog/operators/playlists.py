"""Playlist membership from successive complete snapshots.

A snapshot is one playlist's entries in one pull, usable only when its
entry pages are complete and the pull's playlist list names it; a missing
page therefore never looks like a deletion. Per playlist, snapshots apply
in ``pull_id`` order. Applying a snapshot leaves exactly the snapshot's
song-id set, so the set a snapshot is compared with is simply the previous
snapshot's (or the stored rows', for the first one): every comparison is a
keyed anti-join, and all snapshots of all playlists are diffed at once.

* additions: entries whose song id was not in the previous set, every
  copy, with their own ``added_at``;
* removals: distinct previous ids that the snapshot no longer lists; all
  stored copies of the pair go.

The final membership keeps stored rows never removed, and added rows whose
song was not removed again by a later snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import parse_instant, song_key
from playlog.operators.merge import upsert
from playlog.operators.normalize import playlist_row
from playlog.sources.pages import entry_items, playlist_listing
from playlog.sources.checkpoints import cut_lineage
from playlog.sources.status import listing_status, snapshot_status


@dataclass
class Diff:
    snapshots: DataFrame
    entries: DataFrame
    additions: DataFrame
    removals: DataFrame


def listed_playlists(playlist_pages: DataFrame) -> DataFrame:
    """``pull_id, playlist_id, list_pos, playlist_name`` per listed playlist."""
    return (
        playlist_listing(playlist_pages)
        .where(F.col("playlist.id").isNotNull())
        .groupBy("pull_id", F.col("playlist.id").alias("playlist_id"))
        .agg(
            F.min("list_pos").alias("list_pos"),
            F.min_by("playlist.name", "list_pos").alias("playlist_name"),
        )
    )


def snapshots(
    playlist_pages: DataFrame, item_pages: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Complete, listed snapshots with the previous snapshot's pull id.

    ``listed`` (as :func:`listed_playlists`) replaces the listings found in
    ``playlist_pages`` when a caller keeps listings from earlier runs.
    """
    complete = snapshot_status(item_pages).where("complete").select(
        "user_id", "pull_id", "playlist_id"
    )
    if listed is None:
        listed = listed_playlists(playlist_pages)
    snaps = complete.join(listed, ["pull_id", "playlist_id"])
    w = Window.partitionBy("playlist_id").orderBy("pull_id")
    return snaps.withColumn("prev_pull_id", F.lag("pull_id").over(w))


def snapshot_entries(item_pages: DataFrame, snaps: DataFrame) -> DataFrame:
    """Entries of the given snapshots that have a song id."""
    items = entry_items(item_pages).join(
        snaps.select("pull_id", "playlist_id"), ["pull_id", "playlist_id"], "left_semi"
    )
    return items.select(
        "user_id",
        "pull_id",
        "playlist_id",
        "page_no",
        "item_pos",
        "entry_pos",
        song_key("track").alias("song_id"),
        parse_instant("added_at_text").alias("added_at"),
        F.col("track.name").alias("song_name"),
    ).where(F.col("song_id").isNotNull())


def diff(
    playlist_pages: DataFrame,
    item_pages: DataFrame,
    songinplaylist: DataFrame,
    applied: DataFrame | None = None,
    applied_ids: DataFrame | None = None,
    listed: DataFrame | None = None,
) -> Diff:
    """Additions and removals of every complete snapshot.

    ``applied`` (``playlist_id, pull_id``: the last snapshot already
    applied per playlist) and ``applied_ids`` (``playlist_id, pull_id,
    song_id`` of applied snapshots) let a caller continue from earlier
    runs: snapshots not newer than the applied one are skipped, and the
    first new snapshot is compared with the applied one instead of the
    stored rows. The snapshot list and the snapshot entries are each read
    several times, so they are checkpointed once.
    """
    snaps = snapshots(playlist_pages, item_pages, listed)
    if applied is not None:
        snaps = (
            snaps.drop("prev_pull_id")
            .join(applied.withColumnRenamed("pull_id", "_applied"), "playlist_id", "left")
            .where(F.col("_applied").isNull() | (F.col("pull_id") > F.col("_applied")))
            .drop("_applied")
        )
        w = Window.partitionBy("playlist_id").orderBy("pull_id")
        snaps = snaps.withColumn("prev_pull_id", F.lag("pull_id").over(w))
    snaps = cut_lineage(snaps)
    entries = cut_lineage(snapshot_entries(item_pages, snaps))
    ids = entries.select("pull_id", "playlist_id", "song_id").distinct()

    stored = (
        songinplaylist.where(F.col("song_id").isNotNull() & F.col("playlist_id").isNotNull())
        .select("playlist_id", "song_id")
        .distinct()
    )
    firsts = snaps.where(F.col("prev_pull_id").isNull()).select("pull_id", "playlist_id")
    if applied is not None:
        from_applied = (
            firsts.join(applied.withColumnRenamed("pull_id", "_applied"), "playlist_id")
            .join(
                applied_ids.withColumnRenamed("pull_id", "_applied"), ["playlist_id", "_applied"]
            )
            .select("pull_id", "playlist_id", "song_id")
        )
        firsts = firsts.join(applied.select("playlist_id"), "playlist_id", "left_anti")
    from_stored = firsts.join(stored, "playlist_id")
    from_prev = (
        snaps.where(F.col("prev_pull_id").isNotNull())
        .select("pull_id", "playlist_id", "prev_pull_id")
        .join(
            ids.withColumnRenamed("pull_id", "prev_pull_id"), ["playlist_id", "prev_pull_id"]
        )
        .select("pull_id", "playlist_id", "song_id")
    )
    previous = from_stored.unionByName(from_prev)
    if applied is not None:
        previous = previous.unionByName(from_applied)

    additions = entries.join(previous, ["pull_id", "playlist_id", "song_id"], "left_anti")
    removals = (
        previous.join(ids, ["pull_id", "playlist_id", "song_id"], "left_anti")
        .join(snaps.select("pull_id", "playlist_id", "user_id"), ["pull_id", "playlist_id"])
        .select("user_id", "pull_id", "playlist_id", "song_id")
    )
    return Diff(snapshots=snaps, entries=entries, additions=additions, removals=removals)


def added_tracks(item_pages: DataFrame, d: Diff) -> DataFrame:
    """The added entries with their ``track``, read from the pages again."""
    place = ["pull_id", "playlist_id", "page_no", "item_pos"]
    return entry_items(item_pages).join(d.additions.select(*place), place, "left_semi")


def snapshot_ids(d: Diff) -> DataFrame:
    """``playlist_id, pull_id, song_id``: the id set each applied snapshot leaves."""
    return d.entries.select("playlist_id", "pull_id", "song_id").distinct()


def sync_membership_from(songinplaylist: DataFrame, additions: DataFrame, removals: DataFrame):
    """Membership after additions and removals gathered over several runs."""
    last_removed = removals.groupBy("playlist_id", "song_id").agg(F.max("pull_id").alias("_removed"))
    pairs = removals.select("playlist_id", "song_id").distinct()
    kept = songinplaylist.join(pairs, ["playlist_id", "song_id"], "left_anti").select(
        "song_id", "playlist_id", "added_at"
    )
    surviving = (
        additions.join(last_removed, ["playlist_id", "song_id"], "left")
        .where(F.col("_removed").isNull() | (F.col("pull_id") > F.col("_removed")))
        .select("song_id", "playlist_id", "added_at")
    )
    return kept.unionByName(surviving)


def playlist_additions(d: Diff) -> DataFrame:
    return d.additions.select("user_id", "pull_id", "playlist_id", "entry_pos", "song_id", "added_at")


def playlist_removals(d: Diff) -> DataFrame:
    return d.removals


def playlist_changes(d: Diff) -> DataFrame:
    """Additions and removals as one change log with the playlist's name."""
    names = d.snapshots.select("pull_id", "playlist_id", "playlist_name")
    added = d.additions.select(
        "pull_id", "playlist_id", F.lit("added").alias("change"), "entry_pos", "song_id", "song_name"
    )
    deleted = d.removals.select(
        "pull_id",
        "playlist_id",
        F.lit("deleted").alias("change"),
        F.lit(None).cast("int").alias("entry_pos"),
        "song_id",
        F.lit(None).cast("string").alias("song_name"),
    )
    return added.unionByName(deleted).join(names, ["pull_id", "playlist_id"]).select(
        "pull_id", "playlist_id", "playlist_name", "change", "entry_pos", "song_id", "song_name"
    )


def playlist_timeline(songinplaylist: DataFrame, item_pages: DataFrame, d: Diff) -> DataFrame:
    """One row for every stretch during which a playlist held a song.

    A stretch begins with the stored rows (null ``from_pull_id``) or the snapshot that added the song, and ends
    with the snapshot that removed it, null while the song is still held. ``held_from`` and
    ``held_until`` say when these snapshots were fetched. Copies of a song count once.
    """
    pair = ["playlist_id", "song_id"]
    fetched = item_pages.groupBy("playlist_id", "pull_id").agg(F.min("fetched_at").alias("fetched_at"))
    added = d.additions.select(*pair, "pull_id", F.lit(True).alias("held")).distinct()
    changes = added.unionByName(d.removals.select(*pair, "pull_id", F.lit(False).alias("held")))
    stored = songinplaylist.where("playlist_id is not null and song_id is not null").select(*pair).distinct()
    events = changes.join(fetched, ["playlist_id", "pull_id"]).unionByName(
        stored.withColumn("held", F.lit(True)), allowMissingColumns=True
    )
    order = Window.partitionBy(*pair).orderBy(F.asc_nulls_first("pull_id"))
    return (
        events.withColumn("until_pull_id", F.lead("pull_id").over(order))
        .withColumn("held_until", F.lead("fetched_at").over(order))
        .where("held")
        .select(
            *pair, F.col("pull_id").alias("from_pull_id"), "until_pull_id", F.col("fetched_at").alias("held_from"), "held_until"
        )
    )


def delete_removed_entries(songinplaylist: DataFrame, d: Diff) -> DataFrame:
    """Stored rows minus every copy of each removed (playlist, song) pair."""
    pairs = d.removals.select("playlist_id", "song_id").distinct()
    return songinplaylist.join(pairs, ["playlist_id", "song_id"], "left_anti").select(
        "song_id", "playlist_id", "added_at"
    )


def sync_membership(songinplaylist: DataFrame, d: Diff) -> DataFrame:
    """The next songinplaylist table after applying every complete snapshot."""
    return sync_membership_from(songinplaylist, d.additions, d.removals)


def upsert_playlists(playlist: DataFrame, playlist_pages: DataFrame) -> DataFrame:
    """Stored playlists updated from complete listings, latest version wins."""
    complete = listing_status(playlist_pages).where("complete").select("pull_id")
    versions = (
        playlist_listing(playlist_pages)
        .join(complete, "pull_id", "left_semi")
        .select(*playlist_row(F.col("playlist")), F.struct("pull_id", "list_pos").alias("_order"))
    )
    return upsert(playlist, versions, "spotify_id", "_order")
