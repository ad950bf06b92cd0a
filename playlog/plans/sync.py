"""Entry points for the sync jobs.

The ``fn(spark, tables_dir) -> DataFrame`` functions each return one
result of a sync over the landed pages and stored tables of a folder,
without writing anything. :func:`run_sync` is the job a scheduler runs:
it computes the next version of every table and writes them, with the
change log, the pull report and the rejected items, to an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import catalog as C
from playlog.operators import normalize as N
from playlog.operators import playlists as PL
from playlog.operators import plays as Y
from playlog.sources import pages as P
from playlog.sources.checkpoints import cut_lineage, scratch_folder
from playlog.sources.status import offset_pull_status
from playlog.sources.tables import Store, append_table, read_table, write_table


# Playlists


def _diff(s: Store) -> PL.Diff:
    return PL.diff(s.playlist_pages, s.item_pages, s.songinplaylist)


def playlist_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries each complete snapshot adds."""
    return PL.playlist_additions(_diff(Store(spark, tables_dir)))


def playlist_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs each complete snapshot no longer lists."""
    return PL.playlist_removals(_diff(Store(spark, tables_dir)))


def playlist_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additions and removals as one change log."""
    return PL.playlist_changes(_diff(Store(spark, tables_dir)))


def playlist_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each playlist held each of its songs."""
    s = Store(spark, tables_dir)
    return PL.playlist_timeline(s.songinplaylist, s.item_pages, _diff(s))


def delete_removed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries minus every removed (playlist, song) pair."""
    s = Store(spark, tables_dir)
    return PL.delete_removed_entries(s.songinplaylist, _diff(s))


def sync_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next songinplaylist table."""
    s = Store(spark, tables_dir)
    return PL.sync_membership(s.songinplaylist, _diff(s))


def upsert_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next playlist table, latest listed version winning."""
    s = Store(spark, tables_dir)
    return PL.upsert_playlists(s.playlist, s.playlist_pages)


# Plays


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's latest stored play time."""
    s = Store(spark, tables_dir)
    return Y.high_water_mark(s.listening, s.play_pages)


def new_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each complete play pull adds under the anchor rule."""
    s = Store(spark, tables_dir)
    return Y.new_plays(s.play_pages, s.listening)


def new_plays_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted plays of complete pulls that are not stored yet."""
    s = Store(spark, tables_dir)
    return Y.new_plays_unseen(s.play_pages, s.listening)


def number_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added plays with their new listening ids."""
    s = Store(spark, tables_dir)
    added = Y.cut_at_anchor(s.play_pages, s.listening).added
    return Y.number_plays(added, s.listening).select(
        "user_id", "listening_id", "pull_id", "page_no", "item_pos", "song_id", "played_at"
    )


def pull_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete play pull: matched, added and the hole."""
    s = Store(spark, tables_dir)
    return Y.pull_report(Y.cut_at_anchor(s.play_pages, s.listening))


def append_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every accepted play of complete pulls to the play table, no dedup.

    The rows become new part files of the ``listening`` folder in ``out_dir``, and
    the result is that table. Without ``out_dir`` they go to a new folder under
    the checkpoint root, and the result is the stored rows plus those.
    """
    s = Store(spark, tables_dir)
    rows = N.accepted_plays(s.play_pages, Y.complete_play_pulls(s.play_pages))
    folder = out_dir or scratch_folder(spark, "append-rows")
    append_table(rows, folder, "listening")
    table = read_table(spark, folder, "listening")
    return table if out_dir else s.listening.unionByName(table)


def sync_listenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next listening table under the anchor rule."""
    s = Store(spark, tables_dir)
    return Y.sync_listenings(s.play_pages, s.listening)[0]


# Catalogue


def _landed(s: Store) -> DataFrame:
    return N.landed_tracks(s.play_pages, s.item_pages, s.playlist_pages)


def link_song_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links for new songs, every credited artist of the first version."""
    s = Store(spark, tables_dir)
    return C.link_song_artists(_landed(s), s.song)


def link_song_artists_first_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links in compatibility mode: each new artist to its first new song."""
    s = Store(spark, tables_dir)
    return C.link_song_artists_first_song(_landed(s), s.song, s.artist)


def complete_tracks(s: Store) -> DataFrame:
    """Tracks of complete play pulls and complete playlist snapshots."""
    plays = P.play_items(s.play_pages).join(
        Y.complete_play_pulls(s.play_pages).select("pull_id"), "pull_id", "left_semi"
    )
    done = (
        offset_pull_status(s.playlist_pages, s.item_pages)
        .where((F.col("feed") == "entries") & F.col("complete"))
        .select("pull_id", "playlist_id")
    )
    entries = P.entry_items(s.item_pages).join(done, ["pull_id", "playlist_id"], "left_semi")
    return cut_lineage(
        N.landed_tracks(s.play_pages, s.item_pages, s.playlist_pages, plays=plays, entries=entries)
    )


def insert_new_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song table with the first version of each new song, flagged."""
    s = Store(spark, tables_dir)
    return C.insert_new_songs(s.song, complete_tracks(s))


def ingest_catalog(spark: SparkSession, tables_dir: str, links: str = "all") -> DataFrame:
    """Every row of the catalogue tables after ingesting complete pulls."""
    s = Store(spark, tables_dir)
    cat = C.ingest_catalog(complete_tracks(s), s.song, s.album, s.artist, s.songbyartist, links)
    return C.catalog_rows(cat)


def changed_tracks(s: Store, diff: PL.Diff, cut: Y.Cut) -> DataFrame:
    """Tracks of added playlist entries and added plays, in feed order."""
    return cut_lineage(
        N.landed_tracks(
            s.play_pages,
            s.item_pages,
            s.playlist_pages,
            plays=Y.added_tracks(s.play_pages, cut),
            entries=PL.added_tracks(s.item_pages, diff),
        )
    )


def sync_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The song table after syncing playlists, then plays, over the same pulls."""
    s = Store(spark, tables_dir)
    diff = _diff(s)
    cut = Y.cut_at_anchor(s.play_pages, s.listening)
    tracks = changed_tracks(s, diff, cut)
    return C.insert_new_songs(s.song, tracks).drop("is_new")


def run_sync(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    what: str = "all",
    links: str = "all",
    pages_dir: str | None = None,
) -> dict[str, str]:
    """Sync ``what`` ('playlists', 'listenings' or 'all') and write every table.

    Playlists are synced before plays within a pull, so when both carry a
    new song the playlist entry's version is stored. Dimensions are written
    before facts. Stored tables that ``what`` leaves alone are carried over, so
    ``out_dir`` can be the next run's ``tables_dir``, with ``pages_dir`` naming the
    folder of the landed pages. Returns the written paths by table name.
    """
    if what not in ("playlists", "listenings", "all"):
        raise ValueError(f"what must be 'playlists', 'listenings' or 'all', not {what!r}")
    s, landed = Store(spark, tables_dir), Store(spark, pages_dir or tables_dir)
    outputs = {name: getattr(s, name) for name in ("playlist", "songinplaylist", "listening")}
    plays = P.play_items(landed.play_pages).limit(0)
    entries = P.entry_items(landed.item_pages).limit(0)
    if what in ("playlists", "all"):
        diff = PL.diff(landed.playlist_pages, landed.item_pages, s.songinplaylist)
        entries = PL.added_tracks(landed.item_pages, diff)
        outputs["playlist"] = PL.upsert_playlists(s.playlist, landed.playlist_pages)
        outputs["songinplaylist"] = PL.sync_membership(s.songinplaylist, diff)
        outputs["playlist_changes"] = PL.playlist_changes(diff)
    if what in ("listenings", "all"):
        listening, cut = Y.sync_listenings(landed.play_pages, s.listening)
        plays = Y.added_tracks(landed.play_pages, cut)
        outputs["listening"] = listening
        outputs["pull_report"] = Y.pull_report(cut)
    tracks = cut_lineage(
        N.landed_tracks(
            landed.play_pages, landed.item_pages, landed.playlist_pages, plays=plays, entries=entries
        )
    )
    cat = C.ingest_catalog(tracks, s.song, s.album, s.artist, s.songbyartist, links)
    outputs["rejected"] = N.reject_bad_records(landed.play_pages, landed.item_pages)

    order = ["song", "album", "artist", "songbyartist", "playlist", "songinplaylist",
             "listening", "playlist_changes", "pull_report", "rejected"]
    catalog = {"song": cat.song, "album": cat.album, "artist": cat.artist,
               "songbyartist": cat.songbyartist}
    written = {}
    for name in order:
        df = catalog.get(name, outputs.get(name))
        if df is None:
            continue
        if "is_new" in df.columns:
            df = df.drop("is_new")
        written[name] = write_table(df, out_dir, name)
    return written
