"""Entry points for jobs that fill gaps in the stored tables and mend them.

Each writes whole tables to ``out_dir`` and returns what it changed. Without ``out_dir``
the tables go to a new folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.expressions import day_text
from playlog.functions.sequence import day_chunk, positions
from playlog.operators import exports, repair, search_index
from playlog.operators.catalog import insert_new_songs
from playlog.operators.normalize import accepted_plays
from playlog.operators.plays import append_plays, as_listening, complete_play_pulls, number_plays, top_ids, unseen
from playlog.plans.sync import complete_tracks
from playlog.sources.checkpoints import cut_lineage, scratch_folder
from playlog.sources.days import add_to_days, has_days, read_days
from playlog.sources.tables import Store, write_table


def import_exported_plays(
    spark: SparkSession, tables_dir: str, export: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Add the plays of listeners' data exports that the history lacks.

    Returns the export rows that weren't stored, with the matching ``song_id`` or null. Rows with a song
    are added to ``listening`` under ids that continue each listener's; the others are written to
    ``unmatched_plays``. Stored plays never change, and a second import adds nothing.
    """
    s = Store(spark, tables_dir)
    out_dir = out_dir or scratch_folder(spark, "import-plays")
    names = exports.song_names(s.song, s.songbyartist, s.artist)
    missing = cut_lineage(exports.missing_plays(export, s.listening, names))
    matched = missing.where("song_id is not null").withColumn("day", day_chunk("end_time"))
    order = ["end_time", "song_id", "artist_name", "track_name", "ms_played"]
    placed = positions(matched, ["user_id"], order, "day", pos_col="place").join(top_ids(s.listening), "user_id", "left")
    added = placed.select(
        "user_id",
        (F.coalesce("top", F.lit(0)) + F.col("place")).alias("listening_id"),
        "song_id",
        F.col("end_time").alias("played_at"),
    )
    write_table(append_plays(s.listening, added), out_dir, "listening")
    write_table(missing.where("song_id is null").drop("song_id"), out_dir, "unmatched_plays")
    return missing


def repair_store(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pages_dir: str | None = None
) -> DataFrame:
    """Drop plays that were stored again and add links from songs to artists that landed tracks credit.

    Returns one row per correction: ``drop_play`` with ``user_id, listening_id, song_id`` or ``add_link``
    with ``song_id, artist_id``. Writes the mended ``listening``, ``songbyartist`` (each link
    once) and ``artist``. On those tables the job finds nothing more.
    """
    s, landed = Store(spark, tables_dir), Store(spark, pages_dir or tables_dir)
    out_dir = out_dir or scratch_folder(spark, "repair-store")
    again = cut_lineage(repair.repeated_plays(s.listening))
    credited = repair.credits(landed.play_pages, landed.item_pages)
    links = cut_lineage(repair.missing_links(credited, s.song, s.songbyartist))

    write_table(s.listening.join(again, ["user_id", "listening_id"], "left_anti").select(s.listening.columns), out_dir, "listening")
    write_table(s.songbyartist.unionByName(links).distinct(), out_dir, "songbyartist")
    write_table(repair.credited_artists(credited, links, s.artist), out_dir, "artist")
    text = F.lit(None).cast("string")
    drops = again.select(F.lit("drop_play").alias("correction"), "user_id", "listening_id", "song_id", text.alias("artist_id"))
    adds = links.select(
        F.lit("add_link").alias("correction"), text.alias("user_id"), F.lit(None).cast("bigint").alias("listening_id"), "song_id", "artist_id"
    )
    return drops.unionByName(adds)


def store_plays_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the play table laid out by day, and add landed plays to the days they were played on.

    The first run lays out the stored plays. Every run then adds the plays of complete pulls
    that the table lacks, under ids that continue each listener's; it compares them with their own days
    only. Returns ``day``, the plays ``stored`` before and those ``added``. See :mod:`playlog.sources.days`.
    """
    s = Store(spark, tables_dir)
    out_dir = out_dir or scratch_folder(spark, "plays-by-day")
    if not has_days(spark, out_dir):
        add_to_days(s.listening, out_dir)
    stored = cut_lineage(read_days(spark, out_dir).groupBy("day").agg(F.count(F.lit(1)).alias("stored")))
    items = cut_lineage(accepted_plays(s.play_pages, complete_play_pulls(s.play_pages)))
    days = [r.day for r in items.select(day_text("played_at").alias("day")).distinct().collect()]  # bounded by the calendar
    fresh = cut_lineage(unseen(items, read_days(spark, out_dir, days=days)))
    tops = top_ids(read_days(spark, out_dir).join(fresh.select("user_id").distinct(), "user_id", "left_semi"))
    new = cut_lineage(as_listening(number_plays(fresh, tops=tops)))
    if not new.isEmpty():
        add_to_days(new, out_dir)
    added = new.groupBy(day_text("played_at").alias("day")).agg(F.count(F.lit(1)).alias("added"))
    return stored.join(added, "day", "full").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored", "added")]
    )


def update_search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Bring the stored word index up to date with stored and newly landed songs, and return it.

    Songs that are indexed already are left alone. See :mod:`playlog.operators.search_index`.
    """
    s = Store(spark, tables_dir)
    index_dir = index_dir or scratch_folder(spark, "search-index")
    search_index.update(insert_new_songs(s.song, complete_tracks(s)), index_dir)
    return search_index.index_rows(spark, index_dir)
