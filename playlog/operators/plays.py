"""Bringing play histories up to date from recently-played pulls.

A pull returns the newest plays first. The default rule cuts each pull at
its *anchor*, the latest play time already known for the listener: the
pull adds the accepted plays that precede, in feed order, the first one
whose instant equals the anchor, or all of them when none does. A pull's
anchor is the latest play among the stored rows and the rows added by the
listener's earlier pulls, so anchors depend on earlier cuts.

That chain is solved without a per-listener loop. Each pull is reduced to
a small lookup: for every distinct play time in it, the latest time seen
before its first occurrence, plus the pull's overall latest time. Given
anchors for all pulls, one join tells what every pull adds, and the next
anchors are an exclusive running maximum per listener. Starting from the
guess "every pull adds everything", this fixed-point iteration is exact:
round k fixes at least the first k pulls of each listener, and in
practice it settles after one or two rounds. Each round works on one row
per pull and is materialised in the checkpoint folder, so the plan never
grows.

The idempotent rule (``new_plays_unseen``) needs no anchors: a play is new
when no stored row has the same listener, instant and song.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.sequence import positions, running_max
from playlog.operators.normalize import accepted_plays
from playlog.sources.checkpoints import cut_lineage, stored_once
from playlog.sources.status import cursor_pull_status

PLAY_COLUMNS = [
    "user_id", "pull_id", "page_no", "item_pos", "song_id", "played_at", "context",
    "album_id", "playlist_id",
]
LISTENING_COLUMNS = [
    "user_id", "listening_id", "song_id", "played_at", "context", "album_id", "playlist_id",
]
# Pulls per listener in one chunk of the exclusive running maximum.
PULL_CHUNK = 4096


def high_water_mark(listening: DataFrame, play_pages: DataFrame) -> DataFrame:
    """``user_id, anchor``: latest stored play per listener, NULL if none."""
    users = (
        listening.select("user_id").unionByName(play_pages.select("user_id")).distinct()
    )
    marks = listening.groupBy("user_id").agg(F.max("played_at").alias("anchor"))
    return users.join(marks, "user_id", "left")


def complete_play_pulls(play_pages: DataFrame) -> DataFrame:
    """``user_id, pull_id`` of the pulls whose cursor chain is whole."""
    return cursor_pull_status(play_pages).where("complete").select("user_id", "pull_id")


@dataclass
class Cut:
    """Result of cutting complete pulls at their anchors.

    ``pulls``: one row per complete pull with ``anchor``, ``matched`` and
    ``match_pos``; ``added``: the rows the pulls add; ``items``: every accepted
    item of complete pulls. None of them carries tracks: see :func:`added_tracks`.
    """

    pulls: DataFrame
    added: DataFrame
    items: DataFrame


def _pos():
    return F.struct(F.col("page_no"), F.col("item_pos"))


def stored_anchors(listening: DataFrame) -> DataFrame:
    """``user_id, stored``: the latest stored play of each listener with any."""
    return listening.groupBy("user_id").agg(F.max("played_at").alias("stored"))


def cut_at_anchor(play_pages: DataFrame, listening: DataFrame) -> Cut:
    """Cut every complete pull at its anchor, starting from the stored plays."""
    pulls = cut_lineage(complete_play_pulls(play_pages))
    return cut_pulls(pulls, accepted_plays(play_pages, pulls), stored_anchors(listening))


def _before_match(items: DataFrame, pulls: DataFrame) -> DataFrame:
    return (
        items.join(pulls.select("pull_id", "match_pos"), "pull_id")
        .where(F.col("match_pos").isNull() | (_pos() < F.col("match_pos")))
        .select(*items.columns)
    )


def added_tracks(play_pages: DataFrame, cut: Cut) -> DataFrame:
    """The rows the pulls add with their ``track``, read from the pages again."""
    return _before_match(accepted_plays(play_pages, keep_track=True), cut.pulls)


def cut_pulls(pulls: DataFrame, items: DataFrame, stored: DataFrame) -> Cut:
    """Cut ``pulls`` (``user_id, pull_id``) with these ``items`` at their anchors.

    ``stored`` (``user_id, stored``) has the anchor each listener starts from.
    """
    items = cut_lineage(items)
    timed = items.select("pull_id", "page_no", "item_pos", "played_at")

    before = Window.partitionBy("pull_id").orderBy("page_no", "item_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookup = (
        timed.withColumn("_before", F.max("played_at").over(before))
        .groupBy("pull_id", "played_at")
        .agg(F.min_by("_before", _pos()).alias("before_max"), F.min(_pos()).alias("match_pos"))
        .withColumnRenamed("played_at", "anchor")
    )
    latest = timed.groupBy("pull_id").agg(F.max("played_at").alias("latest"))
    table = (
        pulls.join(latest, "pull_id", "left")
        .join(stored, "user_id", "left")
        .withColumn("_chunk", F.floor(F.col("pull_id") / PULL_CHUNK))
    )

    def anchors_from(df: DataFrame, gain: str) -> DataFrame:
        df = running_max(df, ["user_id"], ["pull_id"], "_chunk", gain, "_earlier", exclusive=True)
        return df.withColumn("_next", F.greatest("stored", "_earlier")).drop("_earlier")

    current = cut_lineage(anchors_from(table, "latest").withColumnRenamed("_next", "anchor"))
    while True:  # ends after at most as many rounds as a listener has pulls
        looked = current.join(lookup, ["pull_id", "anchor"], "left")
        looked = looked.withColumn(
            "gain",
            F.when(F.col("match_pos").isNotNull(), F.col("before_max")).otherwise(F.col("latest")),
        )
        nxt = anchors_from(looked, "gain")
        changed = nxt.where(~F.col("anchor").eqNullSafe(F.col("_next"))).limit(1).count()
        if changed == 0:
            current = looked
            break
        current = cut_lineage(
            nxt.drop("anchor", "gain", "before_max", "match_pos").withColumnRenamed("_next", "anchor")
        )

    pulls_out = stored_once(
        current.select(
            "user_id",
            "pull_id",
            "anchor",
            F.col("match_pos").isNotNull().alias("matched"),
            "match_pos",
        )
    )
    return Cut(pulls=pulls_out, added=_before_match(items, pulls_out), items=items)


def new_plays(play_pages: DataFrame, listening: DataFrame) -> DataFrame:
    """Rows each complete pull adds under the anchor rule."""
    return cut_at_anchor(play_pages, listening).added.select(*PLAY_COLUMNS)


def top_ids(listening: DataFrame) -> DataFrame:
    """``user_id, top``: each listener's highest stored listening id."""
    return listening.groupBy("user_id").agg(F.max("listening_id").alias("top"))


def number_plays(
    added: DataFrame, listening: DataFrame | None = None, tops: DataFrame | None = None
) -> DataFrame:
    """Continue each listener's ``listening_id`` over the added rows.

    Ids follow (pull_id, page_no, item_pos), so within a pull the newest
    play gets the lowest id. Positions are computed per (listener, pull)
    chunk, so one listener's many pulls never sort in one task. The
    starting ids come from ``listening``, or from ``tops`` (``user_id,
    top``) when a caller keeps them itself, as the play stream does.
    """
    source = tops if tops is not None else top_ids(listening)
    top = source.select("user_id", F.col("top").alias("_top"))
    ranked = positions(
        added.withColumn("_chunk", F.col("pull_id")),
        ["user_id"],
        ["pull_id", "page_no", "item_pos"],
        "_chunk",
        pos_col="_rank",
    ).drop("_chunk")
    return ranked.join(top, "user_id", "left").withColumn(
        "listening_id", (F.coalesce("_top", F.lit(0)) + F.col("_rank")).cast("bigint")
    ).drop("_top", "_rank")


def pull_report(cut: Cut) -> DataFrame:
    """Per complete pull: matched, rows added, newest play and the hole."""
    first = cut.items.groupBy("pull_id").agg(F.min_by("played_at", _pos()).alias("newest_played_at"))
    added = cut.added.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("added"), F.max_by("played_at", _pos()).alias("_last")
    )
    hole = ~F.col("matched")
    return (
        cut.pulls.join(first, "pull_id", "left")
        .join(added, "pull_id", "left")
        .select(
            "user_id",
            "pull_id",
            "matched",
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            "newest_played_at",
            hole.alias("hole"),
            F.when(hole, F.col("anchor")).alias("hole_from"),
            F.when(hole, F.col("_last")).alias("hole_to"),
        )
    )


def unseen(items: DataFrame, listening: DataFrame) -> DataFrame:
    """Accepted plays (``accepted_plays`` rows, extra columns kept) not stored yet.

    Equality is on (listener, instant, song); among equal landed plays the
    first in (pull_id, page_no, item_pos) is kept. The stored side is first
    narrowed to the listener-days the plays touch, so the anti-join reads a
    slice of the history rather than all of it (and, when the history is
    stored partitioned by day, only that slice's files).
    """
    items = items.withColumn("_day", F.to_date("played_at"))
    touched = items.select("user_id", "_day").distinct()
    near = (
        listening.select("user_id", "played_at", "song_id")
        .withColumn("_day", F.to_date("played_at"))
        .join(touched, ["user_id", "_day"], "left_semi")
    )
    fresh = items.join(near, ["user_id", "_day", "played_at", "song_id"], "left_anti")
    w = Window.partitionBy("user_id", "played_at", "song_id").orderBy("pull_id", "page_no", "item_pos")
    return fresh.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "_day")


def new_plays_unseen(play_pages: DataFrame, listening: DataFrame) -> DataFrame:
    """Accepted plays of complete pulls that no stored row already holds."""
    items = accepted_plays(play_pages, complete_play_pulls(play_pages))
    return unseen(items, listening).select(*PLAY_COLUMNS)


def as_listening(numbered: DataFrame) -> DataFrame:
    return numbered.select(*LISTENING_COLUMNS)


def append_plays(listening: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored rows plus ``rows`` by column name; missing columns are NULL."""
    return listening.unionByName(
        rows.select(*[c for c in rows.columns if c in LISTENING_COLUMNS]),
        allowMissingColumns=True,
    ).select(*LISTENING_COLUMNS)


def sync_listenings(play_pages: DataFrame, listening: DataFrame) -> tuple[DataFrame, Cut]:
    """The next listening table under the anchor rule, and the cut behind it."""
    cut = cut_at_anchor(play_pages, listening)
    numbered = number_plays(cut.added, listening)
    return append_plays(listening, as_listening(numbered)), cut
