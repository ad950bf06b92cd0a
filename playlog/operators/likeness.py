"""Listeners with the most similar taste, judged by the songs that both have played.

The likeness of two listeners is the number of songs that both played, divided by the number that
either played. It is exact, and every song counts; only the way to find pairs depends on the song:

* Songs with at most ``POPULAR`` listeners pair up their listeners in a join, so the number of
  pairs grows with the plays and not with the square of a hit's listeners.
* More popular songs stay a list per listener. The lists are compared only for pairs that could
  still be among a listener's best.
* Two listeners may share popular songs alone. That can't give more likeness than the share of such songs in
  a listener's taste, so only listeners whose best others are no better than that
  are compared with everyone, as matrix products of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.sequence import numbered
from playlog.sources.checkpoints import cut_lineage

#: Listeners from which on a song no longer pairs them up.
POPULAR = 100
#: Listeners in a block on either side, and songs compared at once.
BLOCK, OTHER_BLOCK, COLUMNS = 1024, 4096, 4096
#: Hits of a listener, on average, up to which blocks have that many listeners.
BLOCK_HITS = 512

FOUND = "user_id string, other_user_id string, shared_songs bigint, likeness double"

SIMILAR_LISTENERS_SQL = """
WITH own AS (SELECT DISTINCT user_id, song_id FROM listening WHERE song_id IS NOT NULL),
sizes AS (SELECT user_id, count(*) AS songs FROM own GROUP BY user_id),
shared AS (
    SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_songs
    FROM own a JOIN own b ON a.song_id = b.song_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
),
likened AS (
    SELECT s.*, s.shared_songs / (x.songs + y.songs - s.shared_songs)::DOUBLE AS likeness
    FROM shared s JOIN sizes x ON s.user_id = x.user_id JOIN sizes y ON s.other_user_id = y.user_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY likeness DESC, other_user_id)::INT AS rank FROM likened
)
SELECT user_id, rank, other_user_id, shared_songs, likeness FROM ranked WHERE rank <= 10
"""


def _likeness(shared: Column) -> Column:
    return shared / (F.col("songs") + F.col("other_songs") - shared)


def _of_other(tastes: DataFrame, *columns: str) -> DataFrame:
    return tastes.select(*(F.col(c).alias(f"other_{c}") for c in ("user_id", *columns)))


def _best(found: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(F.desc("likeness"), "other_user_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _people(blocks: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's listeners, how many songs and hits each has, and all their hits one after the other."""
    users, songs, hits = blocks[row].values.flatten()
    return users.to_numpy(zero_copy_only=False), songs.to_numpy(), hits.value_lengths().to_numpy(), hits.flatten().to_numpy()


def _shared_hits(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many hits each listener on the left has in common with each on the right.

    Either side is how many hits each listener has, and all hits one after the other.
    """
    songs = np.unique(left[1])
    both = np.zeros((len(left[0]), len(right[0])), dtype=np.float32)
    sides = []
    for counts, hits in (left, right):
        owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        column = np.minimum(np.searchsorted(songs, hits), len(songs) - 1).astype(np.int32)
        known = songs[column] == hits
        owner, column = owner[known], column[known]
        order = np.argsort(column, kind="stable")
        sides.append((len(counts), owner[order], column[order]))
    for first in range(0, len(songs), COLUMNS):
        held = []
        for size, owner, column in sides:
            at = slice(*np.searchsorted(column, [first, first + COLUMNS]))
            matrix = np.zeros((size, COLUMNS), dtype=np.float32)
            matrix[owner[at], column[at] - first] = 1
            held.append(matrix)
        both += held[0] @ held[1].T
    return both.astype(np.int64)


def alike_by_hits(some: DataFrame, everyone: DataFrame, n: int) -> DataFrame:
    """For each of ``some`` listeners the ``n`` best of each block of ``everyone``, by popular songs alone.

    Blocks are bounded in listeners and in hits, and their lists stay Arrow arrays, so a task needs
    no more memory when listeners or what they play grow in number.
    """

    def blocks(tastes: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        listeners, hits = tastes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_hits"), F.lit(0))).first()
        count = max(-(-listeners // size), -(-hits // (size * BLOCK_HITS)))
        rows = tastes.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(max(count, 1))).alias(f"{name}_block"))
        return rows.agg(F.sort_array(F.collect_list(F.struct("user_id", "songs", "hits"))).alias(name)), count

    left, _ = blocks(some, "listeners", BLOCK)
    right, count = blocks(everyone, "others", OTHER_BLOCK)
    spread = left.withColumn("others_block", F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                users, songs, *hits = _people(batch["listeners"], at)
                names, other_songs, *other_hits = _people(batch["others"], at)
                shared = _shared_hits(hits, other_hits)
                likeness = shared / (songs[:, None] + other_songs - shared)
                likeness[users[:, None] == names] = 0
                top = np.argsort(-likeness, axis=1, kind="stable")[:, :n]
                row = np.repeat(np.arange(len(users)), top.shape[1])
                column = top.ravel()
                kept = likeness[row, column] > 0
                row, column = row[kept], column[kept]
                found = [
                    pa.array(users[row], pa.string()),
                    pa.array(names[column], pa.string()),
                    pa.array(shared[row, column]),
                    pa.array(likeness[row, column]),
                ]
                yield pa.RecordBatch.from_arrays(found, ["user_id", "other_user_id", "shared_songs", "likeness"])

    return spread.join(right, "others_block").select("listeners", "others").mapInArrow(compare, FOUND)


def similar_listeners(listening: DataFrame, n: int = 10, popular: int = POPULAR) -> DataFrame:
    """``user_id, rank, other_user_id, shared_songs, likeness``: the ``n`` others most like each listener.

    Ties go to the lower id. Listeners without a common song never appear together. ``popular`` moves
    work between the ways to find pairs and never changes the result.
    """
    own = cut_lineage(listening.where("user_id is not null and song_id is not null").select("user_id", "song_id").distinct())
    fans = own.groupBy("song_id").agg(F.count(F.lit(1)).alias("fans"))
    hits = numbered(fans.where(F.col("fans") > popular).select("song_id"), "hit")
    marked = cut_lineage(own.join(hits, "song_id", "left"))
    tastes = cut_lineage(
        marked.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("songs"), F.collect_list("hit").alias("hits"))
        .withColumn("n_hits", F.size("hits"))
    )

    rare = marked.where("hit is null").select("user_id", "song_id")
    met = (
        rare.join(rare.withColumnRenamed("user_id", "other_user_id"), "song_id")
        .where("user_id <> other_user_id")
        .groupBy("user_id", "other_user_id")
        .agg(F.count(F.lit(1)).alias("rare"))
        .join(tastes.select("user_id", "songs", "n_hits"), "user_id")
        .join(_of_other(tastes, "songs", "n_hits"), "other_user_id")
    )
    least = _likeness(F.col("rare"))
    most = _likeness(F.col("rare") + F.least("n_hits", "other_n_hits"))
    ranked = Window.partitionBy("user_id").orderBy(F.desc("least"))
    all_met = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hopeful = (
        met.withColumn("least", least)
        .withColumn("enough", F.nth_value("least", n).over(all_met))
        .where(F.col("enough").isNull() | (most >= F.col("enough")))
    )
    shared = F.col("rare") + F.size(F.array_intersect("hits", "other_hits"))
    likened = (
        hopeful.join(tastes.select("user_id", "hits"), "user_id")
        .join(_of_other(tastes, "hits"), "other_user_id")
        .withColumn("shared_songs", shared)
        .withColumn("likeness", _likeness(F.col("shared_songs")))
    )
    near = cut_lineage(_best(likened, n).select("user_id", "rank", "other_user_id", "shared_songs", "likeness"))

    last = near.where(F.col("rank") == n).select("user_id", F.col("likeness").alias("enough"))
    with_hits = tastes.where("n_hits > 0")
    unsure = with_hits.join(last, "user_id", "left").where("enough is null or n_hits / songs >= enough")
    by_hits = alike_by_hits(cut_lineage(unsure), with_hits, n)
    found = near.drop("rank").unionByName(by_hits).groupBy("user_id", "other_user_id").agg(
        F.max("shared_songs").alias("shared_songs"), F.max("likeness").alias("likeness")
    )
    return _best(found, n).select("user_id", "rank", "other_user_id", "shared_songs", "likeness")
