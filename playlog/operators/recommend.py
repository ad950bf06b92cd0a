"""Songs that a listener may like, learned from what all listeners play.

Implicit-feedback factorisation turns who played what, and how often, into a short taste vector
per listener and per song. Their product says how well a song suits a listener. Scores are exact: every
song counts for every listener, 16 multiplications each, as matrix products of blocks. A task holds
the vectors of one block of listeners and one of songs with the plays among them, and passes on
the best unplayed songs of each listener, which are then ranked over all blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.sequence import numbered
from playlog.sources.checkpoints import cut_lineage

#: Length of a taste vector, and rounds of training.
FACTORS, ROUNDS = 16, 6
#: How much a repeated play adds to the weight of a first one.
WEIGHT = 10.0
#: Listeners and songs in one block.
LISTENER_BLOCK, SONG_BLOCK = 2048, 8192

BEST = "listener int, song int, score float"


def _blocks(factors: DataFrame, size: int, name: str) -> DataFrame:
    """One row per block of vectors; numbers are gapless, so blocks are of equal size."""
    rows = factors.withColumn(f"{name}_block", F.floor(F.col("id") / size).cast("int"))
    return rows.groupBy(f"{name}_block").agg(
        F.collect_list("id").alias(name), F.flatten(F.collect_list("features")).alias(f"{name}_vectors")
    )


def best_unplayed(listeners: DataFrame, songs: DataFrame, plays: DataFrame, n: int) -> DataFrame:
    """The ``n`` best songs of each listener that ``plays`` doesn't have.

    ``listeners`` and ``songs`` have ``id`` and ``features``; ``plays`` has ``listener`` and ``song``.
    """

    def best(blocks: pd.DataFrame, played: pd.DataFrame) -> pd.DataFrame:
        if blocks.empty:
            return pd.DataFrame({"listener": [], "song": [], "score": []})
        [block] = blocks.to_dict("records")
        rows, columns = np.array(block["listener"]), np.array(block["song"])
        left = np.array(block["listener_vectors"], np.float32).reshape(len(rows), -1)
        right = np.array(block["song_vectors"], np.float32).reshape(len(columns), -1)
        scores = left @ right.T
        by_row, by_column = np.argsort(rows), np.argsort(columns)
        at = by_row[np.searchsorted(rows, played["listener"], sorter=by_row)]
        scores[at, by_column[np.searchsorted(columns, played["song"], sorter=by_column)]] = -np.inf
        k = min(n, len(columns))
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        values = np.take_along_axis(scores, top, axis=1)
        kept = np.isfinite(values)
        return pd.DataFrame(
            {"listener": np.repeat(rows, kept.sum(axis=1)), "song": columns[top[kept]], "score": values[kept]}
        )

    keys = ["listener_block", "song_block"]
    last = F.lit((songs.count() - 1) // SONG_BLOCK)
    spread = _blocks(listeners, LISTENER_BLOCK, "listener").withColumn("song_block", F.explode(F.sequence(F.lit(0), last)))
    pairs = spread.join(_blocks(songs, SONG_BLOCK, "song"), "song_block")
    placed = plays.select(
        "listener",
        "song",
        F.floor(F.col("listener") / LISTENER_BLOCK).cast("int").alias(keys[0]),
        F.floor(F.col("song") / SONG_BLOCK).cast("int").alias(keys[1]),
    )
    found = pairs.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(best, BEST)
    order = Window.partitionBy("listener").orderBy(F.desc("score"), "song")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def recommend_songs(listening: DataFrame, song: DataFrame, n: int = 20) -> DataFrame:
    """``user_id, rank, song_id, name, artists_names``: the best songs a listener never played.

    Only plays of stored songs count, and only songs that somebody played are recommended. A listener
    with fewer than ``n`` such songs gets them all.
    """
    known = song.select(F.col("spotify_id").alias("song_id"))
    counts = cut_lineage(
        listening.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("times")).join(known, "song_id")
    )
    listeners = numbered(counts.select("user_id").distinct(), "listener")
    songs = numbered(counts.select("song_id").distinct(), "song")
    plays = cut_lineage(
        counts.join(listeners, "user_id")
        .join(songs, "song_id")
        .select(F.col("listener").cast("int"), F.col("song").cast("int"), F.log1p("times").cast("float").alias("times"))
    )
    if plays.isEmpty():
        return song.sparkSession.createDataFrame(
            [], "user_id string, rank int, song_id string, name string, artists_names string"
        )
    model = ALS(
        userCol="listener", itemCol="song", ratingCol="times", implicitPrefs=True, rank=FACTORS,
        maxIter=ROUNDS, alpha=WEIGHT, seed=7,
    ).fit(plays)
    best = best_unplayed(model.userFactors, model.itemFactors, plays, n)
    names = song.select(F.col("spotify_id").alias("song_id"), "name", "artists_names")
    return (
        best.join(listeners, "listener")
        .join(songs, "song")
        .join(names, "song_id")
        .select("user_id", "rank", "song_id", "name", "artists_names")
    )
